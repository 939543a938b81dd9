"""Validation rules and default values. A rule that evaluates to null fails; NaN is greater than every number."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, when

from lakestar.operators.schema import quoted
from lakestar.specs import TableSpec

Rule = Column | str


def all_of(rules: Iterable[Rule]) -> Column:
    """Combine rules, given as columns or SQL expressions, with AND."""
    return reduce(and_, map(_to_condition, rules), lit(True))


def any_of(rules: Iterable[Rule]) -> Column:
    """Combine rules, given as columns or SQL expressions, with OR."""
    return reduce(or_, map(_to_condition, rules), lit(False))


def violates(rule: Rule) -> Column:
    """Return true if the rule evaluates to false or null. The result is never null."""
    return ~_to_condition(rule).eqNullSafe(True)


def none_null(columns: Iterable[str]) -> Column:
    """Return true if all the columns are non-null."""
    return expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )


def is_valid_row(spec: TableSpec) -> Column:
    """Return true if all required columns are non-null and all rules pass; false or null otherwise."""
    return none_null(spec.required) & all_of(spec.rules.values())


def first_violated_rule(rules: Mapping[str, Rule]) -> Column:
    """Return the name of the first rule a row violates, or null if it passes them all."""
    return coalesce(*(when(violates(rule), name) for name, rule in rules.items()))


def drop_null_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(none_null(columns))


def filter_valid_rows(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Keep the rows that pass all the rules."""
    return df.filter(all_of(rules))


def fill_defaults(df: DataFrame, defaults: Mapping[str, float | str]) -> DataFrame:
    """Replace nulls, and NaN in floating-point columns, with each column's default."""
    return df.fillna(dict(defaults)) if defaults else df


def apply_rules(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Filter to valid rows, then fill in defaults, so a default never makes an invalid row pass validation."""
    return fill_defaults(
        filter_valid_rows(drop_null_rows(df, spec.required), spec.rules.values()),
        spec.defaults,
    )


def _to_condition(rule: Rule) -> Column:
    return expr(rule) if isinstance(rule, str) else rule
