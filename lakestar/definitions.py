"""Reference implementations of the jobs in plain DuckDB SQL.

Each package has one ``sql/<job>.sql`` file per job next to its code. The queries favour clarity over speed; the tests
compare the Spark jobs against them. A ``{{name}}`` placeholder expands to ``<name>.sql`` as a subquery, and the shared
subqueries in ``lakestar/sql`` read from a table expression defined by the enclosing query.
"""

import re
from functools import cache
from pathlib import Path

_SUBQUERY_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_sql_definition(name: str) -> str:
    """Load and fully expand the query ``name``, which reads from views named after the input tables."""
    return expand_sql(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_sql(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with its SQL definition as a subquery."""
    return _SUBQUERY_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )


def has_sql_definition(name: str) -> bool:
    """Return whether ``name`` has a SQL definition. Estimates and fitted models cannot be expressed in SQL."""
    return name in _find_sql_files()


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
