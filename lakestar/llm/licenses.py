"""Detect licenses in text with prioritized signature rules, using only built-in Spark functions.

A single set intersection finds the rule keywords in each document, and only rules with those keywords are evaluated.
Overlaps are then resolved in two passes. First, matches contained in another match are dropped, so "CC BY-NC-SA" is
not also reported as "CC BY-NC"; ties between identical spans are broken by highest priority, then by rule order.
Second, matches that overlap a remaining higher-priority match are dropped. Document text is never shuffled.
"""

import json
from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode_outer,
    flatten,
    inline_outer,
    lit,
    parse_json,
    regexp_like,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
    variant_get,
    when,
    zip_with,
)

from lakestar.llm.corpus import let, deduplicate_documents, extract_words
from lakestar.llm.license_rules import RULES, Rule

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that are always reported with their label, regardless of which rules match.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the base phrase and rule matches in the full text of each ``doc_id``. Word positions are zero-based.

    ``n_base`` counts base phrase occurrences, and ``first_word`` and ``last_word`` are their minimum and maximum start
    positions, or null if there are none. ``base_labels`` holds their labels, and ``labels`` also includes the labels
    of ``detections``, the rule matches left after overlap resolution. Both are deduplicated, sorted and
    comma-separated. ``score`` is the highest detection confidence.

    Null or empty text has no words, no labels and a score of 0. Document IDs are resolved by
    ``deduplicate_documents``, and other columns are ignored.
    """
    lowercase_text = translate("text", ascii_uppercase, ascii_lowercase)
    words_df = deduplicate_documents(docs).select(
        "doc_id", extract_words(lowercase_text, WORD_PATTERN).alias("words")
    )
    keywords = _complex_literal(
        sorted({rule.keyword for rule in rules}), "array<string>"
    )
    normalized_df = words_df.select(
        "*",
        concat(lit(" "), array_join("words", " "), lit(" ")).alias("normalized"),
        array_intersect("words", keywords).alias("keywords"),
    )
    scanned_df = normalized_df.select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        concat(
            *(_find_phrase_positions(*phrase) for phrase in BASE_PHRASES.items())
        ).alias("base"),
        _matches(rules).alias("matches"),
    )
    matches_df = scanned_df.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_distinct("base.label").alias("base_labels"),
        "matches",
    ).select(*BASE_COLUMNS, inline_outer("matches"))
    detection = when(
        col("label").isNotNull(), struct("start", "stop", "label", "confidence")
    )
    detections_df = (
        _suppress_overlapping_matches(matches_df)
        .groupBy(*BASE_COLUMNS)
        .agg(sort_array(collect_list(detection)).alias("detections"))
    )
    return detections_df.select(
        *BASE_COLUMNS[:-1],
        _format_labels(col("base_labels")).alias("base_labels"),
        _format_labels(array_union("base_labels", "detections.label")).alias("labels"),
        coalesce(array_max("detections.confidence"), lit(0.0)).alias("score"),
        "detections",
    )


def _find_phrase_positions(phrase: str, label: str) -> Column:
    phrase_words = phrase.split()
    starts = _positions_where(
        col("words"),
        lambda _, i: F.slice("words", i + 1, len(phrase_words)) == lit(phrase_words),
    )
    occurrences = transform(
        starts, lambda start: struct(start.alias("start"), lit(label).alias("label"))
    )
    return when(col("normalized").contains(f" {phrase} "), occurrences).otherwise(
        array()
    )


def _matches(rules: Sequence[Rule]) -> Column:
    """Return all matches of the rules whose keyword occurs in the text, as ``[start, stop)`` word spans.

    Spark does not expose the positions of all regex matches. Instead, matches are wrapped in brackets, which never
    occur in normalized text, and the positions are recovered from the words that carry a bracket.
    """
    rule_array = _complex_literal(
        [
            {**rule._asdict(), "pattern": f" ({rule.pattern})(?= )", "rule": i}
            for i, rule in enumerate(rules)
        ],
        "array<struct<label: string, keyword: string, pattern: string, priority: int, confidence: double, rule: int>>",
    )

    def find_rule_matches(rule: Column) -> Column:
        def extract_spans(marked_words: Column) -> Column:
            rule_fields = [
                rule[name].alias(name)
                for name in ("label", "priority", "confidence", "rule")
            ]
            return zip_with(
                _positions_where(marked_words, lambda word, _: word.startswith("[")),
                _positions_where(marked_words, lambda word, _: word.endswith("]")),
                lambda first, last: struct(
                    first.alias("start"), (last + 1).alias("stop"), *rule_fields
                ),
            )

        return let(
            split(
                trim(regexp_replace("normalized", rule["pattern"], lit(" [$1]"))), " "
            ),
            extract_spans,
        )

    def has_match(rule: Column) -> Column:
        return array_contains("keywords", rule["keyword"]) & regexp_like(
            "normalized", rule["pattern"]
        )

    return when(
        size("keywords") > 0,
        flatten(transform(F.filter(rule_array, has_match), find_rule_matches)),
    )


def _suppress_overlapping_matches(matches_df: DataFrame) -> DataFrame:
    """Resolve overlapping matches without a self-join. Documents with no matches keep their single null row."""
    span_window = Window.partitionBy("doc_id").orderBy(
        "start", desc("stop"), desc("priority"), "rule"
    )
    max_prior_stop = F.max("stop").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    outermost_df = matches_df.withColumn("reached", max_prior_stop).filter(
        "reached IS NULL OR stop > reached"
    )
    exploded_df = outermost_df.withColumn(
        "word", explode_outer(sequence("start", col("stop") - 1))
    )
    word_priority_df = exploded_df.withColumn(
        "best_here", F.max("priority").over(Window.partitionBy("doc_id", "word"))
    )
    span_priority_df = word_priority_df.withColumn(
        "best_rival", F.max("best_here").over(Window.partitionBy("doc_id", "start"))
    )
    return span_priority_df.filter("word <=> start AND priority <=> best_rival")


def _positions_where(
    values: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    positions = transform(
        values, lambda value, i: when(predicate(value, i), i.cast("long"))
    )
    return array_compact(positions)


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(labels), ",")


def _complex_literal(value: list, schema: str) -> Column:
    """Build a large literal from JSON to avoid one Spark call per element."""
    return variant_get(parse_json(lit(json.dumps(value))), "$", schema)
