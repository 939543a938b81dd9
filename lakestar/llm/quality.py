"""Score document quality with rules and a hashed n-gram likelihood ratio, using only built-in Spark functions.

Two multinomials over hashed unigrams and bigrams are fitted, one on trusted documents and one on the full raw corpus.
A document's score is the mean log-likelihood ratio of its n-grams, which is compared with a fixed threshold. Counts
and weights are integers, so results are deterministic and independent of partitioning.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    lower,
    pmod,
    posexplode_outer,
    regexp_count,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lakestar.functions.numbers import sum_or_zero
from lakestar.llm.corpus import WORD_PATTERN, let, deduplicate_documents, extract_words
from lakestar.operators.lookup import broadcast_if_small, look_up
from lakestar.sources.scratch import TemporarySteps, materialize_with_metrics

NUM_BUCKETS = 2**18

NGRAMS = {"unigram": 1, "bigram": 2}

# Tokens are alphanumeric runs or symbol runs, so the model also captures decorative text and table artifacts.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]+"

# Added to both the observed and expected trusted counts, which shrinks the weights of rare buckets towards zero.
SMOOTHING = 2.0

# Weights are fixed-point integers in millionths of a nat.
WEIGHT_SCALE = 1_000_000

SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEATED_PERCENT = 20

# A window's hash and start position are packed into one 64-bit integer, with the start in this many low bits.
START_BITS = 32

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def fit_ngram_weights(
    raw_df: DataFrame, trusted_df: DataFrame, n_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Compute the ``weight`` of each ``bucket``: its log-likelihood ratio in ``trusted_df`` versus ``raw_df``.

    Uses the full text of every row in both DataFrames. If either has no n-grams, all weights are 0.
    """

    def count_ngrams(docs: DataFrame, count_col: str) -> DataFrame:
        ngrams_df = _ngram_buckets(docs.select(_tokenize()), n_buckets).select(
            explode(array(*NGRAMS)).alias("bucket")
        )
        return (
            ngrams_df.filter("bucket IS NOT NULL")
            .groupBy("bucket")
            .agg(F.count("*").alias(count_col))
        )

    with TemporarySteps(raw_df.sparkSession) as steps:
        counts_df = (
            count_ngrams(raw_df, "raw")
            .join(count_ngrams(trusted_df, "trusted"), "bucket", "full")
            .fillna(0)
        )
        counts_df, totals = materialize_with_metrics(
            counts_df, raw=F.sum("raw"), trusted=F.sum("trusted")
        )
        expected_count = (
            col("raw") * (totals["trusted"] / totals["raw"])
            if totals["raw"]
            else col("trusted")
        )
        log_ratio = log((col("trusted") + SMOOTHING) / (expected_count + SMOOTHING))
        return steps.keep(
            counts_df.select(
                "bucket", F.round(log_ratio * WEIGHT_SCALE).cast("long").alias("weight")
            )
        )


def score_quality(
    docs: DataFrame,
    weights_df: DataFrame,
    threshold: float = -0.25,
    n_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Return the base rule metrics, ``base_failed``, ``kept`` and mean ``log_ratio`` in nats for each ``doc_id``.

    The metrics are ``n_words``; ``word_chars``, the number of code points in words; ``n_symbols``; ``n_dup_lines``,
    the number of non-blank lines that duplicate an earlier one; and ``n_repeat_words``, the number of words in 5-grams
    that repeat within the document. A document fails the base rules if it has fewer than 10 words or more than 20% of
    them are repeated. Otherwise, it is kept if its ``log_ratio`` is at least ``threshold``. ``weights_df`` must come
    from ``fit_ngram_weights`` with the same ``n_buckets``.

    Null or empty text has all metrics set to 0 and fails the base rules. Document IDs are resolved by
    ``deduplicate_documents``, and other columns are ignored.
    """
    text = coalesce("text", lit(""))
    words_df = deduplicate_documents(docs).select(
        "doc_id", text.alias("text"), _split_words(text).alias("words")
    )
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = (
        size("words"),
        length(array_join("words", "")),
        regexp_count("text", lit(SYMBOL_PATTERN)),
        let(lines, lambda lines: size(lines) - size(array_distinct(lines))),
        _count_repeated_words(col("words"), col("window_hashes")),
    )
    metrics_df = words_df.withColumn(
        "window_hashes", _window_hashes(col("words"))
    ).select(
        "doc_id",
        *(
            metric.cast("long").alias(name)
            for metric, name in zip(metrics, METRIC_COLUMNS)
        ),
        _tokenize(),
    )
    ngrams_df = _ngram_buckets(metrics_df, n_buckets)
    weights_df = broadcast_if_small(weights_df)
    for ngram in NGRAMS:
        ngrams_df = look_up(
            ngrams_df, weights_df, ngram, "bucket", {"weight": f"{ngram}_weight"}
        )
    total_weight = sum(sum_or_zero(f"{ngram}_weight") for ngram in NGRAMS)
    ngram_count = sum(map(F.count, NGRAMS))
    mean_log_ratio = total_weight / greatest(ngram_count, lit(1)) / WEIGHT_SCALE
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    is_accepted = ~base_failed & (col("log_ratio") >= threshold)
    scored_df = ngrams_df.groupBy("doc_id", *METRIC_COLUMNS).agg(
        mean_log_ratio.alias("log_ratio")
    )
    return scored_df.select(
        "doc_id",
        *METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        is_accepted.alias("kept"),
        "log_ratio",
    )


def _split_words(text: Column) -> Column:
    """Split text like ``extract_words`` at half the cost, since splitting on one literal character avoids a regex."""
    normalized_text = reduce(
        lambda acc, whitespace: replace(acc, lit(whitespace), lit(" ")),
        "\t\n\v\f\r",
        text,
    )
    return array_remove(split(normalized_text, " "), "")


def _tokenize() -> Column:
    return extract_words(lower("text"), TOKEN_PATTERN).alias("tokens")


def _ngram_buckets(tokenized_df: DataFrame, n_buckets: int) -> DataFrame:
    """Explode ``tokens`` and add the hash bucket of each n-gram starting at that token, or null if it is incomplete.

    Spark generates code for row expressions but interprets higher-order array functions. In the generated code, a
    document's exploded rows share its token array.
    """
    exploded_df = tokenized_df.select(
        "*", posexplode_outer("tokens").alias("place", "token")
    )

    def hash_ngram(n: int) -> Column:
        next_tokens = (get("tokens", col("place") + offset) for offset in range(1, n))
        return when(
            col("place") + n <= size("tokens"),
            pmod(F.hash("token", *next_tokens), lit(n_buckets)),
        )

    return exploded_df.withColumns(
        {name: hash_ngram(n) for name, n in NGRAMS.items()}
    ).drop("tokens", "place", "token")


def _window_hashes(words: Column) -> Column:
    """Compute a 32-bit hash of each window's first two and last two words, enough to rule out most non-duplicates."""

    def hash_pairs(values: Column, distance: int) -> Column:
        return transform(
            _drop_first(values, distance), lambda value, i: F.hash(values[i], value)
        )

    return let(
        hash_pairs(words, 1),
        lambda bigram_hashes: hash_pairs(bigram_hashes, REPEAT_WINDOW - 2),
    )


def _count_repeated_words(words: Column, window_hashes: Column) -> Column:
    """Count the words covered by repeated windows, comparing text only for windows that share a hash.

    Each repeated window is counted only up to the start of the next, so overlaps are not double-counted.
    """

    def extract_window(key: Column) -> Column:
        start = key.bitwiseAND(2**START_BITS - 1).cast("int")
        window = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(window.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(REPEAT_WINDOW))
        )

    keys = transform(
        window_hashes,
        lambda value, start: shiftleft(value.cast("long"), START_BITS) + start,
    )
    candidates = transform(
        _find_duplicates_by_prefix(keys, lambda key: shiftright(key, START_BITS)),
        extract_window,
    )
    starts = sort_array(
        _find_duplicates_by_prefix(candidates, lambda candidate: candidate["window"])[
            "start"
        ]
    )
    return when(
        size(array_distinct(window_hashes)) < size(window_hashes),
        let(starts, count_covered_words),
    ).otherwise(0)


def _find_duplicates_by_prefix(
    values: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the values that share a prefix with another value. Sorting makes them adjacent."""

    def find_adjacent_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            return get_prefix(value).isin(
                *(get_prefix(get(sorted_values, i + offset)) for offset in (-1, 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return let(sort_array(values), find_adjacent_duplicates)


def _drop_first(values: Column, count: int) -> Column:
    return F.slice(values, count + 1, size(values))
