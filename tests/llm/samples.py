"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, Row, SparkSession

Texts = dict[int, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n\n",
    "one",
    "ONE",
    "one two",
    "one  two\n",
    "zero\x00byte and\x1cother\x85non\xa0spaces here",
    "İstanbul Kelvin straße ÉCOLE école 😀 日本語 é",
    "a" * 700,
    "ab" * 450,
    "la " * 300,
    "x" * 500 + " tail of a very long word",
    "x" * 500 + " tail of a very long word",
    "same line\nsame line\r\n\n \nsame line\n \n",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_corpus(seed: int, documents: int = 120, longest: int = 90) -> Texts:
    """Generate random texts, near-duplicates, excerpts and edge cases, keyed by sparse IDs that may be negative."""
    rng = random.Random(seed)
    lexicon = [
        "".join(rng.choices("abcdeéßA", k=rng.randint(1, 9))) for _ in range(150)
    ]

    def sample_words(size: int) -> list[str]:
        return [
            word + rng.choice("        \n\t") for word in rng.choices(lexicon, k=size)
        ]

    docs = [sample_words(longest)]
    while len(docs) < documents:
        source = list(rng.choice(docs))
        draw = rng.random()
        if draw < 0.55:
            for _ in range(rng.randint(0, 3)):
                position = rng.randint(0, len(source))
                source[position : position + rng.randint(0, 1)] = sample_words(
                    rng.randint(0, 1)
                )
            docs.append(source)
        else:
            start = rng.randint(0, len(source))
            body = (
                source[start : start + rng.randint(0, longest)]
                if draw < 0.8
                else sample_words(longest // 2)
            )
            docs.append(
                sample_words(rng.randint(0, longest // 4))
                + body
                + sample_words(rng.randint(0, longest // 4))
            )
    texts = ["".join(words) for words in docs] + EDGE_CASE_TEXTS
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


def make_documents_df(
    spark: SparkSession, texts: Texts | list[str | None]
) -> DataFrame:
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def to_contiguous_ranges(indices: set[int]) -> list[tuple[int, int]]:
    """Collapse a set of integers into maximal contiguous half-open ranges."""
    ordered = sorted(indices)
    return list(
        zip(
            (i for i in ordered if i - 1 not in indices),
            (i + 1 for i in ordered if i + 1 not in indices),
        )
    )
