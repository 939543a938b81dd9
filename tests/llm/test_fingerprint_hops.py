import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from lakestar.llm import fingerprints
from lakestar.llm.blocks import enumerate_lists
from lakestar.llm.fingerprints import Occurrences, find_duplicate_keys
from tests.llm.samples import make_documents_df
from tests.writes import physical_plan

BUCKETS = 25


def collect_duplicates(spark, key_lists, block_bytes):
    """Encode each key list as a space-separated document and return the duplicate key occurrences."""

    def parse_keys(block):
        tokens = pc.split_pattern(block["text"], " ")
        row, position = enumerate_lists(tokens.value_lengths().to_numpy())
        return Occurrences(
            tokens.flatten().cast(pa.uint64()).to_numpy(),
            block["doc_id"].to_numpy()[row],
            position,
        )

    docs = make_documents_df(spark, [" ".join(map(str, keys)) for keys in key_lists])
    return find_duplicate_keys(
        docs, parse_keys, BUCKETS * fingerprints.KEYS_PER_BUCKET, block_bytes
    )


@pytest.mark.parametrize(("fan_out", "hops"), [(25, 1), (5, 2), (3, 3)])
def test_finds_same_duplicates_in_single_scan_for_any_shuffle_count(
    spark, monkeypatch, fan_out, hops
):
    monkeypatch.setattr(fingerprints, "FAN_OUT", fan_out)
    rng = random.Random(3)
    key_lists = [
        [rng.randrange(rng.choice([5, 5_000])) for _ in range(12)] for _ in range(300)
    ]
    locations_by_key = {}
    for doc_id, keys in enumerate(key_lists):
        for position, key in enumerate(keys):
            locations_by_key.setdefault(key, []).append((doc_id, position))

    duplicates = collect_duplicates(spark, key_lists, block_bytes=150)
    earliest_refs = {}
    for row in duplicates.collect():
        location, ref = row[1:3], row[3:]
        assert ref <= location and {location, ref} <= set(locations_by_key[row.key])
        earliest_refs[location] = min(ref, earliest_refs.get(location, ref))
    first_locations = {
        location: group[0]
        for group in locations_by_key.values()
        if len(group) > 1
        for location in group
    }
    assert earliest_refs.keys() == first_locations.keys()
    for location, first in first_locations.items():
        ref = earliest_refs[location]
        assert (ref < location, ref[0] < location[0]) == (
            first < location,
            first[0] < location[0],
        )
    final_plan = physical_plan(duplicates).split("== Initial Plan ==")[0]
    assert (
        final_plan.count("MapInArrow"),
        len(re.findall(r"- Exchange ", final_plan)),
    ) == (1, hops)


def test_hot_key_in_every_block_does_not_skew_buckets(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "FAN_OUT", 5)
    duplicates = collect_duplicates(spark, [[7]] * 1_000, block_bytes=1).toPandas()
    assert duplicates.doc_id.nunique() == 1_000
    assert duplicates.earlier_id.value_counts().max() < 300
