"""Check the block-partitioned operators against brute-force results on data with many ties."""

from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, timestamp_seconds, unix_seconds

from lakestar.operators.pairing import pair_last_in_first_out
from lakestar.operators.proximity import group_nearby_rows
from lakestar.operators.quantiles import compute_ntiles, exact_quantiles
from lakestar.operators.running import running_total
from lakestar.operators.temporal import asof_join, count_neighbours, expand_hours
from tests.rows import values


def create_timestamped_df(spark, rows, schema):
    """Create a DataFrame with a ``time`` timestamp column derived from the epoch seconds in ``second``."""
    return spark.createDataFrame(rows, schema).withColumn(
        "time", timestamp_seconds("second")
    )


def generate_random_events(seed, count):
    rng = Random(seed)
    return [
        (event_id, rng.choice("aab"), rng.randrange(-40, 40) * 300)
        for event_id in range(count)
    ]


def test_running_totals_accumulate_across_blocks(spark):
    weights = [Random(seed).randrange(-5, 9) for seed in range(50)]
    df = spark.createDataFrame(
        [(key, *row) for key in "ab" for row in enumerate(weights)],
        "k string, n int, w int",
    )
    totals = running_total(df, ["k"], ["n"], floor(col("n") / 7), "w")
    expected = [
        (n, prefix_sum, sum(weights))
        for n, prefix_sum in enumerate(accumulate(weights[:-1], initial=0))
    ]
    assert values(totals, "n", "weight_before", "group_weight") == sorted(expected * 2)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    groups = {
        size: np.round(rng.standard_cauchy(size), 1) for size in (1, 2, 3, 10, 501)
    }
    df = spark.createDataFrame(
        [(size, float(x)) for size, xs in groups.items() for x in xs],
        "size int, x double",
    )
    probabilities = (0, 0.25, 0.5, 0.9, 1)
    actual = exact_quantiles(
        df, ["size"], {f"q{i}": ("x", q) for i, q in enumerate(probabilities)}
    ).collect()
    assert len(actual) == len(groups)
    for size, row_count, *quantiles in actual:
        assert (row_count, quantiles) == (
            size,
            pytest.approx(np.quantile(groups[size], probabilities)),
        )


@pytest.mark.parametrize("count", [3, 10, 137])
def test_frequent_value_spans_multiple_ntiles(spark, count):
    amounts = sorted(
        Random(count).choices([0.0, 0.5, 7.0, 1e9], weights=[1, 1, 6, 1], k=count)
    )
    expected = Counter(
        (1 + 10 * i // count, amount) for i, amount in enumerate(amounts)
    )
    ntiles = compute_ntiles(spark.createDataFrame(zip(amounts), "x double"), "x", 10)
    assert {
        (ntile, amount): row_count for ntile, amount, row_count in ntiles.collect()
    } == expected


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_finds_the_nearest_row_across_blocks(spark, forward, strict):
    left = generate_random_events(1, 80)
    right = generate_random_events(2, 25)
    tolerance = 2400

    def find_nearest_id(key, ts):
        deltas = (
            ((right_ts - ts) * (1 if forward else -1), right_ts, event_id)
            for event_id, k, right_ts in right
            if k == key
        )
        candidates = [
            (right_ts, event_id)
            for delta, right_ts, event_id in deltas
            if strict <= delta <= tolerance
        ]
        return (min if forward else max)(candidates, default=(None, None))[1]

    input_dfs = (
        create_timestamped_df(spark, rows, "id int, key string, second int")
        for rows in (left, right)
    )
    joined_df = asof_join(
        *input_dfs, ["key"], "time", tolerance, forward, strict, block_seconds=900
    )
    actual = values(joined_df.withColumn("found", col("match.id")), "id", "found")
    assert actual == [
        (event_id, find_nearest_id(key, ts)) for event_id, key, ts in left
    ]


def test_neighbours_are_counted_across_blocks(spark):
    rows = generate_random_events(3, 150)
    expected = [
        (
            key,
            ts,
            row_count,
            sum(k == key and abs(other_ts - ts) <= 600 for _, k, other_ts in rows) - 1,
        )
        for (key, ts), row_count in Counter(row[1:] for row in rows).items()
    ]
    counts_df = count_neighbours(
        create_timestamped_df(spark, rows, "id int, key string, second int"),
        ["key"],
        "time",
        600,
        500,
    )
    actual = values(
        counts_df.withColumn("second", unix_seconds("time")),
        "key",
        "second",
        "count",
        "neighbours",
    )
    assert actual == sorted(expected)


def test_long_interval_expands_to_one_row_per_hour(spark):
    hours = expand_hours(
        spark.range(1), timestamp_seconds(lit(0)), timestamp_seconds(lit(2001 * 3600))
    )
    assert values(
        hours.withColumn("hour", unix_seconds("hour_start") / 3600), "hour"
    ) == list(range(2001))


def test_lifo_pairing_matches_reference_stack(spark):
    rows = [
        (*event, Random(event[0]).random() < 0.5)
        for event in generate_random_events(4, 300)
    ]
    stacks = {"a": [], "b": []}
    expected = dict.fromkeys(range(300))
    for ts, is_demand, event_id, key in sorted(
        (ts, demand, event_id, key) for event_id, key, ts, demand in rows
    ):
        if not is_demand:
            stacks[key].append((ts, event_id))
        elif stacks[key] and ts - stacks[key][-1][0] <= 1500:
            supply_id = stacks[key].pop()[1]
            expected.update({event_id: supply_id, supply_id: event_id})
    events = create_timestamped_df(
        spark, rows, "id int, key string, second int, is_demand boolean"
    )
    paired_df = pair_last_in_first_out(events, ["key"], ["id"], ["id"], 1500)
    assert dict(paired_df.select("id", "partner.id").collect()) == expected


def test_group_nearby_rows_matches_brute_force_connected_components(spark):
    rng = Random(5)
    points = {
        (rng.choice("ab"), rng.randrange(-40, 40), rng.randrange(-40, 40))
        for _ in range(220)
    }
    points |= {("c", 5 * step, -5 * step) for step in range(70)}

    def are_adjacent(left, right):
        return (
            left[0] == right[0]
            and abs(left[1] - right[1]) <= 5
            and abs(left[2] - right[2]) <= 5
        )

    groups = []
    for point in points:
        adjacent_groups = [
            group
            for group in groups
            if any(are_adjacent(point, member) for member in group)
        ]
        groups = [group for group in groups if group not in adjacent_groups] + [
            {point}.union(*adjacent_groups)
        ]
    expected = [
        (*point, len(group), min(group)[1])
        for group in groups
        if len(group) > 1
        for point in group
    ]

    df = create_timestamped_df(
        spark, points, "key string, second int, end int"
    ).withColumn("end_time", timestamp_seconds("end"))
    grouped_df = group_nearby_rows(df, ["key"], ["time", "end_time"], 5)
    actual = grouped_df.withColumn("first", unix_seconds("earliest.time"))
    assert values(actual, "key", "second", "end", "group_size", "first") == sorted(
        expected
    )
