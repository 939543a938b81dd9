from collections import Counter
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, expr, lit

from lakestar.operators import lookup
from lakestar.operators.schema import SchemaError
from lakestar.plans import merge
from lakestar.plans.guard import attempt_overwrites
from lakestar.sources.filesystem import Folder
from lakestar.sources.scratch import TemporarySteps, materialize, delete_materialized
from lakestar.sources.tables import NULL_PARTITION, Table
from tests.rows import collect_records, values

MONDAY = date(2025, 11, 3)
TUESDAY = date(2025, 11, 4)


@pytest.fixture
def days(spark):
    return lambda *rows: spark.createDataFrame(rows, "day date, id int")


@pytest.fixture
def table(lake, days):
    table = lake.table("days", partition_by="day")
    table.overwrite(days((MONDAY, 1), (MONDAY, 2), (TUESDAY, 3), (None, 4)))
    return table


def test_a_table_that_was_never_written_cannot_be_read(lake):
    assert not lake.fact_trip.exists()
    with pytest.raises(FileNotFoundError):
        lake.fact_trip.read()


def test_a_table_can_be_rewritten_from_itself(table):
    before = table.read()
    table.overwrite(before.withColumn("id", col("id") * 10))
    assert values(table.read(), "id") == [10, 20, 30, 40]
    assert values(before, "id") == [1, 2, 3, 4]


def test_a_failed_write_leaves_the_rows_and_properties(table):
    failing = table.read().withColumn(
        "id", expr("if(id = 3, raise_error('disk full'), id)")
    )
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(failing, {"run_id": "doomed"}, clustered=True)
    assert values(table.read(), "id") == [1, 2, 3, 4]
    assert table.properties() == {}


def test_an_empty_table_keeps_its_columns(table, days):
    table.overwrite(days())
    assert (table.read().columns, table.read().count()) == (["day", "id"], 0)


def test_new_columns_are_refused_unless_the_table_may_evolve(spark, table):
    offer = spark.createDataFrame([("x", MONDAY)], "Note string, DAY date")
    with pytest.raises(SchemaError, match="note"):
        table.overwrite(offer)
    assert table.read().count() == 4
    table.overwrite(offer, evolve=True)
    assert collect_records(table.read()) == [{"day": MONDAY, "id": None, "Note": "x"}]


def test_offers_are_reported_with_what_they_did_to_the_table(lake, days):
    rows = days((MONDAY, 1), (None, 2))
    offers = [
        rows,
        rows.limit(1).withColumn("Note", lit("x")),
        days((MONDAY, 3)).drop("day"),
    ]
    assert sorted(
        attempt_overwrites(lake.table("fixed"), offers, watch="day").collect()
    ) == [
        (1, True, "", "", 2, 1),
        (2, False, "note", "", 2, 1),
        (3, True, "", "day", 1, 1),
    ]


def test_temporary_steps_remove_only_their_own_unkept_results(spark, table):
    def is_stored(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    with TemporarySteps(spark) as outer:
        with TemporarySteps(spark) as inner:
            first = materialize(table.read())
            second = inner.keep(first)
        assert (is_stored(first), is_stored(second)) == (False, True)
        result = outer.keep(second)
    delete_materialized(table.read())
    assert (is_stored(second), is_stored(table.read()), result.count()) == (
        False,
        True,
        4,
    )
    delete_materialized(result)
    assert not is_stored(result)


def test_replacing_partitions_leaves_the_files_of_the_others(table, days):
    tuesday_files = table.read(["2025-11-04"]).inputFiles()
    table.replace_partitions(days((MONDAY, 9)), ["2025-11-03", NULL_PARTITION])
    assert values(table.read(), "id") == [3, 9]
    assert table.read(["2025-11-04"]).inputFiles() == tuesday_files
    assert [folder.rsplit("=", 1)[1] for folder in table.retired_folders()] == [
        "2025-11-03",
        NULL_PARTITION,
    ]


def test_a_table_remembers_its_partitioning(spark, table, days):
    reopened = Table(spark, table.path)
    reopened.append(days((TUESDAY, 5)))
    assert values(
        reopened.read(reopened.partitions_of(days((TUESDAY, 0), (None, 0)))), "id"
    ) == [3, 4, 5]


def test_the_slower_of_two_writers_fails(spark, table, days, monkeypatch):
    slower = Table(spark, table.path)
    seen = table.manifest()
    monkeypatch.setattr(slower, "manifest", lambda: seen)
    table.append(days((MONDAY, 5)))
    with pytest.raises(FileExistsError):
        slower.append(days((MONDAY, 6)))
    assert values(table.read(), "id") == [1, 2, 3, 4, 5]


def test_rows_stay_due_until_the_consumer_publishes_its_receipt(lake, table, days):
    consumer = lake.table("consumer")
    first = table.backlog_of(consumer)
    table.append(days((TUESDAY, 5)))
    consumer.overwrite(first.rows, first.receipt)
    second = table.backlog_of(consumer)
    assert values(consumer.read(), "id") == [1, 2, 3, 4]
    assert (values(second.rows, "id"), second.partitions) == ([5], {"2025-11-04"})


def test_a_manifest_is_found_without_a_listing_and_read_once(spark, table, monkeypatch):
    for count in range(100):
        table.record({"count": count})
    calls = Counter()
    for name in ("has", "names", "read_text"):
        monkeypatch.setattr(Folder, name, track_calls(getattr(Folder, name), calls))
    reopened = Table(spark, table.path)
    assert (reopened.properties(), reopened.partition_by, reopened.read().count()) == (
        {"count": 99},
        "day",
        4,
    )
    assert (calls["names"], calls["read_text"]) == (0, 1) and calls["has"] < 30


def track_calls(method, calls):
    def counted(*arguments):
        calls[method.__name__] += 1
        return method(*arguments)

    return counted


@pytest.mark.parametrize("fits", [True, False])
def test_patches_show_with_and_without_a_broadcast_and_after_folding(
    spark, lake, monkeypatch, fits
):
    monkeypatch.setattr(lookup, "fits_broadcast", lambda *_: fits)
    monkeypatch.setattr(merge, "MOST_PATCHES", 3)
    table = lake.table("notes", partition_by="day", key=["id"])

    def apply(*changes):
        table.merge(
            spark.createDataFrame(
                changes, "change string, day date, id int, note string"
            )
        )
        return values(table.read(), "id", "note")

    apply(
        ("insert", MONDAY, 1, "a"),
        ("insert", MONDAY, 2, "a"),
        ("insert", TUESDAY, 3, "a"),
    )
    tuesday_files = table.read(["2025-11-04"]).inputFiles()
    assert apply(("remove", MONDAY, 1, None), ("replace", MONDAY, 2, "b")) == [
        (2, "b"),
        (3, "a"),
    ]
    assert apply(("replace", MONDAY, 1, "c"), ("remove", MONDAY, 2, None)) == [
        (1, "c"),
        (3, "a"),
    ]
    assert values(lake.stored_table("notes").read(["2025-11-03"]), "id") == [1]
    assert apply(("insert", MONDAY, 4, "d")) == [(1, "c"), (3, "a"), (4, "d")]
    assert table.read(["2025-11-04"]).inputFiles() == tuesday_files
    assert sum("/patches/" in folder for folder in table.retired_folders()) == 3
