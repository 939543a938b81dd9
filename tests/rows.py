"""Builders for small synthetic inputs that match the raw table schemas."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lakestar.operators.schema import cast_ntz_to_utc
from lakestar.plans.silver import clean_trips
from lakestar.specs import DROPOFF, PICKUP
from tests.compare import as_arrow

NAN = float("nan")
INFINITY = float("inf")
NOON = datetime(2025, 11, 5, 12)
DAY = 86_400

TIME = pa.timestamp("us")
TRIP_COLUMNS = {
    "vendorid": (pa.int32(), 1),
    PICKUP: (TIME, None),
    DROPOFF: (TIME, None),
    "passenger_count": (pa.int64(), 1),
    "trip_distance": (pa.float64(), 2.0),
    "ratecodeid": (pa.int64(), 1),
    "store_and_fwd_flag": (pa.string(), "N"),
    "pulocationid": (pa.int32(), 1),
    "dolocationid": (pa.int32(), 2),
    "payment_type": (pa.int64(), 1),
    "fare_amount": (pa.float64(), 10.0),
    "extra": (pa.float64(), 0.0),
    "mta_tax": (pa.float64(), 0.5),
    "tip_amount": (pa.float64(), 2.0),
    "tolls_amount": (pa.float64(), 0.0),
    "improvement_surcharge": (pa.float64(), 1.0),
    "total_amount": (pa.float64(), 13.5),
    "congestion_surcharge": (pa.float64(), 0.0),
    "airport_fee": (pa.float64(), 0.0),
    "cbd_congestion_fee": (pa.float64(), 0.0),
}
TYPES = {
    **{name: data_type for name, (data_type, _) in TRIP_COLUMNS.items()},
    **dict.fromkeys(("correction_id", "message_id", "line_id", "line_no"), pa.int64()),
    **dict.fromkeys(
        ("borough", "zone", "service_zone", "meter_note", "file_name", "line_text"),
        pa.string(),
    ),
    **dict.fromkeys(("issued_at", "received_at"), TIME),
    **dict.fromkeys(("file_month", "release_date"), pa.date32()),
    "locationid": pa.int32(),
}

LOOKUP_CSV = 'LocationID,Borough,Zone,service_zone\n1,"North","Harbour","Core Area"\n2,"South","Mill","Airfield"\n'


def after_noon(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``NOON``, which falls on a regular Wednesday."""
    return NOON + timedelta(seconds=seconds)


def trip(start: float | datetime = 0, seconds: float = 600, **overrides) -> dict:
    """Build a raw trip row from valid defaults and any column ``overrides``."""
    pickup = start if isinstance(start, datetime) else after_noon(start)
    defaults = {name: value for name, (_, value) in TRIP_COLUMNS.items()}
    return {
        **defaults,
        PICKUP: pickup,
        DROPOFF: pickup + timedelta(seconds=seconds),
        **overrides,
    }


def reversal(row: dict) -> dict:
    """Build a reversal row by negating a trip's fare and total amounts."""
    return {
        **row,
        "fare_amount": -row["fare_amount"],
        "total_amount": -row["total_amount"],
    }


def correction(correction_id: int, issue_day: int, row: dict) -> dict:
    """Wrap a trip row as a correction issued at 02:00 on the given day of December 2025."""
    return {
        "correction_id": correction_id,
        "issued_at": datetime(2025, 12, issue_day, 2),
        **row,
    }


def message(message_id: int, received_offset: float, row: dict) -> dict:
    """Wrap a trip row as a feed message received ``received_offset`` seconds after ``NOON``."""
    return {"message_id": message_id, "received_at": after_noon(received_offset), **row}


def zone(
    location_id: int | None,
    borough="North",
    name="Harbour",
    service_zone="Core Area",
    **extra_columns,
) -> dict:
    """Build a raw zone lookup row."""
    return {
        "locationid": location_id,
        "borough": borough,
        "zone": name,
        "service_zone": service_zone,
        **extra_columns,
    }


def with_file_month(rows: list[dict], month: date = date(2025, 11, 1)) -> list[dict]:
    """Return copies of the trip rows with ``file_month`` set."""
    return [{**row, "file_month": month} for row in rows]


def make_arrow_table(rows: list[dict]) -> pa.Table:
    """Build an Arrow table using the raw tables' column types."""
    return pa.Table.from_pylist(
        rows, pa.schema((name, TYPES[name]) for name in rows[0])
    )


def make_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the column types that the raw readers return."""
    return cast_ntz_to_utc(spark.createDataFrame(make_arrow_table(rows)))


def silver(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a cleaned silver DataFrame from raw trip rows."""
    return clean_trips(make_df(spark, rows))


def write_rows(path: Path, rows: list[dict]) -> str:
    """Write rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows), path)
    return str(path)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps matching the raw tables regardless of the host time zone."""
    return as_arrow(df).to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or tuples for multiple columns, with nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_records(df.select(*columns).orderBy(*columns))
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows
