"""Edge-case rows for every input table. All data, including the malformed text, is synthetic."""

import json
import shutil
from datetime import date, datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from lakestar.specs import TRIPS
from tests.rows import (
    DAY,
    INFINITY,
    NAN,
    TRIP_COLUMNS,
    correction,
    with_file_month,
    message,
    reversal,
    trip,
    zone,
)

FIRST_ID = 10**12

EDGE_CASE_VALUES = {
    "vendorid": [None, 10, -1],
    "passenger_count": [None, -1, 0, 9, 10, 2**31, 2**40],
    "trip_distance": [None, NAN, INFINITY, 0.0, 1.0, 20.0, 100.0, 100.01],
    "ratecodeid": [None, 99, 2**35],
    "store_and_fwd_flag": [None, "", " y ", "￮", "\U0001f695"],
    "pulocationid": [None, -5, 0, 2**31 - 1],
    "dolocationid": [None, -(2**31), 1, 901],
    "payment_type": [None, 0, 2, 7, -(2**33)],
    "fare_amount": [None, NAN, INFINITY, 0.0, -10.0, 999.0],
    "extra": [None, NAN, -1.0],
    "tip_amount": [None, NAN, 0.0, -2.0],
    "total_amount": [None, NAN, INFINITY, -INFINITY, 0.0, -13.5, 13.51],
    "cbd_congestion_fee": [None, NAN, 0.75],
}

EDGE_CASE_FIELDS = [
    "",
    " ",
    " 7 ",
    "2.0",
    "-2.9",
    "+3",
    ".5",
    "5.",
    "NaN",
    "N/A",
    "two",
    "$14.20",
    "12,50",
    "Infinity",
]
EDGE_CASE_FIELDS += [
    "12d",
    "0x1p3",
    "2147483648",
    "99999999999999999999",
    "2025",
    "2025-02-30 10:00:00",
    'say "Y"',
]
EDGE_CASE_FIELDS += [
    "2025/11/05 12:00:00",
    "2025-11-05T12:00:00",
    " 2025-11-05 12:00:00.25 ",
    "2025-11-05 24:00:00",
]

EDGE_CASE_JSON_LINES = [
    None,
    "",
    "  ",
    "{}",
    "[]",
    "null",
    "7",
    '"text"',
    '[{"VendorID": 1}]',
    '{"VendorID": 1',
    "{} {}",
]
EDGE_CASE_JSON_LINES += [
    '{"VendorID": 1} x',
    "{'VendorID': 1}",
    '{"vendorid": "a", "VENDORID": "", "VendorID": "é \\" "}',
]
EDGE_CASE_JSON_LINES += [
    '{"extra": 1, "extra": 2, "extra": null}',
    '{"a.b": {"c": [1]}, "": [true], "ok": false, "n": -1}',
]


def make_edge_case_trips(seed: int) -> list[dict]:
    """Build trips covering the jobs' boundary conditions, plus random trips with many ties and edge-case values."""
    rng = Random(seed)
    rows = [trip(i, **{name: None}) for i, name in enumerate(TRIP_COLUMNS)]
    rows += [
        trip(-3600, seconds)
        for seconds in (-1, 0, 0.4, 59.9, 60, 3600, 10_800, 10_801, 40 * DAY)
    ]
    rows += [
        trip(start, pulocationid=2)
        for start in (600, 900, 1200.001, 4200, 7800.001, DAY / 2 - 1, DAY / 2)
    ]
    rows += [trip(DAY + 5 * i, 600 + i % 2 / 1000) for i in range(12)]
    rows += [
        trip(datetime(1969, 12, 31, 23, 59, 59, 500_000), 61),
        trip(datetime(2025, 3, 9, 1, 50), 2400),
        trip(datetime(2025, 3, 9, 2, 30), 2400),
        trip(datetime(2025, 11, 2, 1, 50), -2400),
        trip(datetime(2025, 11, 30, 23, 59, 59, 999_999), 600),
    ]
    for _ in range(600):
        overrides = {
            name: rng.choice(values)
            for name, values in EDGE_CASE_VALUES.items()
            if rng.random() < 0.12
        }
        row = trip(rng.randrange(40) * 150, rng.choice([300, 303, 3600]), **overrides)
        rows += [row] * rng.choice([1, 1, 3])
    return rows


def make_edge_case_zones() -> list[dict]:
    """Build zone rows with edge-case text, and duplicate IDs whose minimum row may be complete or incomplete."""
    names = [
        'a, "b"',
        "back\\slash\\",
        "two\nlines",
        " padded ",
        "#1",
        "007",
        "null",
        "",
        None,
        "\U0001f695",
    ]
    rows = [zone(900 + i, name=name) for i, name in enumerate(names)]
    return rows + [
        zone(-5, service_zone="Airfield"),
        zone(909, name="￮"),
        zone(900, borough=""),
        zone(None),
    ]


def make_edge_case_csv_lines() -> list[dict]:
    """Build CSV lines with each edge-case value in every column, plus short, wide, empty and unusually named files."""
    header = ",".join(field.source for field in TRIPS.fields)
    quoted = ['"' + field.replace('"', '""') + '"' for field in EDGE_CASE_FIELDS]
    unquoted = [
        field for field in EDGE_CASE_FIELDS if "," not in field and '"' not in field
    ]
    valid_line = ",".join(str(value) for value in trip().values())
    return _to_line_rows(
        {
            "odd/a b=%é.csv": [
                header,
                *(",".join([field] * 20) for field in quoted + unquoted),
                None,
                "",
                "  ",
                header,
            ],
            "007": [
                header,
                valid_line,
                valid_line,
                valid_line + ",surplus",
                "1,2025-11-05 12:00:00",
                ",,,",
            ],
            "wide.csv": ["a,,c", "1,3000000000,", "-2,4"],
            "": [header],
            "поездки~" * 4: [header, valid_line],
        }
    )


def make_edge_case_json_lines() -> list[dict]:
    """Build malformed and non-object JSON lines, plus objects with each edge-case value under every key."""
    object_lines = [
        json.dumps({column.source: field for column in TRIPS.fields})
        for field in EDGE_CASE_FIELDS
    ]
    return _to_line_rows(
        {
            "odd/a b.json": [*EDGE_CASE_JSON_LINES, *object_lines],
            "1": [json.dumps(trip(), default=str)] * 2,
        }
    )


def write_edge_case_dataset(source_dir: str, output_dir: Path) -> str:
    """Copy a dataset, add a Parquet file of edge-case rows to each table, and return the output path."""
    rng = Random(0)
    refunded_trip = trip(-DAY)
    feed = [
        (rng.choice([0, 4200, 4200.001, DAY]), row) for row in make_edge_case_trips(4)
    ]
    feed += [
        (0, refunded_trip),
        (0, refunded_trip),
        *((delay, reversal(refunded_trip)) for delay in (-1, 0, DAY, DAY + 0.001)),
    ]
    messages = [message(FIRST_ID + i, *entry) for i, entry in enumerate(feed)]
    release_dates = (date(2025, 8, 20), date(2025, 11, 5), date(2025, 11, 6))
    rows_by_table = {
        "raw_trips": with_file_month(make_edge_case_trips(1))
        + with_file_month(make_edge_case_trips(1)[::7], date(2026, 1, 1)),
        "legacy_trips": with_file_month(make_edge_case_trips(2), date(2024, 11, 1)),
        "trip_corrections": [
            correction(-n - 1, rng.choice([1, 2]), row)
            for n, row in enumerate(make_edge_case_trips(3))
        ],
        "trip_feed": messages + messages[::5],
        "raw_zones": make_edge_case_zones(),
        "zone_releases": [
            {**row, "release_date": day}
            for day in release_dates
            for row in rng.sample(make_edge_case_zones(), 10)
        ],
        "trip_csv_lines": make_edge_case_csv_lines(),
        "trip_json_lines": make_edge_case_json_lines(),
    }
    for name, rows in rows_by_table.items():
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir()
        base_table = pq.read_table(
            shutil.copyfile(
                Path(source_dir, table_dir.name), table_dir / "usual.parquet"
            )
        )
        pq.write_table(
            base_table.from_pylist(rows, base_table.schema), table_dir / "odd.parquet"
        )
    return str(output_dir)


def _to_line_rows(files: dict[str, list[str | None]]) -> list[dict]:
    numbered_lines = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return [
        {
            "line_id": FIRST_ID + i,
            "file_name": name,
            "line_no": line_no,
            "line_text": text,
        }
        for i, (name, line_no, text) in enumerate(numbered_lines)
    ]
