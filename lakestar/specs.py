"""Specifications of the trip and location tables: columns, keys, validation rules and defaults."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple


class Field(NamedTuple):
    """A mapping from a source column name to its name and type in the silver layer and downstream."""

    source: str
    name: str
    type: str


@dataclass(frozen=True)
class TableSpec:
    """The schema and data quality constraints of a table.

    ``key`` identifies a row, ``required`` columns must not be null, ``rules`` are named SQL predicates that a valid
    row must satisfy, and ``defaults`` replace null (and NaN) in valid rows.
    """

    fields: tuple[Field, ...]
    key: tuple[str, ...]
    required: tuple[str, ...]
    rules: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, float | str] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        """All column names, in schema order."""
        return [column.name for column in self.fields]

    @property
    def source_names(self) -> list[str]:
        """The lowercased source column names, in schema order."""
        return [column.source.lower() for column in self.fields]

    @property
    def attributes(self) -> list[str]:
        """The non-key columns, in schema order. Used as tiebreakers when deduplicating by key."""
        return [name for name in self.names if name not in self.key]


PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE = ("pu_location_id", "do_location_id")
TRIP_KEY = ("vendor_id", PICKUP, DROPOFF, *ROUTE)

# The measures checked by the validation rules.
CORE_MEASURES = ("trip_distance", "fare_amount", "total_amount")

# Everything billed on top of the metered fare.
CHARGES = (
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)

# Codes used in payment_type.
PAYMENT_TYPES = {"card": 1, "cash": 2, "app": 0}

# Labels for the payment_type and rate_code_id codes.
PAYMENT_NAMES = {0: "App", 1: "Card", 2: "Cash", 3: "No charge", 4: "Dispute"}
RATE_NAMES = {
    1: "Standard",
    2: "Flat airport fare",
    3: "Far airport",
    4: "Out of town",
    5: "Agreed",
    6: "Group",
}

UNKNOWN = "Unknown"

# The columns of the vendors' trip records, in source file order.
TRIPS = TableSpec(
    fields=(
        Field("VendorID", "vendor_id", "string"),
        Field("tpep_pickup_datetime", "tpep_pickup_datetime", "timestamp"),
        Field("tpep_dropoff_datetime", "tpep_dropoff_datetime", "timestamp"),
        Field("passenger_count", "passenger_count", "int"),
        Field("trip_distance", "trip_distance", "double"),
        Field("RatecodeID", "rate_code_id", "int"),
        Field("store_and_fwd_flag", "store_and_fwd_flag", "string"),
        Field("PULocationID", "pu_location_id", "int"),
        Field("DOLocationID", "do_location_id", "int"),
        Field("payment_type", "payment_type", "int"),
        Field("fare_amount", "fare_amount", "double"),
        Field("extra", "extra", "double"),
        Field("mta_tax", "mta_tax", "double"),
        Field("tip_amount", "tip_amount", "double"),
        Field("tolls_amount", "tolls_amount", "double"),
        Field("improvement_surcharge", "improvement_surcharge", "double"),
        Field("total_amount", "total_amount", "double"),
        Field("congestion_surcharge", "congestion_surcharge", "double"),
        Field("Airport_fee", "airport_fee", "double"),
        Field("cbd_congestion_fee", "cbd_congestion_fee", "double"),
    ),
    key=TRIP_KEY,
    required=TRIP_KEY,
    rules={
        "time_order": f"{PICKUP} < {DROPOFF}",
        "distance": "trip_distance > 0",
        "fare": "fare_amount >= 0",
        "total": "total_amount >= 0",
    },
    defaults=dict.fromkeys(CHARGES, 0.0),
)

# Trip columns missing from files that predate the central business district (CBD) congestion fee.
LEGACY_OPTIONAL_COLUMNS = ("cbd_congestion_fee",)

ZONE_ATTRIBUTES = ("borough", "zone", "service_zone")

# The columns of the zone lookup, in source file order. Silver requires service_zone, so its default only takes effect
# for callers that relax ``required``.
LOCATIONS = TableSpec(
    fields=(
        Field("LocationID", "location_id", "int"),
        Field("Borough", "borough", "string"),
        Field("Zone", "zone", "string"),
        Field("service_zone", "service_zone", "string"),
    ),
    key=("location_id",),
    required=("location_id", *ZONE_ATTRIBUTES),
    defaults={"service_zone": UNKNOWN},
)
