"""Measures shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count


def trip_count() -> Column:
    """Count the trips in a group."""
    return count("*").alias("trip_count")


def revenue() -> Column:
    """Sum the total amount billed for the trips in a group, including taxes and tips."""
    return F.sum("total_amount").alias("revenue")


def speed_mph(miles: Column, minutes: Column) -> Column:
    """Compute speed in mph. Summed inputs give a duration-weighted average that very short trips cannot distort."""
    return miles / (minutes / 60)
