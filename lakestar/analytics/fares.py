"""Estimate the tariff for each rate code from trip data using linear regression."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    isnotnull,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from lakestar.plans import views

MAX_FARE = 1000
MIN_TRIPS = 30

# Results below this magnitude are floating-point noise (e.g. the slopes of a flat fare) and are set to zero.
SINGULARITY_TOLERANCE = 1e-5

# A difference of variances within this relative tolerance is lost to floating-point cancellation and treated as zero.
CANCELLATION_TOLERANCE = 1e-12


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Fit an OLS regression of fare on miles and minutes per rate code, returning nulls if the fit is not unique.

    With two regressors the normal equations have a closed form in the covariances, so one aggregation fits all codes.
    """
    rides = views.filter_plausible_trips(trips).filter(
        isnotnull("rate_code_id") & (col("fare_amount") <= MAX_FARE)
    )
    miles = col("trip_distance")
    minutes = col("trip_duration")
    fare = col("fare_amount")
    covariance = covar_pop(miles, minutes)
    determinant = _subtract_with_tolerance(
        var_pop(miles) * var_pop(minutes), covariance * covariance
    )

    def compute_slope(regressor: Column, other: Column) -> Column:
        numerator = (
            covar_pop(regressor, fare) * var_pop(other)
            - covar_pop(other, fare) * covariance
        )
        return try_divide(numerator, determinant)

    per_mile = compute_slope(miles, minutes)
    per_minute = compute_slope(minutes, miles)
    explained_variance = per_mile * covar_pop(miles, fare) + per_minute * covar_pop(
        minutes, fare
    )
    fit = {
        "base_fare": avg(fare) - per_mile * avg(miles) - per_minute * avg(minutes),
        "per_mile": per_mile,
        "per_minute": per_minute,
        "rmse": sqrt(_subtract_with_tolerance(var_pop(fare), explained_variance)),
    }
    return (
        rides.groupBy("rate_code_id")
        .agg(
            count("*").alias("trip_count"),
            *(value.alias(name) for name, value in fit.items())
        )
        .filter(col("trip_count") >= MIN_TRIPS)
        .withColumns(
            {
                name: when(F.abs(name) < SINGULARITY_TOLERANCE, 0.0).otherwise(
                    col(name)
                )
                for name in fit
            }
        )
    )


def fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the base fare, price per mile and price per minute for each rate code."""
    return fit_tariffs(views.trips(spark, data_dir))


def _subtract_with_tolerance(left: Column, right: Column) -> Column:
    return when(left - right <= CANCELLATION_TOLERANCE * left, 0.0).otherwise(
        left - right
    )
