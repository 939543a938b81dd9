"""Graph analytics on the location network. Trips are aggregated to one edge per route before any iteration starts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint

from lakestar.functions.times import MINUTE
from lakestar.operators.communities import find_communities
from lakestar.operators.graphs import pagerank, shortest_paths
from lakestar.operators.quantiles import exact_quantiles
from lakestar.plans import views
from lakestar.sources.scratch import materialize
from lakestar.specs import ROUTE


def rank_locations(trips: DataFrame) -> DataFrame:
    """Compute the PageRank and the outbound and inbound trip counts of every pickup or dropoff location."""
    edges = materialize(_build_trip_edges(trips))
    ranked = pagerank(edges)
    for key, name in (("src", "trips_out"), ("dst", "trips_in")):
        ranked = ranked.join(
            edges.groupBy(col(key).alias("node")).agg(F.sum("weight").alias(name)),
            "node",
            "left",
        )
    return ranked.select(
        col("node").alias("location_id"), "trips_out", "trips_in", "score"
    ).fillna(0)


def travel_times(trips: DataFrame, zones: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute all-pairs shortest travel times between zones.

    Edges are routes with at least ``min_trips`` trips, weighted by median duration.
    """
    # Medians of whole seconds sum without floating-point error, so equal-cost paths compare as equal.
    plausible_trips = trips.filter(
        col("trip_duration").between(*views.PLAUSIBLE_MINUTES)
    )
    durations = plausible_trips.select(
        *ROUTE, rint(col("trip_duration") * MINUTE)
    ).toDF("src", "dst", "seconds")
    medians = exact_quantiles(durations, ["src", "dst"], {"cost": ("seconds", 0.5)})
    edges = materialize(
        _filter_zone_edges(medians.filter(col("row_count") >= min_trips), zones)
    )
    paths = shortest_paths(edges).join(
        edges.withColumnRenamed("cost", "direct"), ["src", "dst"], "left"
    )
    return paths.select(
        col("src").alias("from_location_id"),
        col("dst").alias("to_location_id"),
        (col("cost") / MINUTE).alias("best_minutes"),
        (col("direct") / MINUTE).alias("direct_minutes"),
    )


def service_areas(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Detect communities of zones with more internal trips than expected from their trip volumes."""
    communities = find_communities(_filter_zone_edges(_build_trip_edges(trips), zones))
    return communities.withColumnsRenamed(
        {"node": "location_id", "community": "community_id"}
    )


def zone_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score locations by PageRank centrality in the trip graph."""
    return rank_locations(views.trips(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest typical travel time between all pairs of zones, including pairs with no direct trips."""
    return travel_times(views.trips(spark, data_dir), views.read_zones(spark, data_dir))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service areas so that most trips start and end in the same area."""
    return service_areas(
        views.trips(spark, data_dir), views.read_zones(spark, data_dir)
    )


def _build_trip_edges(trips: DataFrame) -> DataFrame:
    return trips.groupBy(*ROUTE).count().toDF("src", "dst", "weight")


def _filter_zone_edges(edges: DataFrame, zones: DataFrame) -> DataFrame:
    for join_key in ("src", "dst"):
        edges = edges.join(
            zones.select(col("location_id").alias(join_key)), join_key, "left_semi"
        )
    return edges
