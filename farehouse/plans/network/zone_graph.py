"""PageRank, shortest travel times and community detection on the zone graph.

Trips are scanned once and aggregated to one row per route. All iterations run as Spark jobs on that edge table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farehouse.functions.trips import ROUTE_COLUMNS, has_route
from farehouse.operators.communities import find_communities
from farehouse.operators.pagerank import pagerank
from farehouse.operators.shortest_paths import find_shortest_paths
from farehouse.plans.reports.routes import compute_duration_percentiles
from farehouse.sources.tables import read_trips, read_zones
from farehouse.sources.workspace import materialize

# Minimum trip count for a route's median duration to be considered reliable.
MIN_EDGE_TRIPS = 3


def _build_flow_edges(trips: DataFrame) -> DataFrame:
    return (
        trips.where(has_route())
        .groupBy(*ROUTE_COLUMNS)
        .count()
        .toDF("source", "target", "weight")
    )


def _filter_inter_zone_trips(trips: DataFrame) -> DataFrame:
    return trips.where(col("pu_location_id") != col("do_location_id"))


def rank_zones(trips: DataFrame) -> DataFrame:
    """Return each location's pickup count, dropoff count and PageRank in the trip flow graph."""
    return pagerank(_build_flow_edges(trips)).toDF(
        "location_id", "pickups", "dropoffs", "score"
    )


def compute_shortest_travel_times(trips: DataFrame) -> DataFrame:
    """Compute shortest paths between all connected locations, using median ride duration as the edge cost."""
    route_durations = compute_duration_percentiles(
        _filter_inter_zone_trips(trips)
    ).where(col("trips") >= MIN_EDGE_TRIPS)
    edges = materialize(
        route_durations.select(*ROUTE_COLUMNS, "p50_seconds").toDF(
            "source", "target", "cost"
        ),
        "links",
    )
    return (
        find_shortest_paths(edges)
        .toDF("from_id", "to_id", "best_seconds", "legs")
        .join(
            edges.toDF("from_id", "to_id", "direct_seconds"),
            ["from_id", "to_id"],
            "left",
        )
    )


def detect_zone_communities(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Assign each location to a community in the trip flow graph. The borough is included for comparison only."""
    return (
        find_communities(_build_flow_edges(_filter_inter_zone_trips(trips)))
        .join(zones, col("node") == col("locationid"), "left")
        .select(
            col("node").alias("location_id"),
            col("degree").alias("trips"),
            "borough",
            "community",
        )
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank, the stationary distribution of a random walk over the trip flow graph."""
    return rank_zones(read_trips(spark, data_dir))


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the zone-to-zone travel time matrix, including connected pairs with no direct trips."""
    return compute_shortest_travel_times(read_trips(spark, data_dir))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service areas by community detection, so that most trips start and end in the same area."""
    return detect_zone_communities(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )
