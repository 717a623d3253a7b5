"""K-means clustering of pickup coordinates and of zones by hourly demand profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    floor,
    isnotnull,
    lit,
    sqrt,
    var_pop,
)

from farehouse.functions.clock import extract_hour
from farehouse.operators.kmeans import (
    fit_centroids,
    refine_centroids,
    with_nearest_centroid,
)
from farehouse.operators.projection import with_columns_computed_once
from farehouse.sources.tables import read_table, read_trips
from farehouse.sources.workspace import materialize

NUM_HOTSPOTS = 20
NUM_ZONE_CLUSTERS = 4
MIN_PROFILE_TRIPS = 30

# Pickups are pre-aggregated on a grid whose cell size is their overall spatial spread divided by this value.
_CELLS_PER_SPREAD = 24


def find_hotspots(
    green_trips: DataFrame, num_clusters: int = NUM_HOTSPOTS
) -> DataFrame:
    """Cluster pickup coordinates and return each centroid with its trip count and sum of squared distances in degrees.

    Centroids are initialised by clustering the cell means of a fine grid, then refined over all pickups so that each
    centroid is the mean of the pickups nearest to it.
    """
    lon = col("pickup_longitude")
    lat = col("pickup_latitude")
    pickups = green_trips.where(
        (lon != 0) & (lat != 0) & lon.between(-180, 180) & lat.between(-90, 90)
    )
    points = pickups.select(array(lon, lat).alias("point"), lit(1).alias("weight"))

    cell_size = (
        pickups.agg(sqrt(var_pop(lon) + var_pop(lat))).first()[0] or 1.0
    ) / _CELLS_PER_SPREAD
    cells = pickups.groupBy(floor(lon / cell_size), floor(lat / cell_size))
    initial_centroids = fit_centroids(
        cells.agg(array(avg(lon), avg(lat)).alias("point"), count("*").alias("weight")),
        num_clusters,
    )
    centroids = refine_centroids(points, initial_centroids, num_clusters)

    centroid_coords = lit([list(centroid) for centroid in centroids]).cast(
        "array<array<double>>"
    )[col("centre") - 1]
    return (
        with_nearest_centroid(points, centroids)
        .groupBy("centre")
        .agg(
            count("*").alias("trips"),
            F.sum("squared_distance").alias("squared_distance"),
        )
        .select(
            col("centre").alias("hotspot"),
            centroid_coords[0].alias("longitude"),
            centroid_coords[1].alias("latitude"),
            "trips",
            "squared_distance",
        )
    )


def build_hourly_profiles(trips: DataFrame) -> DataFrame:
    """Return each location's pickup count (``trips``) and its vector of 24 hourly pickup shares (``point``).

    Trips without a pickup hour are ignored, and locations with too few remaining trips are dropped.
    """
    hourly_counts = (
        with_columns_computed_once(
            trips.where(isnotnull("pu_location_id")), hour=extract_hour(col("time_pu"))
        )
        .where(isnotnull("hour"))
        .groupBy("pu_location_id", "hour")
        .count()
    )
    shares = (
        expr(f"sum(if(hour = {hour}, count, 0)) / sum(count)") for hour in range(24)
    )
    profiles = hourly_counts.groupBy("pu_location_id").agg(
        F.sum("count").alias("trips"), array(*shares).alias("point")
    )
    return profiles.where(col("trips") >= MIN_PROFILE_TRIPS)


def cluster_zone_profiles(
    trips: DataFrame, num_clusters: int = NUM_ZONE_CLUSTERS
) -> DataFrame:
    """Cluster locations by hourly profile, using the smallest location id in each cluster as its id."""
    profiles = materialize(build_hourly_profiles(trips), "profiles")
    assignments = with_nearest_centroid(
        profiles, fit_centroids(profiles.withColumn("weight", lit(1)), num_clusters)
    )
    cluster_ids = assignments.groupBy("centre").agg(
        F.min("pu_location_id").alias("cluster_id")
    )
    return assignments.join(cluster_ids, "centre").select(
        "pu_location_id", "trips", "cluster_id", "squared_distance"
    )


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find twenty candidate taxi stand locations by clustering green taxi pickups."""
    return find_hotspots(read_table(spark, data_dir, "green_trips"))


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their hourly pickup distribution."""
    return cluster_zone_profiles(read_trips(spark, data_dir))
