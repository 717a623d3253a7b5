"""Validation and repair of trip locations against the zone lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, stack, when

from farehouse.functions.text import is_non_empty, spelling_key
from farehouse.operators.polygons import with_containing_polygon
from farehouse.operators.projection import union_all
from farehouse.plans.etl.cleaning import has_boroughs
from farehouse.sources.schemas import FEEDS
from farehouse.sources.tables import read_feeds, read_table, read_trips, read_zones


def _unpivot_trip_ends(trips: DataFrame, **columns: tuple[str, str]) -> DataFrame:
    """Unpivot each trip into one row per ``side``; ``columns`` maps output names to (pickup, dropoff) column pairs."""
    pickup_columns, dropoff_columns = zip(*columns.values())
    stacked = stack(
        lit(2), lit("pickup"), *pickup_columns, lit("dropoff"), *dropoff_columns
    )
    return trips.select(stacked.alias("side", *columns))


def audit_labels(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trip ends by side, location and label match status against the zone lookup table.

    Rows are pre-aggregated by label, so the join and Unicode folding run per distinct label rather than per trip.
    """
    label_counts = (
        _unpivot_trip_ends(
            trips,
            location_id=("pu_location_id", "do_location_id"),
            borough=("pu_borough", "do_borough"),
            zone=("pu_zone", "do_zone"),
        )
        .groupBy("side", "location_id", "borough", "zone")
        .count()
    )
    zone_lookup = zones.select("locationid", "borough", "zone_name").toDF(
        "listed_id", "listed_borough", "listed_zone"
    )
    borough, zone, lookup_borough, lookup_zone = map(
        col, ("borough", "zone", "listed_borough", "listed_zone")
    )
    is_normalised_match = (spelling_key(borough) == spelling_key(lookup_borough)) & (
        spelling_key(zone) == spelling_key(lookup_zone)
    )
    status = (
        when(isnull("location_id"), "no_id")
        .when(isnull("listed_id"), "unlisted")
        .when(
            borough.eqNullSafe(lookup_borough) & zone.eqNullSafe(lookup_zone), "match"
        )
        .when(~is_non_empty(borough) | ~is_non_empty(zone), "missing")
        .when(is_normalised_match, "spelling")
        .otherwise("different")
    )
    return (
        label_counts.join(zone_lookup, col("location_id") == col("listed_id"), "left")
        .withColumn("status", status)
        .groupBy("side", "location_id", "status")
        .agg(F.sum("count").alias("trips"))
    )


def repair_boroughs(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the feed rows discarded by cleaning, with missing boroughs looked up by location ID."""
    discarded = union_all(
        df.withColumnsRenamed(dict(feed.renames))
        .where(~has_boroughs())
        .select(
            lit(feed.name).alias("feed"),
            "trip_date",
            col("time_pu").alias("pickup_time"),
            col("pu_location_id").alias("pulocationid"),
            col("do_location_id").alias("dolocationid"),
            "total_amount",
            "pu_borough",
            "do_borough",
        )
        for df, feed in zip((green, yellow), FEEDS)
    )
    borough_lookup = zones.where(is_non_empty(col("borough"))).select(
        "locationid", "borough"
    )
    repaired = discarded
    for location_column, borough_column in (
        ("pulocationid", "pu_borough"),
        ("dolocationid", "do_borough"),
    ):
        repaired = (
            repaired.join(
                borough_lookup, col(location_column) == col("locationid"), "left"
            )
            .withColumn(
                borough_column,
                when(is_non_empty(col(borough_column)), col(borough_column)).otherwise(
                    col("borough")
                ),
            )
            .select(*discarded.columns)
        )
    return repaired.withColumn("recovered", has_boroughs())


def locate_trip_ends(green: DataFrame, zones: DataFrame) -> DataFrame:
    """Count green trip ends by side, reported location ID and the zone polygon that contains their coordinates."""
    trip_ends = _unpivot_trip_ends(
        green,
        stated_id=("pulocationid", "dolocationid"),
        x=("pickup_longitude", "dropoff_longitude"),
        y=("pickup_latitude", "dropoff_latitude"),
    )
    vertices = col("boundary").cast("array<struct<x: double, y: double>>")
    polygons = zones.select(
        col("locationid").alias("polygon_id"), vertices.alias("corners")
    )
    return (
        with_containing_polygon(trip_ends, polygons)
        .groupBy("side", "stated_id", col("polygon_id").alias("found_id"))
        .agg(count("*").alias("trips"))
    )


def zone_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate borough and zone labels against the zone lookup table, separating spelling variants from mismatches."""
    return audit_labels(read_trips(spark, data_dir), read_zones(spark, data_dir))


def borough_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the trips that cleaning discards for a missing borough."""
    return repair_boroughs(*read_feeds(spark, data_dir), read_zones(spark, data_dir))


def zone_from_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the green feed's reported location IDs with the zones that contain its coordinates."""
    return locate_trip_ends(
        read_table(spark, data_dir, "green_trips"), read_zones(spark, data_dir)
    )
