"""Slowly changing zone dimension (SCD Type 2): each location's names and their validity periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, struct

from farehouse.sources.tables import read_trips


def build_zone_name_history(trips: DataFrame) -> DataFrame:
    """Return one row per period in which a location's most frequent daily pickup zone name is unchanged.

    ``valid_to`` is the start of the next version, or null for the current one. Trips are aggregated first, so the
    window functions process only one row per location and day.
    """
    daily_names = (
        trips.dropna(subset=["pu_location_id", "pu_zone", "trip_date"])
        .groupBy(
            col("pu_location_id").alias("location_id"),
            col("trip_date").alias("valid_from"),
            "pu_zone",
        )
        .count()
        .groupBy("location_id", "valid_from")
        .agg(F.min(struct(-col("count"), "pu_zone"))["pu_zone"].alias("zone"))
    )
    location_window = Window.partitionBy("location_id").orderBy("valid_from")
    return (
        daily_names.withColumn(
            "is_change", ~col("zone").eqNullSafe(lag("zone").over(location_window))
        )
        .where("is_change")
        .select(
            "location_id",
            row_number().over(location_window).alias("version"),
            "zone",
            "valid_from",
            lead("valid_from").over(location_window).alias("valid_to"),
        )
    )


def zone_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each pickup location's name history from the zone names on its trips."""
    return build_zone_name_history(read_trips(spark, data_dir))
