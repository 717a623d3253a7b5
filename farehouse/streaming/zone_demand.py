"""Pickups and revenue per zone over a one-hour sliding window."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, window
from pyspark.sql.streaming import StreamingQuery

from farehouse.functions.clock import as_timestamp
from farehouse.functions.trips import pickup_timestamp
from farehouse.operators.projection import with_columns_computed_once
from farehouse.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from farehouse.sources.stores import DAY, DatePartitionedTable
from farehouse.sources.tables import read_zones, stream_table
from farehouse.sources.workspace import materialize, new_folder_path
from farehouse.streaming.runner import delivery_name, start_foreach_batch

WINDOW, SLIDE = "60 minutes", "30 minutes"

_DEMAND_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    pu_location_id=BIGINT,
    borough=TEXT,
    trips=BIGINT,
    revenue=DOUBLE,
    trip_date=DATE,
)


def demand_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the output table: one row per window and location, partitioned by window start date."""
    return DatePartitionedTable(spark, path, _DEMAND_SCHEMA, DAY)


def aggregate_windowed_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by sliding window and pickup location, and look up the borough in ``zones``."""
    pickups = with_columns_computed_once(
        trips.where(isnotnull("pu_location_id")).select(
            "pu_location_id", "total_amount", "trip_date", "time_pu"
        ),
        pickup_at=as_timestamp(pickup_timestamp()),
    )
    return (
        pickups.groupBy(window("pickup_at", WINDOW, SLIDE), "pu_location_id")
        .agg(count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
        .join(
            zones.select(col("locationid").alias("pu_location_id"), "borough"),
            "pu_location_id",
            "left",
        )
        .select(
            col("window.start").alias("window_start"),
            "pu_location_id",
            "borough",
            "trips",
            "revenue",
        )
    )


def _merge_demand(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("trips", "revenue"))
    grouped = stored.unionByName(arrived).groupBy(DAY, "window_start", "pu_location_id")
    return grouped.agg(F.max("borough").alias("borough"), *sum_exprs)


def start_zone_demand(
    trips: DataFrame, zones: DataFrame, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Aggregate each micro-batch independently and merge it into the affected date partitions.

    There is no watermark, so windows never close, and the output table is the only state. Partial aggregation
    before the shuffle limits skew from busy locations.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        demand = aggregate_windowed_demand(batch_df, zones).withColumn(
            DAY, col("window_start").cast("date")
        )
        updates = materialize(demand, "demand", owner=path)
        demand_table(batch_df.sparkSession, path).merge(
            delivery_name(batch_id), updates, partial(_merge_demand, updates)
        )

    return start_foreach_batch(
        trips.select("pu_location_id", "total_amount", "trip_date", "time_pu"),
        merge_batch,
        path,
        trigger_interval,
    )


def stream_zone_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Update hourly demand per zone with newly arrived trips and return the result."""
    path = f"{output_dir or new_folder_path(spark, 'stream')}/zone_demand"
    trips = stream_table(spark, data_dir, "ready_trips")
    start_zone_demand(
        trips, read_zones(spark, data_dir), path, trigger_interval
    ).awaitTermination()
    return demand_table(spark, path).read().drop(DAY)
