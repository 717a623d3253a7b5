"""Incrementally refresh the monthly zone mart using only the new delivery and the stored aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, try_divide

from farehouse.functions.trips import trip_month
from farehouse.plans.incremental.deliveries import (
    MIDYEAR_CUTOFF,
    NEW_YEAR_CUTOFF,
    DeliveryTracker,
)
from farehouse.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from farehouse.sources.stores import SnapshotTable
from farehouse.sources.workspace import new_folder_path

_GROUP_KEY_SCHEMA = build_schema(trip_month=DATE, taxicolor=TEXT, pu_location_id=BIGINT)

# Means are not additive, so the mart stores the underlying sum and count.
_STORED_MART_SCHEMA = build_schema(
    *_GROUP_KEY_SCHEMA,
    numero_corse=BIGINT,
    amount_sum=DOUBLE,
    amount_count=BIGINT,
    last_received_at=TIMESTAMP,
)


def monthly_zone_mart(spark: SparkSession, path: str) -> SnapshotTable:
    """Open the stored mart, which has one row per month, color and pickup location."""
    return SnapshotTable(spark, path, _STORED_MART_SCHEMA)


def refresh_mart(mart: SnapshotTable, trips: DataFrame, delivery: str) -> None:
    """Merge a delivery's trips into the mart's aggregates, regardless of month, without rereading earlier trips."""
    incoming_df = trips.select(
        trip_month(),
        "taxicolor",
        "pu_location_id",
        lit(1).alias("numero_corse"),
        col("total_amount").alias("amount_sum"),
        isnotnull("total_amount").cast("int").alias("amount_count"),
        col("received_at").alias("last_received_at"),
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("numero_corse", "amount_sum", "amount_count")
    ]
    last_received = F.max("last_received_at").alias("last_received_at")
    mart.merge(
        delivery,
        lambda existing_df: existing_df.unionByName(incoming_df)
        .groupBy(*_GROUP_KEY_SCHEMA.names)
        .agg(*sums, last_received),
    )


def compute_mart_metrics(mart: SnapshotTable) -> DataFrame:
    """Return the trip count, mean total amount and latest received timestamp per group."""
    mean_amount = try_divide("amount_sum", "amount_count").alias("avg_importo")
    return mart.read().select(
        *_GROUP_KEY_SCHEMA.names, "numero_corse", mean_amount, "last_received_at"
    )


def mart_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (NEW_YEAR_CUTOFF, MIDYEAR_CUTOFF),
) -> DataFrame:
    """Merge each pending delivery, split at ``cutoffs``, into the monthly zone mart, and return the mart."""
    mart = monthly_zone_mart(
        spark, f"{output_dir or new_folder_path(spark, 'refresh')}/monthly_zone_mart"
    )
    for name, trips in DeliveryTracker(
        spark, data_dir, mart.path, mart.deliveries()
    ).pending(*cutoffs):
        refresh_mart(mart, trips, name)
    return compute_mart_metrics(mart)
