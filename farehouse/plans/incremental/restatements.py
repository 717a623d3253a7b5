"""Upsert amounts restated by data providers, keeping one current row per trip."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, xxhash64

from farehouse.functions.trips import TRIP_KEY_COLUMNS, trip_month
from farehouse.operators.lookup import lookup_join
from farehouse.plans.incremental.deliveries import MIDYEAR_CUTOFF, DeliveryTracker
from farehouse.sources.schemas import DATE, build_schema
from farehouse.sources.stores import DatePartitionedTable
from farehouse.sources.tables import TABLES
from farehouse.sources.workspace import (
    delete_materialized,
    materialize,
    new_folder_path,
)

_COLUMNS = (
    *TRIP_KEY_COLUMNS,
    "fare_amount",
    "tip_amount",
    "total_amount",
    "received_at",
)
_STORED_TRIPS_SCHEMA = build_schema(
    *(TABLES["ready_trips"][name] for name in _COLUMNS), trip_month=DATE
)

# The version that sorts highest by these columns is current. This is a total order, so delivery order does not matter.
PRECEDENCE_COLUMNS = ("received_at", "total_amount", "tip_amount", "fare_amount")


def open_current_trips_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Open the table that stores the latest version of each trip."""
    return DatePartitionedTable(spark, path, _STORED_TRIPS_SCHEMA)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest_df = versions.groupBy(*TRIP_KEY_COLUMNS).agg(
        F.max(struct(*PRECEDENCE_COLUMNS)).alias("latest")
    )
    return latest_df.select(*TRIP_KEY_COLUMNS, "latest.*", trip_month())


def upsert_trips(table: DatePartitionedTable, trips: DataFrame, delivery: str) -> None:
    """Upsert a delivery's trips, never replacing a newer version. Refunds (negative totals) are ignored.

    The delivery is first deduplicated to the latest version of each trip. Only existing trips with a matching key
    hash are compared with it; other rows in the affected month partitions are carried over unchanged.
    """
    updates = materialize(
        _get_latest_versions(
            trips.where(isnull("total_amount") | (col("total_amount") >= 0))
        ),
        "versions",
    )
    trip_hash = xxhash64(*TRIP_KEY_COLUMNS).alias("trip_hash")

    def merge_updates(existing_df: DataFrame) -> DataFrame:
        update_hashes = updates.select(trip_hash, lit(True).alias("touched")).distinct()
        existing_df = lookup_join(
            existing_df.select("*", trip_hash), update_hashes, ["trip_hash"], "left"
        )
        matched_df, unmatched_df = (
            existing_df.where(condition).select(*updates.columns)
            for condition in ("touched", "touched IS NULL")
        )
        return unmatched_df.unionByName(
            _get_latest_versions(matched_df.unionByName(updates))
        )

    table.merge(delivery, updates, merge_updates)
    delete_materialized(updates)


def trip_restatement_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = MIDYEAR_CUTOFF,
) -> DataFrame:
    """Load the trips received before ``cutoff``, upsert the later ones, and return each trip's latest amounts."""
    table = open_current_trips_table(
        spark, f"{output_dir or new_folder_path(spark, 'upsert')}/current_trips"
    )
    for name, trips in DeliveryTracker(
        spark, data_dir, table.path, table.deliveries()
    ).pending(cutoff):
        upsert_trips(table, trips, name)
    return table.read().select(*_COLUMNS)
