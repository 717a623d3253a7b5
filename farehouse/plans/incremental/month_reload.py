"""Store trips partitioned by month, overwriting only the partitions that a delivery affects."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from farehouse.functions.trips import trip_month
from farehouse.plans.incremental.deliveries import MIDYEAR_CUTOFF, DeliveryTracker
from farehouse.sources.schemas import DATE, TEXT, build_schema
from farehouse.sources.stores import DatePartitionedTable
from farehouse.sources.tables import TABLES
from farehouse.sources.workspace import new_folder_path

_STORED_TRIPS_SCHEMA = build_schema(
    *TABLES["ready_trips"], delivery=TEXT, trip_month=DATE
)


def open_monthly_trips_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Open the table of hand-off trips, each tagged with the name of its source delivery."""
    return DatePartitionedTable(spark, path, _STORED_TRIPS_SCHEMA)


def reload_months(table: DatePartitionedTable, trips: DataFrame, delivery: str) -> None:
    """Overwrite each affected month partition with its existing rows plus ``trips``, including late-arriving rows."""
    incoming_df = trips.select("*", lit(delivery).alias("delivery"), trip_month())
    table.merge(
        delivery, incoming_df, lambda existing_df: existing_df.unionByName(incoming_df)
    )


def summarise_reload(table: DatePartitionedTable, cutoff: date) -> DataFrame:
    """Return each month's trip counts (before ``cutoff`` and overall), total amount, and whether it was reloaded."""
    is_new = col("received_at") >= lit(cutoff).cast("timestamp_ntz")
    return (
        table.read()
        .groupBy("trip_month")
        .agg(
            count_if(~is_new).alias("trips_before"),
            count("*").alias("trips_after"),
            F.sum("total_amount").alias("total_amount"),
            bool_or(is_new).alias("reloaded"),
        )
    )


def fact_month_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = MIDYEAR_CUTOFF,
) -> DataFrame:
    """Load the trips received before ``cutoff`` by month, then reload the partitions affected by later trips."""
    table = open_monthly_trips_table(
        spark, f"{output_dir or new_folder_path(spark, 'reload')}/trips_by_month"
    )
    for name, trips in DeliveryTracker(
        spark, data_dir, table.path, table.deliveries()
    ).pending(cutoff):
        reload_months(table, trips, name)
    return summarise_reload(table, cutoff)
