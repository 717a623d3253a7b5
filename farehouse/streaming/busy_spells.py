"""Sessionize each zone's pickups into busy periods separated by an inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, timestamp_add
from pyspark.sql.streaming import StreamingQuery

from farehouse.functions.clock import as_timestamp
from farehouse.functions.numbers import floor_to_multiple
from farehouse.functions.trips import pickup_timestamp
from farehouse.operators.projection import with_columns_computed_once
from farehouse.sources.schemas import BIGINT, DATE, TIMESTAMP, build_schema
from farehouse.sources.stores import DAY, DatePartitionedTable
from farehouse.sources.tables import stream_table
from farehouse.sources.workspace import materialize, new_folder_path
from farehouse.streaming.runner import delivery_name, start_foreach_batch

# A gap of at least this many seconds ends a session.
SESSION_GAP_SECONDS = 600

_SESSIONS_SCHEMA = build_schema(
    pu_location_id=BIGINT, first_pickup=TIMESTAMP, last_pickup=TIMESTAMP, trips=BIGINT
)


def _daily_sessions_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the table of sessions, split at midnight.

    A location has at most one session per ``SESSION_GAP_SECONDS``, regardless of trip volume.
    """
    return DatePartitionedTable(
        spark, path, build_schema(*_SESSIONS_SCHEMA, trip_date=DATE), DAY
    )


def build_partial_sessions(pickups: DataFrame) -> DataFrame:
    """Pre-aggregate pickups by location and tumbling window of ``SESSION_GAP_SECONDS``.

    A location's pickups within one window always belong to the same session.
    """
    return (
        pickups.groupBy(
            "pu_location_id", DAY, floor_to_multiple(col("pickup"), SESSION_GAP_SECONDS)
        )
        .agg(
            as_timestamp(F.min("pickup")).alias("first_pickup"),
            as_timestamp(F.max("pickup")).alias("last_pickup"),
            count("*").alias("trips"),
        )
        .select(*_SESSIONS_SCHEMA.names, DAY)
    )


def merge_sessions(sessions: DataFrame, *keys: str) -> DataFrame:
    """Merge sessions with the same ``keys`` that overlap or are less than ``SESSION_GAP_SECONDS`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_pickup")
    previous_end = F.max("last_pickup").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_pause",
            col("first_pickup")
            >= timestamp_add("SECOND", lit(SESSION_GAP_SECONDS), previous_end),
        )
        .withColumn("spell", count_if("after_pause").over(window))
        .groupBy(*keys, "spell")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("trips").alias("trips"),
        )
        .drop("spell")
    )


def read_busy_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read all sessions. Only those near midnight (at most two per location and day) need merging across days."""
    daily_sessions = _daily_sessions_table(spark, path).read().drop(DAY)
    padded_start = timestamp_add("SECOND", lit(-SESSION_GAP_SECONDS), "first_pickup")
    near_midnight = padded_start.cast("date") != timestamp_add(
        "SECOND", lit(SESSION_GAP_SECONDS), "last_pickup"
    ).cast("date")
    return daily_sessions.where(~near_midnight).unionByName(
        merge_sessions(daily_sessions.where(near_midnight), "pu_location_id")
    )


def start_sessionization(
    trips: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch into the stored sessions for its days, so a late pickup can extend or merge sessions.

    Spark's session windows would need a watermark, which drops late rows, and would cause skew by sending all pickups
    of a busy location to one task.
    """
    trips_with_location = trips.where(isnotnull("pu_location_id")).select(
        "pu_location_id", "trip_date", "time_pu"
    )
    pickups = with_columns_computed_once(
        trips_with_location, pickup=pickup_timestamp()
    ).where(isnotnull("pickup"))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_sessions = materialize(
            build_partial_sessions(batch_df), "pieces", owner=path
        )
        _daily_sessions_table(batch_df.sparkSession, path).merge(
            delivery_name(batch_id),
            partial_sessions,
            lambda existing: merge_sessions(
                existing.union(partial_sessions), "pu_location_id", DAY
            ),
        )

    return start_foreach_batch(
        pickups.select("pu_location_id", DAY, "pickup"), merge_batch, path, every
    )


def stream_zone_busy_spells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each zone's pickup sessions with newly arrived trips and return all sessions."""
    path = f"{output_dir or new_folder_path(spark, 'stream')}/busy_spells"
    start_sessionization(
        stream_table(spark, data_dir, "ready_trips"), path, every
    ).awaitTermination()
    return read_busy_sessions(spark, path)
