"""Clean both feeds incrementally as their files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farehouse.plans.etl.cleaning import clean_feeds
from farehouse.sources.schemas import ROUTED_SCHEMA
from farehouse.sources.stores import BatchTable
from farehouse.sources.tables import stream_table
from farehouse.sources.workspace import new_folder_path
from farehouse.streaming.runner import start_foreach_batch


def routed_trips_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the Parquet output table, partitioned into ``sink=clean`` and ``sink=reject``."""
    return BatchTable(spark, path, ROUTED_SCHEMA, partition="sink")


def start_routing(
    green: DataFrame, yellow: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Append the cleaned rows of both feeds to the clean and reject sinks in a single stateless pass."""
    return start_foreach_batch(
        clean_feeds(green, yellow),
        routed_trips_table(green.sparkSession, path).append,
        path,
        every,
    )


def stream_etl_routing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Clean the feed files that have arrived since the last run and return all rows from both sinks."""
    path = f"{output_dir or new_folder_path(spark, 'stream')}/routed_trips"
    green, yellow = (
        stream_table(spark, data_dir, name) for name in ("green_trips", "yellow_trips")
    )
    start_routing(green, yellow, path, every).awaitTermination()
    return routed_trips_table(spark, path).read()
