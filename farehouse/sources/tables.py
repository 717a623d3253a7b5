"""Readers for the input tables in a data folder. Each is ``<name>.parquet``: a Parquet file or a folder of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.sources.schemas import (
    GREEN,
    HANDOFF_SCHEMA,
    LINES_SCHEMA,
    TIMESTAMP,
    YELLOW,
    ZONES_SCHEMA,
    build_schema,
)

TABLES = {
    "green_trips": build_schema(*GREEN.schema, received_at=TIMESTAMP),
    "yellow_trips": build_schema(*YELLOW.schema, received_at=TIMESTAMP),
    "ready_trips": build_schema(*HANDOFF_SCHEMA, received_at=TIMESTAMP),
    "corrected_trips": build_schema(*HANDOFF_SCHEMA, received_at=TIMESTAMP),
    "green_lines": LINES_SCHEMA,
    "yellow_lines": LINES_SCHEMA,
    "taxi_zones": ZONES_SCHEMA,
}

# Approximate input size of each micro-batch when processing a backlog.
BYTES_PER_BATCH = 256 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hand-off trips, from which the star schema is built."""
    return read_table(spark, data_dir, "ready_trips")


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the typed green and yellow feeds."""
    return read_table(spark, data_dir, "green_trips"), read_table(
        spark, data_dir, "yellow_trips"
    )


def read_feed_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw CSV lines of the green and yellow feeds."""
    return read_table(spark, data_dir, "green_lines"), read_table(
        spark, data_dir, "yellow_lines"
    )


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup table, which has one row per location ID."""
    return read_table(spark, data_dir, "taxi_zones")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream with its declared schema. Files are processed regardless of age."""
    # The file source rejects a plain path to a single file, but accepts a glob that matches a file or a folder.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    options = {"maxBytesPerTrigger": bytes_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(TABLES[name]).options(**options).parquet(pattern)
