"""File-level audit of feed deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    isnull,
    lit,
    lower,
    nullif,
    replace,
    when,
    xxhash64,
)

from farehouse.operators.projection import union_all
from farehouse.sources.feed_csv import parse_lines
from farehouse.sources.schemas import FEEDS, HEADER_ALIASES, Feed
from farehouse.sources.tables import read_feed_lines
from farehouse.sources.workspace import materialize


def _summarise_files(lines: DataFrame, feed: Feed) -> DataFrame:
    alias_by_name = {name: alias for alias, name in HEADER_ALIASES.items()}
    valid_headers = ",".join(feed.schema.names), ",".join(
        alias_by_name.get(name, name) for name in feed.schema.names
    )
    is_valid_header = lower(replace("raw_line", lit('"'))).isin(*valid_headers)
    headers = lines.where(col("line_no") == 1).select(
        "file_name", is_valid_header.alias("is_declared")
    )
    line_hash = xxhash64("raw_line").cast("decimal(20)").alias("line_hash")
    records = parse_lines(lines, feed).select(
        "file_name", "reason", "trip_date", line_hash
    )
    accepted_date = when(isnull("reason"), col("trip_date"))
    return (
        union_all([headers, records])
        .groupBy(lit(feed.name).alias("feed"), "file_name")
        .agg(
            bool_and("is_declared").alias("header_as_declared"),
            count("line_hash").alias("data_lines"),
            count("reason").alias("malformed_lines"),
            F.min(accepted_date).alias("first_date"),
            F.max(accepted_date).alias("last_date"),
            F.sum("line_hash").alias("checksum"),
        )
    )


def audit_files(green_lines: DataFrame, yellow_lines: DataFrame) -> DataFrame:
    """Report each file's header validity, data and malformed line counts, date range, and any file it duplicates.

    Fields are parsed by position, so only the header check catches two swapped amount columns. Files with the same
    data lines in any order share a checksum; the first by name is the original, and the rest name it in ``copy_of``.
    """
    file_stats = materialize(
        union_all(map(_summarise_files, (green_lines, yellow_lines), FEEDS)), "files"
    )
    content_key = ["feed", "data_lines", "checksum"]
    originals = file_stats.groupBy(*content_key).agg(
        F.min("file_name").alias("original")
    )
    copy_of = nullif("original", "file_name").alias("copy_of")
    return (
        file_stats.join(originals, content_key, "left")
        .select(*file_stats.columns, copy_of)
        .drop("checksum")
    )


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit feed files for schema changes, malformed lines and duplicate deliveries."""
    return audit_files(*read_feed_lines(spark, data_dir))
