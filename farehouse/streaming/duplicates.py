"""Deduplicate the yellow feed's trips, no matter how late a file is redelivered."""

from __future__ import annotations

from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_from_unix_date,
    desc_nulls_last,
    isnull,
    lag,
    lit,
    pmod,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from farehouse.operators.lookup import HOT_KEY_FRACTION, lookup_join
from farehouse.operators.projection import create_local_df, union_all
from farehouse.sources.schemas import BIGINT, INT, YELLOW, Feed, build_schema
from farehouse.sources.stores import DAY, BatchTable
from farehouse.sources.tables import stream_table
from farehouse.sources.workspace import materialize, new_folder_path
from farehouse.streaming.runner import start_foreach_batch

# Approximate maximum number of full records sorted per task: about 30 MB at 0.5 KB per record.
RECORDS_PER_TASK = 60_000

# Number of hash buckets used to detect skew. A typical bucket stays well below ``HOT_KEY_FRACTION``.
_NUM_BUCKETS = 2**12
_DAY_COUNTS_SCHEMA = build_schema(day=INT, day_records=BIGINT, records_before=BIGINT)


class _BatchStats(NamedTuple):
    """Micro-batch statistics: per-day counts, total record and task counts, and heavily duplicated hash buckets."""

    days: DataFrame
    records: int
    tasks: int
    hot_buckets: list[int]


def deduplicated_trips_table(spark: SparkSession, path: str, feed: Feed) -> BatchTable:
    """Return the output table of distinct feed records and their row hashes, partitioned by day."""
    return BatchTable(spark, path, build_schema(*feed.schema, row_hash=BIGINT))


def _hash_bucket() -> Column:
    return pmod("row_hash", lit(_NUM_BUCKETS))


def _compute_batch_stats(records: DataFrame) -> _BatchStats:
    """Count records per day and per bucket in one pass. Collects one row per day plus at most ``_NUM_BUCKETS`` rows."""
    spark = records.sparkSession
    keys = records.select(unix_date(DAY).alias("day"), _hash_bucket().alias("bucket"))
    counts = keys.groupingSets([["day"], ["bucket"]], "day", "bucket").count().collect()
    day_counts = {
        day: count
        for day, bucket, count in sorted(counts, key=lambda row: row.day or 0)
        if bucket is None
    }
    bucket_counts = {bucket: count for _, bucket, count in counts if bucket is not None}
    total = sum(day_counts.values())
    days = create_local_df(
        spark,
        zip(
            day_counts, day_counts.values(), accumulate(day_counts.values(), initial=0)
        ),
        _DAY_COUNTS_SCHEMA,
    )
    num_tasks = max(
        ceil(total / RECORDS_PER_TASK),
        min(len(day_counts), spark.sparkContext.defaultParallelism),
        1,
    )
    hot_buckets = [
        bucket
        for bucket, count in bucket_counts.items()
        if count > max(RECORDS_PER_TASK, HOT_KEY_FRACTION * total)
    ]
    return _BatchStats(
        days.withColumn(DAY, date_from_unix_date("day")), total, num_tasks, hot_buckets
    )


def _repartition_by_day(rows: DataFrame, stats: _BatchStats) -> DataFrame:
    """Repartition rows by a ``task`` ID that is the same for all duplicates of a record.

    A record's position is its day's cumulative offset plus a hash-based offset within the day, and positions are split
    into equal ranges. A small day therefore goes to one or two tasks, and a large one to proportionally more. Hot
    buckets are deduplicated first, because identical records cannot be spread across tasks.
    """
    if stats.hot_buckets:
        is_hot = _hash_bucket().isin(stats.hot_buckets)
        rows = union_all([rows.where(~is_hot), rows.where(is_hot).distinct()])
    position = col("records_before") + pmod("row_hash", "day_records")
    partition_id = (position / ceil(max(stats.records, 1) / stats.tasks)).cast("int")
    with_offsets = rows.join(
        broadcast(stats.days.drop(DAY)), unix_date(DAY).eqNullSafe(col("day"))
    )
    return with_offsets.select(
        *rows.columns, partition_id.alias("task")
    ).repartitionById(stats.tasks, "task")


def _new_records(copies: DataFrame) -> DataFrame:
    """Deduplicate the repartitioned rows, excluding records that are already stored (any copy flagged ``passed``).

    Negative zeros are normalized to 0.0, since the two compare equal.
    """
    # Put the day first so that the partitioned write needs no additional sort.
    keys = dict.fromkeys([DAY, "row_hash", *copies.drop("passed").columns])
    previous_hash = lag("row_hash").over(
        Window.partitionBy(*keys).orderBy(desc_nulls_last("passed"))
    )
    new_rows = copies.withColumn("previous", previous_hash).where(
        isnull("previous") & isnull("passed")
    )
    return new_rows.withColumns(
        {name: col(name) + 0.0 for name, dtype in new_rows.dtypes if dtype == "double"}
    )


def start_deduplication(
    rows: DataFrame, feed: Feed, path: str, every: str | None = None
) -> StreamingQuery:
    """Append the records that are not already in the output table.

    The output table serves as the deduplication state, which avoids an unbounded state store. A micro-batch reads
    only the hashes of the affected days, and reads full stored records only to rule out hash collisions.
    A single shuffle of full records both co-locates duplicates and clusters rows by day for the partitioned write.
    """

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        output = deduplicated_trips_table(batch_df.sparkSession, path, feed)
        records = batch_df.select(
            *feed.schema.names, xxhash64(*feed.schema.names).alias("row_hash")
        )
        stats = _compute_batch_stats(records)
        existing_hashes = output.read_earlier(batch_id, stats.days).select(
            DAY, "row_hash"
        )
        hash_matches = materialize(
            existing_hashes.join(records.select("row_hash").distinct(), "row_hash"),
            "seen",
            owner=path,
        )
        candidate_hashes = hash_matches.select("row_hash").distinct()
        existing_records = lookup_join(
            output.read_earlier(batch_id, hash_matches),
            candidate_hashes,
            ["row_hash"],
            "left_semi",
            owner=path,
        )
        combined = union_all(
            [records, existing_records.withColumn("passed", lit(True))]
        )
        output.append(_new_records(_repartition_by_day(combined, stats)), batch_id)

    return start_foreach_batch(rows, deduplicate_batch, path, every)


def stream_duplicate_removal(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate newly arrived yellow trips and return totals of all distinct trips by date and pickup location."""
    path = f"{output_dir or new_folder_path(spark, 'stream')}/distinct_yellow_trips"
    start_deduplication(
        stream_table(spark, data_dir, "yellow_trips"), YELLOW, path, every
    ).awaitTermination()
    return (
        deduplicated_trips_table(spark, path, YELLOW)
        .read()
        .groupBy("trip_date", "pulocationid")
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("total_amount"))
    )
