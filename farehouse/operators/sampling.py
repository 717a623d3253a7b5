"""Stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, shiftright

from farehouse.operators.lookup import lookup_join
from farehouse.operators.projection import union_all
from farehouse.sources.workspace import materialize_measured

_BUCKET_BITS = 8

# Maximum number of rows per stratum to sort in a single task.
MAX_ROWS_TO_RANK = 1_000_000


def _find_cutoff_buckets(bucket_counts: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Find the bucket (``_last_band``) where each stratum reaches its ``_quota``, and the quota remaining for it."""
    preceding_count = F.sum("count").over(
        Window.partitionBy(*strata).orderBy("_band")
    ) - col("count")
    return (
        bucket_counts.withColumn("_quota", col("_quota") - preceding_count)
        .where(col("_quota").between(1, col("count")))
        .withColumnsRenamed({"_band": "_last_band", "count": "_last_band_rows"})
    )


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    size_fn: Callable[[Column], Column],
    row_hash: Column,
    max_rows_to_rank: int = MAX_ROWS_TO_RANK,
) -> DataFrame:
    """Select the ``size_fn(n)`` rows with the lowest ``row_hash`` from each stratum of n rows, adding ``stratum_rows``.

    ``row_hash`` must be a uniform 64-bit hash of a row's identity, which makes the sample uniform and reproducible.
    ``size_fn(n)`` must be at most n. Rows with a null in any ``strata`` column are excluded.

    To avoid sorting a whole stratum, hashes are counted in 256 buckets and all buckets below the cutoff are selected.
    The cutoff bucket, where the quota is reached, is subdivided in the same way until it is small enough to rank.
    """
    window = Window.partitionBy(*strata)
    bucket = col("_band")
    cutoff_bucket = col("_last_band")
    remaining = df.withColumn("_ticket", row_hash)
    sampled_dfs = []
    for shift in range(64 - _BUCKET_BITS, -1, -_BUCKET_BITS):
        bucketed = remaining.withColumn("_band", shiftright("_ticket", shift))
        if sampled_dfs:
            counts = bucketed.groupBy(*strata, "stratum_rows", "_quota", bucket).count()
        else:
            counts = (
                bucketed.groupBy(*strata, bucket)
                .count()
                .withColumn("stratum_rows", F.sum("count").over(window))
            )
            counts = counts.withColumn("_quota", size_fn(col("stratum_rows")))
        candidates = lookup_join(
            bucketed.select(*df.columns, "_ticket", bucket),
            _find_cutoff_buckets(counts, strata),
            strata,
        )
        candidates, metrics = materialize_measured(
            candidates.where(bucket <= cutoff_bucket),
            "candidates",
            undecided=F.max("_last_band_rows"),
        )
        sampled_dfs.append(candidates.where(bucket < cutoff_bucket))
        remaining = candidates.where(bucket == cutoff_bucket)
        if (metrics["undecided"] or 0) <= max_rows_to_rank:
            break
    ranked = remaining.withColumn(
        "_place", row_number().over(window.orderBy("_ticket"))
    )
    sampled_dfs.append(ranked.where(col("_place") <= col("_quota")))
    return union_all(
        sampled_df.select(*df.columns, "stratum_rows") for sampled_df in sampled_dfs
    )
