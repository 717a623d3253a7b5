"""Group wide rows by high-cardinality keys while keeping the load per task bounded as the table grows.

A plain ``groupBy`` runs an in-memory partial aggregation on each input split. This has no benefit when few rows share
a key, and wide rows take about twenty times as much space in memory as in Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from farehouse.operators.lookup import HOT_KEY_FRACTION
from farehouse.operators.projection import union_all

ROWS_PER_TASK = 250_000

# Rows are counted in a fixed number of hash buckets, regardless of key cardinality.
_NUM_BUCKETS = 2**14


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], weight: int = 1
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into non-skewed and hot-key DataFrames. Rows with the same key, including null, stay together.

    The non-skewed rows are repartitioned by key to at most about ``ROWS_PER_TASK`` rows per task, with each row
    counted ``weight`` times. Aggregations and windows over these keys, or a superset, then need no further shuffle.
    The hot-key DataFrame holds the keys that would overload a task, plus the few that share their hash buckets. It is
    not shuffled, and is None if there are no hot keys. Measuring the skew takes one extra pass over the keys.
    """
    bucket = pmod(xxhash64(*keys), lit(_NUM_BUCKETS))
    loads = {
        bucket_id: weight * count
        for bucket_id, count in rows.groupBy(bucket).count().collect()
    }
    total = sum(loads.values())
    hot_ids = [
        bucket_id
        for bucket_id, load in loads.items()
        if load > max(ROWS_PER_TASK, HOT_KEY_FRACTION * total)
    ]
    num_partitions = max(
        ceil(total / ROWS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism
    )
    if not hot_ids:
        return rows.repartition(num_partitions, *keys), None
    return rows.where(~bucket.isin(hot_ids)).repartition(
        num_partitions, *keys
    ), rows.where(bucket.isin(hot_ids))


def aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``rows.groupBy(*keys).agg(*aggregates)``, pre-aggregating only hot keys before the shuffle."""
    return union_all(
        df.groupBy(*keys).agg(*aggregates)
        for df in split_hot_keys(rows, keys)
        if df is not None
    )
