"""Joins between a large, skewed table and a derived lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from farehouse.session import get_shuffle_partitions
from farehouse.sources.workspace import materialize_measured

BROADCAST_THRESHOLD_BYTES = 64 * 2**20

# A key is hot if it has at least this fraction of the rows, so there are at most a thousand hot keys.
HOT_KEY_FRACTION = 0.001

# Approximate hash table overhead per broadcast row, in addition to its values.
_ROW_OVERHEAD_BYTES = 48


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left shuffle join, salting the hot keys of ``df`` to spread them across all tasks.

    Hot keys are detected in one pass over the join keys of ``df``. Only their rows in ``lookup_df`` are replicated,
    once per shuffle partition.
    """
    key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
    (hot_hashes,) = (
        df.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_FRACTION).first()
    )
    num_salts = when(
        key_hash.isin(hot_hashes), get_shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    salted_df = df.withColumn("_salt", spark_partition_id() % num_salts)
    salted_lookup_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_threshold_bytes: int = BROADCAST_THRESHOLD_BYTES,
    owner: str | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, choosing the join strategy from the measured size of ``lookup_df``.

    The planner does not know the size of an aggregate until it has also shuffled the large side, so ``lookup_df`` is
    materialized and measured first. Up to ``broadcast_threshold_bytes`` it is broadcast, which avoids shuffling ``df``;
    otherwise :func:`salted_join` is used. ``owner`` is the owner of the materialized table (see :func:`materialize`).
    """
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
    lookup_df, metrics = materialize_measured(
        lookup_df, "lookup", owner, size=F.sum(row_bytes)
    )
    if (metrics["size"] or 0) <= broadcast_threshold_bytes:
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def filter_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Filter ``df`` with a null-safe semi or anti join against ``other_df``."""
    other_df = other_df.select(*(col(key).alias(f"_other_{key}") for key in keys))
    return df.join(
        other_df, [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys], how
    )
