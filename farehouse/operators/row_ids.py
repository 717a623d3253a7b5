"""Consecutive row numbers over a whole table, without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from farehouse.operators.projection import create_local_df
from farehouse.sources.schemas import BIGINT, build_schema
from farehouse.sources.workspace import materialize

# `monotonically_increasing_id` stores the row's position in the lower 33 bits and the partition ID in the upper bits.
_POSITION_BITS = 33
_OFFSETS_SCHEMA = build_schema(_range=BIGINT, _offset=BIGINT)


def with_dense_ids(df: DataFrame, order_by: Sequence[str], id_col: str) -> DataFrame:
    """Prepend a column ``id_col`` of consecutive IDs starting at 0, ascending by ``order_by``.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the preceding partition sizes.
    Ties are broken by input partition ID, so that many rows with the same sort key can span several partitions.
    """
    numbered = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(*df.columns, monotonically_increasing_id().alias("_slot"))
    )
    # Range boundaries are sampled, so counting and ID assignment must read the same materialized result.
    numbered = materialize(numbered, "sorted").withColumn(
        "_range", shiftright("_slot", _POSITION_BITS)
    )
    # Only one row per shuffle partition is collected and broadcast, regardless of table size.
    sizes = dict(sorted(numbered.groupBy("_range").count().collect()))
    offsets = create_local_df(
        df.sparkSession,
        zip(sizes, accumulate(sizes.values(), initial=0)),
        _OFFSETS_SCHEMA,
    )
    dense_id = col("_offset") + col("_slot") % (1 << _POSITION_BITS)
    return numbered.join(broadcast(offsets), "_range").select(
        dense_id.alias(id_col), *df.columns
    )
