"""Running aggregates over groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, isnull, lit

from farehouse.operators.projection import union_all


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column,
    agg_fn: Callable[[str], Column],
    value_col: str,
) -> DataFrame:
    """Add ``running`` and ``overall``: ``value_col`` aggregated up to each row, including ties, and over its group.

    A plain window sorts a whole group in one task. Here each group is split into blocks, and the aggregate of all
    preceding blocks is added to each block as one extra row, so a task only sorts one block or one group's partial
    aggregates. ``block`` must be non-decreasing in ``order_by``, and ``agg_fn`` must be ``F.sum``, ``F.min`` or
    ``F.max``. With ``F.max`` over event times this is an as-of join. ``df`` is scanned twice.
    """
    block_df = df.withColumn("_block", block)
    group_window = Window.partitionBy(*keys).orderBy("_block")
    prefix_df = (
        block_df.groupBy(*keys, "_block")
        .agg(agg_fn(value_col).alias("_summary"))
        .select(
            *keys,
            "_block",
            agg_fn("_summary")
            .over(group_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias(value_col),
            agg_fn("_summary").over(Window.partitionBy(*keys)).alias("overall"),
            lit(True).alias("_carried"),
        )
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(
        asc_nulls_first(order_by)
    )
    return (
        union_all([block_df, prefix_df])
        .withColumns(
            {
                "running": agg_fn(value_col).over(block_window),
                "overall": F.max("overall").over(block_window),
            }
        )
        .where(isnull("_carried"))
        .select(*df.columns, "running", "overall")
    )
