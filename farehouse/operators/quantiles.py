"""Exact quantiles per group, computed from value counts rather than individual rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, isnotnull, log2, when

from farehouse.operators.running import with_running_aggregate

_BLOCKS_PER_DOUBLING = 16


def cumulative_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: str | None = None,
    block: Column | None = None,
) -> DataFrame:
    """Return one row per group and value, with its count (``weight``) and the totals that :func:`quantile` needs.

    ``running`` is the group's cumulative count up to this value and ``overall`` is its total; both exclude nulls.
    Counts are pre-aggregated before the shuffle, so a group's cost depends on its distinct values, not its row count.
    If there may be too many distinct values for one task, ``block`` splits them into ranges (see :func:`log_bucket`).
    """
    counts = df.groupBy(*keys, value_col).agg(
        (F.sum(weight) if weight else count("*")).alias("weight")
    )
    counts = counts.withColumn(
        "_ranked", when(isnotnull(value_col), col("weight")).otherwise(0)
    )
    if block is not None:
        return with_running_aggregate(
            counts, keys, value_col, block, F.sum, "_ranked"
        ).drop("_ranked")
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        "running": F.sum("_ranked").over(running_window),
        "overall": F.sum("_ranked").over(full_window),
    }
    return counts.withColumns(totals).drop("_ranked")


def quantile(value_col: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to the smallest value with at least ``percent`` % of rows at or below it."""
    return F.min(when(col("running") * 100 >= col("overall") * percent, col(value_col)))


def quantiles(value_col: str, percents: Mapping[str, int]) -> list[Column]:
    """Return one :func:`quantile` aggregate per entry in ``percents``, aliased to its key."""
    return [
        quantile(value_col, percent).alias(name) for name, percent in percents.items()
    ]


def log_bucket(value: Column) -> Column:
    """Map a positive number of any magnitude to a logarithmic bucket about 4% wide."""
    return floor(log2(value) * _BLOCKS_PER_DOUBLING)
