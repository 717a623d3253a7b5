"""Replace a bad delivery: diff it against its correction and audit the star schema during rollback and reload."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    concat_ws,
    expr,
    getbit,
    greatest,
    lit,
    posexplode,
    when,
)

from farehouse.functions.trips import TRIP_KEY_COLUMNS
from farehouse.operators.dealing import aggregate_by_key, split_hot_keys
from farehouse.operators.projection import repeat_rows, union_all
from farehouse.plans.incremental.deliveries import (
    MIDYEAR_CUTOFF,
    NEW_YEAR_CUTOFF,
    split_deliveries,
)
from farehouse.plans.star.audit import summarise_member_usage
from farehouse.plans.star.store import add_delivery, build_star
from farehouse.plans.star.upkeep import withdraw_delivery
from farehouse.sources.schemas import HANDOFF_SCHEMA
from farehouse.sources.tables import read_table, read_trips
from farehouse.sources.workspace import materialize, new_folder_path, store_table

_COMPARED_COLUMNS = [
    name for name in HANDOFF_SCHEMA.names if name not in TRIP_KEY_COLUMNS
]
_VALUE_KEY = (*TRIP_KEY_COLUMNS, "position", "value")
_SIDE_SIGNS = {"old": -1, "new": 1}
_DECIMAL_PLACES = 6


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ, with ``surplus`` as the new count minus the old count."""
    signed_dfs = (
        df.select(*HANDOFF_SCHEMA.names, lit(sign).alias("sign"))
        for df, sign in ((old, -1), (new, 1))
    )
    return aggregate_by_key(
        union_all(signed_dfs), HANDOFF_SCHEMA.names, F.sum("sign").alias("surplus")
    ).where("surplus != 0")


def to_change_records(diff_df: DataFrame) -> DataFrame:
    """Expand a diff into one change record per row occurrence, with an ``action`` of delete or insert."""
    action = when(col("surplus") < 0, "delete").otherwise("insert").alias("action")
    return repeat_rows(diff_df, F.abs("surplus")).select(action, *HANDOFF_SCHEMA.names)


def _unpivot_values(diff_df: DataFrame) -> DataFrame:
    """Unpivot each diff row into one row per compared column, with that column's ``position`` and ``value``."""
    values = posexplode(
        array(*(col(name).cast("string") for name in _COMPARED_COLUMNS))
    ).alias("position", "value")
    return diff_df.select(*TRIP_KEY_COLUMNS, "surplus", "total_amount", values)


def _subtotal_aggregates() -> Iterator[Column]:
    """Yield the row count and total amount aggregates for each side of the diff."""
    for side, sign in _SIDE_SIGNS.items():
        net_count = sign * col("surplus")
        yield F.sum(greatest(net_count, lit(0))).alias(f"{side}_rows")
        yield F.sum(when(net_count > 0, net_count * col("total_amount"))).alias(
            f"{side}_amount"
        )


def _aggregate_trip_changes(per_value: DataFrame) -> DataFrame:
    """Roll up the per-value subtotals to one row per trip."""

    def sum_subtotals(name: str) -> Column:
        # Sum a single column position so that each original row is counted once.
        return F.sum(when(col("position") == 0, col(name)))

    # A column has changed if one of its values is on one side only. This avoids collecting a trip's values into a set.
    is_unmatched = (col("old_rows") == 0) | (col("new_rows") == 0)
    metrics = {
        **{f"{side}_rows": sum_subtotals(f"{side}_rows") for side in _SIDE_SIGNS},
        **{
            f"{side}_amount": F.round(sum_subtotals(f"{side}_amount"), _DECIMAL_PLACES)
            for side in _SIDE_SIGNS
        },
    }
    changes = per_value.groupBy(*TRIP_KEY_COLUMNS).agg(
        *(metric.alias(name) for name, metric in metrics.items()),
        bit_or(when(is_unmatched, expr("shiftleft(1L, position)"))).alias("differing"),
    )
    change_type = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    names = (
        when(getbit("differing", lit(position)) == 1, name)
        for position, name in enumerate(_COMPARED_COLUMNS)
    )
    changed_columns = when(change_type == "changed", concat_ws(",", *names)).alias(
        "changed_columns"
    )
    return changes.select(
        *TRIP_KEY_COLUMNS, change_type.alias("change_type"), *metrics, changed_columns
    )


def summarise_changes(diff_df: DataFrame) -> DataFrame:
    """Summarise a diff per trip: change type (added, removed or changed), changed columns and revenue impact.

    Rows are unpivoted only after the shuffle by trip key. Hot keys, which have too many rows for one task, are
    unpivoted first and shuffled by value instead.
    """
    non_skewed_df, skewed_df = split_hot_keys(
        diff_df, TRIP_KEY_COLUMNS, weight=len(_COMPARED_COLUMNS)
    )
    subtotal_dfs = [
        _unpivot_values(non_skewed_df).groupBy(*_VALUE_KEY).agg(*_subtotal_aggregates())
    ]
    if skewed_df is not None:
        subtotal_dfs.append(
            aggregate_by_key(
                _unpivot_values(skewed_df), _VALUE_KEY, *_subtotal_aggregates()
            )
        )
    return union_all(map(_aggregate_trip_changes, subtotal_dfs))


def _read_deliveries(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date]
) -> list[tuple[str, DataFrame]]:
    if len(set(cutoffs)) != 2:
        raise ValueError(
            "Two cutoffs are needed: the first day of the bad delivery and the first day after it."
        )
    return list(split_deliveries(read_trips(spark, data_dir), *cutoffs).items())


def delivery_change_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (NEW_YEAR_CUTOFF, MIDYEAR_CUTOFF),
) -> DataFrame:
    """Report which trips a corrected delivery adds, removes or changes, and write the rows to delete and insert."""
    _, (_, bad_df), _ = _read_deliveries(spark, data_dir, cutoffs)
    diff_df = materialize(
        diff_rows(bad_df, read_table(spark, data_dir, "corrected_trips")), "leftovers"
    )
    store_table(
        to_change_records(diff_df),
        f"{output_dir or new_folder_path(spark, 'corrections')}/change_set",
    )
    return summarise_changes(diff_df)


def star_rollback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (NEW_YEAR_CUTOFF, MIDYEAR_CUTOFF),
) -> DataFrame:
    """Load three deliveries into a new star schema, roll back the second, load its correction, and audit each stage."""
    path = f"{output_dir or new_folder_path(spark, 'warehouse')}/star"
    (first_name, first_df), (bad_name, bad_df), (last_name, last_df) = _read_deliveries(
        spark, data_dir, cutoffs
    )
    build_star(first_df, path, first_name)
    add_delivery(bad_df, path, bad_name)
    steps = {
        "loaded": lambda: add_delivery(last_df, path, last_name),
        "withdrawn": lambda: withdraw_delivery(spark, path, bad_name),
        "corrected": lambda: add_delivery(
            read_table(spark, data_dir, "corrected_trips"), path, bad_name
        ),
    }
    usage_dfs = (
        summarise_member_usage(step()).select(lit(stage).alias("stage"), "*")
        for stage, step in steps.items()
    )
    usage_by_stage = union_all(materialize(df, "usage") for df in usage_dfs)
    return usage_by_stage.withColumn(
        "total_amount", F.round("total_amount", _DECIMAL_PLACES)
    )
