"""Incrementally load deliveries into the stored star schema."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from farehouse.operators.projection import union_all
from farehouse.plans.incremental.deliveries import (
    MIDYEAR_CUTOFF,
    NEW_YEAR_CUTOFF,
    DeliveryTracker,
    split_deliveries,
)
from farehouse.plans.marts.batch import run_marts
from farehouse.plans.marts.comparisons import compare_mart_snapshots
from farehouse.plans.marts.definitions import MARTS
from farehouse.plans.star.audit import compute_table_stats
from farehouse.plans.star.layout import publish
from farehouse.plans.star.model import DATE, PICKUP_ZONE, TAXI
from farehouse.plans.star.store import ParquetStar, Star, add_delivery, build_star
from farehouse.plans.star.upkeep import compact_star, list_deliveries
from farehouse.sources.tables import read_trips
from farehouse.sources.workspace import materialize, new_folder_path


def daily_totals(star: Star) -> DataFrame:
    """Return the trip count and total amount per date, color and pickup zone name, for load reconciliation."""
    subtotals = (
        star.fact()
        .groupBy(DATE.foreign_key, TAXI.foreign_key, PICKUP_ZONE.foreign_key)
        .agg(count("*").alias("trips"), F.sum("total_amount").alias("amount"))
    )
    for dimension, column in (
        (DATE, "data"),
        (TAXI, "taxi_color"),
        (PICKUP_ZONE, "zone"),
    ):
        subtotals = star.label(subtotals, dimension, **{column: column})
    return subtotals.groupBy("data", "taxi_color", "zone").agg(
        F.sum("trips").alias("numero_corse"), F.sum("amount").alias("total_amount")
    )


def open_star_delivery_tracker(
    spark: SparkSession, data_dir: str, path: str
) -> DeliveryTracker:
    """Return a delivery tracker for the star schema at ``path``, first completing any interrupted load."""
    if loaded_deliveries := list_deliveries(spark, path):
        publish(spark, path)
    return DeliveryTracker(spark, data_dir, path, loaded_deliveries)


def load_new_trips(
    spark: SparkSession, data_dir: str, path: str, *cutoffs: date
) -> DeliveryTracker:
    """Load all pending trips from ``data_dir`` into the star schema at ``path``, in deliveries split at ``cutoffs``."""
    tracker = open_star_delivery_tracker(spark, data_dir, path)
    for name, trips in tracker.pending(*cutoffs):
        add_delivery(trips, path, name)
    return tracker


def _star_path(spark: SparkSession, output_dir: str | None) -> str:
    return f"{output_dir or new_folder_path(spark, 'warehouse')}/star"


def star_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = MIDYEAR_CUTOFF,
) -> DataFrame:
    """Load the trips received before ``cutoff`` into the star schema, add the rest, and return the daily totals.

    The last delivery is submitted twice to simulate a retry; loads are idempotent, so the retry is a no-op.
    """
    path = _star_path(spark, output_dir)
    deliveries = list(open_star_delivery_tracker(spark, data_dir, path).pending(cutoff))
    for name, trips in deliveries + deliveries[-1:]:
        add_delivery(trips, path, name)
    return daily_totals(Star.open(spark, path))


def grown_star_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (NEW_YEAR_CUTOFF, MIDYEAR_CUTOFF),
) -> DataFrame:
    """Load a new star schema and return stats for its nine tables, read as plain Parquet after each delivery."""
    path = _star_path(spark, output_dir)
    stats_dfs = []
    for number, (name, trips) in enumerate(
        split_deliveries(read_trips(spark, data_dir), *cutoffs).items(), start=1
    ):
        load = add_delivery if stats_dfs else build_star
        load(trips, path, name)
        stats_df = compute_table_stats(ParquetStar(spark, path)).select(
            lit(number).alias("delivery"), "*"
        )
        stats_dfs.append(materialize(stats_df, "census"))
    return union_all(stats_dfs)


def star_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (MIDYEAR_CUTOFF,),
) -> DataFrame:
    """Load the deliveries split at ``cutoffs``, compact them into one date-sorted load, and return the daily totals."""
    path = _star_path(spark, output_dir)
    load_new_trips(spark, data_dir, path, *cutoffs)
    return daily_totals(compact_star(spark, path))


def mart_revision_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = MIDYEAR_CUTOFF,
) -> DataFrame:
    """Report how the trips received since ``cutoff`` revise the previously published measures of marts 1 to 5."""
    path = _star_path(spark, output_dir)
    baseline_delivery = load_new_trips(spark, data_dir, path, cutoff).last_before(
        cutoff
    )
    return compare_mart_snapshots(
        Star.open(spark, path, as_of=baseline_delivery), Star.open(spark, path)
    )


def marts_after_each_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (MIDYEAR_CUTOFF,),
) -> DataFrame:
    """Re-export all six marts after each delivery, scanning only that delivery's fact rows, and return mart 6."""
    folder = output_dir or new_folder_path(spark, "warehouse")
    mart_6 = None
    path = _star_path(spark, folder)

    def export_marts() -> DataFrame:
        open_star = partial(Star.open, spark, path)
        runs = run_marts(
            spark, open_star, list(MARTS.values()), f"{folder}/marts", incremental=True
        )
        return {run.mart: run.result() for run in runs}[MARTS[6]]

    for name, trips in open_star_delivery_tracker(spark, data_dir, path).pending(
        *cutoffs
    ):
        add_delivery(trips, path, name)
        mart_6 = export_marts()
    # Export even with no new deliveries, since the previous run may have been interrupted before its export.
    return export_marts() if mart_6 is None else mart_6
