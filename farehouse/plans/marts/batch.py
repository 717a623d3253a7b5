"""Run marts over a stored star schema, export them, and report each one's run time or failure."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from farehouse.operators.projection import union_all
from farehouse.plans.marts.definitions import LEFT_MARTS, MARTS, SIMPLE_MARTS, Mart
from farehouse.plans.marts.summaries import (
    query_from_summaries,
    write_missing_summaries,
)
from farehouse.plans.star.store import Star, current_star
from farehouse.session import run_concurrently
from farehouse.sources.exports import export_csv, sort_stored_table, write_report
from farehouse.sources.workspace import new_folder_path, store_table

FAILED_MARKER = "ERR"
REPORT_FILE = "run_report.csv"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MartRun:
    """The outcome of one mart run: its rows and elapsed seconds, or the error if it failed."""

    mart: Mart
    rows: DataFrame | None = None
    seconds: float | None = None
    error: Exception | None = None

    @property
    def timing(self) -> str:
        """The elapsed seconds formatted for a report, or ``FAILED_MARKER`` if the run failed."""
        return FAILED_MARKER if self.error else f"{self.seconds:.4f}"

    def result(self) -> DataFrame:
        """Return the rows, or raise the recorded error if the run failed."""
        if self.error:
            raise self.error
        return self.rows


def attempt(mart: Mart, action: Callable[[Mart], DataFrame]) -> MartRun:
    """Time ``action`` on a mart. A failure is logged and recorded instead of raised."""
    start_time = time.perf_counter()
    try:
        df = action(mart)
    except Exception as error:
        _log.exception("%s failed", mart.name)
        return MartRun(mart, error=error)
    return MartRun(mart, df, time.perf_counter() - start_time)


def stored_mart_path(folder: str, mart: Mart) -> str:
    """Return the path of an exported mart's typed Parquet table."""
    return f"{folder}/tables/{mart.name}"


def export_mart(
    star: Star, mart: Mart, folder: str, incremental: bool = False
) -> DataFrame:
    """Compute a mart once, store it as Parquet, export it as CSV to ``<folder>/<mart name>`` and return it."""
    df = store_table(
        query_from_summaries(star, mart) if incremental else mart.query(star),
        stored_mart_path(folder, mart),
    )
    if mart.is_sorted:
        df = sort_stored_table(df, list(mart.groups))
    export_csv(df, f"{folder}/{mart.name}")
    return df


def run_marts(
    spark: SparkSession,
    open_star: Callable[[], Star],
    marts: Sequence[Mart],
    folder: str,
    incremental: bool = False,
) -> list[MartRun]:
    """Export marts side by side, so that one failure stops no other, and write ``run_report.csv``.

    The tables that the marts use are left registered as views. If they cannot be loaded, every mart has failed.
    An ``incremental`` run reads only the fact rows that no earlier such run has summarised; that scan is shared by
    all marts and is not part of their seconds.
    """
    try:
        star = open_star()
        star.register_views(
            tuple({dimension for mart in marts for dimension in mart.dimensions})
        )
        if incremental:
            write_missing_summaries(star)
    except Exception as error:
        _log.exception("The star could not be loaded")
        runs = [MartRun(mart, error=error) for mart in marts]
    else:
        export = partial(export_mart, star, folder=folder, incremental=incremental)
        runs = run_concurrently(
            spark, (partial(attempt, mart, export) for mart in marts)
        )
    write_report(
        spark,
        folder,
        REPORT_FILE,
        ("mart", "seconds"),
        [(run.mart.name, run.timing) for run in runs],
    )
    return runs


def to_long_format(mart: Mart, df: DataFrame) -> DataFrame:
    """Reshape a mart with one grouping column and one measure to ``mart``, ``group_value`` and ``measure``."""
    group, measure = map(col, df.columns)
    long_df = df.select(lit(mart.name), group.cast("string"), measure.cast("double"))
    return long_df.toDF("mart", "group_value", "measure")


def union_results(runs: Sequence[MartRun]) -> DataFrame:
    """Union the results of the successful runs in long format. If every run failed, raise the first error."""
    selected_runs = [run for run in runs if not run.error] or runs
    return union_all(to_long_format(run.mart, run.result()) for run in selected_runs)


def run_on_current_star(
    spark: SparkSession, data_dir: str, output_dir: str | None, marts: Sequence[Mart]
) -> list[MartRun]:
    """Call :func:`run_marts` on the stored star schema for ``data_dir``."""
    return run_marts(
        spark,
        partial(current_star, spark, data_dir),
        marts,
        output_dir or new_folder_path(spark, "marts"),
    )


def marts_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export marts 1 to 5 in one batch, and return the results of those that succeeded."""
    return union_results(
        run_on_current_star(
            spark, data_dir, output_dir, [MARTS[n] for n in SIMPLE_MARTS]
        )
    )


def marts_batch_left(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the sorted left join variants of marts 1 to 5, which keep unmatched trips, and return their results."""
    return union_results(
        run_on_current_star(
            spark, data_dir, output_dir, [LEFT_MARTS[n] for n in SIMPLE_MARTS]
        )
    )
