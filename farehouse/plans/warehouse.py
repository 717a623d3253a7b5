"""Resumable end-to-end pipeline from both feeds through the hand-off file and star schema to the six marts.

Each stage reads the previous stage's output and is recorded in the folder's journal once its own output is complete.
Rerunning with the same ``input_version`` skips completed stages and retries the interrupted one; any other version
restarts the pipeline from the beginning.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farehouse.plans.etl.cleaning import clean_feeds
from farehouse.plans.etl.csv_files import clean_and_quarantine, clean_feed_files
from farehouse.plans.marts.batch import run_marts, stored_mart_path
from farehouse.plans.marts.definitions import MARTS
from farehouse.plans.star.store import Star, build_star
from farehouse.sources.handoff_csv import CLEAN, read_handoff, sink_path, write_routed
from farehouse.sources.journal import Journal
from farehouse.sources.tables import read_feed_lines, read_feeds, table_path
from farehouse.sources.workspace import fingerprint_files, new_folder_path

_log = logging.getLogger(__name__)


def _run_load_stages(
    spark: SparkSession, folder: str, input_version: str, clean: Callable[[], object]
) -> DataFrame:
    """Run the pending stages and return mart 6. ``clean`` is the stage that writes ``<folder>/handoff``."""
    star_path = f"{folder}/star"
    marts_path = f"{folder}/marts"

    def run_star_stage() -> None:
        build_star(
            read_handoff(spark, sink_path(f"{folder}/handoff", CLEAN)),
            star_path,
            columnar=False,
        )

    def run_marts_stage() -> None:
        for mart_run in run_marts(
            spark,
            partial(Star.open, spark, star_path),
            list(MARTS.values()),
            marts_path,
            incremental=True,
        ):
            mart_run.result()

    journal = Journal(spark, folder)
    if f"input {input_version}" not in journal:
        journal.restart()
        journal.record(f"input {input_version}")
    for name, stage in {
        "handoff": clean,
        "star": run_star_stage,
        "marts": run_marts_stage,
    }.items():
        if name in journal:
            _log.info("Stage %s in %s is already finished", name, folder)
        else:
            _log.info("Running stage %s in %s", name, folder)
            stage()
            journal.record(name)
    return spark.read.parquet(stored_mart_path(marts_path, MARTS[6]))


def load_warehouse(
    green_df: DataFrame, yellow_df: DataFrame, folder: str, input_version: str
) -> DataFrame:
    """Write ``handoff/``, ``star/`` and ``marts/`` under ``folder`` from the typed feeds, and return mart 6."""
    clean = partial(write_routed, clean_feeds(green_df, yellow_df), f"{folder}/handoff")
    return _run_load_stages(green_df.sparkSession, folder, input_version, clean)


def load_warehouse_from_csv(
    spark: SparkSession,
    green_path: str,
    yellow_path: str,
    folder: str,
    wrap_midnight: bool = False,
) -> DataFrame:
    """Like :func:`load_warehouse`, but read the source CSV files. Malformed lines go to ``quarantine/``."""
    input_version = fingerprint_files(spark, green_path, yellow_path) + (
        " wrapped" if wrap_midnight else ""
    )
    clean = partial(
        clean_feed_files, spark, green_path, yellow_path, folder, wrap_midnight
    )
    return _run_load_stages(spark, folder, input_version, clean)


def feeds_to_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean both feeds, build the star schema and export all six marts. Reuse the same ``output_dir`` to resume."""
    input_version = fingerprint_files(
        spark, table_path(data_dir, "green_trips"), table_path(data_dir, "yellow_trips")
    )
    green_df, yellow_df = read_feeds(spark, data_dir)
    return load_warehouse(
        green_df,
        yellow_df,
        output_dir or new_folder_path(spark, "warehouse"),
        input_version,
    )


def feed_lines_to_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all six marts from the feeds' raw CSV lines, quarantining malformed lines, and return mart 6."""
    folder = output_dir or new_folder_path(spark, "warehouse")
    input_version = fingerprint_files(
        spark, table_path(data_dir, "green_lines"), table_path(data_dir, "yellow_lines")
    )
    green_lines, yellow_lines = read_feed_lines(spark, data_dir)
    return _run_load_stages(
        spark,
        folder,
        input_version,
        partial(clean_and_quarantine, green_lines, yellow_lines, folder),
    )
