"""Benchmark how mart queries scale with cluster size."""

from __future__ import annotations

import csv
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.projection import create_local_df
from farehouse.plans.marts.batch import FAILED_MARKER, MartRun, attempt
from farehouse.plans.marts.definitions import MARTS, Mart
from farehouse.plans.star.store import Star, current_star
from farehouse.sources.exports import write_report
from farehouse.sources.files import Folder
from farehouse.sources.schemas import DOUBLE, INT, TEXT, build_schema
from farehouse.sources.workspace import (
    delete_materialized,
    materialize,
    new_folder_path,
)

REPORT_FILE = "scaling_report.csv"

_MEASUREMENTS_SCHEMA = build_schema(
    workers=INT, cores=INT, tasks=INT, mart=TEXT, seconds=DOUBLE, status=TEXT
)
_JOB_GROUP_PROPERTY = "spark.jobGroup.id"


def _compute_mart(star: Star, fact: DataFrame, mart: Mart) -> DataFrame:
    """Force full evaluation of a mart by writing it to the noop sink."""
    mart_df = mart.from_subtotals(star, mart.subtotals(fact))
    mart_df.write.format("noop").mode("overwrite").save()
    return mart_df


def _benchmark_mart(star: Star, fact: DataFrame, mart: Mart) -> tuple[MartRun, int]:
    """Time a mart and return the run along with the maximum task count across its stages."""
    sc = star.spark.sparkContext
    job_group = f"scaling {uuid.uuid4()}"
    previous_job_group = sc.getLocalProperty(_JOB_GROUP_PROPERTY)
    tracker = sc.statusTracker()
    sc.setLocalProperty(_JOB_GROUP_PROPERTY, job_group)
    try:
        run = attempt(mart, partial(_compute_mart, star, fact))
    finally:
        sc.setLocalProperty(_JOB_GROUP_PROPERTY, previous_job_group)
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    return run, max((stage.numTasks for stage in stages), default=0)


def _count_executors(spark: SparkSession) -> int:
    """Count the active executors. Spark also lists the driver, which runs tasks only in local mode."""
    return max(spark._jsc.sc().getExecutorMemoryStatus().size() - 1, 1)


def _upsert_report_row(
    spark: SparkSession, folder: str, header: list[str], new_row: list
) -> None:
    """Upsert a report row keyed by worker and core count. A report with a different header is overwritten."""
    report_dir = Folder(spark, folder)
    csv_rows = (
        list(csv.reader(report_dir.read(REPORT_FILE).decode().splitlines()))
        if REPORT_FILE in report_dir.names()
        else []
    )
    existing_rows = csv_rows[1:] if csv_rows[:1] == [header] else []
    rows_by_key = {(int(row[0]), int(row[1])): row for row in [*existing_rows, new_row]}
    write_report(
        spark,
        folder,
        REPORT_FILE,
        header,
        (rows_by_key[key] for key in sorted(rows_by_key)),
    )


def measure_scaling(star: Star, marts: Sequence[Mart], folder: str) -> DataFrame:
    """Benchmark each mart in isolation on all executors and upsert the timings into the report in ``folder``.

    The job cannot resize the cluster, so submit it once per executor count to build a scaling curve. ``tasks`` is the
    maximum task count across a mart's stages. Setup is not timed: a warm-up run of each mart absorbs code generation
    and executor startup costs, and the fact table is rewritten into enough files to use all cores.
    """
    spark = star.spark
    for mart in marts:
        _benchmark_mart(star, star.fact(), mart)
    num_executors = _count_executors(spark)
    num_cores = spark.sparkContext.defaultParallelism
    fact = materialize(star.fact().repartition(num_cores), "timed-fact")
    runs = [_benchmark_mart(star, fact, mart) for mart in marts]
    delete_materialized(fact)
    report_row = [
        num_executors,
        num_cores,
        *(run.timing for run, _ in runs),
        max(num_tasks for _, num_tasks in runs),
    ]
    _upsert_report_row(
        spark,
        folder,
        ["Workers", "Cores", *(mart.name for mart in marts), "Tasks"],
        report_row,
    )
    rows = [
        (
            num_executors,
            num_cores,
            num_tasks,
            run.mart.name,
            run.seconds,
            FAILED_MARKER if run.error else "OK",
        )
        for run, num_tasks in runs
    ]
    return create_local_df(spark, rows, _MEASUREMENTS_SCHEMA)


def mart_scaling_benchmark(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Benchmark the six marts against the stored star schema, keeping one report row per cluster size."""
    star = current_star(spark, data_dir)
    return measure_scaling(
        star, list(MARTS.values()), output_dir or new_folder_path(spark, "scaling")
    )
