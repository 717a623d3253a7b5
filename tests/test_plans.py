"""Tests for the physical plan properties that keep jobs fast on large tables."""

from __future__ import annotations

import re
from unittest import mock

import pytest

from farehouse import jobs
from farehouse.operators.kmeans import with_nearest_centroid
from farehouse.plans.etl.cleaning import clean_feeds
from farehouse.plans.etl.csv_files import clean_feed_lines
from farehouse.plans.marts.definitions import MARTS
from farehouse.plans.star.model import build_fact_rows, prepare_trips
from farehouse.plans.star.store import current_star
from farehouse.sources import workspace
from farehouse.sources.handoff_csv import format_numbers
from farehouse.sources.tables import read_feed_lines, read_feeds, read_trips
from tests.support import settings

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8_000

ROW_WISE_TRANSFORMS = {
    "cleaning typed feeds": lambda spark, data_dir: format_numbers(
        clean_feeds(*read_feeds(spark, data_dir))
    ),
    "cleaning lines": lambda spark, data_dir: format_numbers(
        clean_feed_lines(*read_feed_lines(spark, data_dir))
    ),
    "making fact rows": lambda spark, data_dir: build_fact_rows(
        prepare_trips(read_trips(spark, data_dir))
    ),
    "finding the nearest of twenty centres": lambda spark, data_dir: with_nearest_centroid(
        read_feeds(spark, data_dir)[0].selectExpr(
            "array(pickup_longitude, pickup_latitude) AS point"
        ),
        [(n / 2, n / 4) for n in range(20)],
    ),
}
REPORTS = [
    name
    for name in jobs.__all__
    if re.search(r"\.(reports|quality)\.", getattr(jobs, name).__module__)
]


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("step", ROW_WISE_TRANSFORMS)
def test_row_wise_transforms_avoid_shuffles_and_python_udfs_and_fit_jit_limit(
    spark, tiny_dir, explain, step
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        df = ROW_WISE_TRANSFORMS[step](spark, tiny_dir)
        plan = explain(df)
        generated_code = explain(df, "codegen")
    assert not re.search("Exchange|Python", plan)
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        <= JIT_METHOD_SIZE_LIMIT
    )


def test_mart_prunes_columns_and_aggregates_before_joining(spark, tiny_dir, explain):
    plan = explain(MARTS[6].query(current_star(spark, tiny_dir)), "formatted")
    assert "GreaterThan(durata_viaggio_minuti,0.0)" in plan
    (fact_columns,) = re.findall(r"ReadSchema: struct<(.*total_amount.*)>", plan)
    assert len(fact_columns.split(",")) == 6
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators.index("HashAggregate") < operators.index("BroadcastHashJoin")


@pytest.mark.parametrize("job", REPORTS)
def test_reports_avoid_cross_joins_single_partition_shuffles_and_python_udfs(
    spark, awkward_dir, explain, job
):
    with mock.patch.object(
        workspace, "store_table", wraps=workspace.store_table
    ) as store_spy:
        result_df = getattr(jobs, job)(spark, awkward_dir)
    plan = "".join(
        map(explain, [*(call.args[0] for call in store_spy.call_args_list), result_df])
    )
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|Exchange SinglePartition|BatchEvalPython",
        plan,
    )
