"""Check each deterministic job against its reference SQL on realistic, edge-case and empty tables."""

from __future__ import annotations

from functools import partial

import pytest

from farehouse import jobs
from farehouse.session import run_concurrently
from farehouse.statements import has_statement
from tests.support import assert_same_table, run_statement

STATEMENTS = {
    **{name: name for name in jobs.__all__ if has_statement(name)},
    "stream_etl_routing": "etl_clean_trips",
    "star_incremental_load": "daily_totals",
    "star_compaction": "daily_totals",
    "stream_star_load": "daily_totals",
    "marts_after_each_delivery": "dm6_month_color_payment_zone",
}


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_output_matches_reference_sql(spark, city_dir, awkward_dir, empty_dir, job):
    def assert_matches_reference(data_dir: str) -> None:
        try:
            assert_same_table(
                getattr(jobs, job)(spark, data_dir),
                run_statement(STATEMENTS[job], data_dir),
            )
        except Exception as error:
            raise AssertionError(f"{job} fails on {data_dir}") from error

    run_concurrently(
        spark,
        (
            partial(assert_matches_reference, data_dir)
            for data_dir in (city_dir, awkward_dir, empty_dir)
        ),
    )
