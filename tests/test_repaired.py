"""Flagging excluded trip versions takes one shuffle, and skewed trip keys follow the same rules as other keys."""

from __future__ import annotations

from unittest import mock

import pytest

from farehouse.plans.repaired import (
    flag_excluded_rows,
    load_repaired_warehouse,
    repaired_trips_to_marts,
)
from farehouse.sources import workspace
from farehouse.sources.tables import read_trips
from tests.made_up import make_dataframe, make_trip, make_zone
from tests.support import assert_rows, assert_same_table, run_statement


def test_unskewed_trips_use_one_shuffle_and_no_joins(spark, awkward_dir, capsys):
    with mock.patch.object(
        workspace, "store_table", wraps=workspace.store_table
    ) as store_table_spy:
        flag_excluded_rows(read_trips(spark, awkward_dir)).explain()
    for call in store_table_spy.call_args_list:
        call.args[0].explain()
    plans = capsys.readouterr().out
    assert plans.count("Exchange") == plans.count("Sort ") == 1 and "Join" not in plans


@pytest.mark.parametrize("rows_per_task", [4, 1_000])
def test_skew_handling_preserves_exclusion_reasons(
    spark, tmp_path, monkeypatch, rows_per_task
):
    monkeypatch.setattr("farehouse.operators.dealing.ROWS_PER_TASK", rows_per_task)
    totals_by_vendor = {
        None: [9.0, 9.0, 9.0, 5.0, 5.0, -5.0, None],
        1: [7.0, 7.0, 6.0, -7.0, -7.0],
        2: [0.0, -0.0],
        3: [-1.0],
    }
    trips = [
        make_trip(vendorid=vendor, total_amount=total)
        for vendor, totals in totals_by_vendor.items()
        for total in totals
    ]
    zones_df = make_dataframe(spark, [make_zone(1, None, "Listed")], "taxi_zones")
    mart_df = load_repaired_warehouse(
        make_dataframe(spark, trips), zones_df, str(tmp_path)
    )
    assert_rows(mart_df.select("numero_corse", "avg_importo"), (2, 4.5))
    expected = {
        "copy": [None, None, 2],
        "superseded": [None] * 3 + [1],
        "refunded": [1, 1],
        "refund": [None, 1, 1, 3],
    }
    excluded_df = spark.read.parquet(f"{tmp_path}/left_out").select(
        "reason", "vendorid"
    )
    assert_rows(
        excluded_df,
        *(
            (reason, vendor)
            for reason, vendors in expected.items()
            for vendor in vendors
        ),
    )


def test_mart_matches_reference_sql_for_skewed_edge_case_trips(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("farehouse.operators.dealing.ROWS_PER_TASK", 10)
    assert_same_table(
        repaired_trips_to_marts(spark, awkward_dir),
        run_statement("repaired_trips_to_marts", awkward_dir),
    )
