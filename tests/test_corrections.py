"""Tests for diffing two deliveries with bounded partition sizes."""

from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from farehouse.plans.incremental.corrections import diff_rows, summarise_changes
from farehouse.sources.workspace import materialize
from tests.made_up import make_dataframe, make_trip
from tests.support import assert_rows


def test_diff_plans_do_not_explode_or_aggregate_before_shuffle(spark, capsys):
    diff_df = diff_rows(
        make_dataframe(spark, [make_trip()]),
        make_dataframe(spark, [make_trip(extra=7.0)]),
    )
    for df in (diff_df, summarise_changes(materialize(diff_df, "leftovers"))):
        df.explain()
        _, *pre_shuffle_plans = capsys.readouterr().out.split("Exchange")
        assert len(pre_shuffle_plans) == 1
        assert (
            "Aggregate" not in pre_shuffle_plans[0]
            and "Generate" not in pre_shuffle_plans[0]
        )


def test_diffs_skewed_trips_with_bounded_partition_size(spark, monkeypatch):
    monkeypatch.setattr("farehouse.operators.dealing.ROWS_PER_TASK", 500)
    old = [
        make_trip(vendorid=None, extra=float(n), total_amount=1.0) for n in range(40)
    ]
    new = [
        make_trip(vendorid=None, extra=float(n), total_amount=2.0, dayname=None)
        for n in range(40)
    ] * 2
    old += [make_trip(vendorid=n) for n in range(200)]
    new += [make_trip(vendorid=n, extra=7.0) for n in range(200)]
    summary_df = summarise_changes(
        materialize(
            diff_rows(make_dataframe(spark, old), make_dataframe(spark, new)),
            "leftovers",
        )
    )
    assert_rows(
        summary_df.select("vendorid", *summary_df.columns[7:]),
        (None, "changed", 40, 80, 40.0, 160.0, "total_amount,dayname"),
        *((n, "changed", 1, 1, 13.3, 13.3, "extra") for n in range(200)),
    )
    assert (
        max(
            row["count"]
            for row in summary_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 20
    )
