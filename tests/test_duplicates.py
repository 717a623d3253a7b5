"""Tests for trip deduplication with bounded partition sizes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql.functions import spark_partition_id

from farehouse.plans.quality.duplicates import deduplicate_trips
from tests.made_up import make_dataframe, make_trip
from tests.support import assert_rows

FIRST = datetime(2021, 5, 1)


def test_deduplication_plan_does_not_aggregate_before_shuffle(spark, capsys):
    deduplicate_trips(
        make_dataframe(spark, [make_trip(), make_trip(), make_trip(extra=7.0)])
    ).explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan


def test_deduplicates_skewed_trips_with_bounded_partition_size(spark, monkeypatch):
    monkeypatch.setattr("farehouse.operators.dealing.ROWS_PER_TASK", 100)
    duplicates = [
        make_trip(vendorid=None, received_at=FIRST + timedelta(hours=n))
        for n in range(1_000)
    ]
    unique_trips = [make_trip(vendorid=n, received_at=FIRST) for n in range(2_000)]
    deduped_df = deduplicate_trips(
        make_dataframe(spark, [*duplicates, *unique_trips])
    ).select("vendorid", "received_at", "copies")
    assert_rows(
        deduped_df, (None, FIRST, 1_000), *((n, FIRST, 1) for n in range(2_000))
    )
    assert (
        max(
            row["count"]
            for row in deduped_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 100
    )
