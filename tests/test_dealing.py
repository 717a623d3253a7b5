"""Tests that repartitioning by key bounds partition sizes without changing aggregation results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import col, count, isnull, spark_partition_id, when

from farehouse.operators import dealing
from farehouse.operators.dealing import aggregate_by_key, split_hot_keys
from tests.support import assert_rows, assert_same_table


@pytest.mark.parametrize("size, weight", [(3_000, 1), (12_000, 1), (3_000, 4)])
def test_bounds_partition_size_and_isolates_hot_keys(spark, monkeypatch, size, weight):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 500)
    df = spark.range(size).withColumn("key", when(col("id") % 3 > 0, col("id")))
    balanced_df, hot_df = split_hot_keys(df, ["key"], weight)
    assert (
        weight
        * max(
            row["count"]
            for row in balanced_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 500
    )
    assert hot_df.where(isnull("key")).count() == size // 3
    assert_same_table(balanced_df.unionByName(hot_df), df)


@pytest.mark.parametrize("rows_per_task", [2, 100])
def test_signed_zeros_nans_and_nulls_each_form_one_group(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", rows_per_task)
    keys = [
        0.0,
        -0.0,
        0.0,
        0.0,
        math.nan,
        -math.nan,
        math.nan,
        math.nan,
        None,
        None,
        1.0,
    ]
    df = spark.createDataFrame([(key,) for key in keys], "key double")
    assert_rows(
        aggregate_by_key(df, ["key"], count("*")),
        (0.0, 4),
        (math.nan, 4),
        (None, 2),
        (1.0, 1),
    )
