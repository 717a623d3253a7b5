"""Test the skew-safe operators against naive equivalents, on data where one hot key holds a third of the rows."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    input_file_name,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from farehouse.operators.lookup import lookup_join, salted_join
from farehouse.operators.projection import with_columns_computed_once, repeat_rows
from farehouse.operators.quantiles import cumulative_histogram, log_bucket, quantile
from farehouse.operators.row_ids import with_dense_ids
from farehouse.operators.running import with_running_aggregate
from farehouse.sources.workspace import delete_materialized, materialize, store_table
from tests.support import assert_same_table, collect_rows, settings

ROWS, HOT_KEY = 24_000, 7

# Disable auto-broadcast joins and partition coalescing so that small test data is partitioned like a large table.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    row_id = col("id")
    key = when(row_id % 3 == 0, HOT_KEY).when(
        row_id % 50 != 1, pmod(xxhash64(row_id), lit(3_000))
    )
    value = pmod(xxhash64(row_id, row_id), lit(500)) + 1
    return spark.range(ROWS, numPartitions=16).select(
        "id", key.cast("bigint").alias("key"), value.alias("value")
    )


@pytest.fixture
def labels(spark):
    return spark.range(2_000).select(
        col("id").cast("int").alias("key"), F.hex("id").alias("label")
    )


def max_partition_size(df) -> int:
    return (
        df.groupBy(spark_partition_id())
        .agg(count("value").alias("rows"))
        .agg(F.max("rows"))
        .first()[0]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_lookup_join_matches_plain_join_and_respects_broadcast_threshold(
    spark, skewed, labels, how, broadcast_bytes, capsys
):
    with settings(spark, LARGE_DATA_CONF):
        joined_df = lookup_join(skewed, labels, ["key"], how, broadcast_bytes)
        joined_df.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == (broadcast_bytes > 0)
        assert_same_table(joined_df, skewed.join(labels, "key", how))


def test_salted_join_reduces_partition_skew(spark, skewed, labels):
    with settings(spark, LARGE_DATA_CONF):
        assert max_partition_size(skewed.join(labels, "key", "left")) > ROWS / 3
        assert (
            max_partition_size(salted_join(skewed, labels, ["key"], "left")) < ROWS / 4
        )


def test_salted_join_handles_empty_input(skewed, labels):
    assert salted_join(skewed.where(lit(False)), labels, ["key"]).count() == 0


@pytest.mark.parametrize("combine", [F.sum, F.min, F.max])
def test_running_aggregates_match_a_plain_window(skewed, combine):
    window = Window.partitionBy("key")
    expected_df = skewed.withColumns(
        {
            "running": combine("id").over(window.orderBy("value")),
            "overall": combine("id").over(window),
        }
    )
    assert_same_table(
        with_running_aggregate(
            skewed, ["key"], "value", floor(col("value") / 40), combine, "id"
        ),
        expected_df,
    )


@pytest.mark.parametrize("in_blocks", [False, True])
def test_quantiles_match_nearest_rank_per_group(skewed, in_blocks):
    histogram_df = cumulative_histogram(
        skewed, ["key"], "value", block=log_bucket("value") if in_blocks else None
    )
    quantiles_df = histogram_df.groupBy("key").agg(
        quantile("value", 50), quantile("value", 99)
    )
    values_by_key = {}
    for _, key, value in collect_rows(skewed.orderBy("value")):
        values_by_key.setdefault(key, []).append(value)
    expected = {
        (key, *(group[(len(group) * p - 1) // 100] for p in (50, 99)))
        for key, group in values_by_key.items()
    }
    assert set(collect_rows(quantiles_df)) == expected


def test_dense_ids_follow_sort_order_and_split_hot_key_across_partitions(spark, skewed):
    with settings(spark, LARGE_DATA_CONF):
        numbered_df = with_dense_ids(skewed, ["key"], "number")
    expected = list(
        enumerate(key for (key,) in collect_rows(skewed.select("key").orderBy("key")))
    )
    assert (
        collect_rows(numbered_df.select("number", "key").orderBy("number")) == expected
    )
    assert (
        numbered_df.where(col("key") == HOT_KEY)
        .select(input_file_name())
        .distinct()
        .count()
        > 1
    )


def test_repeat_rows_handles_any_repeat_count(spark):
    df = spark.range(1).select(explode(lit([-1, 0, 1, 3, 250_001])).alias("times"))
    assert sorted(
        collect_rows(repeat_rows(df, col("times")).groupBy("times").count())
    ) == [(1, 1), (3, 3), (250_001,) * 2]


def test_only_materialized_tables_can_be_deleted(spark, tmp_path):
    materialized_df = materialize(spark.range(3), "numbers")
    external_df = store_table(spark.range(3), str(tmp_path))
    (table_dir,) = {
        Path(urlsplit(file).path).parent for file in materialized_df.inputFiles()
    }
    delete_materialized(materialized_df)
    with pytest.raises(KeyError):
        delete_materialized(external_df)
    assert not table_dir.exists() and external_df.count() == 3


def test_with_columns_computed_once_evaluates_against_input_columns(spark):
    df = spark.range(1).select(*(lit(n).alias(f"c{n}") for n in range(6)))
    shifted_df = with_columns_computed_once(
        df, **{f"c{n}": col(f"c{(n - 1) % 6}") for n in range(6)}, new=col("c0")
    )
    assert shifted_df.columns == [*df.columns, "new"]
    assert collect_rows(shifted_df) == [(5, 0, 1, 2, 3, 4, 0)]
