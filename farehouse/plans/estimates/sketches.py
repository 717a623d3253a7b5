"""Estimates from Spark's mergeable sketches. Each scans the trips once and shuffles only partial aggregates."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    split,
    substring_index,
    xxhash64,
)

from farehouse.functions.clock import extract_hour
from farehouse.functions.numbers import is_finite
from farehouse.functions.trips import ROUTE_COLUMNS, has_route, trip_month
from farehouse.operators.projection import with_columns_computed_once
from farehouse.sources.tables import read_trips
from farehouse.sources.workspace import new_folder_path, store_table

# 2**14 registers give a sketch of at most 16 KiB with a standard error of 0.8%.
_REGISTER_BITS = 14

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

HEAVY_HITTER_SHARE = 0.0004

# A frequent-items sketch that tracks m items over n rows overcounts by less than this factor times n / m.
_SKETCH_ERROR_FACTOR = 3.5
_TASKS_PER_MERGE = 256


def build_monthly_route_sketches(trips: DataFrame) -> DataFrame:
    """Compute the exact trip count and a HyperLogLog sketch of the routes for each month."""
    return (
        trips.where(has_route() & isnotnull("trip_date"))
        .groupBy(trip_month())
        .agg(
            count("*").alias("trips"),
            hll_sketch_agg(xxhash64(*ROUTE_COLUMNS), _REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_distinct_routes(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up the monthly sketches into trip counts and estimated distinct routes per month, per year and overall."""
    month = substring_index(col("trip_month").cast("string"), "-", 2)
    periods = array(month, substring_index(month, "-", 1), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("trips").alias("trips"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("routes"),
        )
    )


def estimate_amount_quantiles(trips: DataFrame) -> DataFrame:
    """Count finite ``total_amount`` values per pickup location and estimate their quantiles, without interpolation."""
    estimates = percentile_approx(
        "total_amount", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        trips.where(is_finite(col("total_amount")))
        .groupBy("pu_location_id")
        .agg(
            count("*").alias("trips"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def find_frequent_route_hours(
    trips: DataFrame, min_support: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find every (route, pickup hour) pair whose fraction of all trips exceeds ``min_support``.

    No pair below half that threshold is returned, and the count error is at most ``min_support / 4`` of all trips.
    Each task builds one fixed-size sketch. The sketches are merged in two stages, so that no task merges all of them.
    """
    max_error = min_support / 4
    max_tracked = math.ceil(_SKETCH_ERROR_FACTOR / max_error)
    top_k = math.ceil(2 / min_support)
    with_hour = with_columns_computed_once(
        trips.where(has_route()), ora_pu=extract_hour(col("time_pu"))
    ).where(isnotnull("ora_pu"))
    parts = split("item", " ")
    return (
        with_hour.select(
            concat_ws(" ", *ROUTE_COLUMNS, "ora_pu").alias("item"),
            spark_partition_id().alias("task"),
        )
        .groupBy(floor(col("task") / _TASKS_PER_MERGE))
        .agg(
            count("*").alias("trips"),
            expr(f"approx_top_k_accumulate(item, {max_tracked})").alias("sketch"),
        )
        .groupBy(lit("all").alias("scope"))
        .agg(
            F.sum("trips").alias("all_trips"),
            expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        )
        .select(inline(expr(f"approx_top_k_estimate(sketch, {top_k})")), "all_trips")
        .where(col("count") >= (min_support - max_error) * col("all_trips"))
        .select(
            *(
                parts[i].cast("bigint").alias(name)
                for i, name in enumerate(ROUTE_COLUMNS)
            ),
            parts[2].cast("int").alias("ora_pu"),
            col("count").alias("trips_estimate"),
            "all_trips",
        )
    )


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one route sketch per month and estimate distinct route counts from the stored sketches."""
    path = f"{output_dir or new_folder_path(spark, 'sketches')}/route_summaries"
    return estimate_distinct_routes(
        store_table(build_monthly_route_sketches(read_trips(spark, data_dir)), path)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of totals per pickup zone. Unlike the mean, these resist outliers."""
    return estimate_amount_quantiles(read_trips(spark, data_dir))


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter (route, pickup hour) pairs across all trips."""
    return find_frequent_route_hours(read_trips(spark, data_dir))
