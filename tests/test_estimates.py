"""Tests that sketch and sample estimates stay within their stated error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, exp, floor, least, length, lit, pmod, xxhash64

from farehouse import jobs
from farehouse.operators.sampling import stratified_sample
from farehouse.plans.estimates.sketches import (
    find_frequent_route_hours,
    estimate_distinct_routes,
)
from tests.support import assert_same_table, parsed_trips, collect_rows

HAS_ROUTE_FILTER = "pu_location_id NOTNULL AND do_location_id NOTNULL"


def _group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_distinct_route_estimates_are_accurate_and_use_compact_stored_sketches(
    spark, any_dir, tmp_path
):
    trips = parsed_trips(
        any_dir,
        "trip_date, pu_location_id, do_location_id",
        f"{HAS_ROUTE_FILTER} AND trip_date NOTNULL",
    )
    routes_by_period = _group_by_key(
        (period, tuple(route))
        for day, *route in trips
        for period in (f"{day:%Y-%m}", f"{day:%Y}", "all")
    )
    estimates_df = jobs.approx_distinct_routes(spark, any_dir, str(tmp_path))
    assert {
        period: (count, estimate)
        for period, count, estimate in collect_rows(estimates_df)
    } == {
        period: (len(routes), pytest.approx(len(set(routes)), rel=0.05, abs=2))
        for period, routes in routes_by_period.items()
    }
    sketches_df = spark.read.parquet(f"{tmp_path}/route_summaries")
    assert sketches_df.where(length("sketch") > 17_000).isEmpty()
    assert_same_table(estimate_distinct_routes(sketches_df), estimates_df)


def test_amount_quantiles_are_within_rank_error_bound(spark, any_dir):
    amounts_by_location = _group_by_key(
        parsed_trips(any_dir, "pu_location_id, total_amount", "isfinite(total_amount)")
    )
    rows = collect_rows(jobs.approx_amount_quantiles(spark, any_dir))
    assert {row[0]: row[1] for row in rows} == {
        location: len(values) for location, values in amounts_by_location.items()
    }
    for location, count, *estimates in rows:
        sorted_amounts = sorted(amounts_by_location[location])
        tolerance = 0.005 * count + 1
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(sorted_amounts, estimate) + 1
            max_rank = bisect_right(sorted_amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def _check_heavy_hitters(
    rows: list[tuple], exact_counts: dict[tuple, int], total: int
) -> None:
    estimates = {row[:3]: row[3] for row in rows}
    assert len(estimates) == len(rows) and all(row[4] == total for row in rows)
    assert {
        key for key, count in exact_counts.items() if count > 0.0004 * total
    } <= set(estimates)
    assert all(
        abs(estimate - exact_counts[key]) <= 0.0002 * total <= exact_counts[key]
        for key, estimate in estimates.items()
    )


def test_busiest_routes_include_all_heavy_hitters(spark, any_dir):
    exact_counts = Counter(
        parsed_trips(
            any_dir,
            "pu_location_id, do_location_id, ora_pu",
            f"{HAS_ROUTE_FILTER} AND ora_pu NOTNULL",
        )
    )
    _check_heavy_hitters(
        collect_rows(jobs.approx_busiest_routes(spark, any_dir)),
        exact_counts,
        exact_counts.total(),
    )


def test_busiest_routes_stay_accurate_beyond_sketch_capacity(spark):
    uniform = pmod(xxhash64("id"), lit(10**9)) / 10**9
    trips_df = spark.range(900_000, numPartitions=6).select(
        floor(exp(uniform * 25)).alias("pu_location_id"),
        lit(-1).alias("do_location_id"),
        lit("7:00").alias("time_pu"),
    )
    exact_counts = {
        (location, -1, 7): count
        for location, count in collect_rows(trips_df.groupBy("pu_location_id").count())
    }
    assert len(exact_counts) > 400_000
    _check_heavy_hitters(
        collect_rows(find_frequent_route_hours(trips_df)), exact_counts, 900_000
    )


def test_zone_sample_is_deterministic_with_expected_size_and_mean(
    spark, any_dir, tmp_path
):
    population_filter = "pu_location_id NOTNULL AND pu_borough NOTNULL AND pu_zone NOTNULL AND isfinite(total_amount)"
    population = parsed_trips(any_dir, "pu_zone, total_amount", population_filter)
    amounts_by_zone = _group_by_key(population)
    mart_df = jobs.sampled_zone_mart(spark, any_dir, str(tmp_path))
    rows = collect_rows(mart_df)
    assert {zone: (count, sample_size) for zone, count, sample_size, _ in rows} == {
        zone: (len(values), min(len(values), max(30, math.ceil(len(values) / 10))))
        for zone, values in amounts_by_zone.items()
    }
    within_tolerance = [
        abs(mean - np.mean(amounts_by_zone[z]))
        <= 4 * np.std(amounts_by_zone[z]) / math.sqrt(n) + 1e-9
        for z, _, n, mean in rows
    ]
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)
    sample_df = spark.read.parquet(f"{tmp_path}/sampled_trips").select(
        "pu_zone", "total_amount"
    )
    assert Counter(collect_rows(sample_df)) <= Counter(population)
    assert_same_table(jobs.sampled_zone_mart(spark, any_dir), mart_df)


@pytest.mark.parametrize("ranked_at_once", [1_000, 10])
def test_stratified_sample_selects_lowest_hashes_per_stratum(spark, ranked_at_once):
    stratum = least(col("id") % 9, lit(2))
    df = spark.range(60_000).select(
        stratum.alias("stratum"), xxhash64("id").alias("hash")
    )
    sample_df = stratified_sample(
        df, ["stratum"], lambda count: floor(count / 7), col("hash"), ranked_at_once
    )
    strata = _group_by_key(collect_rows(df))
    expected = [
        (key, row_hash, len(hashes))
        for key, hashes in strata.items()
        for row_hash in sorted(hashes)[: len(hashes) // 7]
    ]
    assert sorted(collect_rows(sample_df)) == sorted(expected)
