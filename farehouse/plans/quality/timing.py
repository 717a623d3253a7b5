"""Trip timestamp correction and late-arriving data metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnotnull, lit, pmod, when

from farehouse.functions.clock import (
    SECONDS_PER_DAY,
    as_timestamp,
    build_timestamp,
    second_of_day,
)
from farehouse.functions.trips import ROUTE_COLUMNS, trip_month
from farehouse.operators.projection import with_columns_computed_once
from farehouse.operators.quantiles import cumulative_histogram, quantile
from farehouse.sources.tables import read_trips

# A record is on time if it is received no later than the day after its trip date.
EXPECTED_LAG_DAYS = 1


def with_trip_timestamps(trips: DataFrame) -> DataFrame:
    """Build pickup and dropoff timestamps for trips with a date and two valid times, handling midnight rollover."""
    trips_with_times = with_columns_computed_once(
        trips,
        pickup_clock=second_of_day(col("time_pu")),
        dropoff_clock=second_of_day(col("time_do")),
    ).dropna(subset=["trip_date", "pickup_clock", "dropoff_clock"])
    pickup = build_timestamp(col("trip_date"), col("pickup_clock"))
    elapsed = col("dropoff_clock") - col("pickup_clock")
    duration_seconds = pmod(elapsed, lit(SECONDS_PER_DAY)).cast("bigint")
    return trips_with_times.select(
        "taxicolor",
        *ROUTE_COLUMNS,
        as_timestamp(pickup).alias("pickup_at"),
        as_timestamp(pickup + duration_seconds).alias("dropoff_at"),
        (elapsed < 0).alias("overnight"),
        duration_seconds.alias("ride_seconds"),
    )


def summarise_arrival_lags(trips: DataFrame) -> DataFrame:
    """Count late and future-dated trips per month and color, with the exact p99 and maximum arrival lag."""
    lag_days = datediff(col("received_at").cast("date"), "trip_date")
    lags = trips.where(isnotnull("trip_date")).select(
        trip_month(), "taxicolor", lag_days.alias("lag")
    )
    lag, weight = col("lag"), col("weight")
    return (
        cumulative_histogram(lags, ["trip_month", "taxicolor"], "lag")
        .groupBy("trip_month", "taxicolor")
        .agg(
            F.sum(weight).alias("trips"),
            F.sum(when(lag < 0, weight).otherwise(0)).alias("future_dated"),
            F.sum(when(lag > EXPECTED_LAG_DAYS, weight).otherwise(0)).alias("late"),
            quantile("lag", 99).alias("p99_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )


def overnight_duration_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct trip timestamps and durations so that a ride crossing midnight does not count as almost a full day."""
    return with_trip_timestamps(read_trips(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival lag of trip records to determine how long a month must stay open for reloads."""
    return summarise_arrival_lags(read_trips(spark, data_dir))
