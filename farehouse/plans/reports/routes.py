"""Route reports: busiest routes, duration percentiles and fare outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, row_number, when

from farehouse.functions.numbers import is_finite
from farehouse.functions.trips import ROUTE_COLUMNS, has_route, ride_seconds, trip_month
from farehouse.operators.lookup import lookup_join
from farehouse.operators.quantiles import cumulative_histogram, log_bucket, quantiles
from farehouse.sources.tables import read_trips
from farehouse.sources.workspace import materialize

# A fare is an outlier if it is more than this many IQRs outside the quartiles, allowing for floating-point error.
IQR_MULTIPLIER = 3
_EPSILON = 1e-6


def find_top_routes(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's busiest routes with their share of its trips, breaking ties by lowest location ids.

    The monthly total is joined after ranking rather than computed in the window, so Spark can limit the ranking to
    ``top_n`` rows per task before the shuffle. Both use materialized subtotals, so the trips are scanned once.
    """
    by_month_and_route = trips.where(has_route() & isnotnull("trip_date")).groupBy(
        trip_month(), *ROUTE_COLUMNS
    )
    route_totals = materialize(
        by_month_and_route.agg(
            count("*").alias("trips"), F.sum("total_amount").alias("revenue")
        ),
        "routes",
    )
    rank_window = Window.partitionBy("trip_month").orderBy(
        desc("trips"), *ROUTE_COLUMNS
    )
    share = col("trips") / col("month_trips")
    return (
        route_totals.withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .join(
            route_totals.groupBy("trip_month").agg(F.sum("trips").alias("month_trips")),
            "trip_month",
        )
        .select(
            "trip_month",
            "place",
            *ROUTE_COLUMNS,
            "trips",
            share.alias("month_share"),
            "revenue",
        )
    )


def compute_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the trip count and exact p50, p90 and p99 duration in seconds per route, for positive durations.

    Duration is the difference of two times of day, so even the busiest route has at most a day's worth of distinct values.
    """
    durations = (
        trips.where(has_route())
        .select(*ROUTE_COLUMNS, ride_seconds().alias("seconds"))
        .where(col("seconds") > 0)
    )
    percentiles = quantiles(
        "seconds", {"p50_seconds": 50, "p90_seconds": 90, "p99_seconds": 99}
    )
    histogram = cumulative_histogram(durations, ROUTE_COLUMNS, "seconds")
    return histogram.groupBy(*ROUTE_COLUMNS).agg(
        F.sum("weight").alias("trips"), *percentiles
    )


def find_fare_outliers(trips: DataFrame) -> DataFrame:
    """Return trips whose fare is an IQR outlier, based on the exact quartiles of their route."""
    fare = col("fare_amount")
    q1 = col("q1")
    q3 = col("q3")
    valid_trips = trips.where(has_route() & (fare > 0) & is_finite(fare))
    quartiles = (
        cumulative_histogram(
            valid_trips, ROUTE_COLUMNS, "fare_amount", block=log_bucket(fare)
        )
        .groupBy(*ROUTE_COLUMNS)
        .agg(*quantiles("fare_amount", {"q1": 25, "q3": 75}))
    )
    margin = IQR_MULTIPLIER * (q3 - q1)
    outlier_side = when(fare - (q3 + margin) > _EPSILON, "high").when(
        (q1 - margin) - fare > _EPSILON, "low"
    )
    return (
        lookup_join(valid_trips, quartiles, ROUTE_COLUMNS)
        .select(
            "trip_date",
            "time_pu",
            "vendorid",
            *ROUTE_COLUMNS,
            fare,
            q1,
            q3,
            outlier_side.alias("side"),
        )
        .where(isnotnull("side"))
    )


def top_routes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten busiest routes of every month."""
    return find_top_routes(read_trips(spark, data_dir))


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the median, p90 and p99 trip duration for every route."""
    return compute_duration_percentiles(read_trips(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips whose fare is an outlier for their route."""
    return find_fare_outliers(read_trips(spark, data_dir))
