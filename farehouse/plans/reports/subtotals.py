"""Rollups, cubes and cross-tabulations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    grouping,
    grouping_id,
    isnotnull,
    month,
    quarter,
    sort_array,
    try_divide,
    when,
    year,
)

from farehouse.functions.calendar import weekday
from farehouse.functions.clock import extract_hour, time_band
from farehouse.functions.numbers import is_finite, parse_code
from farehouse.functions.trips import ROUTE_COLUMNS, trip_month
from farehouse.operators.projection import with_columns_computed_once, union_all
from farehouse.sources.tables import read_trips, read_zones

CUBE_AXES = ("taxicolor", "trip_type", "vendorid", "pu_borough")

# Payment type codes used by the source feeds.
PAYMENT_CODES = {"card": 1, "cash": 2, "no_charge": 3, "dispute": 4}


def calendar_rollup(trips: DataFrame) -> DataFrame:
    """Roll up count, passengers, distance and revenue of dated trips by day, month, quarter, year and grand total."""
    daily_totals = (
        trips.where(isnotnull("trip_date"))
        .groupBy("trip_date")
        .agg(
            count("*").alias("trips"),
            F.sum("passenger_count").alias("passengers"),
            F.sum("trip_distance").alias("distance"),
            F.sum("total_amount").alias("revenue"),
        )
    )
    measure_columns = daily_totals.columns[1:]
    date_parts = {
        "anno": year,
        "trimestre": quarter,
        "mese": month,
        "giorno_mese": dayofmonth,
    }
    grain = (
        when(grouping("giorno_mese") == 0, "day")
        .when(grouping("mese") == 0, "month")
        .when(grouping("trimestre") == 0, "quarter")
        .when(grouping("anno") == 0, "year")
        .otherwise("all")
    )
    # A rollup of empty input has no rows, so add a null-date, zero-trip placeholder to guarantee the grand total row.
    placeholder = trips.sparkSession.range(1, numPartitions=1).toDF("trips")
    return (
        union_all([daily_totals, placeholder])
        .withColumns(
            {
                name: extract_part("trip_date")
                for name, extract_part in date_parts.items()
            }
        )
        .rollup(*date_parts)
        .agg(
            grain.alias("grain"), *(F.sum(name).alias(name) for name in measure_columns)
        )
        .where((col("trips") > 0) | (col("grain") == "all"))
        .select("grain", *date_parts, *measure_columns)
    )


def cube_subtotals(trips: DataFrame) -> DataFrame:
    """Compute trips, revenue, mean total amount and exact distinct routes for every subset of ``CUBE_AXES``.

    Trips are pre-aggregated per route before the cube's 16x row expansion. ``rolled_up`` is the grouping id: one bit
    is set for each axis that is aggregated over, with the first axis as the most significant bit.
    """
    route_totals = trips.groupBy(*CUBE_AXES, *ROUTE_COLUMNS).agg(
        count("*").alias("trips"),
        F.sum("total_amount").alias("revenue"),
        count("total_amount").alias("totals"),
    )
    sums = [F.sum(name).alias(name) for name in ("trips", "revenue", "totals")]
    return (
        route_totals.cube(*CUBE_AXES)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *sums,
            count_distinct(*ROUTE_COLUMNS).alias("routes"),
        )
        .withColumn("mean_total", try_divide("revenue", "totals"))
        .select("rolled_up", *CUBE_AXES, "trips", "revenue", "mean_total", "routes")
    )


def demand_by_weekday_and_band(trips: DataFrame) -> DataFrame:
    """Compute trip count, share of borough trips and mean total amount per pickup borough, weekday and time band."""
    share = col("trips") / F.sum("trips").over(Window.partitionBy("pu_borough"))
    return (
        with_columns_computed_once(trips, hour=extract_hour(col("time_pu")))
        .groupBy(
            "pu_borough",
            weekday(col("trip_date")).alias("giorno_settimana"),
            time_band(col("hour")).alias("fascia_pu"),
        )
        .agg(count("*").alias("trips"), avg("total_amount").alias("mean_total"))
        .select(
            "pu_borough",
            "giorno_settimana",
            "fascia_pu",
            "trips",
            share.alias("borough_share"),
            "mean_total",
        )
    )


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trips, revenue, mean distance and reverse-direction trips per borough pair, using the zone lookup."""
    flows = trips.groupBy(*ROUTE_COLUMNS).agg(
        count("*").alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("trip_distance").alias("distance"),
        count("trip_distance").alias("distances"),
    )
    for location_column, borough_column in zip(
        ROUTE_COLUMNS, ("from_borough", "to_borough")
    ):
        flows = flows.join(
            zones.select("locationid", "borough").toDF(location_column, borough_column),
            location_column,
            "left",
        )
    origin = col("from_borough")
    destination = col("to_borough")
    bidirectional_trips = F.sum("trips").over(
        Window.partitionBy(sort_array(array(origin, destination)))
    )
    return (
        flows.groupBy(origin, destination)
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("revenue").alias("revenue"),
            try_divide(F.sum("distance"), F.sum("distances")).alias("mean_distance"),
        )
        .withColumn(
            "return_trips",
            bidirectional_trips
            - when(origin.eqNullSafe(destination), 0).otherwise(col("trips")),
        )
    )


def score_vendors(trips: DataFrame) -> DataFrame:
    """Compute market share, revenue, mean passengers and store-and-forward rate per month and vendor."""
    share = col("trips") / F.sum("trips").over(Window.partitionBy("trip_month"))
    measures = {
        "revenue": F.sum("total_amount"),
        "mean_passengers": avg("passenger_count"),
        "forwarded_share": avg((col("store_and_fwd_flag") == "Y").cast("int")),
    }
    return (
        trips.groupBy(trip_month(), "vendorid")
        .agg(
            count("*").alias("trips"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select(
            "trip_month", "vendorid", "trips", share.alias("market_share"), *measures
        )
    )


def payment_mix(trips: DataFrame) -> DataFrame:
    """Compute trip counts by payment type and the card tip-to-fare ratio per pickup location."""
    code = col("code")
    fare = col("fare_amount")
    tip = col("tip_amount")
    is_valid_card_payment = (
        (code == PAYMENT_CODES["card"]) & is_finite(fare) & (fare > 0) & is_finite(tip)
    )
    return (
        with_columns_computed_once(trips, code=parse_code(col("payment_type")))
        .groupBy("pu_location_id")
        .agg(
            *(
                count_if(code == value).alias(f"{name}_trips")
                for name, value in PAYMENT_CODES.items()
            ),
            (count("*") - count_if(code.isin(*PAYMENT_CODES.values()))).alias(
                "other_trips"
            ),
            (
                F.sum(when(is_valid_card_payment, tip))
                / F.sum(when(is_valid_card_payment, fare))
            ).alias("card_tip_rate"),
        )
    )


def revenue_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips and revenue as a grand total and by year, quarter, month and day."""
    return calendar_rollup(read_trips(spark, data_dir))


def trip_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute every subtotal over color, trip type, vendor and pickup borough."""
    return cube_subtotals(read_trips(spark, data_dir))


def weekday_time_band_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each borough's demand by weekday and time band."""
    return demand_by_weekday_and_band(read_trips(spark, data_dir))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the borough origin-destination matrix, with trip counts in both directions."""
    return borough_flows(read_trips(spark, data_dir), read_zones(spark, data_dir))


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the meter vendors month by month."""
    return score_vendors(read_trips(spark, data_dir))


def payment_mix_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payment type breakdown and card tip rate for each pickup zone."""
    return payment_mix(read_trips(spark, data_dir))
