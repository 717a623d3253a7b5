"""One entry point per mart. Each queries the stored star schema, exports a CSV and writes a run report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.plans.marts.batch import run_on_current_star
from farehouse.plans.marts.definitions import LEFT_MARTS, MARTS, Mart


def _run(
    spark: SparkSession, data_dir: str, output_dir: str | None, mart: Mart
) -> DataFrame:
    (run,) = run_on_current_star(spark, data_dir, output_dir, [mart])
    return run.result()


def dm1_trips_per_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mart 1: trip count per month name, aggregated across years."""
    return _run(spark, data_dir, output_dir, MARTS[1])


def dm2_mean_total_per_zone(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mart 2: mean total amount per pickup zone name."""
    return _run(spark, data_dir, output_dir, MARTS[2])


def dm3_mean_minutes_per_color(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mart 3: mean trip duration in minutes per taxi color."""
    return _run(spark, data_dir, output_dir, MARTS[3])


def dm4_mean_tip_per_payment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mart 4: mean tip per payment code."""
    return _run(spark, data_dir, output_dir, MARTS[4])


def dm5_trips_per_dropoff_borough(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mart 5: trip count per dropoff borough."""
    return _run(spark, data_dir, output_dir, MARTS[5])


def dm6_month_color_payment_zone(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mart 6: count and mean total amount of positive-duration trips per month name, color, payment code and zone."""
    return _run(spark, data_dir, output_dir, MARTS[6])


def dm1_trips_per_month_left(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mart 1 (left join) over positive-duration trips; those without a date form a null group."""
    return _run(spark, data_dir, output_dir, LEFT_MARTS[1])


def dm2_mean_total_per_zone_left(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mart 2 (left join) over positive-duration trips; those without a pickup zone form a null group."""
    return _run(spark, data_dir, output_dir, LEFT_MARTS[2])


def dm3_mean_minutes_per_color_left(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mart 3 (left join) over positive-duration trips; those without a color or trip type form a null group."""
    return _run(spark, data_dir, output_dir, LEFT_MARTS[3])


def dm4_mean_tip_per_payment_left(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mart 4 (left join) over positive-duration trips; those without a payment code form a null group."""
    return _run(spark, data_dir, output_dir, LEFT_MARTS[4])


def dm5_trips_per_dropoff_borough_left(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mart 5 (left join) over positive-duration trips; those without a dropoff zone form a null group."""
    return _run(spark, data_dir, output_dir, LEFT_MARTS[5])


def dm6_month_color_payment_zone_left(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mart 6 (left join), with null groups for trips that are unmatched in one or more of its four dimensions."""
    return _run(spark, data_dir, output_dir, LEFT_MARTS[6])
