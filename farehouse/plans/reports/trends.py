"""Monthly and daily demand trends per zone. Windows run on data pre-aggregated to one row per zone and period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, unix_date, year

from farehouse.functions.calendar import month_index
from farehouse.functions.trips import trip_month
from farehouse.sources.tables import read_trips

SMOOTHING_DAYS = (7, 28)


def _filter_dated_pickups(trips: DataFrame) -> DataFrame:
    return trips.where(isnotnull("trip_date") & isnotnull("pu_location_id"))


def count_daily_pickups(trips: DataFrame) -> DataFrame:
    """Count ``trips`` per pickup location and date, excluding rows where either is null."""
    return (
        _filter_dated_pickups(trips)
        .groupBy("pu_location_id", "trip_date")
        .agg(count("*").alias("trips"))
    )


def compute_monthly_growth(trips: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year trip growth and year-to-date revenue per location."""
    location_window = Window.partitionBy("pu_location_id").orderBy(
        month_index(col("trip_month"))
    )
    ytd_window = Window.partitionBy("pu_location_id", year("trip_month")).orderBy(
        "trip_month"
    )

    def growth_rate(lag_months: int) -> Column:
        return (
            col("trips")
            / F.sum("trips").over(
                location_window.rangeBetween(-lag_months, -lag_months)
            )
            - 1
        )

    return (
        _filter_dated_pickups(trips)
        .groupBy("pu_location_id", trip_month())
        .agg(count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
        .withColumns(
            {
                "month_growth": growth_rate(1),
                "year_growth": growth_rate(12),
                "revenue_ytd": F.sum("revenue").over(ytd_window),
            }
        )
        .drop("revenue")
    )


def compute_rolling_demand(trips: DataFrame) -> DataFrame:
    """Compute daily pickups per location with 7- and 28-calendar-day moving averages; missing days count as 0."""
    location_window = Window.partitionBy("pu_location_id").orderBy("day")
    moving_averages = {
        f"mean_{days}d": F.sum("trips").over(location_window.rangeBetween(1 - days, 0))
        / days
        for days in SMOOTHING_DAYS
    }
    return (
        count_daily_pickups(trips)
        .withColumn("day", unix_date("trip_date"))
        .withColumns(moving_averages)
        .drop("day")
    )


def zone_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month and year-over-year trip growth for each zone."""
    return compute_monthly_growth(read_trips(spark, data_dir))


def zone_rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report one- and four-week moving averages of each zone's daily pickups."""
    return compute_rolling_demand(read_trips(spark, data_dir))
