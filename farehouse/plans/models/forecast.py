"""Forecast each zone's daily pickups.

Most zones have too few trips to estimate their own trend, so the forecast is top-down: citywide volume is forecast
per week, then allocated by each zone's long-run share and day-of-week seasonality.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    explode,
    least,
    lit,
    percentile_approx,
    sequence,
    when,
)

from farehouse.functions.calendar import weekday
from farehouse.plans.reports.trends import count_daily_pickups
from farehouse.sources.tables import read_trips
from farehouse.sources.workspace import materialize

FORECAST_START_DATE = date(2022, 12, 1)
HORIZON_WEEKS = 4

_DAYS_PER_WEEK = 7
_LEVEL_DAYS = 4 * _DAYS_PER_WEEK
_YEAR_DAYS = 52 * _DAYS_PER_WEEK
_HALF_LIFE_DAYS = 180

# Shrinkage priors: the trip count at which a zone's weekly seasonality, or last year's seasonality, gets 50% weight.
_WEEKLY_SEASONALITY_PRIOR = 500.0
_YEARLY_SEASONALITY_PRIOR = 1_000.0


def _prepare_history(daily_counts: DataFrame, start_date: date) -> DataFrame:
    """Return rows before ``start_date`` with ``age``, outlier-capped ``trips`` and an exponentially decayed ``weight``."""
    p90_trips = percentile_approx("trips", 0.9).over(
        Window.partitionBy("pu_location_id")
    )
    return (
        daily_counts.where(col("trip_date") < start_date)
        .withColumns(
            {
                "age": datediff(lit(start_date), "trip_date"),
                "trips": least("trips", 3 * p90_trips),
            }
        )
        .withColumn("weight", col("trips") * F.pow(0.5, col("age") / _HALF_LIFE_DAYS))
    )


def _weekday_weights() -> Column:
    weight_exprs = (
        when(weekday(col("trip_date")) == day, col("weight"))
        for day in range(_DAYS_PER_WEEK)
    )
    return array(*(coalesce(F.sum(weight), lit(0.0)) for weight in weight_exprs))


def _forecast_city_demand(
    history: DataFrame, horizon_weeks: int
) -> tuple[list[float], list[float]]:
    """Return the citywide weekday weights and the forecast trip count for each week of the horizon.

    Each forecast is the average of the last four weeks, scaled by a seasonal factor from the same period last year.
    """

    def sum_four_week_trips(min_age: int) -> Column:
        in_window = col("age").between(min_age, min_age + _LEVEL_DAYS - 1)
        return coalesce(F.sum(when(in_window, col("trips"))), lit(0))

    seasonal_total_exprs = (
        sum_four_week_trips(
            _YEAR_DAYS - week * _DAYS_PER_WEEK - (_LEVEL_DAYS + _DAYS_PER_WEEK) // 2
        )
        for week in range(horizon_weeks)
    )
    weights, recent_total, prior_year_total, *seasonal_totals = history.agg(
        _weekday_weights(),
        sum_four_week_trips(1),
        sum_four_week_trips(_YEAR_DAYS + 1),
        *seasonal_total_exprs,
    ).first()
    seasonal_factors = [
        (
            (total + _YEARLY_SEASONALITY_PRIOR)
            / (prior_year_total + _YEARLY_SEASONALITY_PRIOR)
            if prior_year_total and total
            else 1.0
        )
        for total in seasonal_totals
    ]
    return weights, [
        recent_total * _DAYS_PER_WEEK / _LEVEL_DAYS * factor
        for factor in seasonal_factors
    ]


def forecast_demand(
    trips: DataFrame,
    start_date: date = FORECAST_START_DATE,
    horizon_weeks: int = HORIZON_WEEKS,
) -> DataFrame:
    """Return forecast and actual daily pickups from ``start_date`` onwards for each location with history.

    The forecast uses only trips dated before ``start_date``.
    """
    daily_counts = materialize(count_daily_pickups(trips), "daily")
    history = _prepare_history(daily_counts, start_date)
    city_weekday_weights, city_weekly_forecast = _forecast_city_demand(
        history, horizon_weeks
    )
    city_total_weight = sum(city_weekday_weights) or 1.0

    day_of_week = weekday(col("trip_date"))
    week_index = (datediff("trip_date", lit(start_date)) / _DAYS_PER_WEEK).cast("int")
    city_weekday_share = lit(city_weekday_weights)[day_of_week] / city_total_weight
    zone_weekday_share = (
        col("weights")[day_of_week] + _WEEKLY_SEASONALITY_PRIOR * city_weekday_share
    ) / (col("weight") + _WEEKLY_SEASONALITY_PRIOR)
    forecast_dates = sequence(
        lit(start_date), lit(start_date + timedelta(weeks=horizon_weeks, days=-1))
    )
    return (
        history.groupBy("pu_location_id")
        .agg(F.sum("weight").alias("weight"), _weekday_weights().alias("weights"))
        .withColumn("trip_date", explode(forecast_dates))
        .join(
            daily_counts.where(col("trip_date") >= start_date),
            ["pu_location_id", "trip_date"],
            "left",
        )
        .select(
            "pu_location_id",
            col("trip_date").alias("forecast_date"),
            coalesce("trips", lit(0)).alias("actual_trips"),
            (
                lit(city_weekly_forecast)[week_index]
                * col("weight")
                / city_total_weight
                * zone_weekday_share
            ).alias("predicted_trips"),
        )
    )


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_START_DATE
) -> DataFrame:
    """Forecast each zone's daily pickups for the four weeks starting at ``cutoff``."""
    return forecast_demand(read_trips(spark, data_dir), cutoff)
