"""Estimate each taxi color's tariff from its fares using ordinary least squares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    isnotnull,
    sqrt,
    var_pop,
    when,
)

from farehouse.functions.clock import SECONDS_PER_HOUR, SECONDS_PER_MINUTE
from farehouse.functions.trips import ride_seconds
from farehouse.sources.tables import read_trips

# Upper bounds for a plausible trip.
LONGEST_RIDE = 3 * SECONDS_PER_HOUR
FARTHEST_MILES = 100
HIGHEST_FARE = 500
MIN_TRIPS = 100

# Distance and duration are treated as collinear when their squared correlation is within this tolerance of 1.
_COLLINEARITY_TOLERANCE = 1e-12


def is_plausible_ride() -> Column:
    """Check that a ride's duration and distance are within plausible bounds."""
    distance = col("trip_distance")
    return (
        ride_seconds().between(1, LONGEST_RIDE)
        & (distance > 0)
        & (distance <= FARTHEST_MILES)
    )


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Fit a base fare, price per mile and price per minute to each color's plausible trips.

    A single aggregation computes the means and covariances, which give the coefficients and RMSE in closed form.
    These are null when there is no unique solution, because distance or duration is constant or the two are collinear.
    """
    miles = col("trip_distance")
    minutes = ride_seconds() / SECONDS_PER_MINUTE
    fare = col("fare_amount")
    var_miles = var_pop(miles)
    var_minutes = var_pop(minutes)
    cov_miles_minutes = covar_pop(miles, minutes)
    cov_miles_fare = covar_pop(miles, fare)
    cov_minutes_fare = covar_pop(minutes, fare)
    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    has_variance = (F.min(miles) < F.max(miles)) & (F.min(minutes) < F.max(minutes))
    divisor = when(
        has_variance
        & (determinant > _COLLINEARITY_TOLERANCE * var_miles * var_minutes),
        determinant,
    )
    per_mile = (
        cov_miles_fare * var_minutes - cov_minutes_fare * cov_miles_minutes
    ) / divisor
    per_minute = (
        cov_minutes_fare * var_miles - cov_miles_fare * cov_miles_minutes
    ) / divisor
    residual_variance = (
        var_pop(fare) - per_mile * cov_miles_fare - per_minute * cov_minutes_fare
    )
    return (
        trips.where(
            is_plausible_ride()
            & (fare > 0)
            & (fare <= HIGHEST_FARE)
            & isnotnull("taxicolor")
        )
        .groupBy("taxicolor")
        .agg(
            count("*").alias("trips"),
            (avg(fare) - per_mile * avg(miles) - per_minute * avg(minutes)).alias(
                "base_fare"
            ),
            per_mile.alias("per_mile"),
            per_minute.alias("per_minute"),
            sqrt(when(residual_variance < 0, 0.0).otherwise(residual_variance)).alias(
                "rmse"
            ),
        )
        .where(col("trips") >= MIN_TRIPS)
    )


def fare_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each color's base fare, price per mile and price per minute from its trips."""
    return fit_tariffs(read_trips(spark, data_dir))
