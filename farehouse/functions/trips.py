"""Key columns and column expressions shared by the jobs that process hand-off trips."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, trunc, when

from farehouse.functions.clock import SECONDS_PER_DAY, build_timestamp, second_of_day

# A route is an ordered pair of pickup and dropoff locations.
ROUTE_COLUMNS = ("pu_location_id", "do_location_id")

# Trips have no id, so these columns form their natural key, compared with null-safe equality.
TRIP_KEY_COLUMNS = (
    "vendorid",
    "taxicolor",
    "trip_date",
    "time_pu",
    "time_do",
    *ROUTE_COLUMNS,
)


def has_route() -> Column:
    """Return whether both location ids are non-null."""
    return col("pu_location_id").isNotNull() & col("do_location_id").isNotNull()


def trip_month() -> Column:
    """Return the first day of the trip's month, aliased as ``trip_month``."""
    return trunc("trip_date", "month").alias("trip_month")


def pickup_timestamp() -> Column:
    """Return the pickup time in epoch seconds, or null if the date is missing or the time is invalid."""
    return build_timestamp(col("trip_date"), second_of_day(col("time_pu")))


def ride_seconds() -> Column:
    """Return the trip duration in seconds, correcting the stored time difference, which is negative across midnight."""
    raw_duration = col("durata_viaggio_secondi")
    return when(raw_duration < 0, raw_duration + SECONDS_PER_DAY).otherwise(
        raw_duration
    )
