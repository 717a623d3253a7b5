"""Fleet reports over time: peak concurrency, net flow per zone, shareable trips and wait times.

Trips are pre-aggregated per second or hour, and every window is partitioned by day, so window size stays bounded
regardless of trip volume or location skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    shiftright,
    stack,
    struct,
    when,
)

from farehouse.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    as_timestamp,
    extract_timestamp_hour,
)
from farehouse.functions.numbers import floor_to_multiple
from farehouse.functions.trips import (
    ROUTE_COLUMNS,
    has_route,
    pickup_timestamp,
    ride_seconds,
)
from farehouse.operators.projection import with_columns_computed_once
from farehouse.operators.quantiles import cumulative_histogram, quantile
from farehouse.operators.running import with_running_aggregate
from farehouse.sources.tables import read_trips
from farehouse.sources.workspace import materialize

# Two trips on the same route could share a cab if they start at most this many seconds apart.
SHARING_WINDOW_SECONDS = 300


def _with_pickup(trips: DataFrame) -> DataFrame:
    return with_columns_computed_once(trips, pickup=pickup_timestamp()).where(
        isnotnull("pickup")
    )


def _prepare_rides(trips: DataFrame) -> DataFrame:
    """Return trips with a positive duration under one day, with ``pickup`` and ``dropoff`` times in seconds."""
    rides = _with_pickup(trips.where(ride_seconds().between(1, SECONDS_PER_DAY - 1)))
    return rides.select(
        *ROUTE_COLUMNS, "pickup", (col("pickup") + ride_seconds()).alias("dropoff")
    )


def _count_trip_events(
    rides: DataFrame, pickup_at: Column, dropoff_at: Column
) -> DataFrame:
    """Count ``pickups`` and ``dropoffs`` per non-null ``location_id`` and event time ``at``."""
    events = stack(
        lit(2),
        "pu_location_id",
        pickup_at,
        lit(True),
        "do_location_id",
        dropoff_at,
        lit(False),
    )
    return (
        rides.select(events.alias("location_id", "at", "is_pickup"))
        .where(isnotnull("location_id"))
        .groupBy("location_id", "at")
        .agg(
            count_if(col("is_pickup")).alias("pickups"),
            count_if(~col("is_pickup")).alias("dropoffs"),
        )
    )


def compute_daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute each day's peak number of concurrent trips and the first second at which it occurs.

    Each trip emits +1 at pickup and -1 at dropoff. A trip that crosses midnight emits another +1 at midnight, so
    each day's running sum can be computed independently.
    """
    pickup = col("pickup")
    dropoff = col("dropoff")
    midnight = floor_to_multiple(dropoff, SECONDS_PER_DAY)
    deltas = stack(
        lit(3),
        pickup,
        lit(1),
        when(midnight > pickup, midnight),
        lit(1),
        dropoff,
        lit(-1),
    )
    peak = F.max(struct("under_way", (-col("at")).alias("earliness")))
    return (
        _prepare_rides(trips)
        .select(deltas.alias("at", "step"))
        .where(isnotnull("at"))
        .groupBy("at")
        .agg(F.sum("step").alias("step"))
        .withColumn("service_date", as_timestamp(col("at")).cast("date"))
        .withColumn(
            "under_way",
            F.sum("step").over(Window.partitionBy("service_date").orderBy("at")),
        )
        .where(col("under_way") > 0)
        .groupBy("service_date")
        .agg(
            peak["under_way"].alias("peak_trips"),
            as_timestamp(-peak["earliness"]).alias("peak_at"),
        )
    )


def compute_hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Compute dropoffs minus pickups per location and hour, with a running total since midnight."""
    hourly_counts = _count_trip_events(
        _prepare_rides(trips),
        floor_to_multiple(col("pickup"), SECONDS_PER_HOUR),
        floor_to_multiple(col("dropoff"), SECONDS_PER_HOUR),
    )
    net_flow = col("dropoffs") - col("pickups")
    daily_window = Window.partitionBy(
        "location_id", floor_to_multiple(col("at"), SECONDS_PER_DAY)
    ).orderBy("at")
    return hourly_counts.select(
        "location_id",
        as_timestamp(col("at")).alias("hour_start"),
        "pickups",
        "dropoffs",
        net_flow.alias("net"),
        F.sum(net_flow).over(daily_window).alias("day_balance"),
    )


def count_shareable_trips(trips: DataFrame) -> DataFrame:
    """Count total trips, shareable trips and shareable trip pairs per pickup location.

    Pairs are counted without being materialized: the number of trips in a time range is the difference of two running
    counts. Rows near midnight are replicated into the adjacent day's partition, where they only count as matches.
    """
    pickup = col("pickup")
    trip_count = col("count")
    day_buckets = array_distinct(
        array(
            floor_to_multiple(pickup - SHARING_WINDOW_SECONDS, SECONDS_PER_DAY),
            floor_to_multiple(pickup + SHARING_WINDOW_SECONDS, SECONDS_PER_DAY),
        )
    )
    route_day_window = Window.partitionBy(*ROUTE_COLUMNS, "day").orderBy(pickup)

    def cumulative_trip_count(offset: int) -> Column:
        return coalesce(
            F.sum(trip_count).over(
                route_day_window.rangeBetween(Window.unboundedPreceding, offset)
            ),
            lit(0),
        )

    match_count = col("until_last") - col("before_first") - 1
    earlier_match_count = col("before_now") - col("before_first")
    return (
        _with_pickup(trips.where(has_route()))
        .groupBy(*ROUTE_COLUMNS, pickup)
        .count()
        .withColumn("day", explode(day_buckets))
        .withColumns(
            {
                "before_first": cumulative_trip_count(-SHARING_WINDOW_SECONDS - 1),
                "before_now": cumulative_trip_count(-1),
                "until_last": cumulative_trip_count(SHARING_WINDOW_SECONDS),
            }
        )
        .where(col("day") == floor_to_multiple(pickup, SECONDS_PER_DAY))
        .groupBy("pu_location_id")
        .agg(
            F.sum(trip_count).alias("trips"),
            F.sum(when(match_count > 0, trip_count).otherwise(0)).alias("shareable"),
            F.sum(
                trip_count * earlier_match_count
                + shiftright(trip_count * (trip_count - 1), 1)
            ).alias("partner_pairs"),
        )
    )


def summarise_waits_after_dropoff(trips: DataFrame) -> DataFrame:
    """Per location and hour of day, return dropoffs, dropoffs with a later pickup there, and the exact median wait."""
    # Shift pickups back one second so that "strictly after a dropoff" becomes an inclusive comparison.
    event_counts = materialize(
        _count_trip_events(_prepare_rides(trips), col("pickup") - 1, col("dropoff")),
        "moments",
    ).withColumns(
        {"backwards": -col("at"), "pickup": when(col("pickups") > 0, col("at") + 1)}
    )
    wait_times = (
        with_running_aggregate(
            event_counts,
            ["location_id"],
            "backwards",
            floor_to_multiple(col("backwards"), SECONDS_PER_DAY),
            F.min,
            "pickup",
        )
        .where(col("dropoffs") > 0)
        .select(
            col("location_id").alias("do_location_id"),
            extract_timestamp_hour(col("at")).alias("dropoff_hour"),
            (col("running") - col("at")).alias("wait"),
            "dropoffs",
        )
    )
    return (
        cumulative_histogram(
            wait_times, ["do_location_id", "dropoff_hour"], "wait", weight="dropoffs"
        )
        .groupBy("do_location_id", "dropoff_hour")
        .agg(
            F.sum("weight").alias("dropoffs"),
            F.max("overall").alias("followed"),
            quantile("wait", 50).alias("median_wait_seconds"),
        )
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's peak number of concurrent trips, as a measure of the required fleet size."""
    return compute_daily_peak_concurrency(read_trips(spark, data_dir))


def zone_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly net flow per zone to show cab surpluses and shortages."""
    return compute_hourly_net_flow(read_trips(spark, data_dir))


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ride-sharing potential: trips on the same route that start within five minutes of each other."""
    return count_shareable_trips(read_trips(spark, data_dir))


def dropoff_to_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time from a dropoff to the next pickup in the same zone, by hour of day."""
    return summarise_waits_after_dropoff(read_trips(spark, data_dir))
