"""Feed monitoring for issues that row-level checks miss: daily volume anomalies and distribution drift."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    date_sub,
    dayofweek,
    explode,
    greatest,
    isnotnull,
    isnull,
    last,
    lit,
    percentile,
    sequence,
    sqrt,
    stack,
    struct,
    when,
    zeroifnull,
)

from farehouse.functions.clock import extract_hour, time_band
from farehouse.functions.numbers import parse_code
from farehouse.functions.trips import trip_month
from farehouse.operators.projection import with_columns_computed_once, union_all
from farehouse.sources.schemas import FEEDS
from farehouse.sources.tables import read_feeds, read_trips
from farehouse.sources.workspace import materialize, materialize_measured

# A day's baseline is the average of the same weekday over this many prior weeks.
BASELINE_WEEKS = 4

# A feed starts on its first day with at least two rows and this share of typical volume. Earlier trips are misdated.
MIN_ACTIVE_DAY_SHARE = 0.1

# A day is anomalous if its deviation exceeds both this share of the baseline and this many standard deviations.
ANOMALY_THRESHOLD_SHARE = 0.5
ANOMALY_THRESHOLD_SIGMAS = 3

# Exclusive lower bounds of the distance and fare bins; zero and negative values fall into an underflow bin.
DISTANCE_BIN_EDGES = (0, 1, 2, 5, 10)
FARE_BIN_EDGES = (0, 5, 10, 20, 50)


def _build_date_spine(counts: DataFrame, today: date | None) -> DataFrame:
    """Generate every ``trip_date`` from each ``feed``'s first active day through yesterday, including empty days."""
    typical_volumes = counts.groupBy("feed").agg(
        percentile("trips", 0.5, col("trips")).alias("typical")
    )
    is_active_day = col("trips") >= greatest(
        MIN_ACTIVE_DAY_SHARE * col("typical"), lit(2)
    )
    start_date = coalesce(
        F.min(when(is_active_day, col("trip_date"))), F.min("trip_date")
    )
    feed_starts = (
        counts.join(typical_volumes, "feed")
        .groupBy("feed")
        .agg(start_date.alias("first"))
    )
    yesterday = date_sub(lit(today).cast("date"), 1)
    days = explode(sequence("first", yesterday)).alias("trip_date")
    return feed_starts.where(col("first") <= yesterday).select("feed", days)


def check_daily_volumes(
    green: DataFrame, yellow: DataFrame, today: date | None = None
) -> DataFrame:
    """Compare each feed's daily row count with ``expected`` and label it ``short``, ``usual`` or ``surplus``.

    Covers every day from the feed's start up to but excluding ``today``, which defaults to the latest arrival date
    in either feed. The baseline uses the most recent non-empty days on the same weekday, so an outage of any length
    stays ``short`` and the recovery is not flagged as ``surplus``. Days without a baseline have a null status.
    """
    counts = union_all(
        df.groupBy(lit(feed.name).alias("feed"), "trip_date").agg(
            F.count("*").alias("trips"),
            F.max("received_at").cast("date").alias("last_arrival"),
        )
        for df, feed in zip((green, yellow), FEEDS)
    )
    counts, metrics = materialize_measured(
        counts, "daily-counts", today=F.max("last_arrival")
    )
    counts = counts.where(isnotnull("trip_date"))
    actual = col("trips")
    expected = col("expected")
    weekday = dayofweek("trip_date")
    baseline_window = Window.partitionBy("feed", weekday, isnull("trips")).orderBy(
        "trip_date"
    )
    preceding_window = (
        Window.partitionBy("feed", weekday)
        .orderBy("trip_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A count's standard deviation is about sqrt(mean), so low-volume feeds need a larger relative threshold.
    threshold = greatest(
        ANOMALY_THRESHOLD_SHARE * expected,
        ANOMALY_THRESHOLD_SIGMAS * sqrt(expected + 1),
    )
    status = (
        when(expected - actual > threshold, "short")
        .when(actual - expected > threshold, "surplus")
        .otherwise("usual")
    )
    return (
        _build_date_spine(counts, today or metrics["today"])
        .join(counts, ["feed", "trip_date"], "left")
        .withColumn(
            "level",
            avg("trips").over(baseline_window.rowsBetween(1 - BASELINE_WEEKS, 0)),
        )
        .withColumns(
            {
                "trips": zeroifnull("trips"),
                "expected": last("level", ignorenulls=True).over(preceding_window),
            }
        )
        .select(
            "feed",
            "trip_date",
            "trips",
            "expected",
            when(expected > 0, status).alias("status"),
        )
    )


def _bin_label(column_name: str, bin_edges: tuple[int, ...]) -> Column:
    labels = (
        when(col(column_name) > edge, f"above {edge}") for edge in reversed(bin_edges)
    )
    return coalesce(*labels, when(isnotnull(column_name), f"at most {bin_edges[0]}"))


def _monthly_value_counts(trips: DataFrame) -> DataFrame:
    """Count trips per month, monitored ``field`` and ``value`` (cast to string), including nulls."""
    monitored_fields = {
        **{
            name: col(name)
            for name in ("taxicolor", "vendorid", "passenger_count", "pu_borough")
        },
        "payment_type": parse_code(col("payment_type")),
        "fascia_pu": time_band(col("hour")),
        "trip_distance": _bin_label("trip_distance", DISTANCE_BIN_EDGES),
        "fare_amount": _bin_label("fare_amount", FARE_BIN_EDGES),
    }
    return (
        with_columns_computed_once(
            trips.where(isnotnull("trip_date")), hour=extract_hour(col("time_pu"))
        )
        .select(
            trip_month(),
            *(
                value.cast("string").alias(name)
                for name, value in monitored_fields.items()
            ),
        )
        .unpivot("trip_month", list(monitored_fields), "field", "value")
        .groupBy("trip_month", "field", "value")
        .agg(F.count("*").alias("trips"))
    )


def measure_monthly_drift(trips: DataFrame) -> DataFrame:
    """Measure each monitored field's distribution drift between consecutive calendar months that both have trips.

    ``drift`` is the total variation distance: the share of trips that would have to change value for the two
    distributions to match. ``top_value`` is the value whose share changed most, and ``top_shift`` is that change.
    """
    counts = materialize(_monthly_value_counts(trips), "value-counts")
    month = col("trip_month")
    count = col("trips")
    zero = lit(0).cast("bigint")
    # Emit each count twice: once for its own month and once as the next month's baseline.
    stacked = stack(lit(2), month, count, zero, add_months(month, 1), zero, count)
    stacked_counts = counts.select(
        "field", "value", stacked.alias("trip_month", "now", "before")
    )
    monthly_totals = stacked_counts.groupBy("trip_month", "field").agg(
        F.sum("now").alias("trips"), F.sum("before").alias("trips_before")
    )
    shift = col("shift")
    largest_shift = F.max(struct(F.abs(shift), shift, "value"))
    return (
        stacked_counts.groupBy("trip_month", "field", "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .join(
            monthly_totals.where((count > 0) & (col("trips_before") > 0)),
            ["trip_month", "field"],
        )
        .withColumn("shift", col("now") / count - col("before") / col("trips_before"))
        .groupBy("trip_month", "field", "trips", "trips_before")
        .agg(
            (F.sum(F.abs(shift)) / 2).alias("drift"),
            largest_shift["value"].alias("top_value"),
            largest_shift["shift"].alias("top_shift"),
        )
    )


def feed_volume_monitor(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Compare each feed's daily row counts with prior weeks to detect missing or duplicated files."""
    return check_daily_volumes(*read_feeds(spark, data_dir), today)


def field_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month drift in the marts' main fields to detect unannounced upstream changes."""
    return measure_monthly_drift(read_trips(spark, data_dir))
