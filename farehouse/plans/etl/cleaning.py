"""Clean and union the green and yellow feeds, and route zero-duration trips to a reject output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, substring, when

from farehouse.functions.calendar import calendar_columns
from farehouse.functions.clock import SECONDS_PER_MINUTE, meter_seconds
from farehouse.functions.numbers import truncated
from farehouse.functions.text import flag_text, is_non_empty
from farehouse.functions.trips import ride_seconds, trip_month
from farehouse.operators.projection import union_all
from farehouse.sources.handoff_csv import CLEAN, REJECT, write_routed
from farehouse.sources.schemas import DOUBLE, FEEDS, HANDOFF_SCHEMA, Feed
from farehouse.sources.tables import read_feeds, read_table
from farehouse.sources.workspace import new_folder_path

TIME_WIDTH = len("HH:mm:ss")

_INTEGER_COLUMNS = ("passenger_count", "vendorid")
_CODE_COLUMNS = ("payment_type", "trip_type", "pu_location_id", "do_location_id")


def has_boroughs() -> Column:
    """Check that the pickup and drop-off boroughs are both non-empty. Cleaning drops all other rows."""
    return is_non_empty(col("pu_borough")) & is_non_empty(col("do_borough"))


def conform_feed(df: DataFrame, feed: Feed, wrap_midnight: bool = False) -> DataFrame:
    """Conform all rows of a feed to the 32-column hand-off schema and add each row's destination ``sink``.

    Existing calendar columns are kept; missing ones are derived from the trip date.
    """
    types = {
        feed.renames.get(field.name, field.name): field.dataType
        for field in feed.schema
    }

    def truncate_if_double(name: str) -> Column:
        return truncated(col(name)) if types[name] == DOUBLE else col(name)

    columns = {
        **{
            name: column
            for name, column in calendar_columns(col("trip_date")).items()
            if name not in types
        },
        **{name: truncate_if_double(name) for name in _INTEGER_COLUMNS},
        **{name: truncate_if_double(name).cast("string") for name in _CODE_COLUMNS},
        **{name: substring(name, 1, TIME_WIDTH) for name in ("time_pu", "time_do")},
        "store_and_fwd_flag": flag_text(col("store_and_fwd_flag")),
    }
    duration_seconds = col("durata_viaggio_secondi")
    return (
        df.withColumnsRenamed(dict(feed.renames))
        .withColumns(columns)
        .withColumn(
            "durata_viaggio_secondi",
            meter_seconds(col("time_do")) - meter_seconds(col("time_pu")),
        )
        .withColumn(
            "durata_viaggio_secondi",
            ride_seconds() if wrap_midnight else duration_seconds,
        )
        .withColumn("durata_viaggio_minuti", duration_seconds / SECONDS_PER_MINUTE)
        .select(
            *HANDOFF_SCHEMA.names,
            when(duration_seconds == 0, REJECT).otherwise(CLEAN).alias("sink"),
        )
    )


def clean_feeds(
    green: DataFrame, yellow: DataFrame, wrap_midnight: bool = False
) -> DataFrame:
    """Union both feeds, green first, dropping rows with a missing borough. Also supports streaming DataFrames.

    Duration is drop-off time minus pickup time, so it is negative for trips that cross midnight unless
    ``wrap_midnight`` adds a day. Only a duration of exactly zero is rejected; unparseable ones go to the clean sink.
    """
    feeds = zip((green, yellow), FEEDS)
    return union_all(
        conform_feed(df, feed, wrap_midnight).where(has_boroughs())
        for df, feed in feeds
    )


def count_cleaning_outcomes(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Count rows by cleaning outcome for each feed and month."""
    trips = union_all(
        conform_feed(df, feed).withColumn("feed", lit(feed.name))
        for df, feed in zip((green, yellow), FEEDS)
    )
    has_both_boroughs = has_boroughs()
    duration_seconds = col("durata_viaggio_secondi")
    is_clean = has_both_boroughs & (col("sink") == CLEAN)
    return trips.groupBy("feed", trip_month()).agg(
        count("*").alias("rows_read"),
        count_if(~has_both_boroughs).alias("no_borough"),
        count_if(has_both_boroughs & (col("sink") == REJECT)).alias("rejected"),
        count_if(is_clean).alias("clean"),
        count_if(is_clean & (duration_seconds < 0)).alias("clean_negative"),
        count_if(is_clean & duration_seconds.isNull()).alias("clean_no_duration"),
    )


def summarise_dates(trips: DataFrame) -> DataFrame:
    """Return one row per trip date with its trip count and all calendar attributes."""
    daily_counts = (
        trips.where(isnotnull("trip_date"))
        .groupBy("trip_date")
        .agg(count("*").alias("trips"))
    )
    return daily_counts.withColumns(calendar_columns(col("trip_date")))


def etl_clean_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean both typed feeds, write the clean and reject CSVs, and return the routed trips without rounding."""
    trips = clean_feeds(*read_feeds(spark, data_dir))
    write_routed(trips, f"{output_dir or new_folder_path(spark, 'cleaning')}/handoff")
    return trips


def etl_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the cleaning job's row counts (read, dropped, rejected and clean) per feed and month."""
    return count_cleaning_outcomes(*read_feeds(spark, data_dir))


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the green feed's dates with their calendar attributes, including those omitted from the hand-off file."""
    return summarise_dates(read_table(spark, data_dir, "green_trips"))
