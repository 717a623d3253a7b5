"""Data profiling: feed column statistics, string length overflows and conflicting calendar attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    row_number,
    stack,
    unix_date,
    when,
)

from farehouse.functions.numbers import is_finite
from farehouse.operators.projection import create_local_df, union_all
from farehouse.plans.star.model import DATE as DATE_DIMENSION
from farehouse.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    FEEDS,
    FLAG,
    HANDOFF_SCHEMA,
    INT,
    TEXT,
    Feed,
    build_schema,
)
from farehouse.sources.tables import read_feeds, read_trips
from farehouse.sources.workspace import materialize

# String column widths, in characters, declared by the hand-off layout. The file does not enforce them.
DECLARED_WIDTHS = {
    "taxicolor": 5,
    "pu_borough": 9,
    "do_borough": 9,
    "pu_zone": 33,
    "do_zone": 33,
}

_FIELDS_SCHEMA = build_schema(position=INT, column_name=TEXT, is_number=FLAG)


def _unpivot_fields(df: DataFrame, feed: Feed) -> DataFrame:
    """Unpivot each field into a row with its position and its exact value in a bigint, double or string column."""
    stack_args = []
    typed_nulls = {
        data_type: lit(None).cast(data_type) for data_type in (BIGINT, DOUBLE, TEXT)
    }
    for position, field in enumerate(feed.schema):
        if field.dataType in typed_nulls:
            typed_value = {field.dataType: col(field.name)}
        else:
            typed_value = {
                BIGINT: (
                    unix_date(field.name) if field.dataType == DATE else col(field.name)
                ).cast(BIGINT)
            }
        stack_args += [lit(position), *(typed_nulls | typed_value).values()]
    return df.select(
        stack(lit(len(feed.schema)), *stack_args).alias(
            "position", "whole", "real", "text"
        )
    )


def profile_feed(df: DataFrame, feed: Feed) -> DataFrame:
    """Compute each field's row, null and exact distinct counts, finite numeric range and maximum string length.

    The feed is scanned once. Values are counted before the shuffle, and all statistics derive from those counts.
    """
    is_null = isnull("whole") & isnull("real") & isnull("text")
    numeric_value = coalesce(
        col("whole").cast(DOUBLE), when(is_finite(col("real")), col("real"))
    )
    stats = (
        _unpivot_fields(df, feed)
        .groupBy("position", "whole", "real", "text")
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(is_null, col("count"))).alias("n_null"),
            count_if(~is_null).alias("n_distinct"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            F.max(length("text")).alias("max_length"),
        )
    )
    fields = [
        (position, field.name, field.dataType in (BIGINT, DOUBLE))
        for position, field in enumerate(feed.schema)
    ]
    return (
        create_local_df(df.sparkSession, fields, _FIELDS_SCHEMA)
        .join(stats, "position", "left")
        .select(
            lit(feed.name).alias("feed"),
            "column_name",
            *(
                coalesce(name, lit(0)).alias(name)
                for name in ("n_rows", "n_null", "n_distinct")
            ),
            *(
                when(col("is_number"), col(name)).alias(name)
                for name in ("min_number", "max_number")
            ),
            "max_length",
        )
    )


def find_overflows(trips: DataFrame) -> DataFrame:
    """Find distinct strings that exceed their declared width and count the values that would collide if truncated."""
    width = create_map(
        *(lit(item) for entry in DECLARED_WIDTHS.items() for item in entry)
    )[col("column_name")]
    counts = (
        trips.unpivot([], list(DECLARED_WIDTHS), "column_name", "full_value")
        .groupBy("column_name", "full_value")
        .agg(count("*").alias("trips"))
    )
    values = materialize(counts, "texts").withColumn(
        "cut_value", left("full_value", width)
    )
    collision_counts = values.groupBy("column_name", "cut_value").agg(
        count("*").alias("merged_values")
    )
    return (
        values.where(length("full_value") > width)
        .join(collision_counts, ["column_name", "cut_value"])
        .select("column_name", "full_value", "cut_value", "trips", "merged_values")
    )


def find_calendar_conflicts(trips: DataFrame) -> DataFrame:
    """List conflicting calendar attribute values per date and flag the one that the date dimension keeps."""
    attributes = list(DATE_DIMENSION.attributes.values())
    numeric_attributes = [
        name for name in attributes if HANDOFF_SCHEMA[name].dataType == BIGINT
    ]
    numeric_value = when(
        col("attribute").isin(numeric_attributes),
        col("attribute_value").try_cast(BIGINT),
    )
    window = Window.partitionBy("trip_date", "attribute")
    return (
        trips.where(isnotnull("trip_date"))
        .groupBy("trip_date", *attributes)
        .count()
        .withColumns({name: col(name).cast(TEXT) for name in numeric_attributes})
        .unpivot(["trip_date", "count"], attributes, "attribute", "attribute_value")
        .where(isnotnull("attribute_value"))
        .groupBy("trip_date", "attribute", "attribute_value")
        .agg(F.sum("count").alias("trips"))
        .withColumn(
            "chosen",
            row_number().over(window.orderBy(numeric_value, "attribute_value")) == 1,
        )
        .withColumn("rivals", count("*").over(window))
        .where(col("rivals") > 1)
        .drop("rivals")
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both feeds ahead of a load."""
    return union_all(
        profile_feed(df, feed) for df, feed in zip(read_feeds(spark, data_dir), FEEDS)
    )


def declared_length_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the colors, boroughs and zones that would be truncated if a consumer enforced the declared widths."""
    return find_overflows(read_trips(spark, data_dir))


def calendar_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates with conflicting values for a calendar attribute."""
    return find_calendar_conflicts(read_trips(spark, data_dir))
