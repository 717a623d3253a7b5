"""CSV jobs: feed parsing and validation, file-to-file cleaning, and the hand-off round trip."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, posexplode, when

from farehouse.functions.numbers import parse_decimal
from farehouse.operators.projection import (
    with_columns_computed_once,
    create_local_df,
    union_all,
)
from farehouse.plans.etl.cleaning import clean_feeds
from farehouse.session import run_concurrently
from farehouse.sources.feed_csv import (
    DATE_PATTERN,
    DECIMAL_PATTERN,
    parse_valid_records,
    needs_validation,
    malformed_lines,
    read_csv_lines,
    read_data_lines,
    split_lines,
)
from farehouse.sources.handoff_csv import (
    SINKS,
    read_handoff,
    read_handoff_records,
    sink_path,
    write_handoff,
    write_routed,
)
from farehouse.sources.schemas import FEEDS, GREEN, INT, TEXT, YELLOW, build_schema
from farehouse.sources.tables import read_feed_lines, read_table, read_trips
from farehouse.sources.workspace import new_folder_path, store_table

# Any integer of up to 18 digits fits in a bigint.
_SMALL_INTEGER_PATTERN = r"\A-?\d{1,18}\z"
_TYPE_COUNT_COLUMNS = ("n_empty", "n_integer", "n_decimal", "n_date", "n_other")

_QUARANTINE_COLUMNS = (
    "line_id",
    "file_name",
    "line_no",
    "reason",
    "bad_field",
    "raw_line",
)


def clean_feed_lines(
    green_lines: DataFrame, yellow_lines: DataFrame, wrap_midnight: bool = False
) -> DataFrame:
    """Parse and clean the valid records in both feeds' CSV lines."""
    return clean_feeds(
        parse_valid_records(green_lines, GREEN),
        parse_valid_records(yellow_lines, YELLOW),
        wrap_midnight,
    )


def quarantine_lines(
    green_lines: DataFrame, yellow_lines: DataFrame, path: str
) -> DataFrame:
    """Overwrite the table at ``path`` with each malformed line, its source and reject reason, and return the table."""
    malformed = union_all(
        malformed_lines(lines, feed).select(
            lit(feed.name).alias("feed"), *_QUARANTINE_COLUMNS
        )
        for lines, feed in zip((green_lines, yellow_lines), FEEDS)
    )
    return store_table(malformed, path)


def clean_and_quarantine(
    green_lines: DataFrame, yellow_lines: DataFrame, folder: str
) -> DataFrame:
    """Write ``handoff/`` and ``quarantine/`` under ``folder`` from the CSV lines, and return the quarantine table."""
    write_quarantine = partial(
        quarantine_lines, green_lines, yellow_lines, f"{folder}/quarantine"
    )

    def write_cleaned() -> None:
        write_routed(clean_feed_lines(green_lines, yellow_lines), f"{folder}/handoff")

    quarantine, _ = run_concurrently(
        green_lines.sparkSession, (write_quarantine, write_cleaned)
    )
    return quarantine


def clean_feed_files(
    spark: SparkSession,
    green_path: str,
    yellow_path: str,
    folder: str,
    wrap_midnight: bool = False,
) -> DataFrame:
    """Like :func:`clean_and_quarantine`, but read the source CSV files. Only lines needing validation are numbered."""
    paths = green_path, yellow_path
    green, yellow = (read_data_lines(spark, path) for path in paths)
    write_routed(clean_feed_lines(green, yellow, wrap_midnight), f"{folder}/handoff")
    lines_to_validate = (
        read_csv_lines(spark, path, needs_validation(feed))
        for path, feed in zip(paths, FEEDS)
    )
    return quarantine_lines(*lines_to_validate, f"{folder}/quarantine")


def infer_field_types(green_lines: DataFrame, yellow_lines: DataFrame) -> DataFrame:
    """Count each field's values by type and infer the narrowest type that fits all of them."""
    values = union_all(
        split_lines(lines, feed).select(
            lit(feed.name).alias("feed"), posexplode("fields").alias("index", "value")
        )
        for lines, feed in zip((green_lines, yellow_lines), FEEDS)
    )
    # Add a null placeholder row per field so it appears in the result even if its feed has no usable lines.
    fields = [(feed.name, index) for feed in FEEDS for index in range(len(feed.schema))]
    values = union_all(
        [
            values,
            create_local_df(
                values.sparkSession, fields, build_schema(feed=TEXT, index=INT)
            ),
        ]
    )
    value = col("value")
    value_class = (
        when(value == "", "n_empty")
        .when(value.rlike(_SMALL_INTEGER_PATTERN), "n_integer")
        .when(value.rlike(DECIMAL_PATTERN), "n_decimal")
        .when(value.rlike(DATE_PATTERN) & value.try_cast("date").isNotNull(), "n_date")
        .when(value.isNotNull(), "n_other")
    )
    counts = (
        with_columns_computed_once(values, value_class=value_class)
        .groupBy("feed", (col("index") + 1).alias("field_no"))
        .agg(
            *(
                count_if(col("value_class") == name).alias(name)
                for name in _TYPE_COUNT_COLUMNS
            )
        )
    )
    _, n_integer, n_decimal, n_date, n_other = map(col, _TYPE_COUNT_COLUMNS)
    n_non_empty = n_integer + n_decimal + n_date + n_other
    return counts.withColumn(
        "inferred_type",
        when(n_non_empty == 0, "string")
        .when(n_integer == n_non_empty, "bigint")
        .when(n_integer + n_decimal == n_non_empty, "double")
        .when(n_date == n_non_empty, "date")
        .otherwise("string"),
    )


def green_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the green feed's CSV files into 29 typed fields."""
    return parse_valid_records(read_table(spark, data_dir, "green_lines"), GREEN)


def yellow_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the yellow feed's CSV files into 39 typed fields."""
    return parse_valid_records(read_table(spark, data_dir, "yellow_lines"), YELLOW)


def csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the malformed lines of both feeds so that the data providers can correct them."""
    output_dir = output_dir or new_folder_path(spark, "validation")
    return quarantine_lines(
        *read_feed_lines(spark, data_dir), f"{output_dir}/quarantine"
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV field's type from all its values, and count the values that force a wider type."""
    return infer_field_types(*read_feed_lines(spark, data_dir))


def etl_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the feeds' CSV lines, route them to the clean and reject CSV sinks, and return the written lines."""
    folder = f"{output_dir or new_folder_path(spark, 'cleaning')}/handoff"
    write_routed(clean_feed_lines(*read_feed_lines(spark, data_dir)), folder)
    return union_all(
        read_handoff_records(spark, sink_path(folder, sink)).select(
            lit(sink).alias("sink"), "csv_line"
        )
        for sink in SINKS
    )


def handoff_csv_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the hand-off trips as CSV and read them back, parsing the duration in minutes as a signed number."""
    path = f"{output_dir or new_folder_path(spark, 'export')}/trips_csv"
    write_handoff(read_trips(spark, data_dir), path)
    return read_handoff(spark, path).withColumn(
        "durata_viaggio_minuti", parse_decimal(col("durata_viaggio_minuti"))
    )
