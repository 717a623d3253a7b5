"""Parsing of feed CSV files: one record per line, strict quoting, and per-field number and date formats.

Spark's CSV reader tolerates unescaped quotes and cannot report which field is invalid, so lines are split and
validated with built-in string functions. Each line is parsed independently, so no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import DataType

from farehouse.operators.lookup import lookup_join
from farehouse.operators.projection import with_columns_computed_once
from farehouse.sources.schemas import BIGINT, DATE, DOUBLE, FLAG, Feed
from farehouse.sources.workspace import materialize

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_BARE_TEXT = '[^",]*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|{_BARE_TEXT})'
_VALID_LINE_PATTERN = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT_PATTERN = rf'\G"?+((?<="){_QUOTED_TEXT}|{_BARE_TEXT})"?,'

_INTEGER_PATTERN = r"\A-?\d+\z"
DECIMAL_PATTERN = r"\A-?(?:\d++\.?\d*+|\.\d++)\z"
DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_TRUE_PATTERN = r"(?i)\A(?:Y|YES|TRUE|1)\z"

# For each validated type: its thousands separator, and the pattern a value must match once that is removed.
_FORMATS = {
    BIGINT: (".", _INTEGER_PATTERN),
    DOUBLE: (",", DECIMAL_PATTERN),
    DATE: ("", DATE_PATTERN),
}

# Common formats of those types that are guaranteed to be valid. Anything else needs full validation.
_FAST_PATH_PATTERNS = {
    BIGINT: r"-?\d[\d.]{0,17}+",
    DOUBLE: r"-?\d++\.?+\d*+",
    DATE: r"[1-9]\d{3}-(?!02-29|02-30)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|30)",
}


def split_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Drop header lines and add ``fields``, which is null if the quoting is malformed or the field count is wrong.

    Enclosing quotes are stripped from each field; embedded quotes remain escaped (doubled).
    """
    line = col("raw_line")
    fields = when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN),
        regexp_extract_all(concat(line, lit(",")), lit(_FIELD_CONTENT_PATTERN)),
    )
    tokenized_df = with_columns_computed_once(
        lines.where(col("line_no") > 1), fields=fields
    )
    return tokenized_df.withColumn(
        "fields", when(size("fields") == len(feed.schema), col("fields"))
    )


def _parse_field(position: int, data_type: DataType) -> Column:
    """Parse the field at ``position`` as ``data_type``, returning null if it is empty or invalid."""
    field_sql = f"get(fields, {position})"
    if data_type in _FORMATS:
        thousands_sep, pattern = _FORMATS[data_type]
        stripped_sql = f"replace({field_sql}, '{thousands_sep}')"
        return expr(
            f"if({stripped_sql} RLIKE r'{pattern}', try_cast({stripped_sql} AS {data_type.simpleString()}), NULL)"
        )
    if data_type == FLAG:
        return expr(f"nullif({field_sql}, '') RLIKE r'{_TRUE_PATTERN}'")
    return expr(f"""replace(nullif({field_sql}, ''), '""', '"')""")


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each data line into the feed's typed columns and add its validation result.

    ``reason`` is null for a well-formed line, ``shape`` for malformed quoting or a wrong field count, and ``value``
    for an invalid number or date, in which case ``bad_field`` names the first invalid field.
    """
    parsed_columns = {
        field.name: _parse_field(position, field.dataType)
        for position, field in enumerate(feed.schema)
    }
    error_clauses = (
        f"WHEN {field.name} IS NULL AND get(fields, {position}) != '' THEN '{field.name}'"
        for position, field in enumerate(feed.schema)
        if field.dataType in _FORMATS
    )
    bad_field = expr(f"CASE {' '.join(error_clauses)} END")
    reason = when(isnull("fields"), "shape").when(isnotnull("bad_field"), "value")
    parsed_df = with_columns_computed_once(
        with_columns_computed_once(split_lines(lines, feed), **parsed_columns),
        bad_field=bad_field,
    )
    return with_columns_computed_once(parsed_df, reason=reason).drop("fields")


def parse_valid_records(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return ``line_id`` and the typed columns for each well-formed line."""
    return (
        parse_lines(lines, feed)
        .where(isnull("reason"))
        .select("line_id", *feed.schema.names)
    )


def needs_validation(feed: Feed) -> Column:
    """Return a predicate that is false when one fast-path regex proves ``raw_line`` valid, as for nearly all lines."""
    field_patterns = {
        data_type: f'(?:{pattern}|"{pattern}"|)'
        for data_type, pattern in _FAST_PATH_PATTERNS.items()
    }
    record_pattern = ",".join(
        field_patterns.get(field.dataType, _FIELD) for field in feed.schema
    )
    return ~col("raw_line").rlike(rf"\A{record_pattern}\z")


def malformed_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the data lines rejected by :func:`parse_valid_records`, with ``reason`` and ``bad_field``."""
    parsed_df = parse_lines(lines.where(needs_validation(feed)), feed)
    return parsed_df.where(isnotnull("reason")).select(
        *lines.columns, "reason", "bad_field"
    )


def read_data_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines after each CSV file's header. ``line_no`` is a constant that only marks them as non-header."""
    # Lines never contain a carriage return, so using it as the delimiter reads each line as a single field.
    lines = (
        spark.read.schema("raw_line string")
        .options(header=True, sep="\r", quote="")
        .csv(path)
    )
    return lines.select(
        monotonically_increasing_id().alias("line_id"),
        lit(2).alias("line_no"),
        "raw_line",
    )


def read_csv_lines(
    spark: SparkSession, path: str, predicate: Column | bool = True
) -> DataFrame:
    """Read CSV lines matching ``predicate``: ``line_id``, ``file_name``, ``line_no`` (1 is the header), ``raw_line``.

    Large files are still split across tasks. A single scan keeps the matching lines and only counts the rest; the
    counts determine the starting line number of each file split.
    """
    lines = spark.read.text(path).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("raw_line"),
    )
    split_keys = ("file_name", "split_start")
    matched_line = when(lit(predicate), struct("line_id", "raw_line")).alias("kept")
    line_counts = lines.groupBy(*split_keys, matched_line).agg(
        F.min("line_id").alias("id"), count("*").alias("n")
    )
    # Split boundaries depend on the cores available at scan time, so materialize to split the files only once.
    line_counts = materialize(line_counts, "lines")
    split_stats = line_counts.groupBy(*split_keys).agg(
        F.min("id").alias("first_id"), F.sum("n").alias("n")
    )
    preceding_line_count = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("split_start")
    ) - col("n")
    split_offsets = split_stats.select(
        *split_keys, (preceding_line_count + 1 - col("first_id")).alias("shift")
    )
    return lookup_join(
        line_counts.where(isnotnull("kept")), split_offsets, split_keys
    ).select(
        "kept.line_id",
        "file_name",
        (col("kept.line_id") + col("shift")).alias("line_no"),
        "kept.raw_line",
    )
