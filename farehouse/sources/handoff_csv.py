"""Readers and writers for the hand-off CSV, which the cleaning job writes and the star schema build reads.

It has 32 comma-separated fields, a header in every file, UTF-8 encoding and CRLF line endings.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    replace,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from farehouse.functions.numbers import format_decimal
from farehouse.functions.text import csv_field
from farehouse.operators.projection import (
    with_columns_computed_once,
    create_local_df,
    union_all,
)
from farehouse.sources.exports import CSV_WRITE_OPTIONS
from farehouse.sources.files import Folder, literal_path
from farehouse.sources.schemas import HANDOFF_SCHEMA, HEADER_ALIASES, TEXT, build_schema

CLEAN, REJECT = "clean", "reject"
SINKS = (CLEAN, REJECT)

# Maximum number of decimal places written for each column.
AMOUNT_DECIMALS = {
    "trip_distance": 3,
    "fare_amount": 2,
    "extra": 2,
    "mta_tax": 2,
    "tip_amount": 3,
    "tolls_amount": 3,
    "improvement_surcharge": 2,
    "total_amount": 3,
}
MINUTE_DECIMALS = 10

# Fields may contain line breaks, which makes files unsplittable; this keeps each file to about one input split.
ROWS_PER_FILE = 750_000


def create_handoff_writer(df: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer configured for the hand-off CSV format."""
    return df.write.mode("overwrite").options(
        **CSV_WRITE_OPTIONS,
        lineSep="\r\n",
        emptyValue="",
        maxRecordsPerFile=ROWS_PER_FILE,
        partitionOverwriteMode="static",
    )


def sink_path(folder: str, sink: str) -> str:
    """Return the path of the clean or reject partition in a hand-off folder."""
    return f"{folder}/sink={sink}"


def format_numbers(trips: DataFrame) -> DataFrame:
    """Format the amounts and minutes of cleaned trips as rounded strings for the CSV."""
    minutes = format_decimal(
        col("durata_viaggio_minuti"), MINUTE_DECIMALS, keep_one=True
    )
    amounts = {
        name: format_decimal(col(name), places)
        for name, places in AMOUNT_DECIMALS.items()
    }
    return with_columns_computed_once(
        trips, **amounts, durata_viaggio_minuti=replace(minutes, lit("."), lit(","))
    )


def write_handoff(trips: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the 32 hand-off columns of ``trips``, without rounding."""
    create_handoff_writer(trips.select(*HANDOFF_SCHEMA.names)).csv(path)


def write_routed(trips: DataFrame, folder: str) -> None:
    """Overwrite the clean and reject sinks with cleaned trips, in one pass and without a shuffle.

    Files are numbered in input partition order. An empty sink still gets a header-only file.
    """
    spark = trips.sparkSession
    create_handoff_writer(
        format_numbers(trips).select(*HANDOFF_SCHEMA.names, "sink")
    ).partitionBy("sink").csv(folder)
    for sink in SINKS:
        if not Folder(spark, sink_path(folder, sink)).names():
            write_handoff(trips.where(lit(False)), sink_path(folder, sink))


def _create_reader(
    spark: SparkSession, schema: StructType, multi_line: bool
) -> DataFrameReader:
    # With column pruning enabled, the parser would not detect records with too few or too many fields.
    strict_options = {"mode": "FAILFAST", "columnPruning": False}
    return spark.read.schema(schema).options(
        header=True, escape='"', multiLine=multi_line, **strict_options
    )


def read_handoff(
    spark: SparkSession,
    path: str,
    schema: StructType = HANDOFF_SCHEMA,
    multi_line: bool = True,
) -> DataFrame:
    """Read hand-off files whose header matches ``schema``. A header mismatch or malformed record fails the job.

    With ``multi_line``, fields may contain line breaks, but each file is read by a single task.
    """
    return (
        _create_reader(spark, schema, multi_line)
        .option("enforceSchema", False)
        .csv(path)
    )


class HeaderMismatch(NamedTuple):
    """A file whose header has missing or duplicate hand-off fields. Both field lists are comma-separated."""

    file_name: str
    missing_fields: str
    repeated_fields: str


def _group_files_by_layout(lines: DataFrame) -> dict[tuple[int, bool], list[str]]:
    """Group file URIs by header hash and by whether the file contains multi-line records.

    A record spans multiple lines if and only if its first line has an odd number of quotes. One row per file is
    collected to the driver, comparable to the file listing Spark keeps for any scan.
    """
    position = when(
        col("_metadata.file_block_start") == 0, monotonically_increasing_id()
    ).alias("place")
    has_unbalanced_quotes = regexp_count("value", lit('"')) % 2 == 1
    files = lines.select("_metadata.file_path", "value", position).groupBy("file_path")
    files = files.agg(
        min_by(xxhash64("value"), "place"), bool_or(has_unbalanced_quotes)
    )
    uris_by_layout = defaultdict(list)
    for uri, *layout in sorted(files.collect()):
        uris_by_layout[tuple(layout)].append(uri)
    return uris_by_layout


def read_handoff_by_header(
    spark: SparkSession, path: str
) -> tuple[DataFrame, list[HeaderMismatch]]:
    """Read hand-off files of any size and layout (e.g. from other tools) and return the rows and header mismatches.

    Columns are resolved by name from each file's header, ignoring order, case and extra columns. A file that lacks or
    duplicates any of the 32 columns is rejected entirely. Files without multi-line records are split across tasks.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    dfs = []
    mismatches = []
    uris_by_layout = _group_files_by_layout(lines)
    for (_, multi_line), uris in uris_by_layout.items():
        files = list(map(literal_path, uris))
        (header,) = csv.reader([spark.read.text(files[0]).first().value.lower()])
        names = [HEADER_ALIASES.get(name.strip(), name.strip()) for name in header]
        missing = ",".join(name for name in HANDOFF_SCHEMA.names if name not in names)
        repeated = ",".join(
            name for name in HANDOFF_SCHEMA.names if names.count(name) > 1
        )
        if missing or repeated:
            mismatches += [
                HeaderMismatch(unquote(uri), missing, repeated) for uri in uris
            ]
            continue
        fields = (
            (
                HANDOFF_SCHEMA[name]
                if name in HANDOFF_SCHEMA.names
                else StructField(str(i), TEXT)
            )
            for i, name in enumerate(names)
        )
        dfs.append(
            _create_reader(spark, build_schema(*fields), multi_line)
            .csv(files)
            .select(*HANDOFF_SCHEMA.names)
        )
    non_empty_paths = {
        urlsplit(uri).path for uris in uris_by_layout.values() for uri in uris
    }
    empty_file_uris = (
        uri for uri in lines.inputFiles() if urlsplit(uri).path not in non_empty_paths
    )
    mismatches += [
        HeaderMismatch(unquote(uri), ",".join(HANDOFF_SCHEMA.names), "")
        for uri in empty_file_uris
    ]
    return union_all(dfs or [create_local_df(spark, [], HANDOFF_SCHEMA)]), sorted(
        mismatches
    )


def read_large_handoff(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_handoff_by_header`, but raise ``ValueError`` if any file is rejected."""
    trips, mismatches = read_handoff_by_header(spark, path)
    if mismatches:
        raise ValueError(
            f"{len(mismatches)} files have no hand-off header; the first is {mismatches[0]}."
        )
    return trips


def read_handoff_records(spark: SparkSession, path: str) -> DataFrame:
    """Read hand-off data records as text (``csv_line``), one row per record even if it spans multiple lines."""
    raw_df = read_handoff(
        spark, path, build_schema(**dict.fromkeys(HANDOFF_SCHEMA.names, TEXT))
    )
    escaped_columns = {
        field.name: csv_field(col(field.name))
        for field in HANDOFF_SCHEMA
        if field.dataType == TEXT
    }
    line = array_join(array(*HANDOFF_SCHEMA.names), ",", null_replacement="")
    return with_columns_computed_once(raw_df, **escaped_columns).select(
        line.alias("csv_line")
    )
