"""Human-readable, spreadsheet-compatible CSV exports."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from farehouse.sources.files import Folder

# Preserve whitespace and escape quotes by doubling them. By default Spark trims values and escapes with a backslash.
CSV_WRITE_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def sort_stored_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort a stored table by ``columns`` ascending, nulls first. A single-file table is sorted without a shuffle."""
    if len(df.inputFiles()) == 1:
        return df.coalesce(1).sortWithinPartitions(*columns)
    return df.orderBy(*columns)


def export_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files that include a header. Sort order is preserved across the part files."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def write_report(
    spark: SparkSession,
    folder: str,
    file_name: str,
    header: Sequence[str],
    rows: Iterable[Sequence],
) -> None:
    """Write a small run report, such as timings, as a single CSV file."""
    buffer = io.StringIO()
    csv.writer(buffer).writerows([header, *rows])
    Folder(spark, folder).write(file_name, buffer.getvalue())
