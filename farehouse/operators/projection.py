"""Helpers for building and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, sequence, stack
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_COLUMNS_PER_STEP = 4
_COPIES_PER_CHUNK = 100_000


def with_columns_computed_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated once, regardless of downstream use.

    A plain projection has two problems. Catalyst's predicate pushdown inlines the projected expression once per
    reference. Codegen also puts many long expressions into one method, which the JVM will not JIT-compile beyond
    8,000 bytes. A generator that yields exactly one row per input row avoids both, if it takes few columns at a time.
    """
    temp_names = [f"_once_{name}" for name in columns]
    exprs = list(columns.values())
    for start in range(0, len(temp_names), _COLUMNS_PER_STEP):
        batch = slice(start, start + _COLUMNS_PER_STEP)
        rows = rows.select("*", stack(lit(1), *exprs[batch]).alias(*temp_names[batch]))
    return rows.withColumns(dict(zip(columns, map(col, temp_names)))).drop(*temp_names)


def repeat_rows(rows: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times. Copies are generated in chunks to keep arrays small."""
    chunks = rows.withColumn("_times", num_copies).where(col("_times") > 0)
    chunks = chunks.withColumn(
        "_made", explode(sequence(lit(0), col("_times") - 1, lit(_COPIES_PER_CHUNK)))
    )
    chunk_size = least(col("_times") - col("_made"), lit(_COPIES_PER_CHUNK))
    return chunks.withColumn("_copy", explode(sequence(lit(1), chunk_size))).select(
        *rows.columns
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames in order, matching columns by name and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows. Uses Arrow so that reading it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
