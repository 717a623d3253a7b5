"""Helpers for running NumPy code on bounded-size slices in Spark tasks and materializing intermediate results."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from farehouse.sources.files import Folder
from farehouse.sources.workspace import (
    get_application_folder,
    materialize,
    materialize_measured,
)

# Bytes of text that NumPy processes at once. Its arrays use tens of times as much, regardless of Spark's batch size.
SLICE_BYTES = 2**20

# Fixed overhead that each row, even an empty one, counts toward the slice size.
_ROW_OVERHEAD_BYTES = 64

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipping, _shipped_to = threading.Lock(), set()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application, so it does not need to be installed there."""
    with _shipping:
        if spark.sparkContext.applicationId in _shipped_to:
            return
        package_dir = Path(__file__).parents[1]
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        folder = Folder(spark, get_application_folder(spark))
        name = f"{package_dir.name}-code.zip"
        folder.write(name, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri}/{name}")
        _shipped_to.add(spark.sparkContext.applicationId)


def iter_slices(column: pa.Array, size: int) -> Iterator[slice]:
    """Split a string, binary or list column into slices of about ``size`` bytes or elements, keeping all rows whole."""
    is_list = pa.types.is_list(column.type)
    lengths = (
        (pc.list_value_length if is_list else pc.binary_length)(column)
        .fill_null(0)
        .to_numpy()
    )
    slice_ids = np.cumsum(lengths.astype(np.int64) + _ROW_OVERHEAD_BYTES) // size
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(column)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def sliced_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column | str,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF, in slices sized by the first column."""
    ship_library(SparkSession.active())

    def apply_to_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(arrays[0], size):
                yield func(*(array[row_slice] for array in arrays))

    return arrow_udf(apply_to_slices, return_type)(*columns)


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    sizing_column: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``rows`` and return the resulting batches as a DataFrame."""

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[sizing_column], size):
                yield from func(batch[row_slice])

    return map_batches(rows, apply_to_slices, schema)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this package to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as each write in this context finishes, without waiting for garbage collection."""
    return _temporary_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to a few slices in this context. The JVM and Python each hold several copies of a batch."""
    return _temporary_conf(spark, _MAX_BATCH_BYTES_CONF, str(4 * SLICE_BYTES))


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize rows to shared storage so they survive executor loss, and clean up the upstream shuffle files."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return materialize(rows, label)


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize rows like :func:`stage` and also return the named aggregate metrics."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return materialize_measured(rows, label, **measures)
