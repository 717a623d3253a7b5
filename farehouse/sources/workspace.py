"""The shared folder where jobs store intermediate tables and, by default, their output."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from farehouse.sources.files import Folder

# Paths of the intermediate tables materialized by this process. Only these are eligible for deletion.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="farehouse-")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without that setting."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _get_local_temp_folder()


def get_application_folder(spark: SparkSession) -> str:
    """Return this Spark application's subfolder of the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/farehouse/{spark.sparkContext.applicationId}"


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the application folder."""
    return f"{get_application_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def store_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and return the stored table."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str, owner: str | None = None) -> DataFrame:
    """Write rows to the shared folder and read them back.

    This computes them once, truncates their lineage, survives executor loss and gives the planner size statistics.
    With an ``owner``, the previous table with that owner and label is overwritten, which bounds a stream's disk usage.
    """
    spark = rows.sparkSession
    if owner is None:
        path = new_folder_path(spark, label)
    else:
        path = f"{get_application_folder(spark)}/{label}-{uuid.uuid5(uuid.NAMESPACE_URL, owner).hex}"
    table = store_table(rows, path)
    _MATERIALIZED_PATHS[table] = path
    return table


def delete_materialized(*tables: DataFrame) -> None:
    """Delete the files of tables returned by :func:`materialize`. The tables must not be read afterwards."""
    for table in tables:
        Folder(table.sparkSession, _MATERIALIZED_PATHS.pop(table)).remove()


def materialize_measured(
    rows: DataFrame, label: str, owner: str | None = None, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the named aggregate metrics observed during the write."""
    observation = Observation()
    observed = rows.observe(
        observation, *(column.alias(name) for name, column in measures.items())
    )
    return materialize(observed, label, owner), observation.get


def fingerprint_files(spark: SparkSession, *paths: str) -> str:
    """Return a metadata-only fingerprint that changes when a file under ``paths`` is added, removed or rewritten."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    count, digest = files.agg(
        F.count("*"), F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()
    return f"{count}-{digest}"
