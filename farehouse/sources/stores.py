"""Parquet tables that load deliveries incrementally and exactly once, even if a job is interrupted and rerun."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from farehouse.operators.projection import create_local_df
from farehouse.sources.files import Folder
from farehouse.sources.journal import Journal
from farehouse.sources.schemas import BIGINT, build_schema

MONTH, DAY = "trip_month", "trip_date"

# Spark's placeholder for a null value in a partition folder name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Takes the existing rows that a delivery may change and returns the rows that replace them.
MergeFn = Callable[[DataFrame], DataFrame]


def _collect_partition_folders(rows: DataFrame, partition: str) -> set[str]:
    """Return the partition folder names for ``rows``. The collect is bounded by the number of days or months."""
    dates = (
        rows.select(partition)
        .distinct()
        .select(col(partition).cast("string"))
        .collect()
    )
    return {f"{partition}={date or _NULL_PARTITION}" for (date,) in dates}


def _write_partitions(
    rows: DataFrame, path: str, columns: list[str], overwrite: str
) -> None:
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite
    ).partitionBy(*columns).parquet(path)


class _Table:
    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = str(path)
        self.schema = schema

    def deliveries(self) -> list[str]:
        """Return the names of the committed deliveries, oldest first."""
        return [entry.step for entry in Journal(self.spark, self.path).entries]

    def _scan(self, path: str, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", path)
            .parquet(*folders)
            .select(*self.schema.names)
        )

    def _read(self, path: str) -> DataFrame:
        return self._scan(path, [path] if Folder(self.spark, path).exists() else [])

    def _read_touched(
        self, path: str, partition: str, partition_values: DataFrame
    ) -> DataFrame:
        # Pass explicit paths instead of a partition filter so that Spark does not list files in other partitions.
        existing = set(Folder(self.spark, path).names())
        affected = (
            existing & _collect_partition_folders(partition_values, partition)
            if existing
            else ()
        )
        return self._scan(path, [f"{path}/{name}" for name in sorted(affected)])


class SnapshotTable(_Table):
    """An aggregate table that is fully rewritten by each delivery.

    Writes alternate between two folders: the new snapshot is written alongside the current one and replaces it
    atomically when the delivery is committed to the journal.
    """

    def _edition(self, version: int) -> str:
        return f"{self.path}/edition_{'ab'[version % 2]}"

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        version = len(Journal(self.spark, self.path).entries)
        return self._read(self._edition(version))

    def merge(self, delivery: str, merge_fn: MergeFn) -> None:
        """Rewrite the table by applying ``merge_fn`` to it, unless ``delivery`` is already committed."""
        journal = Journal(self.spark, self.path)
        if delivery not in journal:
            version = len(journal.entries)
            merged = merge_fn(self._read(self._edition(version))).select(
                *self.schema.names
            )
            merged.write.mode("overwrite").parquet(self._edition(version + 1))
            journal.record(delivery)


class DatePartitionedTable(_Table):
    """A large table partitioned by month or day under ``current/``; a delivery rewrites only affected partitions.

    New partitions are written once to a staging folder and renamed into place after the delivery is committed to the
    journal. If a job is interrupted between renames, the next read or merge completes them. Superseded partitions are
    moved to ``replaced/``, which is never read.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition: str = MONTH
    ) -> None:
        super().__init__(spark, path, schema)
        self._partition = partition
        self._current = f"{path}/current"

    def read(self) -> DataFrame:
        """Read the table as of the last committed delivery."""
        self._swap_in(Journal(self.spark, self.path))
        return self._read(self._current)

    def merge(self, delivery: str, rows: DataFrame, merge_fn: MergeFn) -> None:
        """Rewrite the partitions affected by ``rows`` using ``merge_fn``, unless ``delivery`` is already committed."""
        journal = Journal(self.spark, self.path)
        self._swap_in(journal)
        if delivery not in journal:
            merged = merge_fn(
                self._read_touched(self._current, self._partition, rows)
            ).select(*self.schema.names)
            # Rebalance to avoid small files and to split large partitions across tasks.
            rebalanced = merged.hint("rebalance", self._partition)
            _write_partitions(
                rebalanced,
                f"{self.path}/staged/{journal.next_number}",
                [self._partition],
                "static",
            )
            journal.record(delivery)
            self._swap_in(journal)

    def _swap_in(self, journal: Journal) -> None:
        commit_number = journal.next_number - 1
        current = Folder(self.spark, self._current)
        staged = Folder(self.spark, f"{self.path}/staged/{commit_number}")
        existing = set(current.names())
        for name in staged.names():
            if name.startswith(f"{self._partition}="):
                if name in existing:
                    current.move(name, f"{self.path}/replaced/{commit_number}/{name}")
                staged.move(name, f"{self._current}/{name}")


class BatchTable(_Table):
    """An append-only streaming sink, partitioned as ``<partition>=.../batch=...``.

    Appends are idempotent: a micro-batch that is replayed after a restart overwrites its own partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition: str = DAY
    ) -> None:
        super().__init__(spark, path, build_schema(*schema, batch=BIGINT))
        self._partition = partition

    def read(self) -> DataFrame:
        """Read all stored rows."""
        return self._read(self.path).drop("batch")

    def read_earlier(self, batch_id: int, partition_values: DataFrame) -> DataFrame:
        """Read the micro-batches before ``batch_id``, scanning only the partitions present in ``partition_values``."""
        rows = self._read_touched(self.path, self._partition, partition_values)
        return rows.where(col("batch") < batch_id).drop("batch")

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows of one micro-batch."""
        rows = rows.withColumn("batch", lit(batch_id)).select(*self.schema.names)
        _write_partitions(rows, self.path, [self._partition, "batch"], "dynamic")
