"""Star schema storage: full builds, incremental loads and reads. See :mod:`farehouse.plans.star.layout`."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.types import StructType

from farehouse.plans.star.dimensions import (
    as_members,
    select_dimension_table,
    extract_members,
    merge_members,
)
from farehouse.plans.star.layout import (
    COMPACTION,
    WITHDRAWAL,
    StarManifest,
    load_folder,
    publish,
    table_folder,
)
from farehouse.plans.star.model import (
    DIMENSIONS,
    DROPOFF_TIME,
    DROPOFF_ZONE,
    FACT_TABLE,
    FACT_SCHEMA,
    MEASURES,
    PICKUP_TIME,
    PICKUP_ZONE,
    TRIP_ID_COLUMNS,
    Dimension,
    build_fact_rows,
    prepare_trips,
)
from farehouse.session import run_concurrently
from farehouse.sources.files import Folder
from farehouse.sources.journal import Journal
from farehouse.sources.tables import read_trips, table_path
from farehouse.sources.workspace import (
    get_application_folder,
    delete_materialized,
    fingerprint_files,
    materialize,
    new_folder_path,
    store_table,
)

FULL_BUILD = "full build"

# Table in each delivery's folder that holds the dimension members extracted from that delivery's trips.
DELIVERY_MEMBERS_TABLE = "members"

_BUILD_LOCK = Lock()
_log = logging.getLogger(__name__)


def _project_schema(schema: StructType, columns: Sequence[str] | None) -> StructType:
    return StructType([schema[name] for name in columns or schema.names])


@dataclass(frozen=True)
class Star:
    """A snapshot of a stored star schema, pinned on open to its fact loads and dimension version (``edition``)."""

    spark: SparkSession
    path: str
    loads: tuple[int, ...] = ()
    edition: int = 0

    @classmethod
    def open(cls, spark: SparkSession, path: str, as_of: str | None = None) -> Star:
        """Open the latest snapshot at ``path``, or the snapshot right after the delivery named ``as_of``.

        If another tool wrote the nine tables without a journal, they are read as plain Parquet.
        """
        journal = Journal(spark, path)
        if (
            journal.next_number == 0
            and as_of is None
            and Folder(spark, path).holds(FACT_TABLE)
        ):
            return ParquetStar(spark, str(path))
        if not journal.entries:
            raise FileNotFoundError(f"There is no finished star at {path}.")
        manifest = StarManifest(
            journal.entries_until(as_of) if as_of else journal.entries
        )
        return cls(spark, str(path), manifest.loads, manifest.edition)

    def fact(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Read the fact table across all loads, optionally selecting only ``columns``."""
        return self._read(FACT_TABLE, _project_schema(FACT_SCHEMA, columns))

    def dimension(
        self, dimension: Dimension, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a dimension table, optionally selecting only ``columns``."""
        return self._read(dimension.name, _project_schema(dimension.schema, columns))

    def has(self, dimension: Dimension) -> bool:
        """Return whether the dimension exists. Always true for a star schema written by this library."""
        return True

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables, keyed by name."""
        return {
            FACT_TABLE: self.fact(),
            **{dim.name: self.dimension(dim) for dim in filter(self.has, DIMENSIONS)},
        }

    def register_views(self, dimensions: tuple[Dimension, ...] = DIMENSIONS) -> None:
        """Register temp views: the fact table as ``fatt`` and each dimension under its own name."""
        self.fact().createOrReplaceTempView("fatt")
        for dimension in filter(self.has, dimensions):
            self.dimension(dimension).createOrReplaceTempView(dimension.name)

    def label(
        self, rows: DataFrame, dimension: Dimension, how: str = "left", **columns: str
    ) -> DataFrame:
        """Join ``rows`` to a dimension, replacing the foreign key with columns given as ``alias="dimension column"``.

        There is no broadcast hint: the planner knows the stored table's size and broadcasts it only while it is
        small. For larger tables, adaptive query execution splits skewed partitions.
        """
        dimension_df = self.dimension(
            dimension, [dimension.id_column, *columns.values()]
        )
        join_key = dimension.foreign_key
        return rows.join(dimension_df.toDF(join_key, *columns), join_key, how).drop(
            join_key
        )

    def trips(self) -> DataFrame:
        """Return the denormalized fact table, with each foreign key replaced by the dimension's natural key."""
        df, label_columns = self.fact(), []
        for dimension in DIMENSIONS:
            if dimension in (PICKUP_ZONE, DROPOFF_ZONE, PICKUP_TIME, DROPOFF_TIME):
                columns = {source: name for name, source in dimension.columns.items()}
            else:
                columns = {name: name for name in dimension.key}
            df = self.label(df, dimension, **columns)
            label_columns += columns
        return df.select(*TRIP_ID_COLUMNS, *label_columns, *MEASURES)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        load_numbers = self.loads if table == FACT_TABLE else (self.edition,)
        return self.spark.read.schema(schema).parquet(
            *(table_folder(self.spark, self.path, n, table) for n in load_numbers)
        )


class ParquetStar(Star):
    """A star schema read from nine plain Parquet folders. Stored columns may differ in case and data type."""

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{table}").to(schema)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> None:
    """Overwrite the named Parquet tables in ``folder`` concurrently."""
    writers = {
        f"{folder}/{name}": df.write.mode("overwrite") for name, df in tables.items()
    }
    run_concurrently(
        spark, (partial(writer.parquet, path) for path, writer in writers.items())
    )


def _write_dimensions(members: DataFrame, folder: str) -> None:
    write_tables(
        members.sparkSession,
        {dim.name: select_dimension_table(members, dim) for dim in DIMENSIONS},
        folder,
    )


def write_dimension_snapshot(member_tables: Iterable[DataFrame], folder: str) -> None:
    """Merge the wide member tables and write the eight resulting dimension tables."""
    members = materialize(merge_members(member_tables, DIMENSIONS), "members")
    _write_dimensions(members, folder)
    delete_materialized(members)


def _write_load(
    trips: DataFrame,
    folder: str,
    previous_star: Star | None,
    first_id: int,
    columnar: bool,
    match_nulls: bool = False,
) -> int:
    """Write a delivery's fact rows and the updated dimensions, and return the next available trip id."""
    spark = trips.sparkSession
    observation = Observation()
    prepared_df = (
        prepare_trips(trips)
        if columnar
        else materialize(prepare_trips(trips), "prepared")
    )

    def write_fact() -> None:
        metrics = count("*").alias("trips"), coalesce(
            F.max("id_corsa") + 1, lit(first_id)
        ).alias("free_id")
        write_tables(
            spark,
            {
                FACT_TABLE: build_fact_rows(prepared_df, first_id, match_nulls).observe(
                    observation, *metrics
                )
            },
            folder,
        )

    def write_members() -> None:
        delivery_members = store_table(
            extract_members(prepared_df, DIMENSIONS, match_nulls),
            f"{folder}/{DELIVERY_MEMBERS_TABLE}",
        )
        if previous_star:
            write_dimension_snapshot(
                [
                    delivery_members,
                    *(
                        as_members(previous_star.dimension(dim), dim)
                        for dim in DIMENSIONS
                    ),
                ],
                folder,
            )
        else:
            _write_dimensions(delivery_members, folder)

    run_concurrently(spark, (write_fact, write_members))
    if not columnar:
        delete_materialized(prepared_df)
    _log.info("Wrote %d trips to %s", observation.get["trips"], folder)
    return observation.get["free_id"]


def build_star(
    trips: DataFrame,
    path: str,
    delivery: str = FULL_BUILD,
    columnar: bool = True,
    match_nulls: bool = False,
) -> Star:
    """Rebuild the star schema at ``path`` from hand-off trips. The old version stays readable during the build.

    The fact and dimension tables are written concurrently. Only distinct members are shuffled, never trips. Pass
    ``columnar=False`` if the source of ``trips`` gains little from column pruning, as with CSV, so that it is scanned
    only once. With ``match_nulls``, each trip matches a member of every dimension, even if its key contains nulls.
    """
    spark = trips.sparkSession
    journal = Journal(spark, path)
    # The journal restart consumes the next sequence number, so the load uses the one after it.
    next_id = _write_load(
        trips,
        load_folder(path, journal.next_number + 1),
        None,
        0,
        columnar,
        match_nulls,
    )
    journal.restart()
    journal.record(delivery, str(next_id))
    publish(spark, path)
    return Star.open(spark, path)


def add_delivery(
    trips: DataFrame, path: str, delivery: str, columnar: bool = True
) -> Star:
    """Append hand-off trips to the new or existing star schema at ``path``, unless ``delivery`` is already loaded.

    Existing fact rows are neither read nor rewritten. An interrupted load is safe to retry.
    """
    if not delivery or delivery.startswith((COMPACTION, WITHDRAWAL)):
        raise ValueError(f"A delivery cannot be named {delivery!r}.")
    spark = trips.sparkSession
    try:
        star = Star.open(spark, path)
    except FileNotFoundError:
        return build_star(trips, path, delivery, columnar)
    journal = Journal(spark, path)
    if not journal.entries:
        raise ValueError(
            f"The star at {path} has another tool's ids; rebuild it before adding deliveries."
        )
    manifest = StarManifest(journal.entries)
    if delivery in manifest.deliveries:
        _log.info("The star at %s already holds the delivery %r", path, delivery)
    else:
        next_id = _write_load(
            trips,
            load_folder(path, journal.next_number),
            star,
            manifest.free_id,
            columnar,
        )
        journal.record(delivery, str(next_id))
    publish(spark, path)
    return Star.open(spark, path)


def current_star(spark: SparkSession, data_dir: str) -> Star:
    """Return the star schema for the hand-off trips in ``data_dir``, shared by all marts in this Spark application.

    It is built on first use and rebuilt whenever the hand-off files change.
    """
    path = f"{get_application_folder(spark)}/star-of-{fingerprint_files(spark, table_path(data_dir, 'ready_trips'))}"
    with _BUILD_LOCK:
        try:
            return Star.open(spark, path)
        except FileNotFoundError:
            return build_star(read_trips(spark, data_dir), path)


def star_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the star schema from the hand-off trips, and return the denormalized fact table."""
    return build_star(
        read_trips(spark, data_dir),
        f"{output_dir or new_folder_path(spark, 'warehouse')}/star",
    ).trips()
