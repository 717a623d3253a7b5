"""Export the star schema as Feather files for single-machine tools, and import one stored in that format."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, isnull, lit, xxhash64
from pyspark.sql.types import StructType

from farehouse.operators.projection import create_local_df
from farehouse.plans.marts.batch import MartRun, run_marts
from farehouse.plans.marts.definitions import (
    DROPOFF_BOROUGH,
    LEFT_MARTS,
    Mart,
    Mean,
    TripCount,
)
from farehouse.plans.star.model import DIMENSIONS, FACT_TABLE, Dimension
from farehouse.plans.star.store import Star, current_star, write_tables
from farehouse.session import run_concurrently
from farehouse.sources.feather import read_feather, write_feather
from farehouse.sources.files import Folder
from farehouse.sources.schemas import BIGINT, FLAG, TEXT, build_schema
from farehouse.sources.workspace import new_folder_path

# Alternative names that some tools use for these star schema columns.
COLUMN_ALIASES = {
    "fk_zona_pickup": "id_zona_pickup",
    "fk_zona_dropoff": "id_zona_dropoff",
    "nome_mese": "FiscalMonthName",
}

_EXPORT_REPORT_SCHEMA = build_schema(
    table_name=TEXT, stored_rows=BIGINT, exported_rows=BIGINT, same_content=FLAG
)


class _TableFingerprint(NamedTuple):
    rows: int
    checksum: int | None


def _compute_fingerprint(table: DataFrame) -> _TableFingerprint:
    """Compute a row count and order-independent checksum. Unique ids prevent rows from cancelling out in the XOR."""
    row_hash = xxhash64(*table.columns, *map(isnull, table.columns))
    return _TableFingerprint(*table.agg(count("*"), bit_xor(row_hash)).first())


def feather_path(folder: str, table_name: str) -> str:
    """Return the path of a table's Feather file or folder of Feather files."""
    return f"{folder}/{table_name}.feather"


class FeatherStar(Star):
    """A star schema read in place from Feather files. Tables or columns may be missing, and columns may use aliases."""

    def has(self, dimension: Dimension) -> bool:
        """Return whether the dimension's table exists in the folder."""
        return Folder(self.spark, feather_path(self.path, dimension.name)).exists()

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return read_feather(
            self.spark,
            feather_path(self.path, table_name),
            schema,
            aliases=COLUMN_ALIASES,
        )


def write_star(star: Star, folder: str) -> None:
    """Write the nine tables as ``<folder>/<table>.feather``."""
    tables = star.tables().items()
    run_concurrently(
        star.spark,
        (
            partial(write_feather, table, feather_path(folder, name))
            for name, table in tables
        ),
    )


def export_star(star: Star, folder: str) -> DataFrame:
    """Write the nine tables as Feather files, read them back, and return a per-table reconciliation report."""

    def reconcile_table(name: str, table: DataFrame) -> tuple:
        stored = _compute_fingerprint(table)
        exported = _compute_fingerprint(
            read_feather(star.spark, feather_path(folder, name), table.schema)
        )
        return name, stored.rows, exported.rows, stored == exported

    write_star(star, folder)
    report_rows = run_concurrently(
        star.spark,
        (
            partial(reconcile_table, *named_table)
            for named_table in star.tables().items()
        ),
    )
    return create_local_df(star.spark, report_rows, _EXPORT_REPORT_SCHEMA)


def import_star(spark: SparkSession, folder: str, path: str) -> Star:
    """Import the nine ``<table>.feather`` files or folders in ``folder`` as a new star at ``path``, preserving ids."""
    if Folder(spark, path).names():
        raise FileExistsError(
            f"{path} is not empty; a star is only imported into a new folder."
        )
    source = FeatherStar(spark, folder)
    write_tables(spark, {dim.name: source.dimension(dim) for dim in DIMENSIONS}, path)
    write_tables(spark, {FACT_TABLE: source.fact()}, path)
    return Star.open(spark, path)


def export_feather_marts(
    spark: SparkSession,
    folder: str,
    output_dir: str,
    marts: Sequence[Mart] = tuple(LEFT_MARTS.values()),
) -> list[MartRun]:
    """Export marts directly from a folder of Feather tables. Each mart decodes only the columns that it needs.

    A mart with a missing input table is reported as failed; the others still run.
    """
    return run_marts(spark, partial(FeatherStar, spark, folder), marts, output_dir)


def build_ingestion_overview(star: Star) -> DataFrame:
    """Build left-join mart 6, additionally grouped by dropoff borough. Columns of missing dimensions are null."""
    levels = {**LEFT_MARTS[6].groups, "borough": DROPOFF_BOROUGH}
    available_levels = {
        name: level for name, level in levels.items() if star.has(level.dimension)
    }
    measures = {"numero_corse": TripCount(), "avg_importo": Mean("total_amount")}
    overview = Mart(
        "overview",
        available_levels,
        measures,
        keeps_unmatched=True,
        needs_duration=True,
    ).query(star)
    null_columns = {
        name: lit(None).cast(level.shown_as)
        for name, level in levels.items()
        if name not in available_levels
    }
    return overview.withColumns(null_columns).select(*levels, *measures)


def ingest_feather_star(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Export every left-join mart whose Feather tables exist, and return the :func:`build_ingestion_overview` result."""
    export_feather_marts(spark, folder, output_dir)
    return build_ingestion_overview(FeatherStar(spark, folder))


def star_feather_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored star schema as Feather files for single-machine tools, and compare row counts and checksums."""
    return export_star(
        current_star(spark, data_dir),
        f"{output_dir or new_folder_path(spark, 'exchange')}/feather",
    )
