"""Deterministic, consecutive trip ids for a source with no primary key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.row_ids import with_dense_ids
from farehouse.sources.tables import read_trips

TRIP_SORT_COLUMNS = (
    "trip_date",
    "time_pu",
    "time_do",
    "pu_location_id",
    "do_location_id",
    "taxicolor",
    "vendorid",
    "total_amount",
)


def assign_trip_ids(trips: DataFrame) -> DataFrame:
    """Assign consecutive ids from 0 in ``TRIP_SORT_COLUMNS`` order, regardless of input order or file layout."""
    return with_dense_ids(
        trips.select(*TRIP_SORT_COLUMNS), TRIP_SORT_COLUMNS, "id_corsa"
    )


def trip_ids_reproducible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hand-off trips and assign consecutive ids that are reproducible from the data alone."""
    return assign_trip_ids(read_trips(spark, data_dir))
