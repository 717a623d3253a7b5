"""Exact deduplication and near-duplicate detection for trips."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    stack,
    struct,
    try_add,
)

from farehouse.functions.clock import as_timestamp
from farehouse.functions.numbers import floor_to_multiple
from farehouse.functions.trips import (
    ROUTE_COLUMNS,
    has_route,
    pickup_timestamp,
    ride_seconds,
)
from farehouse.operators.components import connected_components
from farehouse.operators.dealing import aggregate_by_key
from farehouse.operators.projection import with_columns_computed_once
from farehouse.sources.schemas import HANDOFF_SCHEMA
from farehouse.sources.tables import read_trips
from farehouse.sources.workspace import materialize, new_folder_path, store_table

# Two records match if both their pickup times and their ride durations differ by at most this many seconds.
MAX_CLOCK_DRIFT_SECONDS = 5

_BLOCKING_KEY = ("vendorid", "taxicolor", *ROUTE_COLUMNS)

# Pickup time and ride duration are bucketed into square grid cells, small enough that all rows in a cell match.
# A cell has 36 positions, so the occupied ones fit in a bigint bitmask.
_CELL_SIZE = MAX_CLOCK_DRIFT_SECONDS + 1
_CELL_POSITIONS = list(product(range(_CELL_SIZE), repeat=2))
_FORWARD_NEIGHBOUR_OFFSETS = (
    (0, _CELL_SIZE),
    (_CELL_SIZE, -_CELL_SIZE),
    (_CELL_SIZE, 0),
    (_CELL_SIZE, _CELL_SIZE),
)

# Range of pickup times whose cells are sorted in the same window partition.
_TIME_BUCKET_SECONDS = 600 * _CELL_SIZE


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate trips on all 32 fields, keeping the earliest arrival time and the number of copies."""
    first_received_at = F.min("received_at").alias("received_at")
    copy_count = count("*").alias("copies")
    return aggregate_by_key(trips, HANDOFF_SCHEMA.names, first_received_at, copy_count)


def _neighbour_bitmask(
    position: Column, pickup_offset: int, ride_offset: int
) -> Column:
    """Return a bitmask of the positions in a neighbouring cell that are within the drift tolerance of ``position``."""
    masks = [
        sum(
            1 << bit
            for bit, (other_pickup, other_ride) in enumerate(_CELL_POSITIONS)
            if max(
                abs(other_pickup + pickup_offset - pickup),
                abs(other_ride + ride_offset - ride),
            )
            <= MAX_CLOCK_DRIFT_SECONDS
        )
        for pickup, ride in _CELL_POSITIONS
    ]
    return lit(masks).cast("array<bigint>")[position]


def _aggregate_grid_cells(trips: DataFrame) -> DataFrame:
    """Aggregate trips to one row per blocking key and occupied grid cell."""
    trips_with_times = with_columns_computed_once(
        trips.where(has_route()), pickup=pickup_timestamp(), ride=ride_seconds()
    )
    position = (
        pmod("pickup", lit(_CELL_SIZE)) * _CELL_SIZE + pmod("ride", lit(_CELL_SIZE))
    ).cast("int")
    cell_origin = {
        "cell_pickup": floor_to_multiple(col("pickup"), _CELL_SIZE),
        "cell_ride": floor_to_multiple(col("ride"), _CELL_SIZE),
    }
    return (
        trips_with_times.dropna(subset=["pickup", "ride"])
        .withColumns({"spot": position, **cell_origin})
        .groupBy(*_BLOCKING_KEY, *cell_origin)
        .agg(
            count("*").alias("trips"),
            F.min("pickup").alias("first_pickup"),
            F.max("pickup").alias("last_pickup"),
            (col("cell_ride") + F.min("spot") % _CELL_SIZE).alias("first_ride"),
            bit_or(expr("shiftleft(1L, spot)")).alias("spots"),
            array(
                *(
                    bit_or(_neighbour_bitmask(col("spot"), *offset))
                    for offset in _FORWARD_NEIGHBOUR_OFFSETS
                )
            ).alias("reach"),
        )
    )


def _drop_isolated_trips(cells: DataFrame) -> DataFrame:
    """Drop single-trip cells with no nearby pickup under the same blocking key, which prunes most cells."""
    cell_start = col("cell_pickup")
    window = Window.partitionBy(
        *_BLOCKING_KEY, floor_to_multiple(cell_start, _TIME_BUCKET_SECONDS)
    ).orderBy(cell_start)
    gap = least(
        cell_start - lag(cell_start).over(window),
        lead(cell_start).over(window) - cell_start,
    )
    is_bucket_boundary = pmod(cell_start, lit(_TIME_BUCKET_SECONDS)).isin(
        0, _TIME_BUCKET_SECONDS - _CELL_SIZE
    )
    return cells.withColumn("gap", gap).where(
        (col("trips") > 1) | (col("gap") <= _CELL_SIZE) | is_bucket_boundary
    )


def _build_cell_edges(cells: DataFrame) -> DataFrame:
    """Build edges between neighbouring cells that contain matching rows, at most four per source cell."""
    stack_args = [
        column
        for index, (pickup_offset, ride_offset) in enumerate(_FORWARD_NEIGHBOUR_OFFSETS)
        for column in (
            col("cell_pickup") + pickup_offset,
            try_add("cell_ride", lit(ride_offset)),
            col("reach")[index],
        )
    ]
    neighbours = stack(lit(len(_FORWARD_NEIGHBOUR_OFFSETS)), *stack_args).alias(
        "cell_pickup", "cell_ride", "reach"
    )
    candidates = (
        cells.select("node", *_BLOCKING_KEY, neighbours)
        .where(col("reach") != 0)
        .alias("near")
    )
    join_conditions = [
        col(f"near.{c}").eqNullSafe(col(f"far.{c}"))
        for c in (*_BLOCKING_KEY, "cell_pickup", "cell_ride")
    ]
    return (
        candidates.join(cells.alias("far"), join_conditions)
        .where(col("near.reach").bitwiseAND(col("far.spots")) != 0)
        .select(col("near.node").alias("source"), col("far.node").alias("target"))
    )


def find_near_duplicate_groups(trips: DataFrame) -> DataFrame:
    """Find groups of two or more rows with the same vendor, color and route, transitively linked by near-equal times.

    To avoid pairwise comparison, rows are aggregated into grid cells and cells are linked to their direct neighbours.
    The groups are the connected components of the resulting graph.
    """
    cells = materialize(
        _drop_isolated_trips(_aggregate_grid_cells(trips)).withColumn(
            "node", monotonically_increasing_id()
        ),
        "cells",
    )
    first_trip = F.min(struct("first_pickup", "first_ride"))
    return (
        cells.join(connected_components(_build_cell_edges(cells)), "node", "left")
        .where(isnotnull("component") | (col("trips") > 1))
        .groupBy(*_BLOCKING_KEY, coalesce("component", "node").alias("group"))
        .agg(
            as_timestamp(first_trip["first_pickup"]).alias("first_pickup"),
            as_timestamp(F.max("last_pickup")).alias("last_pickup"),
            first_trip["first_ride"].alias("first_ride_seconds"),
            F.sum("trips").alias("trips"),
        )
        .drop("group")
    )


def duplicate_trip_removal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the deduplicated hand-off trips, so that duplicates do not inflate the star schema."""
    path = f"{output_dir or new_folder_path(spark, 'deduplication')}/distinct_trips"
    return store_table(deduplicate_trips(read_trips(spark, data_dir)), path)


def near_duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that a meter logged multiple times with slightly different timestamps."""
    return find_near_duplicate_groups(read_trips(spark, data_dir))
