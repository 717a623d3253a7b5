"""Recursive partitioning of a table of sets into Voronoi regions that each fit in a task.

``sets`` has a bigint ``node``, its ``shingles`` as bytes, its ``cuts`` (:mod:`farehouse.llm.set_parts`) and a
``weight`` for its memory footprint. Region ``members`` are rows of ``region``, ``node``, ``weight`` and ``resident``,
which marks the node's home region. Every member is a visitor of its region, as defined in :mod:`farehouse.llm.voronoi`.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    count_if,
    explode,
    getbit,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from farehouse.llm.execution import stage
from farehouse.llm.ragged import RaggedArray
from farehouse.llm.voronoi import (
    SKEW_THRESHOLD,
    FANOUT,
    assign_to_pivots,
    assign_to_pivots_with_cores,
)
from farehouse.operators.lookup import lookup_join
from farehouse.operators.projection import union_all
from farehouse.sources.workspace import delete_materialized

# A member's assignment when its region is split: its ``home`` cell, a bitmask of the cells whose windows contain it,
# and the pivot (``anchor``), if any, that is known to be in the same cluster.
_ASSIGNMENT_SCHEMA = """
    region bigint, node bigint, weight bigint, resident boolean, load bigint, home bigint, windows bigint, anchor bigint
"""
_MEMBER_COLUMNS = ("region", "node", "weight", "resident", "load")

# Tiles below this weight are not worth splitting for load balancing.
_MIN_TILE_SIZE = 2**16


def get_shingle_sets(table: pa.Table) -> RaggedArray:
    """Decode the binary ``shingles`` column into a ragged array."""
    return RaggedArray.from_binary(table["shingles"].combine_chunks(), np.uint64)


def _hash_bucket(num_buckets: Column | int, seed: int) -> Column:
    return pmod(xxhash64(lit(seed), "node"), num_buckets)


def _plan_regions(members: DataFrame, capacity: int) -> DataFrame:
    """Compute each region's resident ``load``, number of ``tasks``, and whether it is oversized or skewed."""
    load = F.sum(when(col("resident"), col("weight")))
    return members.groupBy("region").agg(
        load.alias("load"),
        count_if("resident").alias("residents"),
        F.sum("weight").alias("visiting_load"),
        ceil(F.sum("weight") / capacity).alias("tasks"),
        ((load > capacity) & (count_if("resident") > 1)).alias("oversized"),
        (load > SKEW_THRESHOLD * F.max("parent_load")).alias("crowded"),
    )


def _partition_by_pivots(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    level: int,
    use_cores: bool,
) -> DataFrame:
    """Sample up to 64 pivots from each region's residents and assign its members to cells in task-sized groups."""

    def assign_group(rows: pa.Table) -> pa.Table:
        is_pivot = rows["weight"].is_null()
        pivots = rows.filter(is_pivot).sort_by("node")
        member_rows = rows.filter(rows["weight"].is_valid())
        args = get_shingle_sets(member_rows), get_shingle_sets(pivots), threshold, level
        if use_cores:
            home_cells, windows, anchors = assign_to_pivots_with_cores(*args)
        else:
            (home_cells, windows), anchors = assign_to_pivots(*args), np.full(
                len(member_rows), -1
            )
        windows[np.arange(len(member_rows)), home_cells] |= member_rows[
            "resident"
        ].to_numpy()
        bitmasks = np.bitwise_or.reduce(
            windows.astype(np.int64) << np.arange(windows.shape[1]), axis=1
        )
        anchor = pivots["node"].take(pa.array(anchors, mask=anchors < 0))
        return pa.table(
            {
                **{name: member_rows[name] for name in _MEMBER_COLUMNS},
                "home": home_cells,
                "windows": bitmasks,
                "anchor": anchor,
            }
        )

    sampled = members.where("resident").groupBy(
        "region", _hash_bucket(FANOUT // 2 if use_cores else FANOUT, level)
    )
    sampled = sampled.agg(
        min_by("node", xxhash64("node", lit(level))).alias("node"),
        F.max("tasks").alias("tasks"),
    )
    sampled = stage(
        sampled.join(sets, "node").select("region", "tasks", "node", "shingles"),
        "pivots",
    )
    tasks = sampled.select("region", "tasks").distinct()
    tasks = tasks.select(
        "region", explode(sequence(lit(0), col("tasks") - 1)).alias("task")
    )
    pivots = lookup_join(
        tasks.repartition("region", "task"), sampled.drop("tasks"), ["region"]
    )
    member_rows = members.select(
        *_MEMBER_COLUMNS, _hash_bucket(col("tasks"), -1).alias("task")
    )
    rows = union_all(
        [member_rows.join(sets.select("node", "shingles"), "node"), pivots]
    )
    return rows.groupBy("region", "task").applyInArrow(assign_group, _ASSIGNMENT_SCHEMA)


def _partition_by_hash(members: DataFrame, capacity: int, level: int) -> DataFrame:
    """Hash-partition the members of skewed regions into cells, as if all pivots were equidistant."""
    num_cells = least(ceil(2 * col("load") / capacity), lit(FANOUT))
    return members.select(
        *_MEMBER_COLUMNS,
        _hash_bucket(num_cells, level).alias("home"),
        lit(-1).cast("bigint").alias("windows"),
    )


def _build_subregions(assignments: DataFrame, sets: DataFrame) -> DataFrame:
    """Return each cell's members: nodes in its window with at most ``spare`` parts missing from its residents."""
    parts = assignments.join(sets.select("node", "cuts"), "node").select(
        *assignments.columns, inline("cuts")
    )
    min_matches = (size("parts") - col("spare")).alias("needed")
    parts = parts.select(
        *assignments.columns,
        size("parts").alias("cut"),
        min_matches,
        explode("parts").alias("part"),
    )
    parts = parts.withColumn("part", xxhash64("region", "part"))
    resident_parts = (
        parts.where("resident")
        .select("part", col("home").cast("int").alias("cell"))
        .distinct()
    )
    return (
        parts.join(resident_parts, "part")
        .where(getbit("windows", "cell") == 1)
        .groupBy(*_MEMBER_COLUMNS, "home", "cell", "cut", "needed")
        .count()
        .where(col("count") >= col("needed"))
        .select(
            xxhash64("region", "cell").alias("region"),
            "node",
            "weight",
            (col("resident") & (col("cell") == col("home"))).alias("resident"),
            col("load").alias("parent_load"),
        )
        .distinct()
    )


def _build_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Split each region into a grid of resident rows and visitor columns, each weighing about ``tile_size``."""
    num_rows = least(ceil(col("load") / tile_size), "residents")
    num_cols = ceil(col("visiting_load") / tile_size)
    row_start = _hash_bucket(num_rows, -2) * num_cols
    column = _hash_bucket(num_cols, -1)
    tile = col("tile")
    column_tiles = sequence(column, num_rows * num_cols - 1, num_cols)
    row_tiles = sequence(row_start, row_start + num_cols - 1)
    tiles = when(col("resident"), array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    is_resident = (col("resident") & (tile - tile % num_cols == row_start)).alias(
        "resident"
    )
    is_visitor = (tile % num_cols == column).alias("visitor")
    return members.withColumn("tile", explode(tiles)).select(
        "region", "tile", "node", is_resident, is_visitor
    )


def region_tiles(
    sets: DataFrame, threshold: Fraction, capacity: int, classes_only: bool = False
) -> DataFrame:
    """Co-locate all similar sets in tiles, returning ``region``, ``tile``, ``node``, ``resident`` and ``visitor``.

    Each ordered pair of similar sets appears as (visitor, resident) in exactly one tile. Regions are split until their
    resident weight is at most ``capacity``, unless a single set exceeds it. A region spans several tiles if its visitor
    weight exceeds ``capacity`` or it is much larger than the others, such as a large cluster of near-duplicates.

    With ``classes_only``, pairs that the pivots already prove to be in the same cluster need not share a tile. Extra
    rows with a null tile link each such ``node`` to an ``anchor`` in its cluster.
    """
    root = (
        lit(0).cast("bigint").alias("region"),
        lit(True).alias("resident"),
        lit(2**62).alias("parent_load"),
    )
    members = sets.select("node", "weight", *root)
    leaves = []
    levels = []
    anchors = []
    members = lookup_join(members, _plan_regions(members, capacity), ["region"])
    for level in count():
        by_pivots = _partition_by_pivots(
            members.where(~col("crowded")), sets, threshold, level, classes_only
        )
        assignments = stage(
            union_all(
                [
                    by_pivots,
                    _partition_by_hash(members.where("crowded"), capacity, level),
                ]
            ),
            "placed",
        )
        levels.append(stage(_build_subregions(assignments, sets), "members"))
        if classes_only:
            anchors.append(
                stage(
                    assignments.where(col("node") != col("anchor")).select(
                        "node", "anchor"
                    ),
                    "anchors",
                )
            )
        delete_materialized(assignments)
        members = lookup_join(
            levels[-1], _plan_regions(levels[-1], capacity), ["region"]
        )
        leaves.append(members.where(~col("oversized")))
        members = members.where("oversized")
        if not members.count():
            break
    (total_weight,) = sets.agg(zeroifnull(F.sum("weight"))).first()
    tiles = _build_tiles(
        union_all(leaves),
        min(capacity, max(2 * total_weight // FANOUT, _MIN_TILE_SIZE)),
    )
    staged_tiles = stage(union_all([tiles, *anchors]), "tiles")
    delete_materialized(*levels, *anchors)
    return staged_tiles
