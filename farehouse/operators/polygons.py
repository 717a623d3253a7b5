"""Point-in-polygon lookup as an equi-join on a spatial grid index."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    size,
    struct,
    transform,
    when,
)

from farehouse.functions.numbers import is_finite
from farehouse.operators.lookup import lookup_join

_CELLS_PER_POLYGON = 25


@dataclass(frozen=True)
class _GridAxis:
    """A uniformly spaced grid axis. Out-of-range values are clamped to the first or last cell."""

    start: float
    step: float
    cells: int

    @classmethod
    def spanning(cls, start: float | None, end: float | None, cells: int) -> _GridAxis:
        step = 0.0 if start is None else end / cells - start / cells
        return cls(start or 0.0, step if step > 0 else 1.0, cells)

    def cell(self, value: Column) -> Column:
        return least(
            greatest((value - self.start) / self.step, lit(0)), lit(self.cells - 1)
        ).cast("int")


def _build_grid(polygons: DataFrame) -> tuple[_GridAxis, _GridAxis]:
    """Build a grid over the polygons, using percentile bounds so that outliers do not stretch it."""
    bounds = [
        percentile_approx(bound_fn(f"corners.{axis}"), percentile)
        for axis in "xy"
        for bound_fn, percentile in ((array_min, 0.02), (array_max, 0.98))
    ]
    count, min_x, max_x, min_y, max_y = polygons.agg(F.count("*"), *bounds).first()
    cells_per_axis = math.isqrt(count * _CELLS_PER_POLYGON) + 1
    return _GridAxis.spanning(min_x, max_x, cells_per_axis), _GridAxis.spanning(
        min_y, max_y, cells_per_axis
    )


def _index(polygons: DataFrame, x_axis: _GridAxis, y_axis: _GridAxis) -> DataFrame:
    """Index polygons by the cells their bounding box intersects, keeping only edges that overlap the cell's row."""
    vertices = col("corners")
    grid_row = col("_row")

    def build_edge(start: Column, index: Column) -> Column:
        end = vertices[(index + 1) % size(vertices)]
        return struct(
            start.x.alias("x1"),
            start.y.alias("y1"),
            end.x.alias("x2"),
            end.y.alias("y2"),
        )

    def overlaps_row(edge: Column) -> Column:
        return grid_row.between(
            y_axis.cell(least(edge.y1, edge.y2)),
            y_axis.cell(greatest(edge.y1, edge.y2)),
        )

    def explode_cell_range(axis: _GridAxis, values: Column) -> Column:
        return explode(
            sequence(axis.cell(array_min(values)), axis.cell(array_max(values)))
        )

    return (
        polygons.withColumn("_row", explode_cell_range(y_axis, vertices.y))
        .withColumn("edges", F.filter(transform(vertices, build_edge), overlaps_row))
        .withColumn("_column", explode_cell_range(x_axis, vertices.x))
        .groupBy("_row", "_column")
        .agg(collect_list(struct("polygon_id", "edges")).alias("_candidates"))
    )


def _contains_point(edges: Column, x: Column, y: Column) -> Column:
    """Test containment by casting a ray in the +x direction (even-odd rule). Points on an edge count as inside."""

    def cross_product(edge: Column) -> Column:
        return (edge.x2 - edge.x1) * (y - edge.y1) - (edge.y2 - edge.y1) * (x - edge.x1)

    def intersects_ray(edge: Column) -> Column:
        return ((edge.y1 > y) != (edge.y2 > y)) & (
            (cross_product(edge) > 0) == (edge.y2 > edge.y1)
        )

    def is_on_edge(edge: Column) -> Column:
        return (
            (cross_product(edge) == 0)
            & x.between(least(edge.x1, edge.x2), greatest(edge.x1, edge.x2))
            & y.between(least(edge.y1, edge.y2), greatest(edge.y1, edge.y2))
        )

    return (size(F.filter(edges, intersects_ray)) % 2 == 1) | exists(edges, is_on_edge)


def with_containing_polygon(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Add the lowest ``polygon_id`` among the polygons containing each point (``x``, ``y``), or null if none does.

    Polygons may be concave. Those with fewer than three ``corners`` or a non-finite coordinate are ignored.
    Each point joins only to the single index row for its cell, so there is no fan-out or re-aggregation.
    """

    def is_valid_point(x: Column, y: Column) -> Column:
        return coalesce(is_finite(x) & is_finite(y), lit(False))

    polygons = polygons.where(
        (size("corners") >= 3) & forall("corners", lambda c: is_valid_point(c.x, c.y))
    )
    x_axis, y_axis = _build_grid(polygons)
    x, y = col("x"), col("y")
    indexed = points.withColumns(
        {"_row": when(is_valid_point(x, y), y_axis.cell(y)), "_column": x_axis.cell(x)}
    )
    matches = F.filter(
        "_candidates", lambda candidate: _contains_point(candidate.edges, x, y)
    )
    return lookup_join(
        indexed, _index(polygons, x_axis, y_axis), ["_row", "_column"], "left"
    ).select(*points.columns, array_min(matches.polygon_id).alias("polygon_id"))
