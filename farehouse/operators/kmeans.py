"""Weighted k-means that runs to convergence and leaves no cluster empty."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    expr,
    struct,
    when,
)

from farehouse.operators.projection import with_columns_computed_once
from farehouse.session import run_concurrently
from farehouse.sources.workspace import materialize_measured

Centroid = tuple[float, ...]

_NUM_INITS = 3
_CONVERGENCE_TOLERANCE = 1e-12


def _squared_distance(centroid: Centroid) -> Column:
    diffs = (
        f"(get(point, {axis}) - ({value!r}D))" for axis, value in enumerate(centroid)
    )
    return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def with_nearest_centroid(
    points: DataFrame, centroids: Sequence[Centroid]
) -> DataFrame:
    """Add ``centre``, the 1-based index of the centroid nearest to ``point``, and the ``squared_distance`` to it.

    Ties are broken by the lowest index.
    """
    distance_cols = {
        f"_to_{i}": _squared_distance(centroid) for i, centroid in enumerate(centroids)
    }
    distances = array(*distance_cols).cast("array<double>")
    min_dist = array_min(distances)
    return (
        with_columns_computed_once(points, **distance_cols)
        .withColumns(
            {
                "centre": array_position(distances, min_dist).cast("int"),
                "squared_distance": min_dist,
            }
        )
        .drop(*distance_cols)
    )


def refine_centroids(
    points: DataFrame, centroids: list[Centroid], k: int
) -> list[Centroid]:
    """Run Lloyd's algorithm to convergence, reseeding missing or empty clusters from the highest-cost points."""
    if not centroids:
        return []
    weight = col("weight")
    axes = [col("point")[axis] for axis in range(len(centroids[0]))]
    # When all coordinates are equal, use that value directly to avoid rounding error in the mean.
    mean = array(
        *(
            when(F.min(x) == F.max(x), F.min(x)).otherwise(
                F.sum(x * weight) / F.sum(weight)
            )
            for x in axes
        )
    )
    farthest = F.max(struct((weight * col("squared_distance")).alias("cost"), "point"))
    seen: list[list[Centroid]] = []
    while not any(
        len(old) == len(centroids)
        and max(map(math.dist, old, centroids)) <= _CONVERGENCE_TOLERANCE
        for old in seen
    ):
        seen.append(centroids)
        clusters = (
            with_nearest_centroid(points, centroids)
            .groupBy("centre")
            .agg(mean, farthest)
            .collect()
        )
        means = {tuple(mean) for _, mean, _ in clusters}
        reseed_points = [
            tuple(row.point)
            for row in sorted((row for _, _, row in clusters), reverse=True)
        ]
        centroids = sorted(
            [*means, *(point for point in reseed_points if point not in means)][:k]
        )
    return seen[-1]


def fit_centroids(points: DataFrame, k: int) -> list[Centroid]:
    """Fit ``k`` centroids to rows of ``point`` (array of doubles) and ``weight``, and return them in ascending order.

    If there are at most ``k`` distinct points, they are the centroids. Otherwise the best of several MLlib runs is
    refined, because MLlib may stop early or leave a cluster empty. Only centroids are collected to the driver.
    """
    distinct = points.groupBy("point").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    points, metrics = materialize_measured(
        distinct.sortWithinPartitions("point"), "points", count=count("*")
    )
    if metrics["count"] <= k:
        return sorted(tuple(row.point) for row in points.collect())
    vectors = points.select(array_to_vector(col("point")).alias("features"), "weight")
    estimators = (
        KMeans(k=k, weightCol="weight", seed=seed, maxIter=100, tol=1e-9)
        for seed in range(_NUM_INITS)
    )
    models = run_concurrently(
        points.sparkSession,
        (partial(estimator.fit, vectors) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return refine_centroids(
        points,
        sorted({tuple(centroid.tolist()) for centroid in best_model.clusterCenters()}),
        k,
    )
