"""All-pairs shortest paths by path doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from farehouse.session import get_shuffle_partitions
from farehouse.sources.workspace import delete_materialized, materialize_measured


def _extend_paths(paths: DataFrame, num_hops: int) -> DataFrame:
    """Extend each path of exactly ``num_hops`` hops with every known path that starts at its target."""
    # The join has a large fan-out, so set the partition count explicitly rather than deriving it from the input size.
    prefixes = (
        paths.where(col("legs") == num_hops)
        .select("source", col("target").alias("via"), col("cost").alias("head_cost"))
        .repartition(get_shuffle_partitions(paths.sparkSession), "source")
    )
    return (
        prefixes.join(paths.withColumnRenamed("source", "via"), "via")
        .where(col("source") != col("target"))
        .select(
            "source", "target", col("head_cost") + col("cost"), col("legs") + num_hops
        )
    )


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``source``, ``target``, ``cost`` and ``legs`` (hop count) of the lowest-cost paths between distinct nodes.

    Ties are broken by fewest hops. ``edges`` (``source``, ``target``, ``cost``) must be distinct with positive costs.
    Once all optimal paths of up to n hops are known, any longer one starts with an optimal path of exactly n hops, so
    only those are extended, by every known path. Each iteration doubles n, until no optimal path has n hops.
    """
    paths = edges.select("source", "target", "cost", lit(1).alias("legs"))
    num_hops = 1
    stale_dfs = []
    while True:
        paths, metrics = materialize_measured(
            paths, "paths", longest=count_if(col("legs") == num_hops)
        )
        delete_materialized(*stale_dfs)
        stale_dfs = [paths]
        if metrics["longest"] == 0:
            return paths
        # The scalar minimum per hop count is a fast hash aggregate, and leaves few rows for the struct minimum.
        paths = (
            paths.union(_extend_paths(paths, num_hops))
            .groupBy("source", "target", "legs")
            .agg(F.min("cost").alias("cost"))
            .groupBy("source", "target")
            .agg(F.min(struct("cost", "legs")).alias("best"))
            .select("source", "target", "best.*")
        )
        num_hops *= 2
