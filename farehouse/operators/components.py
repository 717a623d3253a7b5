"""Connected components using iterative graph contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    stack,
    when,
    xxhash64,
)

from farehouse.sources.workspace import (
    delete_materialized,
    materialize,
    materialize_measured,
)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge (``source``, ``target``) and its reverse, preserving any other columns."""
    other_columns = [name for name in edges.columns if name not in ("source", "target")]
    return edges.select(
        stack(lit(2), "source", "target", "target", "source").alias("source", "target"),
        *other_columns,
    )


def relabel_nodes(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in ``columns`` using the ``labels`` (node, label) mapping. Unmatched nodes are unchanged."""
    for column in columns:
        df = (
            df.join(labels.toDF("_node", "_label"), col(column) == col("_node"), "left")
            .withColumn(column, coalesce("_label", column))
            .drop("_node", "_label")
        )
    return df


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (the id of a member node) for every bigint node of an undirected graph.

    In each iteration, every node selects the lowest-ranked of itself and its neighbors under a new pseudo-random
    ordering, and nodes with the same representative are contracted. This is randomized contraction (Bögeholz, Brand
    and Todor, 2020): the graph shrinks by a constant factor each time, so even a long chain takes O(log n) iterations,
    and no step collects a whole component in one partition. Every other iteration uses the natural node order, which
    collapses a star centered on its minimum node in one step.
    """
    edges = materialize(edges.select("source", "target"), "edges")
    mappings = []
    for seed in count():
        source_rank, target_rank = (
            xxhash64(lit(seed), endpoint) if seed % 2 else col(endpoint)
            for endpoint in ("source", "target")
        )
        min_rank_endpoint = when(source_rank < target_rank, col("source")).otherwise(
            col("target")
        )
        representative = min_by(min_rank_endpoint, least(source_rank, target_rank))
        mappings.append(
            materialize(
                symmetrize_edges(edges)
                .groupBy("source")
                .agg(representative)
                .toDF("node", "component"),
                "picks",
            )
        )
        contracted_edges = (
            relabel_nodes(edges, mappings[-1], "source", "target")
            .where(col("source") != col("target"))
            .select(
                least("source", "target").alias("source"),
                greatest("source", "target").alias("target"),
            )
            .distinct()
        )
        contracted_edges, metrics = materialize_measured(
            contracted_edges, "edges", edges=F.count("*")
        )
        delete_materialized(edges)
        edges = contracted_edges
        if metrics["edges"] == 0:
            break
    delete_materialized(edges)
    components = mappings.pop()
    while mappings:
        components = relabel_nodes(mappings.pop(), components, "component")
    return components
