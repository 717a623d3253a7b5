"""Community detection using the Louvain method (Blondel et al., 2008) with parallel node moves."""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from farehouse.operators.components import (
    symmetrize_edges,
    connected_components,
    relabel_nodes,
)
from farehouse.sources.workspace import (
    delete_materialized,
    materialize,
    materialize_measured,
)

# Convergence tolerance: a smaller modularity gain does not justify another iteration.
_MIN_MODULARITY_GAIN = 1e-3
_MAX_STALLED_SWEEPS = 3

# Skip a different quarter of the nodes each sweep. If all moved at once, neighbors would swap communities forever.
_SKIP_NODE_MODULUS = 4


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _init_singleton_communities(graph: DataFrame) -> DataFrame:
    nodes = graph.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    return materialize(nodes.withColumn("community", col("node")), "nodes")


def _find_best_moves(graph: DataFrame, nodes: DataFrame, volume: int) -> DataFrame:
    """Return each node's best neighboring community, the gain from moving there and its modularity contribution."""
    community_volumes = nodes.groupBy(col("community").alias("option")).agg(
        F.sum("degree").alias("option_volume")
    )
    is_self_loop = col("source") == col("target")
    candidate_weights = (
        graph.join(nodes.select("node", "community").toDF("target", "option"), "target")
        .select(
            "source", "option", "weight", when(is_self_loop, 0).otherwise(col("weight"))
        )
        .union(nodes.select("node", "community", lit(0), lit(0)))
        .toDF("node", "option", "weight", "pull")
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("weight"), F.sum("pull").alias("pull"))
    )
    is_current = col("option") == col("community")
    degree = col("degree")
    candidate_volume = col("option_volume")
    score = col("pull") - degree / volume * (
        candidate_volume - when(is_current, degree).otherwise(0)
    )
    return (
        candidate_weights.join(community_volumes, "option")
        .join(nodes, "node")
        .groupBy("node", "degree", "community")
        .agg(
            F.max(struct(score, is_current, "option"))["option"].alias("best"),
            (2 * (F.max(score) - F.max(when(is_current, score))) / volume).alias(
                "gain"
            ),
            (
                F.max(
                    when(is_current, col("weight") - degree / volume * candidate_volume)
                )
                / volume
            ).alias("modularity"),
        )
    )


def _move_nodes(
    graph: DataFrame, nodes: DataFrame, volume: int
) -> tuple[DataFrame, float]:
    """Run the local moving phase until it converges or stalls, and return the best assignment and its modularity."""
    best_assignment = nodes
    best_modularity = -math.inf
    stalled_sweeps = 0
    materialized_moves = []
    for sweep in count():
        moves, metrics = materialize_measured(
            _find_best_moves(graph, nodes, volume),
            "moves",
            modularity=F.sum("modularity"),
            gain=F.sum("gain"),
        )
        materialized_moves.append(moves)
        modularity = round(metrics["modularity"], 9)
        stalled_sweeps = (
            0
            if modularity > best_modularity + _MIN_MODULARITY_GAIN
            else stalled_sweeps + 1
        )
        if modularity > best_modularity:
            best_assignment = nodes
            best_modularity = modularity
        if (
            metrics["gain"] < _MIN_MODULARITY_GAIN
            or stalled_sweeps == _MAX_STALLED_SWEEPS
        ):
            break
        if stalled_sweeps:
            # Moves have been canceling out, so allow only one direction between any two communities.
            source_hash, target_hash = (
                xxhash64(lit(sweep), name) for name in ("community", "best")
            )
            can_move = source_hash < target_hash
        else:
            can_move = xxhash64(lit(sweep), "node") % _SKIP_NODE_MODULUS != 0
        community = when(can_move, col("best")).otherwise(col("community"))
        nodes = moves.select("node", "degree", community.alias("community"))
    best_assignment = materialize(best_assignment, "nodes")
    delete_materialized(*materialized_moves)
    return best_assignment, best_modularity


def _split_disconnected_communities(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """Split disconnected communities, which can only increase modularity, and label each by its minimum node id."""
    edges = graph.where(col("source") < col("target"))
    for endpoint in ("source", "target"):
        edges = edges.join(
            nodes.select("node", "community").toDF(endpoint, f"{endpoint}_community"),
            endpoint,
        )
    components = connected_components(
        edges.where(col("source_community") == col("target_community"))
    )
    node_components = relabel_nodes(
        nodes.select("node", "degree", col("node").alias("part")), components, "part"
    )
    labels = node_components.groupBy("part").agg(F.min("node").alias("community"))
    return node_components.join(labels, "part").select("node", "degree", "community")


def find_communities(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``degree`` and ``community`` for undirected ``edges`` (``source``, ``target``, ``weight``).

    Alternate between moving single nodes and merging communities until neither improves modularity. Every community
    is connected, and the result is deterministic.
    """
    graph, metrics = materialize_measured(
        _sum_edge_weights(symmetrize_edges(edges)), "graph", volume=F.sum("weight")
    )
    volume = metrics["volume"]
    nodes = _init_singleton_communities(graph)
    if not volume:
        return nodes
    while True:
        nodes, modularity = _move_nodes(graph, nodes, volume)
        coarse_graph = materialize(
            _sum_edge_weights(
                relabel_nodes(
                    graph, nodes.select("node", "community"), "source", "target"
                )
            ),
            "graph",
        )
        merged, merged_modularity = _move_nodes(
            coarse_graph, _init_singleton_communities(coarse_graph), volume
        )
        if merged_modularity < modularity + _MIN_MODULARITY_GAIN:
            return _split_disconnected_communities(graph, nodes)
        nodes = materialize(
            relabel_nodes(nodes, merged.select("node", "community"), "community"),
            "nodes",
        )
