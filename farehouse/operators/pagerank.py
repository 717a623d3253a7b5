"""Weighted PageRank by power iteration, using joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stack, when

from farehouse.operators.projection import create_local_df, union_all
from farehouse.sources.schemas import BIGINT, DOUBLE, TEXT, build_schema
from farehouse.sources.workspace import (
    delete_materialized,
    materialize,
    materialize_measured,
)

_STEPS_PER_CHECK = 8

# The random walk's states are the node IDs as strings, plus a teleport state that cannot collide with any of them.
_TELEPORT_STATE = "hub"
_TRANSITIONS_SCHEMA = build_schema(state=TEXT, next_state=TEXT, chance=DOUBLE)


def _compute_degrees(edges: DataFrame) -> DataFrame:
    zero = lit(0).cast(BIGINT)
    ends = stack(lit(2), "source", "weight", zero, "target", zero, "weight").alias(
        "node", "outgoing", "incoming"
    )
    return (
        edges.select(ends)
        .groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in ("outgoing", "incoming")))
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Build the transition probabilities, routing every random jump through the teleport state.

    This needs two rows per node instead of one per pair of nodes, and avoids a global sum in each iteration.
    """
    state = col("node").cast(TEXT)
    teleport_state = lit(_TELEPORT_STATE)
    teleport_prob = 1 - damping
    out_edges = edges.join(nodes, col("source") == col("node"))
    transition_dfs = (
        out_edges.select(
            state, col("target").cast(TEXT), damping * col("weight") / col("outgoing")
        ),
        nodes.select(
            state,
            teleport_state,
            when(col("outgoing") > 0, teleport_prob).otherwise(1.0),
        ),
        nodes.select(teleport_state, state, lit(damping / node_count)),
        create_local_df(
            edges.sparkSession,
            [(_TELEPORT_STATE, _TELEPORT_STATE, teleport_prob)],
            _TRANSITIONS_SCHEMA,
        ),
    )
    return union_all(df.toDF(*_TRANSITIONS_SCHEMA.names) for df in transition_dfs)


def _propagate_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    # The output is already partitioned for the next join, and all iterations reuse one shuffle of the transitions.
    contributions = transitions.join(scores.hint("shuffle_hash"), "state").groupBy(
        col("next_state").alias("state")
    )
    return contributions.agg(F.sum(col("score") * col("chance")).alias("score"))


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute PageRank over directed ``edges`` (``source``, ``target``, ``weight``).

    With probability ``damping`` the random walk follows an edge, chosen by weight; otherwise it teleports to a random
    node. Dangling nodes always teleport. Iteration stops when the L1 change in scores is below ``tolerance``.
    The result has the columns ``node``, ``outgoing``, ``incoming`` and ``score``.
    """
    edges = materialize(edges, "edges")
    nodes, metrics = materialize_measured(
        _compute_degrees(edges), "nodes", count=count("*")
    )
    node_count = max(metrics["count"], 1)
    transitions = materialize(
        _build_transitions(edges, nodes, node_count, damping), "transitions"
    )
    states = nodes.withColumn("state", col("node").cast(TEXT))
    scores = materialize(
        states.select("state", lit(1 / node_count).alias("score")), "scores"
    )
    while True:
        next_scores = prev_scores = scores
        for _ in range(_STEPS_PER_CHECK):
            next_scores = _propagate_scores(next_scores, transitions)
        by_state = union_all(
            [next_scores, scores.select("state", col("score").alias("before"))]
        ).groupBy("state")
        scores, metrics = materialize_measured(
            by_state.agg(
                F.sum("score").alias("score"),
                coalesce(F.sum("before"), lit(0.0)).alias("before"),
            ),
            "scores",
            change=F.sum(F.abs(col("score") - col("before"))),
            outside_hub=F.sum(when(col("state") != _TELEPORT_STATE, col("score"))),
        )
        delete_materialized(prev_scores)
        if (metrics["change"] or 0.0) < tolerance:
            normalized_score = col("score") / lit(metrics["outside_hub"])
            return states.join(scores, "state").select(
                *nodes.columns, normalized_score.alias("score")
            )
