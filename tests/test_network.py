"""Test the graph jobs against single-machine reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from farehouse import jobs
from farehouse.operators.communities import find_communities
from farehouse.operators.components import connected_components
from farehouse.operators.pagerank import pagerank
from farehouse.operators.shortest_paths import find_shortest_paths
from tests.support import parsed_trips, collect_rows, run_sql

ROUTE_COLUMNS = "pu_location_id, do_location_id"


def _make_edges(
    spark, weights: dict[tuple[int, int], int], weight_column: str = "weight"
):
    rows = [(*edge, weight) for edge, weight in weights.items()]
    return spark.createDataFrame(
        rows, f"source bigint, target bigint, {weight_column} bigint"
    )


def _solve_pagerank(weights: dict[tuple[int, int], int]) -> dict[int, list]:
    nodes = sorted({node for edge in weights for node in edge})
    size = len(nodes)
    adjacency = np.array(
        [weights.get((source, target), 0) for source in nodes for target in nodes]
    ).reshape(size, size)
    out_degrees = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degrees > 0, adjacency / np.maximum(out_degrees, 1), 1 / max(size, 1)
    )
    scores = np.linalg.solve(
        np.eye(size) - 0.85 * transition_matrix.T, np.full(size, 0.15) / size
    )
    return {
        node: [
            adjacency[n].sum(),
            adjacency[:, n].sum(),
            pytest.approx(scores[n], rel=1e-7),
        ]
        for n, node in enumerate(nodes)
    }


def _find_components(edges) -> set[frozenset]:
    components: set[frozenset] = set()
    for edge in edges:
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def _group_by_label(labels: dict) -> set[frozenset]:
    return {
        frozenset(node for node in labels if labels[node] == label)
        for label in labels.values()
    }


def _modularity(weights: dict[tuple[int, int], int], labels: dict) -> float:
    total, volumes = sum(weights.values()), Counter()
    for edge, weight in weights.items():
        for node in edge:
            volumes[labels[node]] += weight / (2 * total)
    internal_fraction = sum(
        weight / total
        for (source, target), weight in weights.items()
        if labels[source] == labels[target]
    )
    return internal_fraction - sum(volume**2 for volume in volumes.values())


def test_zone_flow_rank_matches_exact_pagerank(spark, any_dir):
    flows = Counter(
        parsed_trips(
            any_dir, ROUTE_COLUMNS, "pu_location_id NOTNULL AND do_location_id NOTNULL"
        )
    )
    assert {
        node: metrics
        for node, *metrics in collect_rows(jobs.zone_flow_rank(spark, any_dir))
    } == _solve_pagerank(flows)


def test_pagerank_handles_dangling_nodes_self_loops_and_closed_cycle(spark):
    weights = {
        (1, 2): 5,
        (2, 1): 1,
        (3, 1): 1,
        (3, 4): 9,
        (5, 5): 2,
        (6, 4): 1,
        (6, 7): 1,
    }
    assert {
        node: metrics
        for node, *metrics in collect_rows(pagerank(_make_edges(spark, weights)))
    } == _solve_pagerank(weights)


def test_shortest_paths_handle_long_chain_and_break_ties_by_hop_count(spark):
    costs = {**dict.fromkeys(pairwise(range(40)), 2), (0, 3): 6, (10, 20): 21}
    expected = [
        (a, b, 2 * (b - a), b - a - 2 * (a == 0 and b >= 3))
        for a, b in combinations(range(40), 2)
    ]
    assert (
        sorted(collect_rows(find_shortest_paths(_make_edges(spark, costs, "cost"))))
        == expected
    )


def test_connected_components_of_long_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    edges = [*pairwise(range(300)), *((-1, -n) for n in range(2, 100))]
    edges += [tuple(rng.sample(range(1_000, 1_200), 2)) for _ in range(90)]
    labels = dict(
        collect_rows(connected_components(_make_edges(spark, dict.fromkeys(edges, 1))))
    )
    assert _group_by_label(labels) == _find_components(edges)
    assert all(labels[component] == component for component in labels.values())


def test_communities_are_connected_and_meet_borough_modularity_baseline(spark, any_dir):
    routes = parsed_trips(any_dir, ROUTE_COLUMNS, "pu_location_id <> do_location_id")
    borough_lookup = dict(
        collect_rows(run_sql("SELECT locationid, borough FROM taxi_zones", any_dir))
    )
    rows = collect_rows(jobs.zone_communities(spark, any_dir))
    degrees = Counter(node for route in routes for node in route)
    assert sorted(row[:3] for row in rows) == sorted(
        (node, trips, borough_lookup.get(node)) for node, trips in degrees.items()
    )

    flows = Counter(routes)
    labels = {row[0]: row[3] for row in rows}
    internal_edges = [edge for edge in flows if labels[edge[0]] == labels[edge[1]]]
    assert labels == {
        node: min(component)
        for component in _find_components([*internal_edges, *zip(labels)])
        for node in component
    }
    borough_labels = {
        node: node if borough_lookup.get(node) is None else borough_lookup[node]
        for node in labels
    }
    assert _modularity(flows, labels) >= _modularity(flows, borough_labels) - 0.02


def test_communities_recover_ring_of_cliques_regardless_of_row_order(spark):
    cliques = [range(start, start + 5) for start in range(0, 30, 5)]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)]
    edges += [(clique[-1], (clique[-1] + 1) % 30) for clique in cliques] + [(100, 101)]
    edges_df = _make_edges(spark, dict.fromkeys(edges, 1))
    original, repartitioned = (
        sorted(collect_rows(find_communities(df)))
        for df in (edges_df, edges_df.repartition(3))
    )
    assert original == repartitioned
    assert _group_by_label({node: label for node, _, label in original}) == {
        *map(frozenset, cliques),
        frozenset({100, 101}),
    }
