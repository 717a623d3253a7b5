"""Tests that the metric-space Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, when

from farehouse.llm import jaccard_join
from farehouse.llm.jaccard_join import (
    drop_near_duplicates,
    group_similar_documents,
    find_similar_pairs,
    find_similarity_components,
)
from farehouse.llm.set_parts import compute_partition_signatures
from farehouse.llm.tables import read_documents
from farehouse.llm.voronoi import (
    diff_from_consensus,
    assign_to_pivots_with_cores,
    find_region_edges,
)
from farehouse.llm.words import hash_shingles
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_random_words,
    inject_task_failures,
    sort_rows,
    random_text,
    shingle_set,
)


def make_near_duplicate_texts() -> list[str]:
    """Generate texts with varied overlap patterns.

    Includes unrelated texts, small and large near-duplicate clusters, a chain of overlapping sliding windows, and
    texts with a shared prefix.
    """
    texts = [random_text(seed, 1 + seed) for seed in range(80)]
    texts += [
        replace_random_words(random_text(100 + n // 3, 90), n, n % 3) for n in range(90)
    ]
    texts += [replace_random_words(random_text(200, 150), n, n % 4) for n in range(160)]
    texts += [
        " ".join(random_text(300, 400).split()[4 * n : 4 * n + 100]) for n in range(40)
    ]
    return texts + [
        f"{random_text(400, 120)} {random_text(401 + n, n)}" for n in range(30)
    ]


def brute_force_similar_pairs(
    texts: list[str | None], shingle_words: int, threshold: str
) -> dict[tuple[int, int], float]:
    sets = [shingle_set(text, shingle_words) for text in texts]
    similarities = {}
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if overlap := len(left & right):
            similarities[i, j] = Fraction(overlap, len(left) + len(right) - overlap)
    return {
        pair: float(similarity)
        for pair, similarity in similarities.items()
        if similarity >= Fraction(threshold)
    }


def brute_force_classes(
    rows: list[tuple], shingle_words: int, threshold: str
) -> list[tuple]:
    components = [{node} for node in range(len(rows))]
    degrees = [0] * len(rows)
    for i, j in brute_force_similar_pairs(
        [text for _, text in rows], shingle_words, threshold
    ):
        degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
        for member in (merged := components[i] | components[j]):
            components[member] = merged
    component_ids = [
        min({rows[member][0] for member in members} - {None}, default=None)
        for members in components
    ]
    return sort_rows(
        (row[0], len(shingle_set(row[1], shingle_words)), *graph_fields)
        for row, *graph_fields in zip(rows, component_ids, degrees)
    )


@pytest.mark.parametrize("threshold", ["0.3", "0.8", "0.9", "1"])
def test_region_join_is_exact_and_emits_each_ordered_pair_once(threshold):
    texts = make_near_duplicate_texts()
    all_indices = np.arange(len(texts))
    sets = hash_shingles(pa.array(texts), 3).distinct()
    actual = [
        pair
        for src, dst, _ in find_region_edges(
            sets, all_indices, all_indices, Fraction(threshold)
        )
        for pair in zip(src, dst)
    ]
    expected = brute_force_similar_pairs(texts, 3, threshold)
    assert sorted(actual) == sorted([*expected, *(pair[::-1] for pair in expected)])


@pytest.mark.parametrize("threshold", ["0.4", "0.8", "0.9"])
def test_partition_signature_filter_has_no_false_negatives(threshold):
    texts = [" ".join(random_text(1, 300).split()[:length]) for length in range(1, 300)]
    signatures = compute_partition_signatures(
        hash_shingles(pa.array(texts), 1).distinct(), Fraction(threshold)
    ).to_pylist()
    for pair in brute_force_similar_pairs(texts, 1, threshold):
        for left, right in (pair, pair[::-1]):
            right_parts = {
                part for signature in signatures[right] for part in signature["parts"]
            }
            assert any(
                len(set(signature["parts"]) - right_parts) <= signature["spare"]
                for signature in signatures[left]
            )


def test_multilevel_partitioning_is_exact_and_bounds_tile_size(spark, monkeypatch):
    tile_weights = []
    original_region_tiles = jaccard_join.region_tiles

    def spy_region_tiles(sets, *args):
        tiles = original_region_tiles(sets, *args)
        by_tile = tiles.join(sets, "node").groupBy("region", "tile")
        tile_weights.extend(
            by_tile.agg(
                F.sum(when(tiles.resident, sets.weight)), F.sum("weight")
            ).collect()
        )
        return tiles

    monkeypatch.setattr(jaccard_join, "region_tiles", spy_region_tiles)
    rows = [*enumerate(make_near_duplicate_texts()), *EDGE_CASE_ROWS]
    actual = find_similarity_components(
        inject_task_failures(make_documents(spark, rows)),
        shingle_words=3,
        threshold=0.9,
        capacity=3000,
    )
    assert sort_rows(actual.collect()) == brute_force_classes(rows, 3, "0.9")
    assert (
        max(row[2] for row in tile_weights) <= 3000
        and max(row[3] for row in tile_weights) <= 4 * 3000
    )


def test_large_component_split_across_tiles_preserves_all_edges(spark):
    words = random_text(1, 300).split()
    rows = [(n, " ".join([*words, f"own{n}"])) for n in range(600)]
    assert sort_rows(
        find_similarity_components(make_documents(spark, rows)).collect()
    ) == [(n, 297, 0, 599) for n in range(600)]


@pytest.mark.parametrize("threshold", ["0.3", "0.8", "0.9", "1"])
def test_similar_pairs_are_colocated_or_share_core_anchor(threshold):
    texts = make_near_duplicate_texts()
    sets = hash_shingles(pa.array(texts), 3).distinct()
    pivots = np.arange(0, len(texts), 13)
    home_regions, window_mask, anchors = assign_to_pivots_with_cores(
        sets, sets.take(pivots), Fraction(threshold), seed=0
    )
    for i, j in brute_force_similar_pairs(texts, 3, threshold):
        assert anchors[i] == anchors[j] >= 0 or (
            window_mask[i, home_regions[j]] and window_mask[j, home_regions[i]]
        )
    component_ids = np.array(
        [row[2] for row in brute_force_classes([*enumerate(texts)], 3, threshold)]
    )
    assert (component_ids == component_ids[pivots[anchors]])[anchors >= 0].all()


def test_multilevel_deduplication_keeps_lowest_id_per_component(spark):
    # The extra near-duplicates have more edits, putting them near the similarity threshold for the large component.
    rows = [
        *enumerate(
            make_near_duplicate_texts()
            + [
                replace_random_words(random_text(200, 150), 1000 + n, 2 + n % 3)
                for n in range(120)
            ]
        )
    ]
    deduplicated = drop_near_duplicates(
        inject_task_failures(make_documents(spark, rows)), capacity=1500
    ).select("doc_id")
    assert sorted(row[0] for row in deduplicated.collect()) == sorted(
        {row[2] for row in brute_force_classes(rows, 5, "0.8")}
    )


def test_deduplication_avoids_all_pairs_comparison_in_large_component(
    spark, monkeypatch
):
    comparison_counts = []
    original_region_tiles = jaccard_join.region_tiles

    def spy_region_tiles(*args):
        tiles = original_region_tiles(*args)
        pair_counts = tiles.groupBy("region", "tile").agg(
            count_if("resident") * count_if("visitor")
        )
        comparison_counts.extend(row[2] for row in pair_counts.collect())
        return tiles

    monkeypatch.setattr(jaccard_join, "region_tiles", spy_region_tiles)
    text = random_text(1, 200)
    rows = [(n, replace_random_words(text, n, 1)) for n in range(2000)]
    assert [
        row.doc_id
        for row in drop_near_duplicates(make_documents(spark, rows)).collect()
    ] == [0]
    assert sum(comparison_counts) < len(rows) ** 2 / 20


def test_consensus_diffs_are_compact_and_preserve_symmetric_differences():
    texts = [replace_random_words(random_text(1, 150), n, n % 4) for n in range(30)] + [
        random_text(2, 5)
    ]
    sets = hash_shingles(pa.array(texts), 3).distinct()
    diffs = diff_from_consensus(sets)
    for (left, left_diff), (right, right_diff) in combinations(
        zip(sets, diffs, strict=True), 2
    ):
        assert set(left) ^ set(right) == set(left_diff) ^ set(right_diff)
    assert len(diffs.values) < len(sets.values) / 5


def test_pairs_include_similarity_and_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e"),
        (2, "A b c d"),
        (3, "a b c"),
        (4, "e d c b a"),
        (5, "v w x y z"),
    ]
    assert sort_rows(
        find_similar_pairs(make_documents(spark, rows), shingle_words=1).collect()
    ) == [(1, 2, 0.8)]


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    text = random_text(1, 200)
    duplicate_rows = [(7, text), (8, replace_random_words(text, 1, 2)), (None, text)]
    retained_rows = [
        (3, replace_random_words(text, 2, 1)),
        (4, replace_random_words(text, 3, 40)),
        *EDGE_CASE_ROWS,
    ]
    result = drop_near_duplicates(make_documents(spark, duplicate_rows + retained_rows))
    assert sort_rows(result.collect()) == sort_rows(
        make_documents(spark, dict.fromkeys(retained_rows)).collect()
    )
    assert result.columns == make_documents(spark, []).columns


def test_empty_input_returns_no_components(spark):
    assert find_similarity_components(make_documents(spark, [])).collect() == []


def test_corpus_job_matches_brute_force(spark, tiny_dir):
    rows = read_documents(spark, tiny_dir).select("doc_id", "text").collect()
    assert sort_rows(
        group_similar_documents(spark, tiny_dir).collect()
    ) == brute_force_classes(rows, 3, "0.9")
