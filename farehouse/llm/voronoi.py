"""Voronoi partitioning by Jaccard distance, and a recursive similarity join for regions that fit in one task.

Each set is a *member* of the region of its nearest pivot. If it is within ``radius`` of a set x, then by the triangle
inequality its pivot is at most ``2 * radius`` farther from x than x's own. So x is replicated as a *probe* to every
region whose pivot lies in that window, and each ordered pair of similar sets is compared exactly once: in the second
set's region (Jacox and Samet, 2008; Silva, Reed and Tsosie, 2012).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pandas as pd

from farehouse.llm.ragged import RaggedArray, sizes_to_offsets
from farehouse.llm.words import combine_hashes

# Maximum pivots per split and maximum members per leaf region. Each takes one bit of a 64-bit mask.
FANOUT = 64

# A region with more than this fraction of its parent's members is skewed: the pivots fail to separate its sets.
SKEW_THRESHOLD = 0.6

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)

# Ties between pivots are broken by jitter below _TIE_BREAK, and windows are widened by _SLACK to compensate.
_TIE_BREAK, _SLACK = 1e-10, 1e-9


def count_overlaps(sets: RaggedArray, others: RaggedArray) -> np.ndarray:
    """Count the elements of each set (rows) that occur in each of up to 64 ``others`` (columns)."""
    codes, elements = pd.factorize(others.values)
    bitmasks = np.zeros(len(elements), "<u8")
    np.bitwise_or.at(bitmasks, codes, np.uint64(1) << others.owners.astype(np.uint64))
    indices = pd.Index(elements).get_indexer(sets.values)
    mask_bytes = bitmasks[indices[indices >= 0]].view(np.uint8)
    bin_offsets = 256 * sets.owners[indices >= 0]
    histograms = (
        np.bincount(bin_offsets + mask_bytes[n::8], minlength=256 * len(sets))
        for n in range(ceil(len(others) / 8))
    )
    counts = [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    return np.hstack(counts)[:, : len(others)].astype(np.int64)


def diff_from_consensus(sets: RaggedArray) -> RaggedArray:
    """Return each set's symmetric difference with the consensus, the elements found in more than half of the sets.

    This preserves pairwise symmetric differences, and the diffs are small when the sets are near-duplicates.
    """
    codes, elements = pd.factorize(sets.values)
    is_majority = 2 * np.bincount(codes) > len(sets)
    in_consensus = is_majority[codes]
    extras = sets.where(~is_majority[codes])
    is_missing = np.ones((len(sets), is_majority.sum()), bool)
    is_missing[
        sets.owners[in_consensus], (np.cumsum(is_majority) - 1)[codes[in_consensus]]
    ] = False
    rows, columns = np.nonzero(is_missing)
    values = np.insert(
        extras.values, extras.offsets[rows], elements[is_majority][columns]
    )
    return RaggedArray(values, sizes_to_offsets(extras.sizes + is_missing.sum(axis=1)))


def _jaccard_from_counts(
    overlaps: np.ndarray, union_sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    return (
        overlaps / union_sizes,
        overlaps * threshold.denominator >= union_sizes * threshold.numerator,
    )


def _pairwise_jaccard(
    sets: RaggedArray, others: RaggedArray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the similarity of each set (rows) to up to 64 others, and an exact mask of pairs meeting the threshold."""
    overlaps = count_overlaps(sets, others)
    return _jaccard_from_counts(
        overlaps, sets.sizes[:, None] + others.sizes - overlaps, threshold
    )


def _assign_voronoi_cells(
    sets: RaggedArray, similarities: np.ndarray, radius: float, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.minimum(1 - similarities, 0.5 + radius)
    min_hashes = np.broadcast_to(
        sets.reduce(np.minimum, combine_hashes(sets.values, seed))[:, None],
        distances.shape,
    )
    region_ids = (
        distances
        + combine_hashes(min_hashes, np.arange(distances.shape[1]))
        * (_TIE_BREAK / 2.0**64)
    ).argmin(axis=1)
    return (
        region_ids,
        distances <= distances.min(axis=1, keepdims=True) + 2 * radius + _SLACK,
    )


def assign_to_pivots(
    sets: RaggedArray, pivots: RaggedArray, threshold: Fraction, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's nearest pivot and a set-by-pivot mask of the regions it must probe.

    Distances are capped, which preserves the metric properties. Without the cap, a few shared phrases would send all
    unrelated texts to the shortest pivot. Ties are broken by MinHash, so similar sets tend to get the same pivot.
    """
    return _assign_voronoi_cells(
        sets, _pairwise_jaccard(sets, pivots, threshold)[0], float(1 - threshold), seed
    )


def assign_to_pivots_with_cores(
    sets: RaggedArray, pivots: RaggedArray, threshold: Fraction, seed: int
) -> tuple[np.ndarray, ...]:
    """Assign sets like :func:`assign_to_pivots`, for a join that needs only connected components.

    Also return each set's *anchor*: a pivot in its component, or -1.

    Each pivot has a second cell, its *core*; cores are numbered after the regions. A set that matches a pivot is
    hashed to one of the cores of that pivot's component and probes none of them, because it is already connected to
    all their members. Any other set probes them all if it is within ``2 * radius`` of one of their pivots.
    This distributes a large cluster of near-duplicates evenly and avoids comparing it pairwise.
    """
    radius, (similarities, is_match) = float(1 - threshold), _pairwise_jaccard(
        sets, pivots, threshold
    )
    region_ids, probe_masks = _assign_voronoi_cells(sets, similarities, radius, seed)
    components = np.arange(len(pivots))
    union_components(
        components, *np.nonzero(_pairwise_jaccard(pivots, pivots, threshold)[1])
    )
    anchors = np.where(is_match.any(axis=1), components[is_match.argmax(axis=1)], -1)
    in_component = anchors[:, None] == components
    is_near = (1 - similarities <= 2 * radius + _SLACK) @ (
        components[:, None] == components
    )
    set_hashes = np.broadcast_to(
        sets.reduce(np.add, sets.values)[:, None], in_component.shape
    )
    core_ids = np.where(
        in_component, combine_hashes(set_hashes, np.arange(len(pivots)), seed) | 1, 0
    ).argmax(axis=1)
    return (
        np.where(anchors < 0, region_ids, len(pivots) + core_ids),
        np.hstack([probe_masks, is_near & ~in_component]),
        anchors,
    )


def find_region_edges(
    sets: RaggedArray, members: np.ndarray, probes: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (member, probe, similarity) batches for all pairs of distinct rows of ``sets`` that meet the threshold."""
    return _find_edges(sets, diff_from_consensus(sets), members, probes, threshold)


def _find_edges(
    sets: RaggedArray,
    diffs: RaggedArray,
    members: np.ndarray,
    probes: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    if not len(members) or not len(probes):
        return
    if len(members) <= FANOUT:
        diff_overlaps = count_overlaps(diffs.take(probes), diffs.take(members))
        hamming_distances = (
            diffs.sizes[probes, None] + diffs.sizes[members] - 2 * diff_overlaps
        )
        overlaps = (
            sets.sizes[probes, None] + sets.sizes[members] - hamming_distances
        ) // 2
        similarities, is_match = _jaccard_from_counts(
            overlaps, overlaps + hamming_distances, threshold
        )
        rows, columns = np.nonzero(is_match & (probes[:, None] != members))
        yield members[columns], probes[rows], similarities[rows, columns]
        return
    num_pivots = min(FANOUT, ceil(2 * len(members) / FANOUT))
    pivots = sets.take(
        np.random.default_rng(len(members)).choice(members, num_pivots, replace=False)
    )
    all_rows = np.union1d(members, probes)
    region_ids, probe_masks = assign_to_pivots(
        sets.take(all_rows), pivots, threshold, seed=len(members)
    )
    region_ids = region_ids[np.searchsorted(all_rows, members)]
    probe_masks = probe_masks[np.searchsorted(all_rows, probes)]
    regions = RaggedArray(
        members[np.argsort(region_ids)],
        sizes_to_offsets(np.bincount(region_ids, minlength=num_pivots)),
    )
    # The fraction of a probe's elements missing from a region is a lower bound on its distance to any member.
    region_sets = sets.take(regions.values)
    region_overlaps = count_overlaps(
        sets.take(probes),
        RaggedArray(region_sets.values, region_sets.offsets[regions.offsets]),
    )
    probe_masks &= (
        region_overlaps * threshold.denominator
        >= sets.sizes[probes, None] * threshold.numerator
    )
    for region, probe_mask in zip(regions, probe_masks.T):
        is_skewed = len(region) > SKEW_THRESHOLD * len(members)
        for group in np.array_split(
            region, ceil(len(region) / FANOUT) if is_skewed else 1
        ):
            yield from _find_edges(sets, diffs, group, probes[probe_mask], threshold)


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of linked rows in place (union-find).

    On entry and exit, ``roots`` maps each row to the lowest row index in its component.
    """
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
