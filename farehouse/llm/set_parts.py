"""Partition signatures for lower-bounding the Jaccard distance from a set to a group of sets with a Spark join.

Unrelated texts are all at distance 1 from any pivot, so the triangle inequality alone would replicate them to every
region. This bound prunes them. The shingle hash space is split into equal partitions, and each set gets one digest
per partition. Two sets that differ in d elements differ in at most d digests (Arasu, Ganti and Kaushik, 2006). A set
therefore has no match in a group that is missing more of its digests than the threshold allows.

The bound holds at any threshold, but prunes little below about 0.7.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from farehouse.llm.execution import make_struct_array
from farehouse.llm.ragged import RaggedArray, sizes_to_offsets, concat_ranges
from farehouse.llm.words import combine_hashes

SIGNATURES_SCHEMA = "array<struct<spare: bigint, parts: array<bigint>>>"


def compute_partition_signatures(sets: RaggedArray, threshold: Fraction) -> pa.Array:
    """Return each set's signatures: partition digests (``parts``) and the number of mismatches allowed (``spare``).

    The partition count is a power of two that grows with set size. A pair is compared at the granularity of its
    smaller set, so each set also gets coarser signatures, down to its smallest possible match. Empty sets get none.
    """

    def max_differences(sizes: np.ndarray) -> np.ndarray:
        return (
            sizes * (threshold.denominator - threshold.numerator) // threshold.numerator
        )

    def partition_bits(sizes: np.ndarray) -> np.ndarray:
        # Use at least 1.25 * max_differences + 2 partitions so that a few chance matches cannot pass the filter.
        return np.frexp(np.ceil(1.25 * max_differences(sizes)) + 1)[1].astype(np.int64)

    min_bits = partition_bits(
        -(-sets.sizes * threshold.numerator // threshold.denominator)
    )
    signature_counts = np.where(
        sets.sizes > 0, partition_bits(sets.sizes) - min_bits + 1, 0
    )
    repeated_sets = sets.take(np.repeat(np.arange(len(sets)), signature_counts))
    bits = concat_ranges(min_bits, signature_counts)
    partition_counts = 1 << bits
    offsets = sizes_to_offsets(partition_counts)
    partition_ids = repeated_sets.values >> np.repeat(
        64 - bits, repeated_sets.sizes
    ).view(np.uint64)
    hash_sums = np.zeros(offsets[-1], np.uint64)
    np.add.at(
        hash_sums,
        np.repeat(offsets[:-1], repeated_sets.sizes) + partition_ids.view(np.int64),
        repeated_sets.values,
    )
    digests = RaggedArray(
        combine_hashes(concat_ranges(partition_counts, partition_counts), hash_sums),
        offsets,
    ).to_lists()
    max_mismatches = np.minimum(
        max_differences(repeated_sets.sizes), 4 * (partition_counts - 2) // 5
    )
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(signature_counts), pa.int32()),
        make_struct_array(spare=max_mismatches, parts=digests),
    )
