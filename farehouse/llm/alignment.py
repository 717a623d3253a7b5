"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

from __future__ import annotations

import numpy as np

from farehouse.llm.ragged import RaggedArray

MATCH, MISMATCH, GAP = 2, -1, -1

# Each DP cell packs score * _SCORE_SCALE + the alignment's start offset in the passage, so a single max selects both.
_SCORE_SCALE = 2**24


def _align_padded(queries: np.ndarray, passages: np.ndarray) -> np.ndarray:
    offsets = np.arange(passages.shape[1] + 1)
    gap_penalties = GAP * _SCORE_SCALE * offsets
    cells = np.tile(offsets, (len(queries), 1))
    best = cells.copy()
    for query_words in queries.T:
        diagonal = cells[:, :-1] + np.where(
            passages == query_words[:, None],
            MATCH * _SCORE_SCALE,
            MISMATCH * _SCORE_SCALE,
        )
        cells[:, 1:] = np.maximum(
            np.maximum(diagonal, cells[:, 1:] + GAP * _SCORE_SCALE), offsets[1:]
        )
        # The gap penalty is linear, so a cumulative max covers skipping any number of passage words.
        cells = np.maximum.accumulate(cells - gap_penalties, axis=1) + gap_penalties
        np.maximum(best, cells, out=best)
    end_offsets = (best // _SCORE_SCALE).argmax(axis=1)
    return np.stack(
        [*np.divmod(best[np.arange(len(best)), end_offsets], _SCORE_SCALE), end_offsets]
    )


def align_sequences(queries: RaggedArray, passages: RaggedArray) -> np.ndarray:
    """Return three rows: each pair's best local alignment score, and its start and end word offsets in the passage.

    Words are represented as hashes, with 0 and 1 used for padding. Ties are broken by the earliest end offset.
    """
    results = np.zeros((3, len(queries)), np.int64)
    length_buckets = np.frexp(queries.sizes)[1] * 64 + np.frexp(passages.sizes)[1]
    for bucket in np.unique(length_buckets):
        indices = np.flatnonzero(length_buckets == bucket)
        results[:, indices] = _align_padded(
            queries.take(indices).to_matrix(0), passages.take(indices).to_matrix(1)
        )
    return results
