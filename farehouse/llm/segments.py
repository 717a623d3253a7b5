"""Segment-level tokenization cache that encodes each distinct text segment only once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farehouse.llm.execution import SLICE_BYTES, iter_slices
from farehouse.llm.ragged import RaggedArray
from farehouse.llm.words import TextBatch

MAX_CACHE_BYTES = 64 * 2**20


class SegmentCache:
    """Cache of token ids by text segment, limited to roughly ``capacity`` bytes.

    If a tokenizer never merges characters across segment boundaries, a text's token ids are the concatenation of its
    segments' ids. Most segments are words, so the cache hit rate is high.
    """

    def __init__(
        self,
        encode_fn: Callable[[list[str]], Iterable[Sequence[int]]],
        capacity: int = MAX_CACHE_BYTES,
    ) -> None:
        self._encode, self._capacity = encode_fn, capacity
        self._segments = pa.array([], pa.large_string())
        self._ids = RaggedArray.of([], np.int32)

    def encode(self, texts: TextBatch, split_mask: np.ndarray) -> RaggedArray:
        """Return each text's token ids. ``split_mask`` flags segment starts for every byte except the first."""
        is_boundary = np.zeros(len(texts.raw) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(texts.raw)
        )
        dict_encoded = segments.dictionary_encode()
        distinct_ids = self._ids_of(dict_encoded.dictionary)
        ids = distinct_ids.take(dict_encoded.indices.to_numpy().astype(np.int64))
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )

    def _ids_of(self, distinct_segments: pa.Array) -> RaggedArray:
        request_indices = (
            pc.index_in(self._segments, value_set=distinct_segments)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_segments), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        misses = distinct_segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._segments) + np.arange(len(misses))
        encoded = (
            RaggedArray.of(self._encode(misses[rows].to_pylist()), np.int32)
            for rows in iter_slices(misses, SLICE_BYTES)
        )
        self._segments, self._ids = pa.concat_arrays(
            [self._segments, misses]
        ), RaggedArray.stack([self._ids, *encoded])
        ids = self._ids.take(cache_indices)
        if (
            self._segments.nbytes + self._ids.values.nbytes + self._ids.offsets.nbytes
            > self._capacity
        ):
            self._segments, self._ids = distinct_segments, ids
        return ids
