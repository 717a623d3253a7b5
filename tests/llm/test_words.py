"""Test the array helpers against pure Python reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.llm.execution import iter_slices
from farehouse.llm.packing import pack, unpack
from farehouse.llm.words import (
    tokenize_alphanumeric,
    hash_shingles,
    tokenize_whitespace,
)
from tests.llm.texts import shingle_set, split_words

TEXTS = st.lists(st.none() | st.text("aAb é\n\t\x00", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = tokenize_whitespace(pa.array(texts, pa.string())).hashes()
    words = [word for text in texts for word in split_words(text)]
    assert hashes.sizes.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(words))
        == len(set(hashes.values))
        == len(set(zip(words, hashes.values)))
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_hashed_shingle_overlap_matches_reference(texts, n):
    hashed = [
        set(row) for row in hash_shingles(pa.array(texts, pa.string()), n).distinct()
    ]
    reference = [shingle_set(text, n) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in reference for b in reference
    ]


def test_tokenize_alphanumeric_ignores_case_and_punctuation():
    first, second = tokenize_alphanumeric(
        pa.array(["“ÉTÉ”—it’s «over», 42!", "été it s over 42"])
    ).hashes()
    assert first.tolist() == second.tolist()


def test_slices_cover_every_row_once():
    column = pa.array(["x" * 5000, None, "", "y" * 300, "z" * 300, "w" * 900])
    chunks = [column[row_slice].to_pylist() for row_slice in iter_slices(column, 1000)]
    assert len(chunks) > 1 and sum(chunks, []) == column.to_pylist()


def test_packed_arrays_round_trip():
    arrays = [
        np.arange(1000, dtype=np.uint16),
        np.zeros(0),
        np.array([2**64 - 1], np.uint64),
        np.array([-0.5, 1e300]),
    ]
    for original, unpacked in zip(arrays, unpack(pack(*arrays)), strict=True):
        assert original.dtype == unpacked.dtype and np.array_equal(original, unpacked)
