"""Test that token files preserve token IDs and order, stay compact, and detect corruption."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farehouse.llm import stream_vbyte
from farehouse.llm.ragged import RaggedArray
from farehouse.llm.segments import SegmentCache
from farehouse.llm.tables import read_documents, get_tokenizer_path
from farehouse.llm.text_encoder import TextEncoder
from farehouse.llm.token_files import (
    decode_frame,
    encode_frame,
    export_token_files,
    read_token_files,
    write_token_files,
)
from farehouse.llm.words import TextBatch
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents,
    inject_task_failures,
    sort_rows,
    random_text,
)

BYTE_BPE_PATH = get_tokenizer_path("byte_bpe_50k.json")
FRAGMENTS = [
    *"aZé×ß1.,'!-_<| \t\n\r\x0b\x1c\x85\xa0 　́日😀",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def expected_rows(rows: list[tuple], end_id: int) -> list[tuple]:
    rows, tokenizer = sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    ), Tokenizer.from_file(BYTE_BPE_PATH)
    encoded = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    rows_with_offsets = zip(rows, accumulate(map(len, encoded), initial=0), encoded)
    return [
        (row[0], start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        for row, start, ids in rows_with_offsets
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 32).flatmap(
            lambda bits: st.integers(max(2**bits - 2, 0), min(2**bits, 2**32 - 1))
        )
    )
)
def test_stream_vbyte_round_trips_all_integer_widths(values):
    control, data = stream_vbyte.encode(np.array(values, np.uint32))
    assert len(data) == sum(max((value.bit_length() + 7) // 8, 1) for value in values)
    assert stream_vbyte.decode(control, data, len(values)).tolist() == values


def test_stream_vbyte_matches_published_format():
    assert stream_vbyte.encode(np.array([1, 0x0302, 4, 0x08070605, 9])) == (
        b"\xc4\x00",
        bytes(range(1, 10)),
    )


def test_rejects_corrupt_frame():
    frame = encode_frame(pa.array([1]), RaggedArray.of([[5, 6]], np.uint32))
    with pytest.raises(ValueError, match="damaged"):
        decode_frame(frame[:-1] + b"\x07")


@pytest.mark.parametrize(
    ("name", "special_as_text"),
    [
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_cached_segment_encoding_matches_full_text_encoding(name, special_as_text):
    encoder = TextEncoder(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8"), special_as_text
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = special_as_text

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=8,
        )
    )
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == expected

    assert_matches_tokenizer()


def test_segment_cache_stays_correct_after_eviction():
    cache_misses = []

    def encode(segments: list[str]) -> list[list[int]]:
        cache_misses.extend(segments)
        return [[ord(segment)] for segment in segments]

    cache = SegmentCache(encode, capacity=1)
    for text in ("abab", "bc", "ca"):
        assert cache.encode(
            TextBatch.of(pa.array([text])), np.ones(len(text) - 1, bool)
        ).values.tolist() == [*text.encode()]
    assert cache_misses == ["a", "b", "c", "a"]


def test_edge_case_rows_round_trip_in_order_across_frames_despite_task_failures(
    spark, tmp_path
):
    rows = [
        *((300 - seed, random_text(seed, seed)) for seed in range(300)),
        *EDGE_CASE_ROWS,
    ]
    path = str(tmp_path / "with space")
    docs = inject_task_failures(make_documents(spark, rows))
    write_token_files(docs, BYTE_BPE_PATH, path, end_id=70_000, frame_text_bytes=5_000)
    expected = expected_rows(rows, 70_000)
    assert (
        list(map(tuple, read_token_files(spark, path).orderBy("start").collect()))
        == expected
    )

    token_counts = Counter(token_id for *_, ids in expected for token_id in ids)
    assert np.fromfile(f"{path}/ranks.bin", "<u4").tolist() == sorted(
        token_counts, key=lambda token_id: (-token_counts[token_id], token_id)
    )
    assert (
        sum(file.stat().st_size for file in Path(path).glob("tokens-*"))
        < 1.4 * token_counts.total()
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, BYTE_BPE_PATH, path, end_id=0)


def test_empty_input_writes_readable_empty_dataset(spark, tmp_path):
    write_token_files(make_documents(spark, []), BYTE_BPE_PATH, str(tmp_path), end_id=0)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_corpus_job_reports_document_offsets_and_checksums(spark, tiny_dir):
    expected = expected_rows(
        read_documents(spark, tiny_dir).select("doc_id", "text").collect(), 0
    )
    assert sort_rows(export_token_files(spark, tiny_dir).collect()) == [
        row[:4] for row in expected
    ]
