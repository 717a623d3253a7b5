"""Test the shortest-path encoder and the decoder against the ``sentencepiece`` library."""

from __future__ import annotations

import struct
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from farehouse.llm.piece_model import PieceType, parse_piece_model
from farehouse.llm.pieces import (
    MODEL_FILE,
    PieceCodec,
    decode_pieces,
    encode_corpus_pieces,
    encode_documents,
    encode_pieces,
)
from farehouse.llm.ragged import RaggedArray
from farehouse.llm.tables import read_documents, get_tokenizer_path
from tests.llm.texts import EDGE_CASE_ROWS, make_documents, sort_rows

MODEL_PATH = get_tokenizer_path(MODEL_FILE)


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field. The payload must be smaller than 2 MiB."""
    size = len(payload)
    return (
        bytes(
            [
                field_number << 3 | 2,
                size & 0x7F | 0x80,
                size >> 7 & 0x7F | 0x80,
                size >> 14,
            ]
        )
        + payload
    )


def make_unigram_model(*extra_pieces: tuple[str, float, PieceType]) -> bytes:
    """Serialize a synthetic unigram model with standard NFKC normalization and no byte fallback."""
    vocabulary = [
        "▁",
        "a",
        "b",
        "f",
        "i",
        "é",
        "ab",
        "ba",
        "▁a",
        "aba",
        "▁fi",
        "bb",
        "▁ab",
        "éa",
    ]
    rng = Random(0)
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        *((text, -rng.uniform(1, 9), PieceType.NORMAL) for text in vocabulary),
    ]
    serialized_pieces = (
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in [*pieces, *extra_pieces]
    )
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    return b"".join(serialized_pieces) + encode_protobuf_field(
        3, normalizer.serialized_normalizer_spec()
    )


def test_bpe_codec_matches_sentencepiece_on_random_input():
    reference = SentencePieceProcessor(model_file=MODEL_PATH)
    rng = Random(1)
    codec = PieceCodec(parse_piece_model(Path(MODEL_PATH).read_bytes()))
    fragments = [
        reference.id_to_piece(piece_id).lstrip("▁") for piece_id in range(259, 32_000)
    ]
    fragments += [*" \n\r\t▁\x00𝔘=.", "   ", "aaaa"] * 800
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(3_000)
    ]
    texts += [f"a{filler * length}b" for filler in " -=*" for length in range(70)]
    assert codec.encode(pa.array(texts)).to_lists().to_pylist() == reference.encode(
        texts
    )

    id_lists = [
        [rng.randrange(rng.choice([3, 259, 32_000, 32_000])) for _ in range(n % 4)]
        for n in range(3_000)
    ]
    assert codec.decode(RaggedArray.of(id_lists, np.int32)).to_pylist() == [
        reference.decode(ids) for ids in id_lists
    ]
    with pytest.raises(ValueError, match="between 0 and 31999"):
        codec.decode(RaggedArray.of([[32_000]], np.int32))


def test_unigram_model_with_character_map_matches_sentencepiece_likelihood():
    reference = SentencePieceProcessor(model_proto=make_unigram_model())
    rng = Random(2)
    codec = PieceCodec(parse_piece_model(make_unigram_model()))
    texts = [
        "".join(rng.choices([*"aaabbb  ﬁＡａé\t▁\x01?", "é"], k=n % 25))
        for n in range(1_000)
    ]
    ids = codec.encode(pa.array(texts))
    for actual, expected in zip(ids, reference.encode(texts), strict=True):
        assert sorted(actual) == sorted(expected)
    assert codec.decode(ids).to_pylist() == [
        reference.decode(reference.encode(text)) for text in texts
    ]


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        parse_piece_model(make_unigram_model(("<sep>", 0.0, PieceType.USER_DEFINED)))


def test_encodes_and_decodes_edge_case_rows(spark):
    reference = SentencePieceProcessor(model_file=MODEL_PATH)
    docs = make_documents(spark, EDGE_CASE_ROWS)
    encoded = [
        (doc_id, reference.encode(text or ""), "▁" not in (text or ""))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, ids, len(ids), round_trip) for doc_id, ids, round_trip in encoded
    ]
    assert sort_rows(encode_documents(docs, MODEL_PATH).collect()) == sort_rows(
        expected
    )
    decoded = docs.select(
        decode_pieces(encode_pieces("text", MODEL_PATH), MODEL_PATH)
    ).collect()
    assert [text for (text,) in decoded] == [
        (text or "").replace("▁", " ") for _, text in EDGE_CASE_ROWS
    ]
    assert encode_documents(make_documents(spark, []), MODEL_PATH).collect() == []


def test_corpus_job_matches_sentencepiece_ids(spark, tiny_dir):
    reference = SentencePieceProcessor(model_file=MODEL_PATH)
    rows = (
        read_documents(spark, tiny_dir)
        .join(encode_corpus_pieces(spark, tiny_dir), "doc_id", "left")
        .collect()
    )
    assert all(
        row.round_trip and row.piece_ids == reference.encode(row.text) for row in rows
    )
