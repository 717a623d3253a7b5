"""Tests that every operator decodes invalid UTF-8 bytes as the replacement character (U+FFFD)."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from farehouse.llm.decontamination import report_benchmark_leaks
from farehouse.llm.fingerprints import fingerprint_documents
from farehouse.llm.jaccard_join import group_similar_documents
from farehouse.llm.katz import score_corpus_fluency
from farehouse.llm.pieces import MODEL_FILE, encode_corpus_pieces, encode_pieces
from farehouse.llm.quality import grade_documents
from farehouse.llm.secret_scan import (
    redact_secrets,
    scan_corpus_secrets,
    train_secret_tagger,
)
from farehouse.llm.tables import read_documents, get_tokenizer_path
from farehouse.llm.token_files import export_token_files
from farehouse.operators.projection import create_local_df
from farehouse.sources.tables import table_path
from tests.llm.texts import random_text

BENCHMARK_ITEM = random_text(1, 30)

# Synthetic test data: the texts are deliberately corrupted and the password is fake.
INVALID_UTF8 = [
    b"caf\xe9 password = Sunflower42 \xff\xfe " + BENCHMARK_ITEM.encode(),
    b"\x80",
    random_text(2, 80).encode() + b" \xe2\x82",
]
DECODED_TEXTS = [raw.decode(errors="replace") for raw in INVALID_UTF8]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Create a data directory with the invalid UTF-8 texts followed by their decoded equivalents."""
    base_dir = str(tmp_path_factory.mktemp("broken"))
    rows = [
        (doc_id, raw, b"\xff.txt")
        for doc_id, raw in enumerate([*INVALID_UTF8, *map(str.encode, DECODED_TEXTS)])
    ]
    binary_df = create_local_df(
        spark, rows, StructType.fromDDL("doc_id bigint, text binary, source binary")
    )
    tables = {
        "documents": binary_df.withColumns(
            {name: col(name).cast("string") for name in ("text", "source")}
        ),
        "labels": spark.createDataFrame(
            [(0, 1, 0), (1, 0, 0), (2, 1, 0)], "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(table_path(base_dir, name))
    return base_dir


@pytest.mark.parametrize(
    "job, columns",
    [
        (encode_corpus_pieces, ["piece_ids"]),
        (scan_corpus_secrets, ["spans"]),
        (group_similar_documents, ["component_id"]),
        (grade_documents, ["expected_grade"]),
        (score_corpus_fluency, ["n_tokens", "n_known"]),
        (report_benchmark_leaks, ["item_id", "start", "end"]),
        (fingerprint_documents, ["n_chars", "fingerprint"]),
    ],
)
def test_invalid_utf8_gives_same_result_as_decoded_text(spark, data_dir, job, columns):
    rows = [
        row[1:]
        for row in sorted(job(spark, data_dir).select("doc_id", *columns).collect())
    ]
    assert (
        len(rows) == 2 * len(INVALID_UTF8)
        and rows[: len(INVALID_UTF8)] == rows[len(INVALID_UTF8) :]
    )


def test_invalid_utf8_tokenization_matches_reference_tokenizers(spark, data_dir):
    model_path = get_tokenizer_path(MODEL_FILE)
    pieces = sorted(
        read_documents(spark, data_dir)
        .select("doc_id", encode_pieces("text", model_path))
        .collect()
    )
    assert [ids for _, ids in pieces] == SentencePieceProcessor(
        model_file=model_path
    ).encode(2 * DECODED_TEXTS)
    encode = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json")).encode
    exported_rows = sorted(export_token_files(spark, data_dir).collect())
    assert [row.n_tokens for row in exported_rows] == [
        len(encode(text).ids) + 1 for text in 2 * DECODED_TEXTS
    ]


def test_redaction_replaces_invalid_bytes_only_in_redacted_texts(spark, data_dir):
    docs = read_documents(spark, data_dir)
    redacted = redact_secrets(docs, train_secret_tagger(docs)).select(
        "doc_id", col("text").cast("binary")
    )
    texts = [bytes(text) for _, text in sorted(redacted.collect())]
    assert texts[: len(INVALID_UTF8)] == [
        DECODED_TEXTS[0].replace("Sunflower42", "[SECRET]").encode(),
        *INVALID_UTF8[1:],
    ]
