"""Tests for scaled sketches: containment estimates across text sizes, exact merging and edit sensitivity."""

from __future__ import annotations

import hashlib
from statistics import mean

import pytest
from pyspark.sql.functions import size

from farehouse.llm import fingerprints
from farehouse.llm.fingerprints import (
    estimate_containment,
    estimate_corpus_containment,
    measure_edit_sensitivity,
    merge,
    build_corpus_sketch,
    compute_sketch,
)
from farehouse.llm.tables import read_documents
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    random_text,
    shingle_set,
)


def test_sketches_estimate_containment_and_merge_exactly(spark):
    long_text = random_text(1, 100_000)
    short_text = " ".join(long_text.split()[5_000:6_200]) + " " + random_text(2, 800)
    texts = spark.createDataFrame(
        [(short_text, long_text)], "short string, long string"
    )
    short_sketch = compute_sketch("short")
    long_sketch = compute_sketch("long")
    full_short_sketch = compute_sketch("short", scale=1)
    downsampled = fingerprints.downsample_sketch(
        full_short_sketch, fingerprints.DEFAULT_SCALE
    )
    result = texts.select(
        estimate_containment(short_sketch, long_sketch),
        size(full_short_sketch),
        downsampled == short_sketch,
        merge(short_sketch, long_sketch),
    ).first()
    assert result[:3] == (
        pytest.approx(0.6, abs=0.08),
        len(shingle_set(short_text, 5)),
        True,
    )
    assert len(result[3]) == pytest.approx(
        100_800 / fingerprints.DEFAULT_SCALE, rel=0.05
    )

    corpus_sketch = build_corpus_sketch(
        make_documents(spark, [(1, short_text), (2, long_text)])
    )
    assert sorted(row.hash for row in corpus_sketch.collect()) == result[3]
    query_docs = make_documents(
        spark, [(1, short_text), (1, short_text), (2, random_text(3, 900)), (3, None)]
    )
    assert sort_rows(
        estimate_corpus_containment(query_docs, corpus_sketch)
        .drop("n_hashes")
        .collect()
    ) == [(1, 1.0), (2, 0.0), (3, None)]


@pytest.mark.parametrize(
    "rows",
    [
        [*((3 * n, random_text(n % 150, n)) for n in range(200)), *EDGE_CASE_ROWS],
        [(2**62 + 1, "alone")],
        [],
    ],
    ids=len,
)
def test_edit_replaces_second_half_with_prefix_of_next_document(spark, rows):
    sorted_rows = sort_rows((doc_id, text or "") for doc_id, text in rows)
    expected = []
    for (doc_id, text), (_, next_text) in zip(
        sorted_rows, sorted_rows[1:] + sorted_rows[:1]
    ):
        edited = text[: len(text) - len(text) // 2] + next_text[: len(text) // 2]
        expected.append(
            (
                doc_id,
                len(text),
                hashlib.sha256(edited.encode()).hexdigest(),
                float(text == next_text),
            )
        )
    actual = measure_edit_sensitivity(make_documents(spark, rows)).select(
        "doc_id", "n_chars", "edited_sha256", "near_next"
    )
    assert sort_rows(actual.collect()) == sort_rows(expected)


def test_identical_texts_share_fingerprint_and_edited_similarity_is_one_third(
    spark, city_dir
):
    docs = read_documents(spark, city_dir).select("doc_id", "text")
    rows = (
        fingerprints.fingerprint_documents(spark, city_dir)
        .join(docs, "doc_id")
        .collect()
    )
    assert (
        len({(row.text, row.fingerprint) for row in rows})
        == len({row.text for row in rows})
        < len(rows)
    )
    assert mean(row.near_edited for row in rows) == pytest.approx(1 / 3, abs=0.05)
    assert mean(row.near_next for row in rows) < 0.01
