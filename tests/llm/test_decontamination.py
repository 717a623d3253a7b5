"""Tests for Smith-Waterman alignment and for detecting edited benchmark items without flagging clean documents."""

from __future__ import annotations

from random import Random

import numpy as np

from farehouse.llm.alignment import GAP, MATCH, MISMATCH, align_sequences
from farehouse.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    report_benchmark_leaks,
)
from farehouse.llm.ragged import RaggedArray
from farehouse.llm.tables import read_benchmark, read_documents
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents,
    inject_task_failures,
    sort_rows,
    random_text,
)

ITEM = random_text(1001, 40)
LONG_ITEM = random_text(1002, 3_000)
POPULAR_ITEM = random_text(1003, 30)
COMMON_PHRASE = "which of the following is true"
ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (7, ITEM),
    (2, LONG_ITEM),
    (3, POPULAR_ITEM),
    (4, f"{COMMON_PHRASE} {random_text(1004, 20)}"),
]
ITEMS += [(5, None), (6, "word"), (None, "Fünf kurze Wörter genügen hier")]


def make_benchmark(spark, rows):
    return make_documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def best_local_alignment_score(query: list[int], passage: list[int]) -> int:
    prev_row, best_score = [0] * (len(passage) + 1), 0
    for query_token in query:
        row = [0]
        for j, passage_token in enumerate(passage):
            diagonal_score = prev_row[j] + (
                MATCH if query_token == passage_token else MISMATCH
            )
            row.append(max(0, diagonal_score, prev_row[j + 1] + GAP, row[-1] + GAP))
        prev_row, best_score = row, max(best_score, *row)
    return best_score


def test_batched_alignment_returns_optimal_score_and_span():
    rng = Random(0)
    queries, passages = (
        [rng.choices(range(2, 7), k=rng.randrange(n)) for _ in range(400)]
        for n in (15, 40)
    )
    results = align_sequences(
        RaggedArray.of(queries, np.uint64), RaggedArray.of(passages, np.uint64)
    ).T
    for query, passage, (score, start, end) in zip(
        queries, passages, results, strict=True
    ):
        assert (
            score
            == best_local_alignment_score(query, passage)
            == best_local_alignment_score(query, passage[start:end])
        )


def test_detects_verbatim_edited_partial_and_frequent_items_without_false_positives(
    spark,
):
    words = ITEM.split()
    prefix = random_text(1, 30_000)
    contaminated = [
        (1, f"{prefix} {ITEM} {random_text(2, 50)}"),
        (2, "“" + ", ".join(words).upper() + "”"),
        (3, " ".join("other" if i % 4 == 3 else word for i, word in enumerate(words))),
        (
            4,
            " ".join(
                [*words[:10], "three", "more", "words", *words[10:25], *words[29:]]
            ),
        ),
        (5, " ".join(LONG_ITEM.split()[2_000:2_020])),
        (None, "Ja: fünf kurze Wörter genügen hier."),
        *((100 + n, f"{random_text(n, 20)} {POPULAR_ITEM}") for n in range(120)),
        *((500 + n, " ".join([random_text(n, 20), *words[:14]])) for n in range(120)),
    ]
    clean = [(6, " ".join(words[:7])), (7, " ".join(reversed(words))), *EDGE_CASE_ROWS]
    clean += [(300 + n, f"{COMMON_PHRASE} {random_text(n, 30)}") for n in range(120)]
    report = build_contamination_report(
        inject_task_failures(make_documents(spark, contaminated + clean)),
        make_benchmark(spark, ITEMS),
    ).collect()
    expected_flags = [(doc_id, True) for doc_id, _ in contaminated] + [
        (doc_id, False) for doc_id, _ in clean
    ]
    assert sort_rows(row[:2] for row in report) == sort_rows(expected_flags)
    by_id = {row.doc_id: row for row in report}
    assert by_id[1][2:] == (2, 1, 80, 1.0, len(prefix) + 1, len(prefix) + 1 + len(ITEM))
    assert [by_id[doc_id].score for doc_id in (2, 3, 4, 5, 6)] == [
        80,
        60 - 9,
        72 - 7,
        40,
        None,
    ]


def test_detects_edited_item_regardless_of_document_frequency(spark):
    # Synthetic edits: the first leaves ten of the item's trigrams intact, the second only one.
    edits = [(range(3, 40, 4), 60 - 9), (range(3, 40, 3), 54 - 12)]
    rows, expected_scores = [(0, ITEM)], [(0, 80)]
    for doc_id in range(1, 241):
        replaced_indices, score = edits[doc_id % 2]
        edited_item = " ".join(
            "other" if i in replaced_indices else word
            for i, word in enumerate(ITEM.split())
        )
        rows.append(
            (
                doc_id,
                f"{random_text(doc_id, 20)} {edited_item} {random_text(2_000 + doc_id, 20)}",
            )
        )
        expected_scores.append((doc_id, score))
    report = build_contamination_report(
        make_documents(spark, rows), make_benchmark(spark, [(1, ITEM)])
    )
    assert report.where("contaminated").count() == len(rows)
    assert sort_rows(report.select("doc_id", "score").collect()) == expected_scores


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    clean_df = drop_contaminated(
        make_documents(spark, [(9008, ITEM), (None, ITEM), *EDGE_CASE_ROWS]),
        make_benchmark(spark, ITEMS),
    )
    assert sort_rows(clean_df.collect()) == sort_rows(
        make_documents(spark, EDGE_CASE_ROWS).collect()
    )


def test_empty_benchmark_flags_no_documents(spark):
    report = build_contamination_report(
        make_documents(spark, [(1, ITEM)]), make_benchmark(spark, [])
    )
    assert sort_rows(report.collect()) == [(1, False, 0, None, None, None, None, None)]


def test_corpus_job_flags_only_documents_containing_benchmark_items(spark, city_dir):
    items = [row.text.lower() for row in read_benchmark(spark, city_dir).collect()]
    rows = (
        report_benchmark_leaks(spark, city_dir)
        .join(read_documents(spark, city_dir), "doc_id")
        .collect()
    )
    expected_ids = {
        row.doc_id for row in rows if any(item in row.text.lower() for item in items)
    }
    assert (
        expected_ids
        and {row.doc_id for row in rows if row.contaminated} == expected_ids
    )
