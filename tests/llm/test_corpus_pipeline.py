"""End-to-end tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from __future__ import annotations

from pathlib import Path

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from farehouse.llm.pieces import MODEL_FILE
from farehouse.llm.tables import get_tokenizer_path
from farehouse.sources.tables import table_path
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_random_words,
    sort_rows,
    random_text,
)
from tests.support import get_file_mtimes


def write_data_folder(
    spark,
    folder: Path,
    docs: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> str:
    tables = {
        "documents": make_documents(spark, docs),
        "labels": spark.createDataFrame(
            labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(table_path(str(folder), name))
    return str(folder)


def test_each_stage_cleans_its_bad_records_and_rerun_is_noop(spark, tmp_path):
    clean = [(n, random_text(n, 200)) for n in range(60)]
    # The insults and the password are synthetic test data.
    toxic = [
        (100 + n, f"{random_text(100 + n, 200)} you stupid clown") for n in range(20)
    ]
    low_quality = [
        (200 + n, f"{random_text(200 + n, 1)}!! ".upper() * 200) for n in range(20)
    ]
    duplicates = [(300, clean[0][1]), (301, replace_random_words(clean[1][1], 1, 2))]
    benchmark_item = random_text(400, 30)
    contaminated_row = (
        400,
        f"{random_text(401, 100)} {replace_random_words(benchmark_item, 1, 3)}",
    )
    secret_template = random_text(500, 200) + ' password = "{}"'
    nonblank_edge_cases = [row for row in EDGE_CASE_ROWS if (row[1] or "").strip()]
    labels = [(doc_id, 1, 0) for doc_id, _ in clean[10:] + nonblank_edge_cases]
    labels += [(doc_id, 1, 1) for doc_id, _ in toxic[5:]] + [
        (doc_id, 0, None) for doc_id, _ in low_quality[5:]
    ]
    rows = [
        *clean,
        *toxic,
        *low_quality,
        *duplicates,
        contaminated_row,
        (500, secret_template.format("Sunflower42")),
        *EDGE_CASE_ROWS,
    ]
    data_dir = write_data_folder(
        spark, tmp_path / "in", rows, labels, [(1, benchmark_item)]
    )

    result = corpus_pipeline.run_pipeline(spark, data_dir, str(tmp_path / "out"))
    *stage_outputs, _ = (
        spark.read.parquet(str(path)) for path in sorted(tmp_path.glob("out/*/*"))
    )
    assert all(
        stage.dtypes == make_documents(spark, []).dtypes for stage in stage_outputs
    )
    expected = [
        *clean,
        (500, secret_template.format("[SECRET]")),
        *dict.fromkeys(nonblank_edge_cases),
    ]
    assert [stage.count() - len(expected) for stage in stage_outputs] == [4, 1, 0, 0]
    encode = SentencePieceProcessor(model_file=get_tokenizer_path(MODEL_FILE)).encode
    assert sort_rows(row[:2] for row in result.collect()) == sort_rows(
        (doc_id, encode(text)) for doc_id, text in expected
    )

    mtimes_before = get_file_mtimes(tmp_path / "out")
    corpus_pipeline.run_pipeline(spark, data_dir, str(tmp_path / "out"))
    assert get_file_mtimes(tmp_path / "out") == mtimes_before


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_data_folder(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )
