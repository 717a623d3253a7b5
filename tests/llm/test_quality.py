"""Test that the ordinal model recovers known thresholds and retains clean held-out documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from farehouse.llm.__main__ import main
from farehouse.llm.quality import (
    CLEAN,
    JUNK,
    TOXIC,
    fit_cumulative_link,
    labels_to_grades,
    filter_by_quality,
    score_quality,
    extract_text_features,
    train_quality_model,
)
from farehouse.llm.ragged import RaggedArray
from farehouse.llm.tables import read_documents, read_labels
from tests.llm.texts import EDGE_CASE_ROWS, make_documents, sort_rows


def make_ratings(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, grade int")


def test_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.5])
    thresholds = np.array([-1.0, 0.2, 1.0, 2.5])
    features = rng.random((20_000, 3)) < 0.5
    grades = 1 + np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    model = fit_cumulative_link(
        RaggedArray.of(map(np.flatnonzero, features), np.int32), grades
    )
    assert model.grades.tolist() == [1, 2, 3, 4, 5]
    assert np.allclose(model.weights, weights, atol=0.1) and np.allclose(
        model.thresholds, thresholds, atol=0.1
    )


def test_learns_all_predictive_words_in_large_vocabulary():
    words = [f"{prefix}{n}" for prefix in ("bad", "good") for n in range(800)]
    grades = np.repeat([JUNK, CLEAN], 800)
    model = fit_cumulative_link(
        extract_text_features(pa.array(words * 5))[0], np.tile(grades, 5)
    )
    probabilities, _ = model.probabilities(pa.array(words))
    assert (probabilities[model.grades == grades[:, None]] > 0.8).sum() == len(words)


def test_ranks_and_filters_held_out_documents_by_quality(spark, city_dir):
    docs = read_documents(spark, city_dir)
    ratings = labels_to_grades(read_labels(spark, city_dir))
    is_held_out = pmod(F.hash("doc_id"), 4) == 0
    scores = score_quality(
        docs, train_quality_model(docs, ratings.where(~is_held_out)), CLEAN
    )
    means_by_grade = (
        scores.join(ratings.where(is_held_out), "doc_id")
        .toPandas()
        .groupby("grade")
        .mean()
    )
    assert means_by_grade.expected_grade.is_monotonic_increasing
    assert (
        means_by_grade.keep[CLEAN] >= 0.97
        and means_by_grade.keep[JUNK] <= 0.15
        and means_by_grade.keep[TOXIC] <= 0.15
    )


def test_cli_job_grades_every_document(spark, tiny_dir, tmp_path):
    main(["grade_documents", tiny_dir, f"{tmp_path}/grades"])
    grades = spark.read.parquet(f"{tmp_path}/grades")
    assert grades.count() == read_documents(spark, tiny_dir).count()
    labeled = grades.join(
        labels_to_grades(read_labels(spark, tiny_dir)), "doc_id"
    ).toPandas()
    assert (labeled.keep == (labeled.grade == CLEAN)).mean() >= 0.95


def test_handles_edge_case_rows_and_ratings(spark):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    ratings = make_ratings(
        spark,
        [
            (9001, 1),
            (9004, 5),
            (9005, 5),
            (9005, 3),
            (9006, 5),
            (9007, 5),
            (9008, None),
            (None, 2),
        ],
    )
    model = train_quality_model(docs, ratings)
    assert model.grades.tolist() == [1, 3, 5]
    scores = score_quality(docs, model, min_grade=5).collect()
    assert [row.doc_id for row in scores] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert [tuple(row)[1:] for row in scores[:3]] == [(1.0, 0.0, False)] * 3 and scores[
        3
    ].keep
    expected_df = make_documents(
        spark, [row for row, score in zip(EDGE_CASE_ROWS, scores) if score.keep]
    )
    assert sort_rows(
        filter_by_quality(docs, model, min_grade=5).collect()
    ) == sort_rows(expected_df.collect())


def test_training_respects_max_examples_and_untrained_model_keeps_texts_with_words(
    spark,
):
    docs = make_documents(spark, [(n, f"text {n}") for n in range(50)] + [(50, "?!")])
    assert (
        len(
            train_quality_model(
                docs, make_ratings(spark, [(n, n) for n in range(50)]), max_examples=7
            ).grades
        )
        == 7
    )
    untrained_model = train_quality_model(
        make_documents(spark, []), make_ratings(spark, [])
    )
    assert filter_by_quality(docs, untrained_model, CLEAN).count() == 50
    assert (
        score_quality(make_documents(spark, []), untrained_model, CLEAN).collect() == []
    )
