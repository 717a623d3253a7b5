"""Document quality scoring with ordinal cumulative-link regression (McCullagh, 1980).

Ratings are ordered grades. A linear model over hashed text features scores each document, and ordered thresholds
convert the score to ``P(grade > k) = sigmoid(score - threshold[k])``. This gives the expected grade, used for ranking,
and the probability of reaching a given grade, used for filtering.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, make_valid_utf8, when, xxhash64

from farehouse.llm.execution import sliced_udf, make_struct_array
from farehouse.llm.optimize import minimize
from farehouse.llm.ragged import RaggedArray
from farehouse.llm.tables import (
    bounded_sample,
    select_id_and_text,
    read_documents,
    read_labels,
    text_or_empty,
)
from farehouse.llm.words import (
    TextBatch,
    tokenize_alphanumeric,
    build_byte_table,
    combine_hashes,
    ngrams,
)

# Maximum number of rated documents used for training.
MAX_EXAMPLES = 10_000

# Grades derived from the flags in the labels table.
TOXIC, JUNK, CLEAN = 0, 1, 2

_BUCKET_BITS = 24
_L1, _L2, _STEPS, _RATE = 0.3, 0.01, 300, 0.3

_UPPER, _SYMBOL, _LINE_END = 1, 2, 3
_CHARACTER_CLASSES = build_byte_table(
    {
        string.ascii_uppercase.encode(): _UPPER,
        string.punctuation.encode(): _SYMBOL,
        b".,'": 0,
        b"\n": _LINE_END,
    }
)

_SCORE_SCHEMA = "expected_grade double, keep_probability double, keep boolean"


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _extract_style_features(
    column: pa.Array, words: RaggedArray, word_bytes: np.ndarray
) -> list[np.ndarray]:
    """Return a mask per style metric of the thresholds each text reaches. Higher values are less like plain prose."""
    texts = TextBatch.of(column)
    classes = texts.classes(_CHARACTER_CLASSES)
    n_words = np.maximum(words.sizes, 1)
    n_upper, n_symbols, n_lines = (
        texts.rows.where(classes == kind).sizes for kind in (_UPPER, _SYMBOL, _LINE_END)
    )
    bigrams = ngrams(words, 2)
    ratio_thresholds = np.arange(0.2, 1, 0.1)
    metrics = [
        ((bigrams.sizes - bigrams.distinct().sizes) / n_words, ratio_thresholds),
        (n_upper / np.maximum(word_bytes, 1), ratio_thresholds),
        (n_symbols / n_words, ratio_thresholds),
        (n_lines / n_words, ratio_thresholds),
        (word_bytes / n_words, np.array([6, 7, 8, 10, 14, 20])),
        (-word_bytes / n_words, np.array([-3, -2])),
        (-n_words, -np.round(2 ** np.arange(1, 7, 0.25))),
    ]
    return [values[:, None] >= thresholds for values, thresholds in metrics]


def extract_text_features(column: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct hash buckets for word and style features, along with its word count.

    Features record presence, not frequency, so a few abusive words count as much in a long text as in a short one.
    """
    tokens = tokenize_alphanumeric(column)
    words = tokens.hashes()
    rows, style_ids = np.nonzero(
        np.hstack(
            _extract_style_features(
                column, words, words.reduce(np.add, tokens.ends - tokens.starts)
            )
        )
    )
    hashes = np.insert(words.values, words.offsets[rows], combine_hashes(style_ids + 1))
    offsets = words.offsets + np.searchsorted(rows, np.arange(len(words) + 1))
    return (
        RaggedArray(
            (hashes >> (64 - _BUCKET_BITS)).astype(np.int32), offsets
        ).distinct(),
        words.sizes,
    )


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model with ``weights`` for sorted feature ``buckets`` and ``thresholds`` between sorted ``grades``."""

    buckets: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def probabilities(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's grade probabilities and whether it contains any words."""
        features, n_words = extract_text_features(column)
        active_features = features.where(
            np.isin(features.values, self.buckets, kind="table")
        )
        scores = active_features.reduce(
            np.add, self.weights[np.searchsorted(self.buckets, active_features.values)]
        )
        scores[n_words == 0] = -np.inf
        return (
            -np.diff(_sigmoid(scores[:, None] - self.thresholds), prepend=1, append=0),
            n_words > 0,
        )


def fit_cumulative_link(features: RaggedArray, ratings: np.ndarray) -> QualityModel:
    """Fit by penalised maximum likelihood. Threshold gaps are fitted in log space to keep the thresholds ordered.

    Every bucket seen in the training data is fitted; feature selection is left to the L1 penalty.
    """
    grades, levels = np.unique(ratings, return_inverse=True)
    if len(grades) < 2:
        return QualityModel(np.zeros(0, np.int32), np.zeros(0), np.zeros(0), grades)
    buckets, columns = np.unique(features.values, return_inverse=True)

    def unpack_parameters(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, first_threshold, log_gaps = np.split(
            parameters, [len(buckets), len(buckets) + 1]
        )
        return weights, np.cumsum([*first_threshold, *np.exp(log_gaps)])

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights, thresholds = unpack_parameters(parameters)
        scores = features.reduce(np.add, weights[columns])
        edges = np.array([-np.inf, *thresholds, np.inf])
        lower, upper = edges[levels], edges[levels + 1]
        gap_term = 1 / np.expm1(upper - lower)
        grad_lower = _sigmoid(lower - scores) + gap_term
        grad_upper = -_sigmoid(scores - upper) - gap_term
        grad_weights = (
            np.bincount(
                columns, -(grad_lower + grad_upper)[features.owners], len(buckets)
            )
            + _L2 * weights
        )
        grad_thresholds = (
            np.bincount(levels, grad_lower)[1:] + np.bincount(levels, grad_upper)[:-1]
        )
        return np.append(
            grad_weights,
            np.cumsum(grad_thresholds[::-1])[::-1] * [1, *np.diff(thresholds)],
        )

    l1 = np.repeat([_L1, 0], [len(buckets), len(grades) - 1])
    weights, thresholds = unpack_parameters(
        minimize(compute_gradient, np.zeros(len(l1)), l1, _STEPS, _RATE)
    )
    return QualityModel(
        buckets[weights != 0], weights[weights != 0], thresholds, grades
    )


def train_quality_model(
    docs: DataFrame, ratings: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit a model on at most ``max_examples`` documents that have an integer ``grade`` in ``ratings``.

    Ratings with a null id or grade are ignored. Documents are deduplicated by ``doc_id``, keeping the lowest grade
    and the lexicographically greatest text.
    """
    docs = select_id_and_text(docs)
    grades_df = (
        ratings.groupBy("doc_id")
        .agg(F.min(col("grade").cast("int")).alias("grade"))
        .dropna()
    )
    sample_df = bounded_sample(
        grades_df.join(docs, "doc_id", "left_semi"), max_examples, xxhash64("doc_id")
    )
    features = sliced_udf(
        lambda texts: extract_text_features(texts)[0].to_lists(), "array<int>", "text"
    )
    examples = (
        docs.join(broadcast(sample_df), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.max("text").alias("text"))
        .select("doc_id", "grade", features.alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    return fit_cumulative_link(
        RaggedArray.from_lists(examples["features"].combine_chunks()),
        examples["grade"].to_numpy(),
    )


def predict_quality(
    text: Column | str,
    model: QualityModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> Column:
    """Score a whole text, returning a struct of ``expected_grade``, ``keep_probability`` and ``keep``.

    ``keep_probability`` is the probability of reaching ``min_grade``. Text that is null or has no words gets the
    lowest grade and is never kept. A model trained on a single grade always predicts that grade, and one trained on
    no ratings always predicts ``min_grade``.
    """
    grades = model.grades if len(model.grades) else np.array([min_grade])

    def score_batch(texts: pa.Array) -> pa.Array:
        probabilities, has_words = model.probabilities(texts)
        keep_probability = probabilities[:, grades >= min_grade].sum(axis=1) * has_words
        keep = has_words & (keep_probability >= min_probability)
        return make_struct_array(
            expected_grade=probabilities @ grades,
            keep_probability=keep_probability,
            keep=keep,
        )

    return sliced_udf(score_batch, _SCORE_SCHEMA, make_valid_utf8(text))


def score_quality(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id`` and the :func:`predict_quality` fields for every row, including duplicates."""
    scored_df = select_id_and_text(docs).withColumn(
        "quality", predict_quality("text", model, min_grade, min_probability)
    )
    return scored_df.select("doc_id", "quality.*")


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Filter to the rows that :func:`predict_quality` flags as ``keep``, preserving all columns."""
    return docs.where(
        predict_quality(text_or_empty(), model, min_grade, min_probability)["keep"]
    )


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Convert label flags to grades (toxic < junk < clean). The grade is null if a deciding flag is null."""
    toxic, quality = col("toxic"), col("quality")
    grade = (
        when(toxic == 1, TOXIC)
        .when(quality == 0, JUNK)
        .when((toxic == 0) & (quality == 1), CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def train_corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the labelled documents in ``data_dir``."""
    return train_quality_model(
        read_documents(spark, data_dir), labels_to_grades(read_labels(spark, data_dir))
    )


def grade_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade all documents, setting ``keep`` where the probability of being neither toxic nor junk is at least 0.5."""
    return score_quality(
        read_documents(spark, data_dir),
        train_corpus_quality_model(spark, data_dir),
        CLEAN,
    )
