"""Test the partitioned Katz model against a dictionary-based reference whose probabilities sum to one."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from functools import cache
from math import log10

import pytest

from farehouse.llm.katz import (
    good_turing_discounts,
    load_katz,
    score_corpus_fluency,
    score_texts,
    train_katz,
)
from farehouse.llm.ngram_tables import Shard
from farehouse.llm.tables import read_documents
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents,
    inject_task_failures,
    sort_rows,
    random_text,
    split_words,
)

START, END, UNSEEN = " start", " end", " unseen"


class ReferenceKatz:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.following = defaultdict(Counter)
        for ngram in (ngram for text in texts for ngram in self.grams(text)):
            for start in range(order):
                self.following[ngram[start:-1]][ngram[-1]] += 1
        self.spectrum = Counter(
            (len(context), count)
            for context, counts in self.following.items()
            for count in counts.values()
        )
        n1, n2 = self.spectrum[0, 1], self.spectrum[0, 2]
        self.unseen = 1 + n1 * (n1 - 1) // (2 * n2 + 2)
        self.distribution = cache(self._distribution)

    def grams(self, text: str | None) -> list[tuple[str, ...]]:
        tokens = [START] * (self.order - 1) + split_words(text) + [END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def discount(self, context_length: int, count: int) -> float:
        n = [self.spectrum[context_length, frequency] for frequency in range(7)]
        if count > 5 or n[1] in (0, 6 * n[6]):
            return 1.0
        factor = ((count + 1) * n[count + 1] / (count * n[count]) - 6 * n[6] / n[1]) / (
            1 - 6 * n[6] / n[1]
        )
        return factor if 0 < factor < 1 else 1.0

    def _distribution(self, context: tuple[str, ...]) -> tuple[dict[str, float], float]:
        counts = self.following[context]
        discounted = {
            word: count * self.discount(len(context), count)
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in counts)
            if context
            else 0
        )
        return {word: count / total for word, count in discounted.items()}, (
            1 - sum(discounted.values()) / total
        ) / (1 - lower_order_mass)

    def probability(self, context: tuple[str, ...], word: str) -> float:
        probs, backoff = self.distribution(context)
        return probs.get(word) or backoff * (
            self.probability(context[1:], word) if context else 1 / self.unseen
        )

    def scores(self, text: str | None) -> tuple:
        ngrams = self.grams(text)
        counts = self.following[()]
        smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
        unigram_log_prob = sum(
            log10((counts[ngram[-1]] + 0.1) / smoothed_total) for ngram in ngrams
        )
        log_prob = sum(
            log10(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
        )
        return (
            len(ngrams),
            sum(ngram[-1] in counts for ngram in ngrams),
            unigram_log_prob,
            log_prob,
            10 ** (-log_prob / len(ngrams)),
        )


def assert_close(actual, expected):
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert actual_row[0] == expected_row[0] and actual_row[1:] == pytest.approx(
            expected_row[1:], rel=1e-8
        )


def test_good_turing_discounts_match_formula_and_skip_invalid_estimates():
    assert good_turing_discounts([100, 30, 10]) == pytest.approx(
        [1, 0.3 / 0.7, 0.2 / 0.7, 1]
    )
    assert (
        good_turing_discounts([0, 0, 0])
        == good_turing_discounts([1, 9, 0])
        == [1, 1, 1, 1]
    )


def test_saved_trigram_model_matches_reference_on_seen_unseen_and_edge_case_texts(
    spark, tmp_path
):
    train_rows = [
        *((seed, random_text(seed, 5 * seed)) for seed in range(60)),
        *EDGE_CASE_ROWS,
    ]
    eval_rows = [
        *train_rows,
        (100, random_text(100, 500)),
        (101, "never seen words"),
        (102, "the the the the"),
    ]
    train_katz(
        inject_task_failures(make_documents(spark, train_rows)),
        str(tmp_path / "model"),
        order=3,
        partition_tokens=6000,
    )
    reference = ReferenceKatz([text for _, text in train_rows], 3)
    scores_df = score_texts(
        inject_task_failures(make_documents(spark, eval_rows)),
        load_katz(spark, str(tmp_path / "model")),
    )
    assert_close(
        scores_df.collect(),
        [(doc_id, *reference.scores(text)) for doc_id, text in eval_rows],
    )
    assert (
        reference.scores("never seen words")[-1]
        > 5 * reference.scores(random_text(100, 500))[-1]
    )
    vocabulary = [*reference.following[()], *[UNSEEN] * reference.unseen]
    for context in [
        (),
        ("the",),
        (START, START),
        ("a", "repeated"),
        ("ba", "the"),
        ("no", "such"),
    ]:
        assert sum(
            reference.probability(context, word) for word in vocabulary
        ) == pytest.approx(1)


def test_bigram_partitions_are_balanced_with_skewed_prefix(spark):
    rows = [(n, " ".join(f"hot w{n}x{k}" for k in range(200))) for n in range(50)]
    shards = train_katz(make_documents(spark, rows)).tables[1].shards.collect()
    sizes = [len(Shard.of([row.shard]).keys) for row in shards]
    assert len(sizes) == 8 and max(sizes) < 1.2 * min(sizes)


def test_trigram_model_stores_all_ngrams_compactly(spark, tmp_path):
    rows = [(seed, random_text(seed, 2000)) for seed in range(100)]
    model = train_katz(make_documents(spark, rows), str(tmp_path / "model"))
    reference = ReferenceKatz([text for _, text in rows], 3)
    ngram_count = sum(
        len(Shard.of([row.shard]).keys)
        for table in model.tables
        for row in table.shards.collect()
    )
    assert ngram_count == sum(map(len, reference.following.values()))
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*") if file.is_file())
        < 5 * ngram_count
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_for_frequent_phrases_and_rare_words(
    spark, monkeypatch, order
):
    # Raise the frequency threshold so that most words in this small corpus count as rare.
    monkeypatch.setattr("farehouse.llm.katz._COMMON_WORD_SHARE", 2.0**-10)
    train_rows = [
        (n, " ".join(f"one of the {random_text(40 * n + k, 3)}" for k in range(40)))
        for n in range(60)
    ]
    # These two frequent words form a bigram only once, so most partitions have no n-gram for this context.
    train_rows.append((60, "the one ba"))
    unseen_rows = [
        (100 + n, f"the one {random_text(5000 + n, 9)} of the of the never seen")
        for n in range(30)
    ]
    model = train_katz(make_documents(spark, train_rows), order=order)
    reference = ReferenceKatz([text for _, text in train_rows], order)
    actual = score_texts(
        make_documents(spark, train_rows + unseen_rows), model
    ).collect()
    assert_close(
        actual,
        [
            (doc_id, *reference.scores(text))
            for doc_id, text in train_rows + unseen_rows
        ],
    )


def test_trigram_partitions_are_balanced_with_skewed_suffix(spark):
    rows = [(n, " ".join(f"w{n}x{k} hot pair" for k in range(200))) for n in range(50)]
    shards = train_katz(make_documents(spark, rows)).tables[2].shards.collect()
    sizes = [len(Shard.of([row.shard]).keys) for row in shards]
    assert len(sizes) == 8 and max(sizes) < 1.2 * min(sizes)


def test_training_and_scoring_handle_empty_input(spark):
    model = train_katz(make_documents(spark, []))
    assert_close(
        score_texts(make_documents(spark, [(1, "two words")]), model).collect(),
        [(1, 3, 0, 0.0, 0.0, 1.0)],
    )
    assert score_texts(make_documents(spark, []), model).collect() == []


def test_corpus_job_trains_trigram_model_with_ten_percent_holdout(spark, tiny_dir):
    rows = read_documents(spark, tiny_dir).select("doc_id", "text").collect()
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in rows
    }
    reference = ReferenceKatz(
        [text for doc_id, text in rows if not held_out[doc_id]], 3
    )
    scores_by_id = {doc_id: reference.scores(text) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            held_out[doc_id],
            *scores[:2],
            reference.following[()].total(),
            *scores[2:],
        )
        for doc_id, scores in scores_by_id.items()
    ]
    assert_close(score_corpus_fluency(spark, tiny_dir).collect(), expected)
