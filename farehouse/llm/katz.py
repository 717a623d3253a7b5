"""Score texts with a Katz backoff language model (Katz, 1987) trained on a full corpus.

For an observed n-gram, ``P(word | context)`` is its Good-Turing discounted count divided by the context total;
otherwise it is ``backoff(context) * P(word | context without its first word)``. Each backoff weight redistributes
exactly the mass left over by discounting, so every context's probabilities sum to one. The leftover unigram mass is
split evenly across the estimated number of unseen words (Chao, 1984), so that gibberish does not score as likely.

Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended. N-grams are not pruned.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    crc32,
    desc,
    explode,
    lit,
    when,
)

from farehouse.llm.execution import (
    map_batches,
    map_slices,
    eager_shuffle_cleanup,
    small_arrow_batches,
    stage,
    materialize_with_metrics,
)
from farehouse.llm.ngram_tables import (
    MAX_COMMON_WORDS,
    GRAMS,
    MESSAGE_SCHEMA,
    SHARD,
    SUMS,
    WORK_BYTES,
    Batches,
    PayloadBatches,
    PartitionLayout,
    NgramTable,
    Shard,
    SumBuffer,
    shuffle_messages,
    pack_suffix_counts,
    factorize_ngrams,
    hash_ngrams,
    resolve_lookups,
    send,
    concat_shards,
    sums_to_rows,
    count_ngrams,
    unpack_suffix_counts,
    unpack_payloads,
)
from farehouse.llm.packing import downcast_unsigned
from farehouse.llm.tables import select_id_and_text, read_documents, row_key
from farehouse.llm.words import ngrams, tokenize_whitespace
from farehouse.session import get_shuffle_partitions
from farehouse.sources.files import Folder
from farehouse.sources.workspace import delete_materialized, new_folder_path

DEFAULT_ORDER = 3

# Counts above this are reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

# Training tokens per table partition. This bounds per-task memory usage.
TOKENS_PER_PARTITION = 2_000_000

# Broadcast contexts that reach both this fraction of all tokens (at most 2**20 can) and this minimum count.
_HEAD_SHARE, _HEAD_MIN_COUNT = 2.0**-20, 32
_COMMON_WORD_SHARE = 2.0**-24

# Skew limit: no word or phrase contributes more than this fraction of a partition's average load.
_CONTEXT_LOAD = 1 / 8

# The counts whose frequencies are used to estimate the discounts.
_LOW_COUNTS = range(1, MAX_DISCOUNTED_COUNT + 2)

# Score the partitions in this many passes, cleaning up each pass's shuffle files before starting the next.
_SCORING_PASSES = 3

# The hashes of the start and end tokens, which are also their ranks.
_START, _END = 1, 2

# Lookup request types for scoring: a context's total or backoff weight, or a word's probability or count.
_TOTAL, _BACKOFF, _PROBABILITY, _COUNT = np.arange(1, 5, dtype=np.uint64)

_CONTEXT_SUM_COLUMNS = "uses", "freed", "taken", "shorter_totals", "parts"
_TEXT_SUM_COLUMNS = "n_tokens", "n_known", "base_score", "score", "copies"
_SUMMARY = "model.json"
_WORDS = "common-words.bin"
_PHRASES = "phrases.bin"
_SHARDS_SCHEMA = "partition int, shard binary, head binary"


@dataclass(frozen=True)
class KatzModel:
    """A trained model: ``tables`` and ``discounts`` per n-gram order, starting at unigrams, plus training totals.

    ``contexts`` holds totals and backoff weights per context length, starting at one word. Values that can be derived
    from a single partition's counts are not stored. A word's probability is its discounted count divided by
    ``word_total``, or ``unseen_probability`` if it is out of vocabulary.
    """

    layout: PartitionLayout
    tables: list[NgramTable]
    contexts: list[NgramTable]
    discounts: list[list[float]]
    n_tokens: int
    n_types: int
    word_total: int
    unseen_probability: float


def good_turing_discounts(frequencies: Sequence[int]) -> list[float]:
    """Return discount factors for counts 0 to ``k + 1``, given the number of n-grams with counts 1 to ``k + 1``.

    A count is not discounted if the corpus is too small or too repetitive to give an estimate between 0 and 1.
    """
    frequencies, counts = np.array(frequencies, np.float64), np.arange(
        1, len(frequencies)
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = len(frequencies) * frequencies[-1] / frequencies[0]
        factors = (
            (counts + 1) * frequencies[1:] / (counts * frequencies[:-1]) - correction
        ) / (1 - correction)
    return [1.0, *np.where((factors > 0) & (factors < 1), factors, 1.0).tolist(), 1.0]


def estimate_unseen_words(n_singletons: int, n_doubletons: int) -> int:
    """Return one plus the bias-corrected Chao estimate of unseen words, based on the words seen once and twice."""
    return 1 + n_singletons * (n_singletons - 1) // (2 * (n_doubletons + 1))


def _apply_discounts(discounts: list[float], counts: np.ndarray) -> np.ndarray:
    return counts * np.take(discounts, counts.astype(np.int64), mode="clip")


def _weights(
    counts: np.ndarray, leftover: np.ndarray, lower_order_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return context totals and backoff weights, given the lower-order probability mass of their observed words."""
    # Add one to a context with no leftover mass, so that no word following it has zero probability.
    extra_count = leftover == 0
    return counts + extra_count, (leftover + extra_count) / (counts + extra_count) / (
        1 - lower_order_mass
    )


def _extract_token_ngrams(
    texts: pa.Array, order: int, layout: PartitionLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each token, and the number of tokens per text."""
    tokens = tokenize_whitespace(texts).hashes().padded([_START] * (order - 1), [_END])
    word_ids = layout.ids(tokens.values)
    is_target = word_ids[order - 1 :] != _START
    grams = np.stack(
        [word_ids[shift : shift + len(is_target)][is_target] for shift in range(order)]
    )
    return grams, tokens.sizes - (order - 1)


def _count_words_and_frequent_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Return counts in ``uses``: exact for words, and a lower bound for n-grams that are frequent in some slice."""

    def count_batch(batch: pa.RecordBatch) -> Batches:
        tokens = (
            tokenize_whitespace(batch["text"])
            .hashes()
            .padded([_START] * (order - 1), [_END])
        )
        for length in range(1, order + 1):
            keys, counts = np.unique(
                (tokens if length == 1 else ngrams(tokens, length)).values,
                return_counts=True,
            )
            mask = keys != _START if length == 1 else counts > _LOW_COUNTS[-1]
            is_word = np.full(mask.sum(), length == 1)
            yield pa.record_batch(
                {
                    "is_word": is_word,
                    "key": keys[mask].view(np.int64),
                    "uses": counts[mask],
                }
            )

    partial_counts_df = map_slices(
        docs, count_batch, "is_word boolean, key bigint, uses bigint", size=WORK_BYTES
    )
    return partial_counts_df.groupBy("is_word", "key").agg(F.sum("uses").alias("uses"))


def _collect_shard(counts_df: DataFrame) -> Shard:
    table = counts_df.select("key", "uses").toArrow()
    return Shard(table["key"].to_numpy().view(np.uint64), [table["uses"].to_numpy()])


def _plan_layout(
    counts_df: DataFrame, totals: dict[str, int], order: int, partition_tokens: int
) -> PartitionLayout:
    n_tokens = totals["tokens"]
    shuffle_partitions = get_shuffle_partitions(counts_df.sparkSession)
    partitions = max(ceil(n_tokens / partition_tokens), shuffle_partitions)
    skew_threshold = _CONTEXT_LOAD * max(n_tokens, 1) / partitions
    words_df = counts_df.where(
        col("is_word")
        & (col("key") != _END)
        & (col("uses") >= n_tokens * _COMMON_WORD_SHARE)
    )
    common_words = _collect_shard(
        words_df.orderBy(desc("uses"), "key").limit(MAX_COMMON_WORDS - 2)
    )
    common_words = concat_shards(
        [
            Shard(np.array([_START, _END], np.uint64), [np.full(2, totals["texts"])]),
            common_words,
        ]
    )
    word_counts = common_words.columns[0]
    salt_buckets = (
        np.ceil(word_counts / skew_threshold).clip(1, partitions).astype(np.uint32)
    )
    # Upper bound: one key per word, one per single-word context, and one per length per occurrence of a salted word.
    max_keys = 2 * totals["types"] + max(order - 2, 0) * int(
        word_counts[salt_buckets > 1].sum()
    )
    key_partitions = max(
        ceil(max_keys / partition_tokens),
        min(shuffle_partitions, counts_df.sparkSession.sparkContext.defaultParallelism),
    )
    phrases = _collect_shard(
        counts_df.where(~col("is_word") & (col("uses") > skew_threshold))
    )
    return PartitionLayout(
        partitions,
        key_partitions,
        Shard(common_words.keys, [word_counts, salt_buckets]),
        phrases,
    )


def _counts_schema(order: int) -> str:
    shard_fields = "".join(f"shard_{length} binary, " for length in range(2, order + 1))
    return f"partition int, {shard_fields}frequencies array<bigint>, phrases map<bigint, bigint>"


def _count_ngrams(docs: DataFrame, order: int, layout: PartitionLayout) -> DataFrame:
    """Return one row per partition with its n-grams of each length, low-count frequencies and partial phrase counts."""
    broadcast_layout = docs.sparkSession.sparkContext.broadcast(layout)

    def emit_partial_counts(batch: pa.RecordBatch) -> Batches:
        grams, counts = count_ngrams(
            _extract_token_ngrams(batch["text"], order, broadcast_layout.value)[0]
        )
        yield send(
            broadcast_layout.value.homes(grams), grams, downcast_unsigned(counts)
        )

    def merge_counts(payload_batches: PayloadBatches) -> Batches:
        payloads = [
            payload
            for _, batch_payloads in payload_batches
            for payload in batch_payloads
        ]
        if not payloads:
            return
        shards = list(pack_suffix_counts(*unpack_payloads(payloads)))
        grams = None
        frequencies = []
        phrases = []
        for shard in shards:
            grams, counts, _ = unpack_suffix_counts(shard, grams)
            phrase_indices, keys = broadcast_layout.value.frequent(grams)
            phrases += zip(
                keys.view(np.int64).tolist(), counts[phrase_indices].tolist()
            )
            complete_counts = np.delete(counts, phrase_indices)
            frequencies += [
                np.count_nonzero(complete_counts == count) for count in _LOW_COUNTS
            ]
        yield pa.record_batch(
            {
                "partition": pa.array([TaskContext.get().partitionId()], pa.int32()),
                **{
                    f"shard_{length}": [shard] for length, shard in enumerate(shards, 2)
                },
                "frequencies": [frequencies],
                "phrases": pa.array([phrases], pa.map_(pa.int64(), pa.int64())),
            }
        )

    messages_df = map_slices(docs, emit_partial_counts, MESSAGE_SCHEMA, size=WORK_BYTES)
    return shuffle_messages(
        messages_df, layout.partitions, merge_counts, _counts_schema(order)
    )


def _needs_stored_context(grams: np.ndarray, layout: PartitionLayout) -> np.ndarray:
    """Return a mask of the n-grams whose context weights depend on data outside their own partition."""
    return (layout.spreads(grams[-2]) > 1) | (len(grams) == 2)


class _NgramLevel(NamedTuple):
    """A partition's ``grams`` of one length, their local ``counts``, and partial sums for their ``contexts``.

    The sums are the context count, the leftover count from discounting, and the discounted counts of the same words
    after the lower-order context (for bigrams, rare words are added later). For each context, ``stored`` flags whether
    it is persisted and ``shorter`` holds the key of its lower-order context.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: Shard
    stored: np.ndarray
    shorter: np.ndarray


def _build_level(
    layout: PartitionLayout,
    discounts: list[list[float]],
    below: _NgramLevel | None,
    payload: bytes,
) -> _NgramLevel:
    grams, counts, suffix_indices = unpack_suffix_counts(payload, below and below.grams)
    if below is None:
        lower_order_counts = _apply_discounts(discounts[0], layout.uses(grams[-1]))
    else:
        lower_order_counts = _apply_discounts(
            discounts[len(grams) - 2], layout.whole_counts(below.grams, below.counts)
        )[suffix_indices]
    del suffix_indices
    (context_ids, unique_indices), global_counts = factorize_ngrams(
        grams[:-1]
    ), layout.whole_counts(grams, counts)
    # A phrase spans several partitions, so weight it by the local fraction of its count. The fractions sum to one.
    lower_order_counts = np.bincount(
        context_ids, counts / global_counts * lower_order_counts
    )
    leftover = np.bincount(
        context_ids,
        global_counts - _apply_discounts(discounts[len(grams) - 1], global_counts),
    )
    context_counts = np.bincount(context_ids, counts)
    del context_ids, global_counts
    context_words = grams[:-1].take(unique_indices, axis=1)
    lower_order_keys = (
        hash_ngrams(context_words[1:])
        if below
        else np.zeros(len(context_counts), np.uint64)
    )
    contexts = Shard(
        hash_ngrams(context_words), [context_counts, leftover, lower_order_counts]
    )
    return _NgramLevel(
        grams,
        counts,
        contexts,
        _needs_stored_context(grams, layout)[unique_indices],
        lower_order_keys,
    )


def _write_table(
    sums: DataFrame,
    path: str,
    partitions: int,
    build_columns: Callable[..., list],
    head_threshold: float,
) -> NgramTable:
    """Aggregate ``sums`` by key, apply ``build_columns`` and write the resulting table to ``path``.

    Entries whose first column is at least ``head_threshold`` form the head, the part of the table that is broadcast.
    """

    def build_shard(payload_batches: PayloadBatches) -> Batches:
        buffered_shards = []
        for _, payloads in payload_batches:
            buffered_shards.append(Shard.of(payloads))
            if sum(len(part.keys) for part in buffered_shards) >= 3 * len(
                buffered_shards[0].keys
            ):
                buffered_shards = [concat_shards(buffered_shards).added_up()]
        if buffered_shards:
            shard = concat_shards(buffered_shards).added_up()
            shard = Shard(shard.keys, build_columns(*shard.columns))
            head = shard.take(shard.columns[0] >= head_threshold)
            partition = pa.array([TaskContext.get().partitionId()], pa.int32())
            yield pa.record_batch(
                {
                    "partition": partition,
                    "shard": [shard.packed()],
                    "head": [head.packed()],
                }
            )

    with eager_shuffle_cleanup(sums.sparkSession), small_arrow_batches(
        sums.sparkSession
    ):
        shuffle_messages(sums, partitions, build_shard, _SHARDS_SCHEMA).write.parquet(
            path
        )
    return _read_table(sums.sparkSession, path)


def _write_word_counts(
    counts_df: DataFrame, path: str, layout: PartitionLayout
) -> NgramTable:
    """Write word counts keyed by hash. The layout already holds the common words, so no broadcast head is needed."""
    partitions = layout.key_partitions

    def emit_word_counts(batches: Batches) -> Batches:
        sums = SumBuffer(partitions, ["uses"])
        for batch in batches:
            yield from sums.add(
                batch["key"].to_numpy().view(np.uint64), uses=batch["uses"].to_numpy()
            )
        yield from sums.send()

    # A placeholder second column gives words the same schema as contexts, so both can be looked up together.
    messages_df = map_batches(
        counts_df.where("is_word").select("key", "uses"),
        emit_word_counts,
        MESSAGE_SCHEMA,
    )
    return _write_table(
        messages_df,
        path,
        partitions,
        lambda counts: [downcast_unsigned(counts), np.ones(len(counts), np.uint8)],
        np.inf,
    )


def _compute_context_sums(
    ngram_counts_df: DataFrame,
    length: int,
    layout: PartitionLayout,
    discounts: list[list[float]],
    lower_order_table: NgramTable,
) -> DataFrame:
    """Return messages with partial sums for the stored contexts of n-grams of the given length.

    ``lower_order_table`` supplies non-local values: rare word counts for bigrams, otherwise lower-order context totals.
    """
    broadcast_lookups = ngram_counts_df.sparkSession.sparkContext.broadcast(
        (layout, lower_order_table.head)
    )

    def emit_partial_sums(batch: pa.RecordBatch) -> Batches:
        layout, head = broadcast_lookups.value
        sums = SumBuffer(layout.key_partitions, _CONTEXT_SUM_COLUMNS)
        for row in batch.to_pylist():
            level = reduce(partial(_build_level, layout, discounts), row.values(), None)
            stored_indices = np.flatnonzero(level.stored)
            contexts = level.contexts.take(stored_indices)
            totals = np.zeros(len(stored_indices))
            if length == 2:
                rare_word_grams = level.grams.compress(
                    level.grams[-1] > MAX_COMMON_WORDS, axis=1
                )
                yield layout.ask(rare_word_grams[1:], hash_ngrams(rare_word_grams[:1]))
            else:
                (totals,) = head.find(level.shorter[stored_indices], 0)
                yield layout.ask(
                    level.shorter[None, stored_indices[totals == 0]],
                    contexts.keys[totals == 0],
                )
            del level
            yield from sums.merge(
                Shard(
                    contexts.keys,
                    [*contexts.columns, totals, np.ones(len(stored_indices))],
                )
            )
        yield from sums.send()

    def lookup_terms(entries: Shard, requests: np.ndarray) -> dict[str, np.ndarray]:
        (counts,) = entries.find(requests[-1], 0)
        return (
            {"taken": _apply_discounts(discounts[0], counts)}
            if length == 2
            else {"shorter_totals": counts}
        )

    shards_df = ngram_counts_df.select(*(f"shard_{n}" for n in range(2, length + 1)))
    messages_df = map_slices(
        shards_df, emit_partial_sums, MESSAGE_SCHEMA, f"shard_{length}"
    )
    return resolve_lookups(
        messages_df,
        layout.key_partitions,
        [lower_order_table],
        _CONTEXT_SUM_COLUMNS,
        lookup_terms,
    )


def _compute_context_columns(
    word_total: int | None, *sums: np.ndarray
) -> list[np.ndarray]:
    """Return context totals and backoff weights.

    Every partial sum of a multi-word context repeats the lower-order total, so that total is averaged over them.
    """
    counts, leftover, lower_order_counts, lower_order_totals, n_partials = sums
    totals, backoffs = _weights(
        counts,
        leftover,
        lower_order_counts / (word_total or lower_order_totals / n_partials),
    )
    return [downcast_unsigned(totals), backoffs]


def _read_table(spark: SparkSession, path: str) -> NgramTable:
    shards_df = spark.read.schema(_SHARDS_SCHEMA).parquet(path)
    return NgramTable(
        shards_df, Shard.of(row.head for row in shards_df.select("head").collect())
    )


def _read_counts(spark: SparkSession, path: str, order: int) -> DataFrame:
    return spark.read.schema(_counts_schema(order)).parquet(f"{path}/n-grams")


def _read_count_tables(
    spark: SparkSession, path: str, order: int, layout: PartitionLayout
) -> Iterator[NgramTable]:
    for length in range(2, order + 1):
        shard = col(f"shard_{length}").alias("shard")
        yield NgramTable(
            _read_counts(spark, path, order).select("partition", shard), layout.phrases
        )


def train_katz(
    docs: DataFrame,
    path: str | None = None,
    order: int = DEFAULT_ORDER,
    partition_tokens: int = TOKENS_PER_PARTITION,
) -> KatzModel:
    """Train a model on all n-grams of up to ``order`` words in the ``text`` column, and save it to a new folder.

    Rows are not deduplicated, and a null or blank text counts as one end token. Empty input gives an empty vocabulary.
    """
    spark = docs.sparkSession
    docs = select_id_and_text(docs).select("text")
    path = path or new_folder_path(spark, "katz")
    word_count = when(col("is_word"), col("uses"))
    metrics = {
        "tokens": F.sum(word_count),
        "types": F.count(word_count),
        "texts": F.sum(when(col("key") == _END, word_count)),
    }
    low_count_metrics = {
        f"n{count}": count_if(word_count == count) for count in _LOW_COUNTS
    }
    with small_arrow_batches(spark):
        counts_df, totals = materialize_with_metrics(
            _count_words_and_frequent_ngrams(docs, order),
            "words",
            **metrics,
            **low_count_metrics,
        )
    totals = {name: total or 0 for name, total in totals.items()}
    layout = _plan_layout(counts_df, totals, order, partition_tokens)
    unigram_spectrum = [totals[name] for name in low_count_metrics]
    unigram_table = _write_word_counts(counts_df, f"{path}/1-grams", layout)
    discounts = [good_turing_discounts(unigram_spectrum)]
    delete_materialized(counts_df)
    leftover = np.dot(
        unigram_spectrum,
        _LOW_COUNTS - _apply_discounts(discounts[0], np.array(_LOW_COUNTS)),
    )
    word_total, unseen_mass = (
        value.item() for value in _weights(totals["tokens"], leftover, 0.0)
    )
    if order > 1:
        with eager_shuffle_cleanup(spark), small_arrow_batches(spark):
            _count_ngrams(docs, order, layout).write.parquet(f"{path}/n-grams")
        ngram_counts_df = _read_counts(spark, path, order)
        ngram_spectra = ngram_counts_df.agg(
            *(
                F.sum(col("frequencies")[i])
                for i in range((order - 1) * len(low_count_metrics))
            )
        ).first()
        discounts += map(
            good_turing_discounts,
            np.reshape([n or 0 for n in ngram_spectra], (order - 1, -1)),
        )
        phrases_df = (
            ngram_counts_df.select(explode("phrases"))
            .groupBy("key")
            .agg(F.sum("value").alias("uses"))
        )
        layout = replace(layout, phrases=_collect_shard(phrases_df))
    lookup_tables = [unigram_table]
    head_threshold = max(totals["tokens"] * _HEAD_SHARE, _HEAD_MIN_COUNT)
    for length in range(2, order + 1):
        sums_df = _compute_context_sums(
            ngram_counts_df, length, layout, discounts, lookup_tables[-1]
        )
        build_columns = partial(
            _compute_context_columns, word_total if length == 2 else None
        )
        lookup_tables.append(
            _write_table(
                sums_df,
                f"{path}/{length}-gram-contexts",
                layout.key_partitions,
                build_columns,
                head_threshold,
            )
        )
    summary = {
        "discounts": discounts,
        "n_tokens": totals["tokens"],
        "n_types": totals["types"],
        "word_total": word_total,
        "unseen_probability": unseen_mass
        / estimate_unseen_words(*unigram_spectrum[:2]),
    }
    folder = Folder(spark, path)
    folder.write(_WORDS, layout.words.packed())
    folder.write(_PHRASES, layout.phrases.packed())
    folder.write(
        _SUMMARY,
        json.dumps(
            {**summary, "partitions": [layout.partitions, layout.key_partitions]}
        ),
    )
    return KatzModel(
        layout,
        [unigram_table, *_read_count_tables(spark, path, order, layout)],
        lookup_tables[1:],
        **summary,
    )


def load_katz(spark: SparkSession, path: str) -> KatzModel:
    """Load the model that :func:`train_katz` saved to ``path``."""
    folder = Folder(spark, path)
    summary = json.loads(folder.read(_SUMMARY))
    if "word_total" not in summary:
        raise ValueError(
            f"The model at {path} is stored in an earlier format and must be trained again."
        )
    order = len(summary["discounts"])
    layout = PartitionLayout(
        *summary.pop("partitions"),
        *(Shard.of([folder.read(name)]) for name in (_WORDS, _PHRASES)),
    )
    tables = [
        _read_table(spark, f"{path}/1-grams"),
        *_read_count_tables(spark, path, order, layout),
    ]
    contexts = [
        _read_table(spark, f"{path}/{length}-gram-contexts")
        for length in range(2, order + 1)
    ]
    return KatzModel(layout, tables, contexts, **summary)


@dataclass(frozen=True)
class _Scorer:
    """The broadcast part of a model, with the scoring steps that run on executors."""

    layout: PartitionLayout
    head: Shard
    discounts: list[list[float]]
    word_total: int
    unseen_probability: float
    pseudo_count: float
    smoothed_total: float

    def send_tokens(self, turn: range, batch: pa.RecordBatch) -> Batches:
        """Emit the n-grams in the partition range ``turn``, with per-row token counts and common-word base scores."""
        grams, token_counts = _extract_token_ngrams(
            batch["text"], max(len(self.discounts), 2), self.layout
        )
        row_keys = np.repeat(batch["owner"].to_numpy().view(np.uint64), token_counts)
        partition_ids = self.layout.homes(grams, row_keys)
        pass_indices = np.flatnonzero(
            (partition_ids >= turn.start) & (partition_ids < turn.stop)
        )
        grams = grams.take(pass_indices, axis=1)
        row_keys = row_keys[pass_indices]
        yield send(partition_ids[pass_indices], grams, row_keys)
        word_ids = grams[-1]
        sums = SumBuffer(self.layout.key_partitions, _TEXT_SUM_COLUMNS)
        baseline_terms = self._plain(
            self.layout.uses(word_ids), word_ids <= MAX_COMMON_WORDS
        )
        yield from sums.add(
            row_keys,
            n_tokens=np.ones(len(pass_indices)),
            copies=word_ids == _END,
            **baseline_terms,
        )
        yield from sums.send()

    def score_grams(self, payload_batches: PayloadBatches) -> Batches:
        """Score n-grams using partition-local data, and emit lookup requests for the remaining values."""
        packed_shards = []
        levels = None
        sums = SumBuffer(self.layout.key_partitions, _TEXT_SUM_COLUMNS)
        for kind, payloads in payload_batches:
            if kind == GRAMS:
                levels = levels or self._open(packed_shards)
                yield from self._back_off(levels, sums, *unpack_payloads(payloads))
            elif kind == SUMS:
                yield from sums.merge(Shard.of(payloads))
            else:
                packed_shards += payloads
        yield from sums.send()

    def terms(self, entries: Shard, requests: np.ndarray) -> dict[str, np.ndarray]:
        """Resolve lookup requests for stored words and contexts, and return their score contributions."""
        request_types, keys = requests
        counts, backoffs = entries.find(keys, 0, 1)
        factors_by_type = (
            1 / np.maximum(counts, 1),
            backoffs,
            self._word_probabilities(counts),
        )
        factors = np.select(
            [
                request_types == request_type
                for request_type in (_TOTAL, _BACKOFF, _PROBABILITY)
            ],
            factors_by_type,
            1.0,
        )
        return {
            "score": np.log10(factors),
            **self._plain(counts, request_types == _COUNT),
        }

    def _plain(self, counts: np.ndarray, mask: np.ndarray) -> dict[str, np.ndarray]:
        probabilities = np.where(
            mask, (counts + self.pseudo_count) / self.smoothed_total, 1.0
        )
        return {"base_score": np.log10(probabilities), "n_known": mask & (counts > 0)}

    def _word_probabilities(self, counts: np.ndarray) -> np.ndarray:
        return np.where(
            counts > 0,
            _apply_discounts(self.discounts[0], counts) / self.word_total,
            self.unseen_probability,
        )

    def _open(self, payloads: list[bytes]) -> dict[int, tuple[Shard, Shard]]:
        """Unpack a partition's n-gram counts and compute the weights of its non-stored contexts, keyed by length."""
        levels, level, weights = {}, None, Shard.of([])
        for payload in payloads:
            lower_level = level
            level = _build_level(self.layout, self.discounts, level, payload)
            if lower_level:
                local_contexts = level.contexts.take(~level.stored)
                counts, leftover, lower_order_counts = local_contexts.columns
                totals, _ = _weights(
                    *lower_level.contexts.find(level.shorter[~level.stored], 0, 0), 0.0
                )
                weights = Shard(
                    local_contexts.keys,
                    _weights(counts, leftover, lower_order_counts / totals),
                )
            levels[len(level.grams)] = (
                Shard(hash_ngrams(level.grams), [level.counts]),
                weights,
            )
        return levels

    def _back_off(
        self, levels: dict, sums: SumBuffer, grams: np.ndarray, row_keys: np.ndarray
    ) -> Batches:
        rare_selector = np.flatnonzero(grams[-1] > MAX_COMMON_WORDS)
        pending_lookups = [
            (
                np.full(len(rare_selector), _COUNT),
                grams[-1][rare_selector],
                row_keys[rare_selector],
            )
        ]
        for length in range(len(self.discounts), 1, -1):
            local_counts, weights = levels.get(length, (Shard.of([]), Shard.of([])))
            counts = self.layout.whole_counts(
                grams, *local_counts.find(hash_ngrams(grams), 0)
            )
            is_seen = counts > 0
            context_keys = hash_ngrams(grams[:-1])
            totals, backoffs = weights.find(context_keys, 1, 1)
            stored_indices = np.flatnonzero(_needs_stored_context(grams, self.layout))
            totals[stored_indices], backoffs[stored_indices] = self.head.find(
                context_keys[stored_indices], 0, 1
            )
            remote_indices = np.flatnonzero(totals == 0)
            pending_lookups.append(
                (
                    np.where(is_seen[remote_indices], _TOTAL, _BACKOFF),
                    context_keys[remote_indices],
                    row_keys[remote_indices],
                )
            )
            discounted_counts = _apply_discounts(self.discounts[length - 1], counts)
            yield from sums.add(
                row_keys,
                score=np.log10(
                    np.where(
                        is_seen, discounted_counts / np.maximum(totals, 1), backoffs
                    )
                ),
            )
            grams = grams[1:].compress(~is_seen, axis=1)
            row_keys = row_keys[~is_seen]
        word_ids = grams[-1]
        rare_selector = word_ids > MAX_COMMON_WORDS
        pending_lookups.append(
            (
                np.full(rare_selector.sum(), _PROBABILITY),
                word_ids[rare_selector],
                row_keys[rare_selector],
            )
        )
        yield from sums.add(
            row_keys[~rare_selector],
            score=np.log10(
                self._word_probabilities(self.layout.uses(word_ids[~rare_selector]))
            ),
        )
        *requests, row_keys = map(np.concatenate, zip(*pending_lookups))
        yield self.layout.ask(np.stack(requests), row_keys)


def _run_scoring_pass(
    texts: DataFrame, model: KatzModel, scorer: Broadcast, turn: range
) -> DataFrame:
    """Return partial sums per row key (``owner``) for tokens whose n-grams fall in the partition range ``turn``."""
    order = len(model.tables)
    partitions = model.layout.key_partitions
    messages_df = map_slices(
        texts,
        lambda batch: scorer.value.send_tokens(turn, batch),
        MESSAGE_SCHEMA,
        size=WORK_BYTES,
    )
    for length, table in enumerate(model.tables[1:], 2):
        shards_df = table.parcels(SHARD + length - order).where(
            col("partition").between(turn[0], turn[-1])
        )
        messages_df = messages_df.unionByName(shards_df)
    messages_df = shuffle_messages(
        messages_df,
        len(turn),
        lambda payload_batches: scorer.value.score_grams(payload_batches),
        MESSAGE_SCHEMA,
    )
    lookup_tables = [model.tables[0], *model.contexts]
    messages_df = resolve_lookups(
        messages_df,
        partitions,
        lookup_tables,
        _TEXT_SUM_COLUMNS,
        lambda *args: scorer.value.terms(*args),
    )
    with small_arrow_batches(texts.sparkSession):
        return stage(sums_to_rows(messages_df, partitions, _TEXT_SUM_COLUMNS), "scores")


def _choose_row_key(docs: DataFrame) -> Column:
    """Return the row key: ``doc_id`` if it is unique and non-null, since ids compress better, otherwise a row hash."""
    has_unique_ids = docs.agg(F.count("*") == count_distinct("doc_id")).first()[0]
    return (col("doc_id") if has_unique_ids else row_key()).alias("owner")


def score_texts(
    docs: DataFrame, model: KatzModel, pseudo_count: float = 0.1
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for every row.

    ``score`` is the model's log10 probability of the whole text, including its end token. ``base_score`` is the same
    under a unigram model with additive smoothing of ``pseudo_count``, so the difference measures the gain from word
    order. A null text is treated as empty, and duplicate rows each get the score of a single copy.
    """
    docs = select_id_and_text(docs)
    docs = docs.select("*", _choose_row_key(docs))
    head = Shard.of(
        table.head.packed() for table in model.contexts if len(table.head.keys)
    )
    smoothing = pseudo_count, model.n_tokens + pseudo_count * (model.n_types + 1)
    scorer = _Scorer(
        model.layout,
        head,
        model.discounts,
        model.word_total,
        model.unseen_probability,
        *smoothing,
    )
    run_pass = partial(
        _run_scoring_pass,
        docs.drop("doc_id"),
        model,
        docs.sparkSession.sparkContext.broadcast(scorer),
    )
    partition_ids = range(model.layout.partitions)
    pass_size = ceil(model.layout.partitions / _SCORING_PASSES)
    pass_dfs = [
        run_pass(partition_ids[start : start + pass_size])
        for start in partition_ids[::pass_size]
    ]
    per_row_aggs = (
        (F.sum(name) / F.sum("copies")).alias(name)
        for name in _TEXT_SUM_COLUMNS
        if name != "copies"
    )
    scores_df = stage(
        reduce(DataFrame.unionByName, pass_dfs).groupBy("owner").agg(*per_row_aggs),
        "scores",
    )
    delete_materialized(*pass_dfs)
    perplexity = F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity")
    count_columns = (col(name).cast("bigint") for name in ("n_tokens", "n_known"))
    return (
        docs.drop("text")
        .join(scores_df, "owner")
        .select("doc_id", *count_columns, "base_score", "score", perplexity)
    )


def is_held_out() -> Column:
    """Return whether a document is in the 10% held-out split. Documents with a null id are always held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 10 == 0, lit(True)
    )


def score_corpus_fluency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model on the 90% training split, save it to ``output_dir``, and score all documents."""
    docs = read_documents(spark, data_dir)
    model = train_katz(docs.where(~is_held_out()), output_dir)
    held_out = is_held_out().alias("held_out")
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )
