"""Distributed lookups and sums over n-gram tables that are too large for a single machine.

N-grams are partitioned by their second-to-last word, which co-locates each n-gram with its suffixes and with all others
that share its context. To avoid hot partitions, n-grams that follow a frequent word or end in a frequent phrase are
salted across several partitions. Data that spans partitions is stored in separate tables partitioned by key. N-grams
are shuffled in compressed messages of thousands, since one row per n-gram would be several times the corpus size.

Throughout, ``ngrams`` is a matrix of word ids with one column per n-gram; its last row holds the predicted words. A
common word's id is its 1-based rank, and any other word's id is its 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from farehouse.llm.execution import map_batches, iter_slices
from farehouse.llm.packing import downcast_unsigned, pack, unpack
from farehouse.llm.words import combine_hashes, mix64

# Message kinds, in the order a partition receives them. Kinds below ``SHARD`` are used to order multiple shards.
SHARD, GRAMS, SUMS = 0, 1, 2
MESSAGE_SCHEMA = "partition int, kind int, payload binary"

# Bytes of text that a task unpacks at once. Messages are denser, so they use half this limit.
WORK_BYTES = 4 * 2**20

# Maximum number of words that use their rank as their id.
MAX_COMMON_WORDS = 2**18

_MAX_BUFFERED_SUMS = 2**19

Batches = Iterator[pa.RecordBatch]
PayloadBatches = Iterator[tuple[int, list[bytes]]]


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return one hash per n-gram."""
    return combine_hashes(*ngrams)


def factorize_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code per n-gram, shared by equal n-grams, and the index of one occurrence of each code."""
    codes, unique_hashes = pd.factorize(hash_ngrams(ngrams))
    unique_indices = np.empty(len(unique_hashes), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices


def count_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and their counts."""
    codes, unique_indices = factorize_ngrams(ngrams)
    return ngrams.take(unique_indices, axis=1), np.bincount(codes)


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def _split_word_ids(word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split word ids into ranks (0 for rare words) and rare-word hashes, which compress much better separately."""
    rare_indices = np.flatnonzero(word_ids > MAX_COMMON_WORDS)
    ranks = word_ids.astype(np.uint32)
    ranks[rare_indices] = 0
    return ranks, word_ids[rare_indices]


def _merge_word_ids(ranks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    word_ids = ranks.astype(np.uint64)
    word_ids[ranks == 0] = hashes
    return word_ids


def _build_messages(
    kind: int, partition_ids: np.ndarray, serialize: Callable[[np.ndarray], bytes]
) -> pa.RecordBatch:
    """Build one message per distinct partition id; ``serialize`` packs the entries at the given indices."""
    partition_ids = downcast_unsigned(partition_ids)
    order = np.argsort(partition_ids, kind="stable")
    starts = _run_starts(partition_ids[order])
    payloads = pa.array(map(serialize, np.split(order, starts)[1:]), pa.binary())
    partitions = partition_ids[order[starts]].astype(np.int32)
    return pa.record_batch(
        {
            "partition": partitions,
            "kind": np.full_like(partitions, kind),
            "payload": payloads,
        }
    )


def send(
    partition_ids: np.ndarray, ngrams: np.ndarray, tags: np.ndarray
) -> pa.RecordBatch:
    """Build messages that route each n-gram and its unsigned integer tag to its partition in ``partition_ids``."""

    def serialize(indices: np.ndarray) -> bytes:
        partition_tags = tags[indices]
        starts = _run_starts(partition_tags)
        deltas = np.diff(partition_tags[starts], prepend=tags.dtype.type(0))
        run_lengths = np.diff(starts, append=len(indices))
        return pack(
            deltas,
            downcast_unsigned(run_lengths),
            *(
                part
                for word_ids in ngrams
                for part in _split_word_ids(word_ids[indices])
            ),
        )

    return _build_messages(GRAMS, partition_ids, serialize)


def unpack_payloads(payloads: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Decode the n-grams and tags from payloads built by :func:`send`."""
    parts = list(map(unpack, payloads))
    tags = np.concatenate(
        [
            np.repeat(np.cumsum(deltas, dtype=deltas.dtype), run_lengths)
            for deltas, run_lengths, *_ in parts
        ]
    )
    ngrams = np.empty((len(parts[0]) // 2 - 1, len(tags)), np.uint64)
    start = 0
    for _, _, *word_arrays in parts:
        for row, ranks, hashes in zip(ngrams, word_arrays[::2], word_arrays[1::2]):
            row[start : start + len(ranks)] = _merge_word_ids(ranks, hashes)
        start += len(word_arrays[0])
    return ngrams, tags


@dataclass
class Shard:
    """A table shard: unsigned 64-bit ``keys`` and their value ``columns``."""

    keys: np.ndarray
    columns: Sequence[np.ndarray]

    @classmethod
    def of(cls, payloads: Iterable[bytes]) -> Shard:
        """Deserialize and concatenate packed shards."""
        parts = [
            (np.cumsum(deltas), *columns) for deltas, *columns in map(unpack, payloads)
        ]
        keys, *columns = (
            map(np.concatenate, zip(*parts)) if parts else [np.zeros(0, np.uint64)]
        )
        return cls(keys, columns)

    def packed(self) -> bytes:
        """Serialize the shard with delta-encoded keys. Hashes do not compress, but deltas between sorted ones do."""
        return pack(np.diff(self.keys, prepend=np.uint64(0)), *self.columns)

    def take(self, indices: np.ndarray) -> Shard:
        """Return the entries at the given indices."""
        return Shard(self.keys[indices], [column[indices] for column in self.columns])

    def added_up(self) -> Shard:
        """Group by key and sum each column, returning keys in ascending order."""
        keys, codes = np.unique(self.keys, return_inverse=True)
        return Shard(keys, [np.bincount(codes, column) for column in self.columns])

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if it is missing."""
        return self._index.get_indexer(keys)

    def find(self, keys: np.ndarray, *defaults: float) -> list[np.ndarray]:
        """Look up each column's values for the given keys, using that column's default for missing keys."""
        if not len(self.keys):
            return [np.full(len(keys), default, np.float64) for default in defaults]
        indices = self.places(keys)
        column_values = (
            column[indices].astype(np.float64, copy=False) for column in self.columns
        )
        return [
            np.where(indices < 0, default, values)
            for default, values in zip(defaults, column_values)
        ]


def concat_shards(shards: Sequence[Shard]) -> Shard:
    """Concatenate shards into a single shard."""
    keys, *columns = map(
        np.concatenate, zip(*((shard.keys, *shard.columns) for shard in shards))
    )
    return Shard(keys, columns)


def pack_suffix_counts(ngrams: np.ndarray, counts: np.ndarray) -> Iterator[bytes]:
    """Count the n-grams' suffixes of two or more words, yielding one packed shard per suffix length.

    Each entry stores a single word. For bigrams, the key is the preceding word. For longer suffixes, it is the index
    of the remaining words in the previous shard.
    """
    keys = ngrams[-2]
    for length in range(2, len(ngrams) + 1):
        codes, unique_indices = factorize_ngrams(ngrams[-length:])
        order = np.argsort(keys[unique_indices])
        unique_indices = unique_indices[order]
        totals = downcast_unsigned(np.bincount(codes, counts))[order]
        yield Shard(
            keys[unique_indices],
            [
                totals,
                *_split_word_ids(
                    ngrams[-1 if length == 2 else -length][unique_indices]
                ),
            ],
        ).packed()
        if length < len(ngrams):
            shard_indices = np.empty(len(order), np.uint64)
            shard_indices[order] = np.arange(len(order))
            keys = shard_indices[codes]
        del codes, unique_indices, order


def unpack_suffix_counts(
    payload: bytes, suffixes: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode the n-grams, counts and keys of a shard from :func:`pack_suffix_counts`.

    ``suffixes`` holds the n-grams of the previous shard, or ``None`` when decoding bigrams.
    """
    shard = Shard.of([payload])
    keys, (counts, *word_arrays) = shard.keys.view(np.int64), shard.columns
    if suffixes is None:
        return np.vstack([shard.keys, _merge_word_ids(*word_arrays)]), counts, keys
    ngrams = np.empty((len(suffixes) + 1, len(keys)), np.uint64)
    ngrams[0] = _merge_word_ids(*word_arrays)
    suffixes.take(keys, axis=1, out=ngrams[1:], mode="clip")
    return ngrams, counts, keys


@dataclass
class PartitionLayout:
    """Maps each n-gram to one of ``partitions`` and each key to one of ``key_partitions``.

    ``words`` holds the hashes of the common words in rank order, their counts, and the number of salt buckets for the
    n-grams that follow them. ``phrases`` holds the keys and counts of n-grams that are too frequent for one partition.
    """

    partitions: int
    key_partitions: int
    words: Shard
    phrases: Shard

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to word ids."""
        ranks = (self.words.places(hashes) + 1).view(np.uint64)
        return np.where(ranks > 0, ranks, hashes)

    def uses(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the count of each common word, or 0 for rare words."""
        return self._by_rank(self.words.columns[0], word_ids, 0)

    def spreads(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the number of partitions that the n-grams following each word are salted across."""
        return self._by_rank(self.words.columns[1], word_ids, 1)

    @staticmethod
    def _by_rank(values: np.ndarray, word_ids: np.ndarray, default: int) -> np.ndarray:
        return np.pad(values, 1, constant_values=default).take(
            word_ids.view(np.int64), mode="clip"
        )

    def frequent(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the n-grams found in ``phrases`` and their phrase keys (hashes of word hashes)."""
        indices = np.flatnonzero(self.spreads(ngrams[-1]) > 1)
        for word_ids in ngrams[:-1]:
            indices = indices.compress(self.spreads(word_ids[indices]) > 1)
        keys = hash_ngrams(
            self.words.keys[ngrams.take(indices, axis=1).view(np.int64) - 1]
        )
        is_frequent = self.phrases.places(keys) >= 0
        return indices[is_frequent], keys[is_frequent]

    def whole_counts(self, ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Convert partition-local n-gram counts to corpus-wide counts. They differ only for ``phrases``."""
        global_counts, (indices, keys) = counts.astype(np.float64), self.frequent(
            ngrams
        )
        global_counts[indices] = self.phrases.find(keys, 0)[0]
        return global_counts

    def homes(self, ngrams: np.ndarray, owners: np.ndarray | None = None) -> np.ndarray:
        """Return each n-gram's partition id. Any partition can look up ``phrases``, so ``owners`` is their salt."""
        context_hash, word_hash = (
            mix64(word_ids).astype(np.uint32) >> 1 for word_ids in ngrams[-2:]
        )
        partition_ids = (
            context_hash + word_hash % self.spreads(ngrams[-2])
        ) % np.uint32(self.partitions)
        for length, salt in enumerate(
            [*ngrams[:-2][::-1], *([] if owners is None else [owners])], 2
        ):
            indices, keys = self.frequent(ngrams[-length:])
            partition_ids[indices] = combine_hashes(salt[indices], keys) % np.uint64(
                self.partitions
            )
        return partition_ids

    def ask(self, requests: np.ndarray, owners: np.ndarray) -> pa.RecordBatch:
        """Build messages for :func:`resolve_lookups`. Each request is a column, with its key in the last row."""
        return send(
            _hash_partition_ids(requests[-1], self.key_partitions), requests, owners
        )


def _hash_partition_ids(keys: np.ndarray, partitions: int) -> np.ndarray:
    return mix64(keys) % np.uint64(partitions)


@dataclass(frozen=True)
class NgramTable:
    """One packed ``shard`` per ``partition``, plus a ``head`` of the most frequent entries replicated to every task."""

    shards: DataFrame
    head: Shard

    def parcels(self, kind: int = SHARD) -> DataFrame:
        """Build messages that route each shard to its partition."""
        return self.shards.select(
            "partition", lit(kind).alias("kind"), col("shard").alias("payload")
        )


def shuffle_messages(
    messages: DataFrame,
    partitions: int,
    handler: Callable[[PayloadBatches], Batches],
    schema: str,
) -> DataFrame:
    """Shuffle messages to one task per partition and stream them through ``handler`` a few megabytes at a time."""

    def iter_payload_batches(batches: Batches) -> PayloadBatches:
        for batch in batches:
            for rows in iter_slices(batch["payload"], WORK_BYTES // 2):
                kinds = batch["kind"][rows].to_numpy()
                for kind in np.unique(kinds):
                    yield kind, batch["payload"][rows].filter(kinds == kind).to_pylist()

    shuffled = messages.repartitionById(
        partitions, col("partition") % partitions
    ).sortWithinPartitions("kind")
    return map_batches(
        shuffled, lambda batches: handler(iter_payload_batches(batches)), schema
    )


class SumBuffer:
    """Buffers a task's partial sums per owner, to avoid sending one message per partition at every step."""

    def __init__(self, partitions: int, names: Sequence[str]) -> None:
        self._partitions = partitions
        self._names = names
        self._held = []

    def add(self, owners: np.ndarray, **terms: np.ndarray) -> Batches:
        """Add each named term to its owner's sum of the same name, flushing the buffer if it is full."""
        starts = _run_starts(owners)
        sums = {
            name: np.add.reduceat(values, starts, dtype=np.float64)
            for name, values in terms.items()
        }
        return self.merge(
            Shard(
                owners[starts],
                [sums.get(name, np.zeros(len(starts))) for name in self._names],
            )
        )

    def merge(self, sums: Shard) -> Batches:
        """Like :meth:`add`, but for partial sums received from another task."""
        self._held.append(sums)
        if sum(len(part.keys) for part in self._held) >= _MAX_BUFFERED_SUMS:
            yield from self.send()

    def send(self) -> Batches:
        """Flush the buffer, yielding messages that route the sums to their owners' partitions."""
        if self._held:
            sums, self._held = concat_shards(self._held).added_up(), []
            sums.columns = [_downcast_sums(column) for column in sums.columns]
            yield _build_messages(
                SUMS,
                _hash_partition_ids(sums.keys, self._partitions),
                lambda indices: sums.take(indices).packed(),
            )


def _downcast_sums(sums: np.ndarray) -> np.ndarray:
    return (
        downcast_unsigned(sums)
        if np.all((sums >= 0) & (sums < 2**53) & (sums == np.rint(sums)))
        else sums
    )


def resolve_lookups(
    messages: DataFrame,
    partitions: int,
    tables: Iterable[NgramTable],
    names: Sequence[str],
    compute_terms: Callable[[Shard, np.ndarray], dict[str, np.ndarray]],
) -> DataFrame:
    """Resolve the lookup requests in ``messages`` into per-owner sums, and forward any existing sums.

    ``compute_terms`` takes a partition's entries from all ``tables`` and its requests, and returns the values to add.
    """

    def resolve_partition(payload_batches: PayloadBatches) -> Batches:
        packed_shards = []
        entries = None
        sums = SumBuffer(partitions, names)
        for kind, payloads in payload_batches:
            if kind == SHARD:
                packed_shards += payloads
            elif kind == SUMS:
                yield from sums.merge(Shard.of(payloads))
            else:
                entries, (requests, owners) = entries or Shard.of(
                    packed_shards
                ), unpack_payloads(payloads)
                yield from sums.add(owners, **compute_terms(entries, requests))
        yield from sums.send()

    for table in tables:
        messages = messages.unionByName(table.parcels())
    return shuffle_messages(messages, partitions, resolve_partition, MESSAGE_SCHEMA)


def sums_to_rows(
    messages: DataFrame, partitions: int, names: Sequence[str]
) -> DataFrame:
    """Convert sum messages to rows of ``owner`` and the named sums. An owner may have several rows."""

    def decode_sums(payload_batches: PayloadBatches) -> Batches:
        for _, payloads in payload_batches:
            sums = Shard.of(payloads).added_up()
            yield pa.record_batch(
                [sums.keys.view(np.int64), *sums.columns], ["owner", *names]
            )

    schema = ", ".join(["owner bigint", *(f"{name} double" for name in names)])
    return shuffle_messages(messages, partitions, decode_sums, schema)
