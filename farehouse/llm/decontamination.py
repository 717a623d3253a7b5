"""Detect exact and edited copies of benchmark items in training documents using seed-and-extend alignment.

1. Every word n-gram of an item is a seed. Frequent n-grams are kept, since copies of an item make its n-grams frequent.
2. Passages around seed hits are extracted from the documents and joined to the items on the seed.
3. Smith-Waterman alignment scores each pair, with small penalties for word substitutions, insertions and deletions.

Matching ignores case and punctuation. The corpus is scanned once and never shuffled: a bounded-size filter selects
candidate n-grams, and the subsequent joins are exact for a benchmark of any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from farehouse.llm.alignment import MATCH, align_sequences
from farehouse.llm.execution import map_slices, sliced_udf, stage, make_struct_array
from farehouse.llm.ragged import RaggedArray, concat_ranges
from farehouse.llm.tables import (
    select_id_and_text,
    filter_by_row_keys,
    read_benchmark,
    read_documents,
    row_key,
    text_or_empty,
)
from farehouse.llm.words import tokenize_alphanumeric, ngrams
from farehouse.operators.lookup import lookup_join
from farehouse.sources.workspace import delete_materialized

SEED_WORDS = 3

# An alignment counts as a leak if it reaches this fraction of a verbatim copy's score. The threshold is clamped between
# the scores of exact matches of the two lengths below, and never exceeds the score of a verbatim copy of the item.
MIN_SIMILARITY = 0.5
_SHORTEST_PROOF_WORDS = 8
_LONGEST_PROOF_WORDS = 13

# Long items are split into overlapping excerpts, and seed hits in one tile share a passage. Both bound alignment size.
_EXCERPT_WORDS = 192
_EXCERPT_STRIDE = 128
_TILE_WORDS = 64

# The Bloom-style filter has one byte per slot. Each n-gram sets two slots, found by shifting its hash by these amounts.
_MAX_SLOT_BITS = 26
_SPARE_SLOT_BITS = 8
_PROBE_SHIFTS = (0, 32)

_EXCERPTS_SCHEMA = "item_id bigint, n_words bigint, words binary, grams array<bigint>"
_PASSAGES_SCHEMA = (
    "doc_id bigint, row_key bigint, offset bigint, text string, grams array<bigint>"
)


def _build_excerpts(items: DataFrame, seed_words: int) -> DataFrame:
    """Split items into overlapping excerpts with their word hashes and n-grams, keyed by ``excerpt``."""

    def split_items(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = tokenize_alphanumeric(batch["text"]).hashes()
        counts = 1 + np.ceil(
            np.maximum(words.sizes - _EXCERPT_WORDS, 0) / _EXCERPT_STRIDE
        ).astype(np.int64)
        rows = np.repeat(np.arange(len(words)), counts)
        starts = words.offsets[rows] + _EXCERPT_STRIDE * concat_ranges(
            np.zeros_like(counts), counts
        )
        excerpts = words.cut(
            starts, np.minimum(starts + _EXCERPT_WORDS, words.offsets[rows + 1])
        )
        columns = {
            "item_id": batch["item_id"].take(rows),
            "n_words": excerpts.sizes,
            "words": excerpts.to_binary(),
        }
        yield pa.record_batch(
            {**columns, "grams": ngrams(excerpts, seed_words).to_lists()}
        )

    items = items.select(col("item_id").cast("bigint"), text_or_empty().alias("text"))
    return (
        map_slices(items, split_items, _EXCERPTS_SCHEMA)
        .distinct()
        .withColumn("excerpt", xxhash64("item_id", "words"))
    )


def _broadcast_seed_filter(seeds: DataFrame) -> Broadcast:
    """Broadcast a table of at most 64 MB mapping seeds to a context radius in words. False positives are possible."""
    n_slots = 2 ** min(seeds.count().bit_length() + _SPARE_SLOT_BITS, _MAX_SLOT_BITS)
    slots = array(
        *(
            shiftrightunsigned("gram", shift).bitwiseAND(n_slots - 1)
            for shift in _PROBE_SHIFTS
        )
    )
    slot_radii = seeds.select(explode(slots).alias("slot"), "n_words").groupBy(
        col("slot").cast("int")
    )
    # Allow for inserted words, which make a copy longer than the original.
    slot_radii = slot_radii.agg(ceil(F.max("n_words") * 1.3).cast("smallint")).toArrow()
    seed_filter = np.zeros(n_slots, np.uint8)
    seed_filter[slot_radii[0].to_numpy()] = slot_radii[1].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(seed_filter)


def _probe_seed_filter(seed_filter: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Return the context radius of each n-gram, or 0 if it is definitely not in the filter."""
    return np.minimum.reduce(
        [
            seed_filter.take((grams >> shift).view(np.int64) & len(seed_filter) - 1)
            for shift in _PROBE_SHIFTS
        ]
    )


def _extract_seed_ngrams(excerpts: DataFrame) -> DataFrame:
    """Return ``gram``, ``excerpt`` and ``n_words`` for each distinct n-gram of each excerpt."""
    return excerpts.select(
        explode(array_distinct("grams")).alias("gram"), "excerpt", "n_words"
    )


def _extract_candidate_passages(
    docs: DataFrame, seeds: DataFrame, seed_words: int
) -> DataFrame:
    """Extract the text spans around seed hits, keyed by ``passage``, with their ``offset`` in code points."""
    seed_filter = _broadcast_seed_filter(seeds)

    def extract_passages(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = tokenize_alphanumeric(batch["text"])
        grams = ngrams(words.hashes(), seed_words)
        radii = _probe_seed_filter(seed_filter.value, grams.values)
        hits = np.flatnonzero(radii)
        rows = np.searchsorted(grams.offsets, hits, "right") - 1
        positions = hits - grams.offsets[rows]
        tile_starts = np.flatnonzero(
            np.diff(rows, prepend=-1) | np.diff(positions // _TILE_WORDS, prepend=-1)
        )
        tiles = RaggedArray(grams.values[hits], np.append(tile_starts, len(hits)))
        rows = rows[tile_starts]
        starts = words.offsets[rows] + np.maximum(
            tiles.reduce(np.minimum, positions - radii[hits]), 0
        )
        ends = np.minimum(
            words.offsets[rows] + tiles.reduce(np.maximum, positions + radii[hits]),
            words.offsets[rows + 1],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "row_key": batch["row_key"].take(rows),
                "offset": words.texts.code_points(rows, words.starts[starts]),
                "text": words.texts.rows.cut(words.starts[starts], words.ends[ends - 1])
                .to_binary()
                .cast(pa.string()),
                "grams": tiles.to_lists(),
            }
        )

    passages = map_slices(
        docs.select("doc_id", row_key(), "text"), extract_passages, _PASSAGES_SCHEMA
    )
    return passages.withColumn("passage", xxhash64("text", "grams"))


def _compute_alignments(texts: pa.Array, item_words: pa.Array) -> pa.Array:
    """Return the best alignment of each passage-excerpt pair: its score and its code point span in the passage."""
    words = tokenize_alphanumeric(texts)
    scores, starts, ends = align_sequences(
        RaggedArray.from_binary(item_words, np.uint64), words.hashes()
    )
    byte_offsets = np.stack(
        [
            words.starts[words.offsets[:-1] + starts],
            words.ends[words.offsets[:-1] + ends - 1],
        ]
    )
    char_starts, char_ends = words.texts.code_points(
        np.arange(len(texts)), byte_offsets
    )
    return make_struct_array(score=scores, start=char_starts, end=char_ends)


def _align_candidates(
    passages: DataFrame, seeds: DataFrame, excerpts: DataFrame
) -> DataFrame:
    """Align each passage and excerpt that share a seed, as column ``found``. Duplicate passages are aligned once."""
    passage_grams = passages.select("passage", explode("grams").alias("gram"))
    pairs = (
        lookup_join(passage_grams, seeds, ["gram"])
        .select("passage", "excerpt")
        .distinct()
    )
    pairs = pairs.join(passages.select("passage", "text").distinct(), "passage")
    pairs = lookup_join(pairs, excerpts.drop("grams"), ["excerpt"])
    alignment = sliced_udf(
        _compute_alignments, "score bigint, start bigint, end bigint", "text", "words"
    ).alias("found")
    return stage(pairs.select("passage", "item_id", "n_words", alignment), "alignments")


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    seed_words: int = SEED_WORDS,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it fully or partially contains.

    The columns are ``doc_id``, ``row_key``, ``item_id``, the best alignment's ``score``, its ``similarity`` (1 for a
    verbatim copy), and its ``start`` and ``end`` in code points. Ties go to the earliest alignment. Duplicate documents
    or items count once, and null ids are preserved. Null texts and texts shorter than a seed never match.
    """
    docs = select_id_and_text(docs)
    excerpts = stage(_build_excerpts(items, seed_words), "excerpts")
    seeds = stage(_extract_seed_ngrams(excerpts), "seeds")
    passages = stage(_extract_candidate_passages(docs, seeds, seed_words), "passages")
    alignments = _align_candidates(passages, seeds, excerpts)
    n_words = col("n_words")
    score = col("found.score")
    threshold_words = greatest(min_similarity * n_words, lit(_SHORTEST_PROOF_WORDS))
    threshold_words = least(threshold_words, lit(_LONGEST_PROOF_WORDS), n_words)
    start, end = (col("offset") + col(f"found.{bound}") for bound in ("start", "end"))
    alignment = struct(
        score,
        (score / (MATCH * n_words)).alias("similarity"),
        start.alias("start"),
        end.alias("end"),
    )
    leaks = (
        lookup_join(
            passages.drop("text", "grams"),
            alignments.where(score >= MATCH * threshold_words),
            ["passage"],
        )
        .groupBy("doc_id", "row_key", "item_id")
        .agg(min_by(alignment, struct(-score, start, n_words)).alias("best"))
        .select("doc_id", "row_key", "item_id", "best.*")
    )
    leaks = stage(leaks, "leaks")
    delete_materialized(excerpts, seeds, passages, alignments)
    return leaks


def build_contamination_report(
    docs: DataFrame, items: DataFrame, **kwargs
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the highest-scoring leak (nulls if none) for every row.

    Ties go to the lowest item id. Keyword arguments are passed to :func:`find_leaks`.
    """
    best_leak = min_by(
        struct("item_id", "score", "similarity", "start", "end"),
        struct(-col("score"), "item_id"),
    )
    leak_summary = (
        find_leaks(docs, items, **kwargs)
        .groupBy("row_key")
        .agg(count("*").alias("n"), best_leak.alias("best"))
    )
    n_items = coalesce("n", lit(0))
    report = lookup_join(
        select_id_and_text(docs).select("doc_id", row_key()),
        leak_summary,
        ["row_key"],
        "left",
    )
    return report.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "best.*",
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **kwargs) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` finds a benchmark item, keeping all columns."""
    return filter_by_row_keys(docs, find_leaks(docs, items, **kwargs), "left_anti")


def report_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark item."""
    return build_contamination_report(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
