"""Document fingerprinting with FracMinHash sketches (Irber et al., 2022).

A sketch keeps every shingle hash in the lowest ``1 / scale`` of the hash range. Unlike a fixed-size sketch, it grows
with the text, and the same shingles are sampled from every text. The fraction of one sketch found in another therefore
estimates the containment of a short text in a long one, and the union of sketches is exactly the sketch of the union
of their shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    floor,
    lead,
    length,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    posexplode,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    transform,
    try_divide,
)

from farehouse.llm.execution import sliced_udf
from farehouse.llm.tables import select_id_and_text, read_documents, row_key
from farehouse.llm.words import hash_shingles
from farehouse.operators.lookup import lookup_join
from farehouse.session import get_shuffle_partitions

SHINGLE_WORDS = 5
DEFAULT_SCALE = 8

_RANGES_PER_TASK = 8
_MIN_DOC_ID = -(2**63)


def compute_sketch(
    text: Column | str, scale: int = DEFAULT_SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's sketch: its distinct retained hashes, as an ascending array of non-negative bigints.

    Text is split on ASCII whitespace and only A-Z are lowercased. A text shorter than a shingle counts as one shingle.
    Null or blank text yields an empty sketch, and short text may also yield one by chance.
    """

    def sketch_batch(texts: pa.Array) -> pa.Array:
        hashes = hash_shingles(texts, shingle_words)
        np.right_shift(hashes.values, 1, out=hashes.values)
        return hashes.where(hashes.values < 2**63 // scale).distinct().to_lists()

    return sliced_udf(sketch_batch, "array<bigint>", make_valid_utf8(text))


def downsample_sketch(hashes: Column | str, scale: int) -> Column:
    """Downsample a sketch to a larger ``scale``, so that sketches of different scales can be compared."""
    return F.filter(hashes, lambda value: value <= 2**63 // scale - 1)


def merge(left: Column | str, right: Column | str) -> Column:
    """Return the sorted union of two sketches."""
    return sort_array(array_union(left, right))


def estimate_containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query`` shingles that occur in ``reference``; null if the query sketch is empty."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches; null if both are empty."""
    return try_divide(
        size(array_intersect(left, right)), size(array_union(left, right))
    )


def sketch_to_hex(hashes: Column | str) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def build_corpus_sketch(docs: DataFrame, scale: int = DEFAULT_SCALE) -> DataFrame:
    """Build the sketch of a whole corpus. It grows with the corpus, so it is a DataFrame with one ``hash`` per row."""
    return (
        select_id_and_text(docs)
        .select(explode(compute_sketch("text", scale)).alias("hash"))
        .distinct()
    )


def estimate_corpus_containment(
    docs: DataFrame, corpus_sketch: DataFrame, scale: int = DEFAULT_SCALE
) -> DataFrame:
    """Return ``doc_id``, ``n_hashes`` and the estimated ``containment`` of each document in a corpus.

    ``corpus_sketch`` must come from :func:`build_corpus_sketch` with the same scale. Duplicate rows produce one output
    row. Containment is null if a document's sketch is empty.
    """
    doc_sketches = select_id_and_text(docs).select(
        "doc_id", row_key(), compute_sketch("text", scale).alias("hashes")
    )
    n_hashes = size("hashes").cast("bigint").alias("n_hashes")
    hashes = doc_sketches.select(
        "doc_id", "row_key", n_hashes, explode_outer("hashes").alias("hash")
    )
    return (
        lookup_join(
            hashes,
            corpus_sketch.select("hash", lit(True).alias("held")),
            ["hash"],
            "left",
        )
        .groupBy("doc_id", "row_key", "n_hashes")
        .agg(try_divide(count("held"), count("hash")).alias("containment"))
        .drop("row_key")
    )


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``next_text``, the text of the next row by id, wrapping around at the end.

    Null ids sort first, and ties are broken by text. Ids are range-partitioned and the first row of each range is
    replicated to the previous range, so the texts are shuffled once and no task processes more than a few ranges.
    """
    docs = select_id_and_text(docs).withColumn(
        "order", coalesce("doc_id", lit(_MIN_DOC_ID))
    )
    ranges = docs.select("order").repartitionByRange(
        _RANGES_PER_TASK * get_shuffle_partitions(docs.sparkSession), "order"
    )
    # Only one id per range is collected to the driver, regardless of the number of documents.
    lower_bounds = np.sort(
        [
            min_id
            for _, min_id in ranges.groupBy(spark_partition_id()).min("order").collect()
        ]
    )

    def assign_ranges(sort_keys: pa.Array) -> pa.Array:
        range_ids = np.searchsorted(lower_bounds, sort_keys.to_numpy(), "right") - 1
        is_first = lower_bounds[range_ids] == sort_keys.to_numpy()
        assignments = [
            [range_id, (range_id - 1) % len(lower_bounds)][: 1 + replicate]
            for range_id, replicate in zip(range_ids.tolist(), is_first.tolist())
        ]
        return pa.array(assignments, pa.list_(pa.int32()))

    window = Window.partitionBy("seat").orderBy("lent", "doc_id", "text")
    return (
        docs.select(
            "doc_id",
            "text",
            posexplode(arrow_udf(assign_ranges, "array<int>")("order")).alias(
                "lent", "seat"
            ),
        )
        .withColumn("next_text", lead("text").over(window))
        .where(col("lent") == 0)
        .select("doc_id", "text", "next_text")
    )


def measure_edit_sensitivity(docs: DataFrame, scale: int = DEFAULT_SCALE) -> DataFrame:
    """Compare each row's fingerprint with those of a half-edited copy and of the next document.

    The copy replaces the last half of the code points (rounded down) with an equal-length prefix of the next document,
    or all of that document if it is shorter. A good fingerprint scores high on ``near_edited`` and low on
    ``near_next``. Null text is treated as empty. If both sketches are empty, similarity falls back to text equality.
    """
    n_chars = length("text")
    half_length = floor(n_chars / 2).cast("int")
    text_columns = ("text", "edited", "next_text")
    doc_sketches = (
        with_next_text(docs)
        .withColumn(
            "edited",
            concat(
                F.left("text", n_chars - half_length), F.left("next_text", half_length)
            ),
        )
        .withColumns(
            {
                f"{column}_sketch": compute_sketch(column, scale)
                for column in text_columns
            }
        )
    )

    def estimate_similarity(other_column: str) -> Column:
        return coalesce(
            estimate_jaccard("text_sketch", f"{other_column}_sketch"),
            (col("text") == col(other_column)).cast("double"),
        )

    return doc_sketches.select(
        "doc_id",
        n_chars.cast("bigint").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        sketch_to_hex("text_sketch").alias("fingerprint"),
        sketch_to_hex("edited_sketch").alias("edited_fingerprint"),
        estimate_similarity("edited").alias("near_edited"),
        estimate_similarity("next_text").alias("near_next"),
        estimate_containment("text_sketch", "edited_sketch").alias(
            "contained_in_edited"
        ),
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents and report each fingerprint's sensitivity to edits."""
    return measure_edit_sensitivity(read_documents(spark, data_dir))
