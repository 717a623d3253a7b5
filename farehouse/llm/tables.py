"""Readers for the text tables in a data directory, with helpers for document row keys and sampling."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from farehouse.operators.lookup import lookup_join
from farehouse.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id`` and the 0/1 flags ``quality`` and ``toxic``."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training data: ``item_id`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the chat turns: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "conversations"))


def get_tokenizer_path(file_name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid name collisions with output columns."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )


def row_key() -> Column:
    """Return ``row_key``, a hash of id and text that distinguishes rows even when ids are null or duplicated."""
    return xxhash64(col("doc_id").cast("bigint"), text_or_empty()).alias("row_key")


def filter_by_row_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join documents against ``keys`` on ``row_key``, regardless of the documents' other column names."""
    keyed_docs = docs.select(struct("*").alias("row"), row_key())
    return lookup_join(
        keyed_docs, keys.select("row_key").distinct(), ["row_key"], how
    ).select("row.*")


def bounded_sample(df: DataFrame, max_rows: int, sample_hash: Column) -> DataFrame:
    """Return a deterministic sample of up to ``max_rows`` rows with the lowest 64-bit ``sample_hash``.

    A map-side filter drops rows with high hashes, so only a small multiple of ``max_rows`` rows is sorted.
    """
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.where(sample_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(sample_hash)
        .limit(max_rows)
    )
