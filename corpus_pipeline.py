"""Five-stage pipeline that cleans raw documents and tokenizes them into a training corpus.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last preserve the document schema. This script
is part of ``farehouse.llm``. Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from farehouse.llm.decontamination import drop_contaminated
from farehouse.llm.execution import eager_shuffle_cleanup
from farehouse.llm.jaccard_join import drop_near_duplicates
from farehouse.llm.pieces import MODEL_FILE, encode_documents
from farehouse.llm.quality import CLEAN, train_corpus_quality_model, filter_by_quality
from farehouse.llm.secret_scan import redact_secrets, train_secret_tagger
from farehouse.llm.tables import read_benchmark, read_documents, get_tokenizer_path
from farehouse.session import build_session
from farehouse.sources.files import Folder
from farehouse.sources.tables import table_path
from farehouse.sources.workspace import fingerprint_files, new_folder_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or that a classifier trained on the labels table flags as toxic or junk."""
    return filter_by_quality(docs, train_corpus_quality_model(spark, sf_dir), CLEAN)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, Jaccard 0.8). Blank documents are kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item. Blank documents are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder, keeping all rows. Null or credential-free text is unchanged."""
    return redact_secrets(docs, train_secret_tagger(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify the round trip. Null or empty text yields no ids."""
    return encode_documents(docs, get_tokenizer_path(MODEL_FILE))


PIPELINE_STAGES = [
    ("quality_filter", filter_quality),
    ("near_duplicate_removal", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_redaction", redact),
    ("sentencepiece_encoding", tokenize),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage writes Parquet output that the next one reads.

    Rerunning with the same ``output_dir`` resumes after the last completed stage, unless the input has changed.
    """
    version = fingerprint_files(
        spark,
        *(table_path(sf_dir, name) for name in ("documents", "labels", "benchmark")),
    )
    run_dir = f"{output_dir or new_folder_path(spark, 'corpus')}/input-{version}"
    docs = read_documents(spark, sf_dir)
    for stage_number, (name, stage_fn) in enumerate(PIPELINE_STAGES, start=1):
        path = f"{run_dir}/{stage_number}-{name}"
        if not Folder(spark, path).holds("_SUCCESS"):
            with eager_shuffle_cleanup(spark):
                stage_fn(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    print(
        run_pipeline(build_session(), arguments.data_dir, arguments.output_dir).count(),
        "documents are ready.",
    )
