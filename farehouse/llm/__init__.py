"""Operators that prepare text corpora and chat logs for training language models.

Each module defines one DataFrame operator and a ``(spark, data_dir)`` job that applies it to a data directory.
Documents are rows with a bigint ``doc_id`` and a ``text``. Operators that filter or rewrite documents pass other
columns through unchanged; the rest ignore them. Invalid UTF-8 bytes are decoded as U+FFFD, so a malformed
document does not fail the job. Nothing else in the library depends on this package.
"""
