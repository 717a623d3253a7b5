"""Credential detection and redaction.

Three regex rules produce the baseline findings. A conditional random field (:mod:`farehouse.llm.secret_tagger`) then
tags every token of every text to catch what the rules miss: bearer tokens, other vendors' keys, key files, and
passwords in prose or URLs.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    size,
    substring,
    transform,
    xxhash64,
)

from farehouse.llm.crf import LinearChainCRF
from farehouse.llm.execution import sliced_udf
from farehouse.llm.secret_examples import Example, generate_synthetic_examples
from farehouse.llm.secret_tagger import fit_tagger, tag_secrets
from farehouse.llm.tables import bounded_sample, read_documents, row_key, text_or_empty

# Maximum number of training examples, applied separately to corpus passages and hand-labelled texts.
MAX_EXAMPLES = 3_000

REDACTION_MARKER = "[SECRET]"
TAGGER_KIND = "crf"

_PASSAGE_CHARS = 80


class Rule(NamedTuple):
    """A regex detection rule with leftmost, non-overlapping matches.

    The last capture group is the secret, provided it has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int
    # Cheap prefilter regex that must match every text containing this kind of secret.
    hint: str


_SECRET_NAME_PATTERN = r"(?i)(password|passwd|secret|token|api_?key)"

RULES = (
    Rule(
        "assign",
        _SECRET_NAME_PATTERN + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        _SECRET_NAME_PATTERN,
    ),
    Rule("access", r"(AKIA[A-Z0-9]+)", 20, r"AKIA"),
    Rule("hex", r"([0-9a-f]+)", 24, r"[0-9a-f]{24}"),
)
_KINDS = [*(rule.kind for rule in RULES), TAGGER_KIND]


class Span(NamedTuple):
    """A secret's location as code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def find_rule_spans(texts: pa.Array, whole_matches: bool = False) -> list[list[Span]]:
    """Return each text's regex rule spans, covering only the secret or, with ``whole_matches``, the full match."""
    spans_by_row = [[] for _ in range(len(texts))]
    for rule in RULES:
        pattern = re.compile(rule.pattern, re.ASCII)
        span_group = 0 if whole_matches else pattern.groups
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.hint)
        ).to_pylist():
            for match in pattern.finditer(texts[row].as_py()):
                if len(match[pattern.groups]) >= rule.min_length:
                    spans_by_row[row].append(Span(rule.kind, *match.span(span_group)))
    return spans_by_row


def find_all_spans(
    model: LinearChainCRF,
    texts: pa.Array,
    sources: pa.Array,
    whole_matches: bool = False,
) -> list[list[Span]]:
    """Return each text's rule spans plus any tagger spans not contained in one, sorted by start and kind."""
    spans_by_row = find_rule_spans(texts, whole_matches)
    for row, start, end in tag_secrets(model, texts, sources):
        spans_by_row[row].append(Span(TAGGER_KIND, start, end))
    for spans in spans_by_row:
        sorted_spans = sorted(
            spans, key=lambda span: (span.start, _KINDS.index(span.kind))
        )
        max_end = 0
        spans.clear()
        for span in sorted_spans:
            if span.kind != TAGGER_KIND or span.end > max_end:
                spans.append(span)
            max_end = max(max_end, span.end)
    return spans_by_row


def _source_column(docs: DataFrame) -> Column:
    """Return the ``source`` column, or an empty string if missing or null. Its file extension is a tagger feature."""
    if "source" not in docs.columns:
        return lit("")
    return coalesce(make_valid_utf8(col("source").cast("string")), lit(""))


def train_secret_tagger(
    docs: DataFrame, labelled: DataFrame | None = None, max_examples: int = MAX_EXAMPLES
) -> LinearChainCRF:
    """Fit the tagger on ``max_examples`` passages from ``docs`` with synthetic credentials and hard negatives inserted.

    ``labelled`` optionally adds up to ``max_examples`` short hand-labelled texts, with ``secrets`` as an array of
    (start, end) structs. If ``docs`` is empty, the passages are random letters.
    """
    text = text_or_empty()
    sample_key = col("row_key")
    start = (
        pmod(row_key(), greatest(length(text) - _PASSAGE_CHARS, lit(1))).cast("int") + 1
    )
    candidates_df = docs.select(
        substring(text, start, _PASSAGE_CHARS), _source_column(docs), row_key()
    )
    passages = [
        row[:2]
        for row in bounded_sample(candidates_df, max_examples, sample_key).collect()
    ]
    rule_spans = find_rule_spans(pa.array([text for text, _ in passages], pa.string()))
    examples = list(
        generate_synthetic_examples(
            [pair for pair, spans in zip(passages, rule_spans) if not spans],
            max_examples,
        )
    )
    if labelled is not None:
        keyed_df = labelled.select(
            text, _source_column(labelled), "secrets", xxhash64(text).alias("row_key")
        )
        for row in bounded_sample(keyed_df, max_examples, sample_key).collect():
            examples.append(
                Example(row[0], row[1], [tuple(secret) for secret in row.secrets or []])
            )
    return fit_tagger(examples)


def _apply_span_udf(
    docs: DataFrame,
    model: LinearChainCRF,
    func: Callable[[pa.Array, list[list[Span]]], pa.Array],
    return_type: str,
    whole_matches: bool = False,
) -> Column:
    """Apply ``func`` to the texts and their spans in a UDF. The broadcast model's size is fixed by its bucket count."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return sliced_udf(
        lambda texts, sources: func(
            texts, find_all_spans(broadcast_model.value, texts, sources, whole_matches)
        ),
        return_type,
        text_or_empty(),
        _source_column(docs),
    )


def find_secrets(
    docs: DataFrame, model: LinearChainCRF, whole_matches: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array of (``kind``, ``start``, ``end``), per row, including duplicates.

    Texts are scanned in full, and null text yields no spans. Secret values are never returned. An assignment's span
    covers its value; with ``whole_matches`` it starts at the key name, such as ``password``.
    """
    spans_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )
    return_type = "array<struct<kind: string, start: bigint, end: bigint>>"
    secrets = _apply_span_udf(
        docs,
        model,
        lambda _, spans: pa.array(spans, spans_type),
        return_type,
        whole_matches,
    )
    return docs.select(col("doc_id").cast("bigint"), secrets.alias("secrets"))


def redact_secrets(
    docs: DataFrame, model: LinearChainCRF, marker: str = REDACTION_MARKER
) -> DataFrame:
    """Replace each secret in ``text`` with ``marker``, preserving all rows and columns.

    Overlapping secrets share one marker. Text that is null or has no secrets is unchanged. If ``n_chars`` is present,
    it is recomputed for redacted rows.
    """

    def redact_text(text: str, spans: list[Span]) -> str:
        parts, max_end = [], 0
        for span in spans:
            if span.start >= max_end:
                parts += text[max_end : span.start], marker
            max_end = max(max_end, span.end)
        return "".join([*parts, text[max_end:]])

    def redact_batch(texts: pa.Array, spans_by_row: list[list[Span]]) -> pa.Array:
        redacted = (
            redact_text(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, spans_by_row)
        )
        return pa.array(redacted, pa.string())

    redacted_col = _apply_span_udf(docs, model, redact_batch, "string")
    columns = {"text": coalesce(redacted_col, "text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = coalesce(
            length(redacted_col).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return docs.withColumns(columns)


def summarize_secrets(secrets_df: DataFrame) -> DataFrame:
    """Summarise each :func:`find_secrets` row: counts by kind, a digest of rule spans, and all ``spans`` as text."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return secrets_df.select(
        "doc_id",
        *(count_spans(rule.kind) for rule in RULES),
        sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != TAGGER_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        count_spans(TAGGER_KIND),
    )


def scan_corpus_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document. Assignment spans run from the key name to the end of the value."""
    docs = read_documents(spark, data_dir)
    return summarize_secrets(
        find_secrets(docs, train_secret_tagger(docs), whole_matches=True)
    )
