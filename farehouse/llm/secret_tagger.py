"""Token-level BIO (begin, inside, outside) tagging of secrets with a linear-chain CRF."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farehouse.llm.crf import LinearChainCRF, fit_crf
from farehouse.llm.ragged import RaggedArray, find_runs
from farehouse.llm.secret_examples import Example
from farehouse.llm.words import (
    NON_ASCII,
    TextBatch,
    WordSpans,
    build_byte_table,
    combine_hashes,
)

OUTSIDE, BEGIN, INSIDE = 0, 1, 2

_BUCKET_BITS = 20

# A token is a run of these characters; each class is one bit of its shape feature. Anything else is a separator.
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_JOINER = 8
_BASE64_MARK = 16
_BEYOND_ASCII = 32
_TOKEN_CLASSES = build_byte_table(
    {
        string.ascii_lowercase.encode(): _LOWER,
        string.ascii_uppercase.encode(): _UPPER,
        string.digits.encode(): _DIGIT,
        b"-_": _JOINER,
        b"+/": _BASE64_MARK,
        NON_ASCII: _BEYOND_ASCII,
    }
)
_CODE_MARKS = build_byte_table({b'"=:;(){}[]': 1})

_LENGTH_BINS = np.searchsorted(
    [3, 6, 9, 13, 16, 20, 28, 36, 37, 64], np.arange(65), "right"
)
_CODE_DENSITY_BIN_EDGES = [0.01, 0.04]


def _tokenize(column: pa.Array) -> WordSpans:
    texts = TextBatch.of(column)
    return texts.words(texts.classes(_TOKEN_CLASSES) > 0)


def _extract_features(tokens: WordSpans, sources: pa.Array) -> Iterator[np.ndarray]:
    """Yield the tokens' hash buckets for each feature template, covering token shape, context and source file."""
    texts = tokens.texts
    starts = tokens.starts
    ends = tokens.ends
    by_text = RaggedArray(tokens.starts, tokens.offsets)
    has_tokens = by_text.sizes > 0
    first_tokens = tokens.offsets[:-1][has_tokens]
    last_tokens = tokens.offsets[1:][has_tokens] - 1

    def lag(values: np.ndarray, default: np.ndarray | int = 0) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[first_tokens] = default
        return shifted

    def lead(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, -1)
        shifted[last_tokens] = 0
        return shifted

    classes = texts.classes(_TOKEN_CLASSES)
    lengths = ends - starts
    lower = texts.lower()
    transitions = np.cumsum(np.diff(classes, prepend=classes[:1]) != 0, dtype=np.int32)
    class_mask = np.bitwise_or.reduceat(classes, starts)
    length_bin = _LENGTH_BINS[np.minimum(lengths, 64)]
    transition_rate_bin = np.minimum(
        6 * (transitions[ends - 1] - transitions[starts]) // (lengths + 3), 2
    )
    shape = combine_hashes(
        class_mask,
        transition_rate_bin,
        (lengths >= 6).astype(np.uint8) + (lengths >= 16),
    )
    word = lower.hash(starts, ends)
    separator = texts.hash(lag(ends, texts.offsets[:-1][has_tokens]), starts)
    prev_word = lag(word)
    prev_suffix = lag(lower.hash(np.maximum(ends - 3, starts), ends))

    extensions = TextBatch.of(
        pc.replace_substring_regex(sources, r"(?s)^(?:.*\.(\w+)|.*)$", r"\1")
    ).lower()
    extension_hash = extensions.hash(extensions.offsets[:-1], extensions.offsets[1:])
    code_density = texts.rows.where(texts.classes(_CODE_MARKS).view(bool)).sizes / (
        texts.rows.sizes + 200
    )

    has_digit = class_mask & _DIGIT
    feature_templates = [
        (class_mask, length_bin),
        (shape,),
        (word,),
        (texts.hash(starts, np.minimum(starts + 3, ends)), lengths >= 16),
        (prev_word,),
        (prev_word, lag(prev_suffix), has_digit),
        (prev_suffix, separator),
        (lead(word),),
        (separator, has_digit),
        (lead(separator), has_digit),
        (lag(shape), shape),
        (lag(shape), separator, class_mask),
        (lead(shape),),
        (extension_hash[by_text.owners], shape),
        (np.searchsorted(_CODE_DENSITY_BIN_EDGES, code_density)[by_text.owners], shape),
    ]
    for template_id, template in enumerate(feature_templates):
        yield (combine_hashes(*template, template_id) >> (64 - _BUCKET_BITS)).view(
            np.int64
        )


def _to_code_point_spans(
    tokens: WordSpans, first_tokens: np.ndarray, last_tokens: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Convert inclusive token ranges to row indices and start and end code point offsets."""
    rows = np.searchsorted(tokens.offsets, first_tokens, "right") - 1
    return rows, *tokens.texts.code_points(
        rows, np.stack([tokens.starts[first_tokens], tokens.ends[last_tokens]])
    )


def fit_tagger(examples: Sequence[Example]) -> LinearChainCRF:
    """Fit the CRF. Any token that overlaps a secret span is labelled as part of that secret."""
    tokens = _tokenize(pa.array([example.text for example in examples], pa.string()))
    token_indices = np.arange(len(tokens.starts))
    _, starts, ends = _to_code_point_spans(tokens, token_indices, token_indices)
    labels = np.full(len(token_indices), OUTSIDE)
    for example, example_tokens in zip(
        examples, RaggedArray(token_indices, tokens.offsets)
    ):
        for start, end in example.secrets:
            secret_tokens = example_tokens[
                (starts[example_tokens] < end) & (ends[example_tokens] > start)
            ]
            labels[secret_tokens], labels[secret_tokens[:1]] = INSIDE, BEGIN
    features = _extract_features(
        tokens, pa.array([example.source for example in examples], pa.string())
    )
    return fit_crf(features, tokens.offsets, labels, 2**_BUCKET_BITS, n_labels=3)


def tag_secrets(
    model: LinearChainCRF, texts: pa.Array, sources: pa.Array
) -> Iterator[tuple[int, int, int]]:
    """Return the predicted secret spans as (row, start, end), with offsets in code points."""
    tokens = _tokenize(texts)
    labels = model.tag(_extract_features(tokens, sources), tokens.offsets)
    starts, ends = find_runs(
        labels != OUTSIDE, np.union1d(tokens.offsets, np.flatnonzero(labels == BEGIN))
    )
    return zip(
        *(column.tolist() for column in _to_code_point_spans(tokens, starts, ends - 1))
    )
