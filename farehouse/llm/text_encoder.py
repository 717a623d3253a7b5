"""Cached batch tokenization with the ``tokenizers`` library, much faster than encoding each text separately."""

from __future__ import annotations

import json
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from farehouse.llm.ragged import RaggedArray
from farehouse.llm.segments import SegmentCache
from farehouse.llm.words import TextBatch, build_byte_table

# Classes for the character before a candidate boundary. Characters over two bytes are not inspected and are _UNSURE.
_UNSURE, _VISIBLE, _LETTER = 0, 1, 2
_NEVER_SPLIT = 3

_WHITE_SPACE, _PUNCTUATION = " \t\n\r", '!"#$%&()*,-./:;=?[]_{}'


def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from each UTF-8 byte pair to the class of the character that ends there."""
    char_classes = np.full((256, 256), _UNSURE, np.uint8)
    for character in map(chr, range(0x800)):
        if character.isprintable() and not character.isspace():
            *lead_bytes, last_byte = character.encode()
            char_classes[lead_bytes or slice(None), last_byte] = (
                _LETTER if character.isalpha() else _VISIBLE
            )
    return char_classes


def _build_token_boundary_table(tokenizer_config: dict) -> bytes:
    """Map each byte to the minimum class of preceding character that guarantees a token starts at that byte.

    The byte-level regex always starts a token at whitespace after a visible character, and at punctuation after
    a letter. No boundaries are assumed for other tokenizer types, so their input is never split.
    """
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    added_tokens = tokenizer_config["added_tokens"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or tokenizer_config["normalizer"])
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )
    if not is_plain_byte_level:
        return build_byte_table({}, _NEVER_SPLIT)
    added_token_bytes = "".join(token["content"] for token in added_tokens).encode()
    classes = {
        _WHITE_SPACE.encode(): _VISIBLE,
        _PUNCTUATION.encode(): _LETTER,
        added_token_bytes: _NEVER_SPLIT,
    }
    return build_byte_table(classes, _NEVER_SPLIT)


class TextEncoder:
    """Batch encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation."""

    def __init__(self, tokenizer_json: str, special_as_text: bool = False) -> None:
        self._definition = tokenizer_json
        self._special_as_text = special_as_text
        self._cut_after = _build_token_boundary_table(json.loads(tokenizer_json))
        self._kinds = _build_char_class_table()

    @cached_property
    def _memo(self) -> SegmentCache:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_as_text
        encode_batch = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
        return SegmentCache(
            lambda segments: [encoding.ids for encoding in encode_batch(segments)]
        )

    def encode(self, column: pa.Array) -> RaggedArray:
        """Return each text's token ids, treating nulls as empty strings."""
        texts = TextBatch.of(column)
        data = texts.rows.values
        required_classes = texts.classes(self._cut_after)[1:]
        prev_positions = np.flatnonzero(required_classes != _NEVER_SPLIT)
        split_mask = np.zeros(len(required_classes), bool)
        split_mask[prev_positions] = (
            self._kinds[data[prev_positions - 1], data[prev_positions]]
            >= required_classes[prev_positions]
        )
        return self._memo.encode(texts, split_mask)
