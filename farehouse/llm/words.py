"""Vectorized word tokenization and hashing for text batches, without allocating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farehouse.llm.ragged import RaggedArray, sizes_to_offsets, concat_ranges, find_runs

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_PREFIX_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

NON_ASCII = bytes(range(128, 256))


def build_byte_table(classes: dict[bytes, int], default: int = 0) -> bytes:
    """Build a translation table that maps each listed byte to its class id and all others to ``default``."""
    table = bytearray([default]) * 256
    for members, class_id in classes.items():
        for byte in members:
            table[byte] = class_id
    return bytes(table)


_NON_WHITESPACE = build_byte_table({string.whitespace.encode(): 0}, default=1)
_ALPHANUMERIC = build_byte_table(
    {(string.ascii_letters + string.digits).encode() + NON_ASCII: 1}
)

# UTF-8 prefixes of punctuation and spaces in Latin-1, the "General Punctuation" block and CJK scripts.
_PUNCTUATION_PREFIXES = b"\xc2", b"\xe2\x80", b"\xe3\x80"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Combine columns of hashes or small integers into one order-sensitive hash."""
    combined = first.astype(np.uint64)
    for other in others:
        combined *= _GOLDEN_GAMMA
        combined += np.asarray(other).astype(np.uint64, copy=False)
    return mix64(combined)


@dataclass(frozen=True)
class TextBatch:
    """Texts stored in a contiguous UTF-8 buffer, where text ``i`` is ``raw[offsets[i]:offsets[i + 1]]``."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Build a batch from an Arrow column, treating nulls as empty strings."""
        rows = RaggedArray.from_binary(column, np.uint8)
        return cls(rows.values.tobytes(), rows.offsets)

    @property
    def rows(self) -> RaggedArray:
        """The bytes of each text as a ragged array."""
        return RaggedArray(np.frombuffer(self.raw, np.uint8), self.offsets)

    def lower(self) -> TextBatch:
        """Return the texts with ASCII letters lowercased."""
        return TextBatch(self.raw.lower(), self.offsets)

    def classes(self, table: bytes) -> np.ndarray:
        """Classify each byte using a table from :func:`build_byte_table`."""
        return np.frombuffer(self.raw.translate(table), np.uint8)

    def words(self, word_mask: np.ndarray) -> WordSpans:
        """Return a word span for each run of bytes flagged in ``word_mask``, splitting at text boundaries."""
        starts, ends = find_runs(word_mask, self.offsets)
        return WordSpans(self, starts, ends, np.searchsorted(starts, self.offsets))

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span, in eight-byte chunks."""
        uint64_view = np.ndarray(
            len(self.raw) + 1, "<u8", self.raw + bytes(8), strides=(1,)
        )
        lengths = ends - starts
        hashes = mix64(uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
        long_spans = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_spans] - 1) // 8
        chunk_indices = concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        chunk_starts = np.repeat(starts[long_spans], extra_chunks) + 8 * chunk_indices
        chunks = (
            uint64_view[chunk_starts]
            & _PREFIX_BYTE_MASKS[
                np.minimum(np.repeat(ends[long_spans], extra_chunks) - chunk_starts, 8)
            ]
        )
        hashes[long_spans] += np.add.reduceat(
            combine_hashes(chunk_indices, chunks), sizes_to_offsets(extra_chunks)[:-1]
        )
        return combine_hashes(lengths, hashes)

    def code_points(self, rows: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``raw`` to code point offsets within the texts indexed by ``rows``."""
        continuation_offsets = np.flatnonzero(self.rows.values & 0xC0 == 0x80)
        text_starts = self.offsets[rows]
        return (
            byte_offsets
            - text_starts
            - (
                np.searchsorted(continuation_offsets, byte_offsets)
                - np.searchsorted(continuation_offsets, text_starts)
            )
        )


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in ``texts``. The spans of text ``i`` start at index ``offsets[i]``."""

    texts: TextBatch
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> RaggedArray:
        """Return each text's sequence of word hashes."""
        return RaggedArray(self.texts.hash(self.starts, self.ends), self.offsets)


def tokenize_whitespace(column: pa.Array) -> WordSpans:
    """Lowercase ASCII letters and split on ASCII whitespace. Punctuation stays attached to words."""
    texts = TextBatch.of(column).lower()
    return texts.words(texts.classes(_NON_WHITESPACE).view(bool))


def tokenize_alphanumeric(column: pa.Array) -> WordSpans:
    """Split texts into lowercase alphanumeric words in any script. ASCII and typographic punctuation separate words."""
    texts = TextBatch.of(pc.utf8_lower(column))
    data = texts.rows.values
    word_mask = texts.classes(_ALPHANUMERIC).astype(bool)
    for prefix in _PUNCTUATION_PREFIXES:
        positions = np.flatnonzero(data == prefix[0])
        positions = positions[data[positions + len(prefix) - 1] == prefix[-1]]
        word_mask[positions[:, None] + np.arange(len(prefix) + 1)] = False
    return texts.words(word_mask)


def ngrams(words: RaggedArray, n: int) -> RaggedArray:
    """Return each row's word n-gram hashes in order. Rows with fewer than ``n`` words produce none."""
    num_windows = max(len(words.values) - n + 1, 0)
    window_hashes = combine_hashes(
        *(words.values[shift : shift + num_windows] for shift in range(n))
    )
    sizes = np.maximum(words.sizes - n + 1, 0)
    return RaggedArray(
        window_hashes[concat_ranges(words.offsets[:-1], sizes)], sizes_to_offsets(sizes)
    )


def hash_shingles(column: pa.Array, n: int) -> RaggedArray:
    """Hash each text's shingles of ``n`` whitespace-delimited words.

    Shorter texts are padded to one shingle, and texts with no words produce none.
    """
    words = tokenize_whitespace(column).hashes()
    pad_counts = np.where(words.sizes > 0, np.maximum(n - words.sizes, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_counts), 0)
    return ngrams(RaggedArray(padded, sizes_to_offsets(words.sizes + pad_counts)), n)
