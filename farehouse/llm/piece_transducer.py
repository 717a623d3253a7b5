"""Compile a SentencePiece model into weighted finite-state transducers over the tropical semiring (min, +).

A text's encoding is the output of the shortest path through ``text ∘ normaliser ∘ lexicon ∘ grammar``.

* The *normaliser* is deterministic, so composing a text with it yields a single string.
* The *lexicon* is a trie of the pieces. At the end of a piece, an arc back to the root emits its id with its weight.
  An out-of-vocabulary character has a fallback arc, which emits its UTF-8 bytes or the unknown piece.
* The *grammar* has the previous piece as its state. A unigram model needs no grammar, as its weights are negative log
  probabilities. BPE scores only rank merges and must not be summed. Instead, a sequence is a valid BPE encoding if and
  only if each adjacent pair is the BPE encoding of its own concatenation (Berglund and van der Merwe, 2023). The
  grammar therefore assigns weight 0 to such pairs and infinity to all others.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farehouse.llm.piece_model import SPACE_MARK, PieceType, PieceModel

# Added to a unigram model's maximum piece weight to get the weight of a fallback arc.
_UNKNOWN_PENALTY = 10.0

# The grammar has one arc per pair of pieces, so arcs are computed lazily and held in an LRU cache of this size.
_MAX_CACHED_GRAMMAR_ARCS = 2**18


class Trie:
    """A deterministic string acceptor. Per state, ``arcs`` holds its transitions and ``accepts`` its string, if any."""

    def __init__(self, strings: Iterable[str]) -> None:
        self.arcs: list[dict[str, int]] = [{}]
        self.accepts: list[str | None] = [None]
        for string in strings:
            state = 0
            for character in string:
                state = self.arcs[state].setdefault(character, len(self.arcs))
                if state == len(self.arcs):
                    self.arcs.append({})
                    self.accepts.append(None)
            self.accepts[state] = string


class Normalizer:
    """Applies the character map by longest match, normalises spaces, and adds the leading space."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._rules = Trie(model.character_map)

    def _rewrite(self, text: str) -> str:
        parts, start = [], 0
        while start < len(text):
            state, match = 0, text[start]
            for pos in range(start, len(text)):
                if not (state := self._rules.arcs[state].get(text[pos])):
                    break
                match = self._rules.accepts[state] or match
            parts.append(self._model.character_map.get(match, match))
            start += len(match)
        return "".join(parts)

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalise each text, treating null as an empty string."""
        texts = texts.cast(pa.string()).fill_null("")
        is_empty = pc.equal(texts, "")
        if self._model.character_map:
            texts = pa.array(map(self._rewrite, texts.to_pylist()), pa.string())
        if self._model.squeeze_spaces:
            texts = pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
        if self._model.dummy_prefix:
            texts = pc.if_else(
                is_empty, "", pc.binary_join_element_wise(" ", texts, "")
            )
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        return pc.utf8_rtrim(texts, " ") if self._model.squeeze_spaces else texts


class PieceTransducer:
    """The lexicon with byte fallback, lazily composed with the grammar."""

    def __init__(self, model: PieceModel) -> None:
        ids = {kind: {} for kind in PieceType}
        for piece_id, piece in enumerate(model.pieces):
            ids[piece.kind][piece.spelling] = piece_id
        self._ids = ids[PieceType.NORMAL]
        self._byte_ids = ids[PieceType.BYTE]
        self._unknown = list(ids[PieceType.UNKNOWN].values())
        self._scores = {
            spelling: model.pieces[piece_id].score
            for spelling, piece_id in self._ids.items()
        }
        self._lexicon = Trie(self._ids)
        self._weights = {
            spelling: 0.0 if model.is_bpe else -score
            for spelling, score in self._scores.items()
        }
        self._fallback_weight = (
            0.0 if model.is_bpe else max(self._weights.values()) + _UNKNOWN_PENALTY
        )
        self._grammar = (
            lru_cache(_MAX_CACHED_GRAMMAR_ARCS)(self._pair_weight)
            if model.is_bpe
            else lambda *pair: 0.0
        )

    def _pair_weight(self, prev_piece: str, piece: str) -> float:
        """Return 0 if BPE-encoding the concatenated pieces yields the same two pieces, otherwise infinity."""
        symbols = list(prev_piece + piece)
        boundary = len(prev_piece) - 1
        scores = [
            self._scores.get(left + right, -inf) for left, right in pairwise(symbols)
        ]
        while (best_score := max(scores, default=-inf)) > -inf:
            merge_pos = scores.index(best_score)
            if merge_pos == boundary:
                return inf
            boundary -= merge_pos < boundary
            symbols[merge_pos] += symbols.pop(merge_pos + 1)
            del scores[merge_pos]
            for i in range(max(merge_pos - 1, 0), min(merge_pos + 1, len(scores))):
                scores[i] = self._scores.get(symbols[i] + symbols[i + 1], -inf)
        return 0.0 if symbols[-1] == piece else inf

    def _output(self, label: str) -> list[int]:
        if label in self._ids:
            return [self._ids[label]]
        return (
            [self._byte_ids[f"<0x{byte:02X}>"] for byte in label.encode()]
            if self._byte_ids
            else self._unknown
        )

    def shortest_path(self, text: str) -> list[int]:
        """Return the piece ids along the minimum-weight path for a normalised text.

        The composition is acyclic, so states are processed in text order. Keeping the best path per position is
        enough: unigram weights ignore the previous piece, and under BPE only one path to a position has finite weight.
        """
        arcs = self._lexicon.arcs
        accepts = self._lexicon.accepts
        weights = self._weights
        grammar = self._grammar
        distances = [0.0] + [inf] * len(text)
        labels = [""] * (len(text) + 1)
        for start, character in enumerate(text):
            distance = distances[start]
            prev_piece = labels[start]
            state = 0
            if character not in weights:
                total = (
                    distance + self._fallback_weight + grammar(prev_piece, character)
                )
                if total < distances[start + 1]:
                    distances[start + 1], labels[start + 1] = total, character
            for end in range(start + 1, len(text) + 1):
                if not (state := arcs[state].get(text[end - 1])):
                    break
                if (piece := accepts[state]) and (
                    total := distance + weights[piece]
                ) < distances[end]:
                    if (total := total + grammar(prev_piece, piece)) < distances[end]:
                        distances[end], labels[end] = total, piece
        path, pos = [], len(text)
        while pos:
            path.append(labels[pos])
            pos -= len(labels[pos])
        return [
            piece_id for label in reversed(path) for piece_id in self._output(label)
        ]

    def spanned_byte_pairs(self) -> np.ndarray:
        """Return a 256x256 mask of the adjacent byte pairs an arc can span. Any other pair is a safe split point."""
        spanned = np.zeros((256, 256), bool)
        spanned[:, 0x80:0xC0] = True
        for pair in {
            pair for spelling in self._ids for pair in pairwise(spelling.encode())
        }:
            spanned[pair] = True
        return spanned
