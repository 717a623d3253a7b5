"""Parser for the vocabulary and encoding settings in a SentencePiece model file."""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from itertools import count

from sentencepiece import SentencePieceNormalizer

# Field numbers and enum values of the model file's protobuf messages.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_SPELLING, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2

SPACE_MARK = "▁"


class PieceType(IntEnum):
    """Piece types, matching the enum values in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True, slots=True)
class Piece:
    """A vocabulary piece, with ``SPACE_MARK`` replaced by a plain space in its ``spelling``."""

    spelling: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary pieces in id order, and the normaliser settings."""

    pieces: tuple[Piece, ...]
    is_bpe: bool
    unknown_surface: str
    character_map: dict[str, str]
    dummy_prefix: bool
    squeeze_spaces: bool


def _read_varint(stream: io.BytesIO) -> int:
    value = 0
    for shift in count(0, 7):
        (byte,) = stream.read(1)
        value |= (byte & 0x7F) << shift
        if byte < 0x80:
            return value


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a protobuf message."""
    stream = io.BytesIO(message)
    while stream.tell() < len(message):
        number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield number, _read_varint(stream)
        else:
            yield number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
            )


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_fields(message))
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_SPELLING].decode().replace(SPACE_MARK, " "),
        score,
        PieceType(fields.get(_KIND, PieceType.NORMAL)),
    )


def parse_piece_model(model_proto: bytes) -> PieceModel:
    """Parse a unigram or BPE model. Raise ``ValueError`` for rarely used settings that would change the encoding."""
    fields = list(_fields(model_proto))
    pieces = tuple(_parse_piece(value) for number, value in fields if number == _PIECES)
    trainer, normalizer = (
        dict(_fields(dict(fields).get(number, b"")))
        for number in (_TRAINER, _NORMALIZER)
    )
    if trainer.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE):
        raise ValueError("Only unigram and BPE models are supported.")
    if trainer.get(_SPACE_AS_SUFFIX) or not normalizer.get(_ESCAPE_SPACES, True):
        raise ValueError("Only models that mark the space before a word are supported.")
    if any(
        piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
    ):
        raise ValueError("Models with user-defined or unused pieces are not supported.")
    rules = (
        SentencePieceNormalizer(model_proto=model_proto).decompile()
        if normalizer.get(_CHARACTER_MAP)
        else []
    )
    return PieceModel(
        pieces=pieces,
        is_bpe=trainer.get(_MODEL_TYPE) == _BPE,
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        character_map=dict(rules),
        dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
        squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
    )
