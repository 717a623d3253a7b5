"""SentencePiece encoding and decoding of whole texts, using shortest paths in :mod:`farehouse.llm.piece_transducer`."""

from __future__ import annotations

import re
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8, size

from farehouse.llm.execution import sliced_udf, make_struct_array
from farehouse.llm.piece_model import PieceType, Piece, PieceModel, parse_piece_model
from farehouse.llm.piece_transducer import Normalizer, PieceTransducer
from farehouse.llm.ragged import RaggedArray
from farehouse.llm.segments import SegmentCache
from farehouse.llm.tables import select_id_and_text, read_documents, get_tokenizer_path
from farehouse.llm.words import TextBatch

MODEL_FILE = "piece_bpe_32k.model"

_SLICE_BYTES = 4 * 2**20

# Matches the surrogates that Python's ``surrogateescape`` handler produces for invalid UTF-8 bytes.
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class PieceCodec:
    """Encodes and decodes Arrow columns. Compiled lazily on first use, once per Python worker."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model

    @cached_property
    def _normalizer(self) -> Normalizer:
        return Normalizer(self._model)

    @cached_property
    def _paths(self) -> tuple[SegmentCache, np.ndarray]:
        transducer = PieceTransducer(self._model)
        return (
            SegmentCache(partial(map, transducer.shortest_path)),
            ~transducer.spanned_byte_pairs(),
        )

    @cached_property
    def _kinds(self) -> np.ndarray:
        return np.array([piece.kind for piece in self._model.pieces], np.uint8)

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Lookup table of decoded bytes by piece id, followed by the variants used at the start of a text."""

        def decode_piece(piece: Piece, strip_space: bool) -> bytes:
            if piece.kind == PieceType.NORMAL:
                return (
                    piece.spelling.removeprefix(" ") if strip_space else piece.spelling
                ).encode()
            if piece.kind == PieceType.BYTE:
                return bytes([int(piece.spelling.strip("<>"), 16)])
            return (
                self._model.unknown_surface.encode()
                if piece.kind == PieceType.UNKNOWN
                else b""
            )

        strip_first = self._model.dummy_prefix or self._model.squeeze_spaces
        return pa.array(
            [
                decode_piece(piece, strip)
                for strip in (False, strip_first)
                for piece in self._model.pieces
            ]
        )

    def encode(self, column: pa.Array) -> RaggedArray:
        """Encode each text as piece ids, splitting at guaranteed piece boundaries and caching repeated segments."""
        texts, (cache, is_boundary) = (
            TextBatch.of(self._normalizer.apply(column)),
            self._paths,
        )
        data = texts.rows.values
        ids = cache.encode(texts, is_boundary[data[:-1], data[1:]])
        if PieceType.BYTE in self._kinds:
            return ids
        is_unknown = self._kinds[ids.values] == PieceType.UNKNOWN
        follows_unknown = np.append(False, is_unknown)
        follows_unknown[ids.offsets] = False
        return ids.where(~(is_unknown & follows_unknown[:-1]))

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of piece ids to text by inverting the lexicon."""
        if (
            not 0
            <= ids.values.min(initial=0)
            <= ids.values.max(initial=0)
            < len(self._kinds)
        ):
            raise ValueError(
                f"Piece ids must lie between 0 and {len(self._kinds) - 1}."
            )
        content_ids = ids.where(self._kinds[ids.values] != PieceType.CONTROL)
        content_ids.values[content_ids.offsets[:-1][content_ids.sizes > 0]] += len(
            self._kinds
        )
        surfaces = RaggedArray.from_binary(
            self._surfaces.take(content_ids.values), np.uint8
        )
        texts = RaggedArray(
            surfaces.values, surfaces.offsets[content_ids.offsets]
        ).to_binary()
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [
                    _ESCAPED_BYTE_PATTERN.sub("�", raw.decode(errors="surrogateescape"))
                    for raw in texts.tolist()
                ]
            )


def _broadcast_codec(model_path: str) -> Broadcast:
    """Load a model file and broadcast its codec, whose size is bounded by the vocabulary."""
    return SparkSession.active().sparkContext.broadcast(
        PieceCodec(parse_piece_model(Path(model_path).read_bytes()))
    )


def encode_pieces(text: Column | str, model_path: str) -> Column:
    """Encode a whole text as an ``array<int>`` of piece ids. Null or empty text yields an empty array."""
    codec = _broadcast_codec(model_path)
    text = make_valid_utf8(text)
    return sliced_udf(
        lambda texts: codec.value.encode(texts).to_lists(),
        "array<int>",
        text,
        size=_SLICE_BYTES,
    )


def decode_pieces(ids: Column | str, model_path: str) -> Column:
    """Decode piece ids to text. Null yields an empty string, and each invalid UTF-8 fallback byte becomes U+FFFD."""
    codec = _broadcast_codec(model_path)
    return sliced_udf(
        lambda id_lists: codec.value.decode(RaggedArray.from_lists(id_lists)),
        "string",
        ids,
    )


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``piece_ids``, ``n_pieces`` and ``round_trip`` for every row, including duplicates.

    ``round_trip`` is true if decoding the ids reproduces the input text. It is false when normalisation changed the
    text, for example when it contains a literal space marker. Null text is treated as empty.
    """
    codec = _broadcast_codec(model_path)

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        return make_struct_array(
            piece_ids=ids.to_lists(),
            round_trip=pc.equal(codec.value.decode(ids), texts),
        )

    encoded = sliced_udf(
        encode_and_verify,
        "piece_ids array<int>, round_trip boolean",
        "text",
        size=_SLICE_BYTES,
    )
    n_pieces = size("coded.piece_ids").cast("bigint").alias("n_pieces")
    encoded_df = select_id_and_text(docs).withColumn("coded", encoded)
    return encoded_df.select("doc_id", "coded.piece_ids", n_pieces, "coded.round_trip")


def encode_corpus_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode all documents with a SentencePiece model and check that each decodes to its original text."""
    return encode_documents(
        read_documents(spark, data_dir), model_path or get_tokenizer_path(MODEL_FILE)
    )
