"""Read and write a corpus as binary token files for training.

Token ids are replaced by their corpus frequency rank, so the 256 most frequent take one byte, and the ranks are
encoded with Stream VByte. The output directory contains:

``ranks.bin``
    The token id for each rank, as little-endian unsigned 32-bit integers.
``tokens-*.bin``
    Frames of whole documents. Reading the files in name order yields documents by ascending ``doc_id``.
    Each frame has a header (``TOK1``, document count, token count, CRC-32 of the body), followed by document ids
    (int64), token counts (uint32), null-id flags (one byte each), control bytes and data bytes.
``index``
    Parquet with one row per frame: ``file``, ``offset``, ``size``, ``n_tokens`` and ``start``, the frame's global
    token offset. It is written last, so its presence marks the directory as complete.

Tasks read and write the files through Arrow, so the directory must be on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline

from farehouse.llm import stream_vbyte
from farehouse.llm.execution import map_batches, iter_slices, stage
from farehouse.llm.packing import downcast_unsigned, pack, unpack
from farehouse.llm.ragged import RaggedArray, sizes_to_offsets
from farehouse.llm.tables import select_id_and_text, read_documents, get_tokenizer_path
from farehouse.llm.text_encoder import TextEncoder
from farehouse.operators.running import with_running_aggregate
from farehouse.session import get_shuffle_partitions
from farehouse.sources.files import Folder
from farehouse.sources.workspace import delete_materialized, new_folder_path

# Target size of the input text for one frame.
FRAME_TEXT_BYTES = 4 * 2**20

_MAGIC, _HEADER = b"TOK1", struct.Struct("<4sIQI")
_RANKS, _INDEX = "ranks.bin", "index"
_BLOCKS_SCHEMA = "part bigint, block bigint, doc_ids array<bigint>, packed binary, ids array<bigint>, uses array<bigint>"
_FRAMES_SCHEMA = "part bigint, block bigint, file string, offset bigint, size bigint, n_tokens bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"

Batches = Iterator[pa.RecordBatch]


def encode_frame(doc_ids: pa.Array, ranks: RaggedArray) -> bytes:
    """Serialize document ids and their token ranks into a frame."""
    metadata = (
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        ranks.sizes.astype("<u4"),
        np.array(doc_ids.is_null()),
    )
    body = b"".join(
        [*(column.tobytes() for column in metadata), *stream_vbyte.encode(ranks.values)]
    )
    return _HEADER.pack(_MAGIC, len(ranks), len(ranks.values), zlib.crc32(body)) + body


def decode_frame(frame: bytes) -> tuple[pa.Array, RaggedArray]:
    """Deserialize a frame into document ids and token ranks. Raise ``ValueError`` if it is corrupt."""
    (magic, num_docs, num_tokens, checksum), body = (
        _HEADER.unpack_from(frame),
        frame[_HEADER.size :],
    )
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("A frame of a token file is damaged.")
    reader = pa.BufferReader(body)
    doc_ids, sizes, is_null = (
        np.frombuffer(reader.read(num_docs * np.dtype(dtype).itemsize), dtype)
        for dtype in ("<i8", "<u4", bool)
    )
    ranks = stream_vbyte.decode(
        reader.read(stream_vbyte.control_size(num_tokens)), reader.read(), num_tokens
    )
    return pa.array(doc_ids, mask=is_null), RaggedArray(ranks, sizes_to_offsets(sizes))


def _tokenize_blocks(
    docs: DataFrame, encoder: TextEncoder, end_id: int, block_bytes: int
) -> DataFrame:
    """Tokenize consecutive documents into blocks of token ids and frequencies, ordered by ``part`` and ``block``."""
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def tokenize_partition(batches: Batches) -> Batches:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        blocks = (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch["text"], block_bytes)
        )
        for block_index, block in enumerate(blocks):
            ids = broadcast_encoder.value.encode(block["text"]).padded(after=[end_id])
            frequencies = np.bincount(ids.values)
            yield pa.record_batch(
                {
                    "part": [TaskContext.get().partitionId()],
                    "block": [block_index],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(block)], block["doc_id"]
                    ),
                    "packed": [pack(downcast_unsigned(ids.values), ids.offsets)],
                    "ids": [np.flatnonzero(frequencies)],
                    "uses": [frequencies[frequencies > 0]],
                }
            )

    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    return map_batches(sorted_docs, tokenize_partition, _BLOCKS_SCHEMA)


def _rank_ids_by_frequency(blocks: DataFrame) -> np.ndarray:
    """Return the observed token ids by descending frequency. The collected result is bounded by the vocabulary size."""
    totals = (
        blocks.select(inline(arrays_zip("ids", "uses")))
        .groupBy("ids")
        .agg(F.sum("uses"))
        .toArrow()
    )
    ids, frequencies = (column.to_numpy() for column in totals.columns)
    return ids[np.lexsort((ids, -frequencies))].astype("<u4")


def _write_frames(blocks: DataFrame, rank_to_id: np.ndarray, uri: str) -> DataFrame:
    """Write one file per run of consecutive blocks in each task, and return one row per frame.

    Files are written to a temporary path and renamed when complete, so task retries are idempotent.
    """
    id_to_rank = np.zeros(int(rank_to_id.max(initial=0)) + 1, np.uint32)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))

    def write_partition(batches: Batches) -> Batches:
        fs, base_path = FileSystem.from_uri(uri)
        rows = (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for _, run in groupby(
            enumerate(rows),
            lambda entry: (entry[1]["part"], entry[1]["block"] - entry[0]),
        ):
            run, index_entries = (block for _, block in run), []
            first_block = next(run)
            file_name = (
                f"tokens-{first_block['part']:07d}-{first_block['block']:07d}.bin"
            )
            temp_path = (
                f"{base_path}/_{file_name}.attempt-{TaskContext.get().taskAttemptId()}"
            )
            with fs.open_output_stream(temp_path) as file:
                for block in chain([first_block], run):
                    ids, offsets = unpack(block["packed"])
                    frame = encode_frame(
                        pa.array(block["doc_ids"], pa.int64()),
                        RaggedArray(id_to_rank.take(ids), offsets),
                    )
                    location = {
                        "part": block["part"],
                        "block": block["block"],
                        "file": file_name,
                        "offset": file.tell(),
                    }
                    index_entries.append(
                        {**location, "size": file.write(frame), "n_tokens": len(ids)}
                    )
            fs.move(temp_path, f"{base_path}/{file_name}")
            yield pa.RecordBatch.from_pylist(index_entries)

    return map_batches(
        blocks.select("part", "block", "doc_ids", "packed"),
        write_partition,
        _FRAMES_SCHEMA,
    )


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    path: str,
    end_id: int,
    special_as_text: bool = False,
    frame_text_bytes: int = FRAME_TEXT_BYTES,
) -> None:
    """Tokenize whole documents, append ``end_id`` to each, and write them to the new directory ``path``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file. With ``special_as_text``, special tokens inside a document are
    encoded as ordinary text. Null or empty text produces only ``end_id``. Rows are not deduplicated; null ids sort
    first, and rows with the same id are ordered by text. Empty input produces an empty index.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.names():
        raise FileExistsError(
            f"{path} is not empty; token files are only written to a new folder."
        )
    encoder = TextEncoder(
        Path(tokenizer_path).read_text(encoding="utf-8"), special_as_text
    )
    blocks = stage(
        _tokenize_blocks(docs, encoder, end_id, frame_text_bytes), "token-blocks"
    )
    rank_to_id = _rank_ids_by_frequency(blocks)
    folder.write(_RANKS, rank_to_id.tobytes())
    frames = stage(_write_frames(blocks, rank_to_id, folder.arrow_uri), "token-frames")
    frames_with_sort_key = frames.withColumn("place", F.struct("part", "block"))
    index = with_running_aggregate(
        frames_with_sort_key, [], "place", col("part"), F.sum, "n_tokens"
    )
    start = (col("running") - col("n_tokens")).alias("start")
    index.select("file", "offset", "size", "n_tokens", start).write.parquet(
        f"{path}/{_INDEX}"
    )
    delete_materialized(blocks, frames)


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode a directory of token files into one row per document.

    The columns are ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids_crc32`` (checksum of the token
    ids as little-endian 32-bit integers) and, if ``with_ids`` is true, ``ids``.
    """
    folder = Folder(spark, path)
    uri = folder.arrow_uri
    rank_to_id = np.frombuffer(folder.read(_RANKS), "<i4")

    def read_partition(batches: Batches) -> Batches:
        fs, base_path = FileSystem.from_uri(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{base_path}/{entry['file']}") as file:
                doc_ids, ranks = decode_frame(
                    file.read_at(entry["size"], entry["offset"])
                )
            ids = RaggedArray(rank_to_id.take(ranks.values), ranks.offsets)
            columns = {
                "doc_id": doc_ids,
                "start": entry["start"] + ids.offsets[:-1],
                "n_tokens": ids.sizes,
            }
            columns["ids_crc32"] = [zlib.crc32(doc_tokens) for doc_tokens in ids]
            yield pa.record_batch(
                {**columns, "ids": ids.to_lists()} if with_ids else columns
            )

    frames = spark.read.parquet(f"{path}/{_INDEX}").repartitionByRange(
        get_shuffle_partitions(spark), "start"
    )
    return map_batches(
        frames,
        read_partition,
        f"{_DOCUMENTS_SCHEMA}, ids array<int>" if with_ids else _DOCUMENTS_SCHEMA,
    )


def export_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Export all documents as token files with end token id 0, then read them back for a per-document summary."""
    path = output_dir or new_folder_path(spark, "token-files")
    tokenizer_path = tokenizer_path or get_tokenizer_path("byte_bpe_50k.json")
    write_token_files(read_documents(spark, data_dir), tokenizer_path, path, end_id=0)
    return read_token_files(spark, path, with_ids=False)
