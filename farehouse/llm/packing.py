"""Serialization of arrays into one compressed binary value, so thousands of numbers are shuffled as a single row."""

from __future__ import annotations

import struct

import numpy as np
import zstandard

# Per-array header: dtype code and length.
_HEADER = struct.Struct("<3sQ")


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that fits them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def pack(*arrays: np.ndarray) -> bytes:
    """Compress 1-D arrays one byte plane at a time, since high-order bytes vary little."""
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        sum(_HEADER.size + a.nbytes for a in arrays)
    )
    chunks = []
    for array in arrays:
        chunks.append(
            stream.compress(_HEADER.pack(array.dtype.str.encode(), len(array)))
        )
        for plane in (
            np.ascontiguousarray(array)
            .view(np.uint8)
            .reshape(-1, array.itemsize)
            .T.copy()
        ):
            chunks += stream.compress(plane), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*chunks, stream.flush()])


def unpack(packed: bytes) -> list[np.ndarray]:
    """Decompress the arrays serialized by :func:`pack`."""
    buffer = zstandard.decompress(packed)
    offset = 0
    arrays = []
    while offset < len(buffer):
        dtype_code, length = _HEADER.unpack_from(buffer, offset)
        array = np.empty(length, dtype_code.decode())
        planes = np.frombuffer(
            buffer, np.uint8, array.nbytes, offset + _HEADER.size
        ).reshape(array.itemsize, length)
        for byte_index, plane in enumerate(planes):
            array.view(np.uint8)[byte_index :: array.itemsize] = plane
        arrays.append(array)
        offset += _HEADER.size + array.nbytes
    return arrays
