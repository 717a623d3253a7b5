"""Stream VByte codec (Lemire, Kurz and Rupp, 2018), which stores each 32-bit integer in one to four bytes.

Lengths are stored separately from the data, as two bits per integer in control bytes, so decoding is branchless:
a lookup table maps each control byte to four lengths, and their prefix sum gives the offset of every integer.
"""

from __future__ import annotations

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)

# Lookup tables: control byte -> byte lengths of its four integers, and byte length -> bitmask for a four-byte load.
_LENGTHS = (np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS & 3) + 1
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def control_size(count: int) -> int:
    """Return the number of control bytes needed for ``count`` integers."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode integers as (control bytes, data bytes). Length codes are packed low bits first; data is little-endian."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = np.zeros(4 * control_size(len(values)), np.uint8)
    for mask in _MASKS[1:4]:
        length_codes[: len(values)] += values > mask
    control = sum(length_codes[lane::4] << shift for lane, shift in enumerate(_SHIFTS))
    byte_mask = (
        (_MASKS[1:] & 0x01010101)
        .astype("<u4")
        .take(length_codes[: len(values)])
        .view(bool)
    )
    return control.tobytes(), values.view(np.uint8).compress(byte_mask).tobytes()


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` integers from the output of :func:`encode`."""
    lengths = (
        _LENGTHS.take(np.frombuffer(control, np.uint8), axis=0)
        .ravel()[:count]
        .astype(np.int64)
    )
    uint32_view = np.ndarray(len(data), "<u4", data + bytes(3), strides=(1,))
    return uint32_view.take(np.cumsum(lengths) - lengths) & _MASKS.take(lengths)
