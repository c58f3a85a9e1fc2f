"""Unsigned 32-bit integers in one to four bytes each.

The lengths stand apart from the data: a control byte holds those of four values, two bits each, first
value lowest.  A decoder looks up each control byte's byte positions in a table, so four values are
read at once without a branch.
"""

from __future__ import annotations

import numpy as np

_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
_GROUP_BYTES = _LENGTHS.sum(1)
_FIRST = np.cumsum(_LENGTHS, 1) - _LENGTHS
#: For each control byte, where each of the 16 output bytes comes from; 16 stands for a zero byte.
_SOURCES = np.where(np.arange(4) < _LENGTHS[:, :, None], _FIRST[:, :, None] + np.arange(4), 16).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of the values."""
    padded = np.zeros(-(-len(values) // 4) * 4, "<u4")
    padded[: len(values)] = values
    codes = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    used = np.arange(4) <= codes[:, None]
    return control.tobytes(), padded.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The first ``count`` values."""
    groups = np.frombuffer(control, np.uint8)
    raw = np.frombuffer(data + bytes(16), np.uint8)
    starts = np.cumsum(_GROUP_BYTES[groups]) - _GROUP_BYTES[groups]
    out = np.empty((len(groups), 16), np.uint8)
    for first in range(0, len(groups), 1 << 16):
        part = slice(first, first + (1 << 16))
        sources = _SOURCES[groups[part]]
        out[part] = np.where(sources < 16, raw[starts[part, None] + np.minimum(sources, 15)], 0)
    return out.reshape(-1).view("<u4")[:count]
