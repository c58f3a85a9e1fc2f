"""Whole texts as flat byte arrays, so that tasks work on them with numpy and no per-character Python.

A word is a maximal run of bytes other than blank, tab, line feed, vertical tab, form feed and
carriage return.  These bytes never occur inside a multi-byte UTF-8 character.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Upper-case ASCII letters to lower case, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: An odd multiplier has an inverse modulo 2**64, which makes hashes independent of position.
_BASE = 0x9E3779B97F4A7C15
_CHUNK = 1 << 19
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


_LETTERS = LOWER.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


def only_letters(data: np.ndarray) -> np.ndarray:
    """Lower-case letters, also accented Latin ones, and blanks for all other ASCII characters."""
    letters = _LETTERS[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F) & (data[1:] != 0x97)) + 1
    letters[accented] += 32
    return letters


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_memory() -> None:
    """Give back what Arrow and the C library keep for later: workers live on between tasks, several in each executor."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def cuts(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """First index and length of stretches that hold ``max_bytes`` of text at most, or one text."""
    ends = np.cumsum(text_lengths(texts))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield start, stop - start
        start = stop


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces holding about ``max_bytes`` of ``column`` at most, or one row.

    Before the next batch comes, memory kept for later goes back to the system.
    """
    for batch in batches:
        for start, length in cuts(batch.column(column), max_bytes):
            yield batch.slice(start, length)
        del batch
        release_memory()


_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string()}


def text_function(kernel: Callable[[pa.Array], list], fields: str, max_bytes: int = 1 << 20) -> Callable[[Column], Column]:
    """A column function that applies ``kernel`` to whole texts, some megabytes at a time.

    ``kernel`` takes texts and returns one array for each of ``fields``, which are given as in
    "n_words long, score double"; the result is a struct of them.
    """
    named = [x.split() for x in fields.split(", ")]

    @arrow_udf(f"struct<{', '.join(f'{name}: {kind}' for name, kind in named)}>")
    def apply(texts: pa.Array) -> pa.Array:
        parts = [kernel(texts.slice(*cut)) for cut in cuts(texts, max_bytes)]
        columns = [
            pa.concat_arrays([pa.array(part[i], _TYPES[kind]) for part in parts] or [pa.array([], _TYPES[kind])])
            for i, (_, kind) in enumerate(named)
        ]
        release_memory()
        return pa.StructArray.from_arrays(columns, [name for name, _ in named])

    return apply


def text_lengths(texts: pa.Array) -> np.ndarray:
    """UTF-8 bytes of each text; null counts as empty."""
    return pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts end to end, and the offset where each begins (one more than texts)."""
    plain = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = plain.buffers()
    ends = np.frombuffer(offsets, np.int64)[plain.offset : plain.offset + len(plain) + 1]
    if data is None or not len(plain):
        return np.zeros(0, np.uint8), np.zeros(len(plain) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word (one more than texts)."""
    inside = ~IS_SPACE[data]
    edge = inside.copy()
    edge[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    edge[cuts] |= inside[cuts]
    starts = np.flatnonzero(edge)
    edge = inside
    edge[:-1] &= IS_SPACE[data[1:]]
    last = offsets[1:][offsets[1:] > 0] - 1
    edge[last] |= ~IS_SPACE[data[last]]
    return starts, np.flatnonzero(edge) + 1, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, _CHUNK + 4096)
        factors = np.full(size, _BASE, np.uint64)
        factors[0] = 1
        _powers = np.cumprod(factors)
        factors[1:] = pow(_BASE, -1, 1 << 64)
        _inverses = np.cumprod(factors)
    return _powers, _inverses


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes.  Spans are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        stop = max(first + 1, int(np.searchsorted(ends, origin + _CHUNK, "right")))
        piece = data[origin : ends[stop - 1]]
        powers, inverses = _tables(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * powers[: len(piece)], out=sums[1:])
        at = starts[first:stop] - origin
        out[first:stop] = (sums[ends[first:stop] - origin] - sums[at]) * inverses[at]
        first = stop
    return mix(out)


def sums_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring offsets; 0 for an empty stretch."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:], dtype=total.dtype)
    return total[offsets[1:]] - total[offsets[:-1]]


def take_spans(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The spans ``values[start : start + length]`` end to end."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


def runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values of a sorted array begins, and how long it is."""
    if not len(ordered):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    return starts, np.diff(np.append(starts, len(ordered)))


class HashTable:
    """Places for distinct non-zero 64-bit keys, found by whole arrays of keys at once."""

    def __init__(self, slots: int):
        self.keys = np.zeros(slots, np.uint64)
        self.size = 0

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each key, and the positions of the keys that have none."""
        last = np.uint64(len(self.keys) - 1)
        slots = (mix(keys) & last).astype(np.int64)
        left, absent = np.flatnonzero(self.keys[slots] != keys), []
        while len(left):
            empty = self.keys[slots[left]] == 0
            absent.append(left[empty])
            left = left[~empty]
            slots[left] = (slots[left] + 1) & int(last)
            left = left[self.keys[slots[left]] != keys[left]]
        return slots, np.concatenate(absent) if absent else left

    def has_room(self, count: int) -> bool:
        return 2 * (self.size + count) <= len(self.keys)

    def add(self, keys: np.ndarray) -> np.ndarray:
        """The slots that distinct new keys get."""
        self.size += len(keys)
        slots, left = (mix(keys) & np.uint64(len(self.keys) - 1)).astype(np.int64), np.arange(len(keys))
        while len(left):
            free = left[self.keys[slots[left]] == 0]
            self.keys[slots[free]] = keys[free]
            left = left[self.keys[slots[left]] != keys[left]]
            slots[left] = (slots[left] + 1) & (len(self.keys) - 1)
        return slots
