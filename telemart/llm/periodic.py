"""Stretches of a text that repeat with a fixed period, such as looping boilerplate.

A run is a stretch of words in which every word equals the one a smallest ``period`` later, at least two
periods and twelve words long, that no neighbouring word extends.  Words are cut into blocks of 4, 8, 16
and so on.  A block occurs again where the squared differences between it and the words that follow add up
to 0; the sums for all distances are one convolution, computed in whole numbers by a number-theoretic
transform.  The distances found are then extended word by word, so that every run returned is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from telemart.llm.arrays import flatten, slices, span_hashes, take_spans, words
from telemart.llm.arrays import runs as equal_runs

RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
LEAST_LENGTH = 12
#: The transform's prime, 7 * 2**20 + 1, and a generator of its powers.
PRIME, GENERATOR = 7_340_033, 3
#: Sizes that one matrix product transforms; sums of so many products of residues stay exact in doubles.
RADIX = 64
#: Blocks grow up to this; longer periods take several windows for each.
LARGEST_BLOCK = 1 << 16
#: Numbers in one array of windows.
ROOM = 1 << 16


def collapse(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: doc_id, n_words, its ``runs`` in order of start and period, and the text
    ``collapsed``: its words joined by one blank, without those that a run holds after its first period.

    A null, empty or blank text has no words, no runs and an empty collapsed text.  Rows are treated one by
    one, so repeated ids and texts don't matter; other columns are ignored.  No rows give no rows.
    """
    return docs.select("doc_id", "text").mapInArrow(_collapse, RUNS)


def _residues(x: np.ndarray) -> np.ndarray:
    """Changes whole numbers to their residues nearest to 0, in place."""
    whole = x * (1 / PRIME)
    np.rint(whole, out=whole)
    whole *= PRIME
    x -= whole
    return x


@lru_cache(maxsize=64)
def _powers(rows: int, columns: int, size: int, inverse: bool) -> np.ndarray:
    """root ** (row * column), where root has order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    table = np.array([pow(root, k, PRIME) for k in range(size)], np.float64)
    return _residues(table[np.outer(np.arange(rows), np.arange(columns)) % size])


def transform(x: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each column, in an order that ``restore`` undoes."""
    size, rows = x.shape
    if size <= RADIX:
        return _residues(_powers(size, size, size, False) @ x)
    rest = size // RADIX
    x = _residues(_powers(RADIX, RADIX, RADIX, False) @ x.reshape(RADIX, rest * rows)).reshape(RADIX, rest, rows)
    x = _residues(x * _powers(RADIX, rest, size, False)[:, :, None])
    return transform(x.transpose(1, 0, 2).reshape(rest, RADIX * rows)).reshape(size, rows)


def restore(x: np.ndarray) -> np.ndarray:
    """The columns that ``transform`` was given, times their length."""
    size, rows = x.shape
    if size <= RADIX:
        return _residues(_powers(size, size, size, True) @ x)
    rest = size // RADIX
    x = restore(x.reshape(rest, RADIX * rows)).reshape(rest, RADIX, rows).transpose(1, 0, 2)
    x = _residues(x * _powers(RADIX, rest, size, True)[:, :, None])
    return _residues(_powers(RADIX, RADIX, RADIX, True) @ x.reshape(RADIX, rest * rows)).reshape(size, rows)


def occurrences(codes: np.ndarray, starts: np.ndarray, block: int, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """Which blocks of ``codes`` occur again at which distances, from ``nearest`` to ``nearest`` + 3 blocks.

    Codes are small whole numbers; the squared differences of a block add up to less than ``PRIME``.
    """
    size = 4 * block
    padded = np.concatenate((codes, np.zeros(nearest + size + block)))
    squares = np.concatenate(([0], np.cumsum(padded * padded)))
    windows, sums = sliding_window_view(padded, size), sliding_window_view(squares[block:] - squares[:-block], size - block + 1)
    places, distances = [], []
    for first in range(0, len(starts), step := max(1, ROOM // size)):
        at = starts[first : first + step]
        reversed_blocks = np.zeros((size, len(at)))
        reversed_blocks[-np.arange(block)] = windows[at, :block].T
        both = _residues(transform(reversed_blocks) * transform(np.ascontiguousarray(windows[at + nearest].T)))
        products = restore(both)[: size - block + 1]
        # size times the sum of squared differences, which is 0 only if that sum is
        differ = _residues(_residues(sums[at + nearest].T + sums[at, 0]) * size - 2 * products)
        distance, which = np.nonzero(differ == 0)
        places.append(at[which])
        distances.append(distance + nearest)
    return np.concatenate(places or [starts[:0]]), np.concatenate(distances or [starts[:0]])


def find_runs(hashes: np.ndarray, firsts: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """The runs of each text that has any, as first word, end and period among all words."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    last = firsts[1:][owner] if len(owner) else owner
    longest, block, nearest = int(np.diff(firsts).max(initial=0)), 4, 1
    while longest >= max(LEAST_LENGTH, 2 * nearest):
        # one block in every 3/4 of a block's length lies whole in any run of these periods, and so does its copy
        starts = np.arange(0, len(hashes), 3 * block // 4)
        starts = starts[starts + nearest + block <= last[starts]]
        codes = (hashes % np.uint64(isqrt((PRIME - 1) // block) + 1)).astype(np.float64)
        places, distances = occurrences(codes, starts, block, nearest)
        inside = places + distances + block <= last[places]
        places, distances = places[inside], distances[inside]
        order = np.lexsort((places, distances, owner[places]))
        places, distances = places[order], distances[order]
        edges, counts = equal_runs(owner[places])
        for text, a, b in zip(owner[places[edges]].tolist(), edges, edges + counts, strict=True):
            bounds = int(firsts[text]), int(firsts[text + 1])
            _extend_all(hashes, bounds, places[a:b], distances[a:b], block, found.setdefault(text, []))
        if block < LARGEST_BLOCK:
            block *= 2
            nearest = 7 * block // 4 - 1
        else:
            nearest += 3 * block
    return {text: sorted(runs, key=lambda run: (run[0], run[2])) for text, runs in found.items() if runs}


def _extend_all(hashes: np.ndarray, bounds: tuple[int, int], places: np.ndarray, distances: np.ndarray, block: int, runs: list) -> None:
    """Adds the runs of one text that hold a block at one of ``places`` and its copy; distances ascend."""
    ends, open_ = places + distances + block, np.ones(len(places), bool)

    def close(start: int, end: int, period: int) -> None:
        # inside a run, a multiple of its period leads to the same run
        open_[(places >= start) & (ends <= end) & (distances % period == 0)] = False

    for run in runs:
        close(*run)
    for i in range(len(places)):
        if open_[i]:
            period = int(distances[i])
            start, end = _extend(hashes, int(places[i]), period, *bounds)
            if end - start >= max(LEAST_LENGTH, 2 * period):
                runs.append((start, end, period))
                close(start, end, period)


def _extend(hashes: np.ndarray, place: int, period: int, low: int, high: int) -> tuple[int, int]:
    """The longest stretch around ``place`` in which words ``period`` apart are equal."""
    end, start, step = place, place, 32
    while end + period < high:
        to = min(end + step, high - period)
        same = hashes[end:to] == hashes[end + period : to + period]
        if not same.all():
            end += int(same.argmin())
            break
        end, step = to, 2 * step
    step = 32
    while start > low:
        to = max(start - step, low)
        same = (hashes[to:start] == hashes[to + period : start + period])[::-1]
        if not same.all():
            start -= int(same.argmin())
            break
        start, step = to, 2 * step
    return start, end + period


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 1 << 20):
        data, offsets = flatten(batch.column("text"))
        starts, ends, firsts = words(data, offsets)
        found = find_runs(span_hashes(data, starts, ends), firsts)
        runs: list = [[] for _ in range(batch.num_rows)]
        kept = np.ones(len(starts), bool)
        for text, stretches in found.items():
            first = int(firsts[text])
            for start, end, period in stretches:
                kept[start + period : end] = False
                runs[text].append({"start": start - first, "length": end - start, "period": period})
        counts = np.concatenate(([0], np.cumsum(kept)))[firsts]
        lengths = (ends - starts)[kept] + 1
        joined = take_spans(np.append(data, np.uint8(32)), starts[kept], lengths)
        places = np.concatenate(([0], np.cumsum(lengths)))
        joined[places[1:] - 1] = 32
        text, edges = joined.tobytes(), places[counts]
        collapsed = [text[a : max(a, b - 1)] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
        columns = [
            batch.column("doc_id"),
            pa.array(np.diff(firsts)),
            pa.array(runs, _RUN_TYPE),
            pa.array(collapsed, pa.binary()).cast(pa.string()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])


_RUN_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
