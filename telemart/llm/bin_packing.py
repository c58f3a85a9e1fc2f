"""Packing documents whole into as few training sequences as possible.

Only documents longer than a sequence are cut.  Every piece goes where it leaves the most useful choice of
gaps: of the open sequences that can take it, and a new one, it takes the one after which the squared
numbers of open sequences with the same gap add up to least.  That keeps all kinds of gaps in stock, so
that later pieces fill them exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemart.llm.arrays import slices
from telemart.llm.tokens import encoder
from telemart.session import materialize

PIECE = "doc_id long, piece int, start long, length long, ids binary"
#: Pieces that one task packs together, about.  Fewer leave more gaps at the end, more take longer.
TOGETHER = 8192


def cut(docs: DataFrame, vocabulary: str, end_id: int, length: int = 4096) -> DataFrame:
    """The token ids of every document of ``docs`` and ``end_id``, in pieces of ``length`` of which the last
    may be shorter: doc_id, piece (from 0), start (the document's ids before it), length, and ids as
    little-endian unsigned 32-bit integers.

    A null text counts as empty and holds the end id alone.  Repeated ids and texts are documents like any
    others; other columns are ignored.  No rows give no pieces.
    """
    return docs.select("doc_id", "text").mapInArrow(partial(_cut, vocabulary=vocabulary, end_id=end_id, length=length), PIECE)


def _cut(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int, length: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        ids, offsets = encoder(vocabulary).encode(batch.column("text"), end_id)
        counts = -(-np.diff(offsets) // length)
        owner = np.repeat(np.arange(batch.num_rows), counts)
        piece = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = offsets[owner] + piece * length
        ends = np.minimum(starts + length, offsets[owner + 1])
        data = memoryview(ids.astype("<u4").tobytes())
        columns = [
            batch.column("doc_id").take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(piece * length), pa.array(ends - starts),
            pa.array([data[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in PIECE.split(", ")])


def place(pieces: DataFrame, length: int = 4096, together: int = TOGETHER) -> DataFrame:
    """``pieces`` with the ``sequence_id`` that each goes to and its ``offset`` there.

    Takes at least doc_id, piece and ``length``, from 1 to the parameter of that name; other columns are
    kept.  Pieces are dealt to tasks by chance, about ``together`` to each, and longer ones are placed first.
    """
    numbered = materialize(pieces.withColumn("_row", F.monotonically_increasing_id()))
    groups = max(1, -(-numbered.count() // together))
    dealt = numbered.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    columns = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in pieces.schema)
    return dealt.groupBy("_group").applyInArrow(lambda rows: _place(rows, length), f"{columns}, sequence_id long, offset long")


def _place(rows: pa.Table, length: int) -> pa.Table:
    rows = rows.sort_by([("length", "descending"), ("_row", "ascending")])
    sizes = rows["length"].to_numpy()
    sequences, offsets = fill(sizes, length)
    first = rows["_group"][0].as_py() << 33
    return rows.drop_columns(["_row", "_group"]).append_column("sequence_id", pa.array(sequences + first)).append_column("offset", pa.array(offsets))


def fill(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, placed one after the other."""
    open_ = np.zeros(length + 1, np.int64)  # how many sequences have each gap
    by_gap: list[list[int]] = [[] for _ in range(length + 1)]
    sequences, offsets, used = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64), 0
    for i, size in enumerate(sizes.tolist()):
        # what the sum of squares gains if a sequence with each gap from ``size`` on takes the piece
        left = open_[: length - size + 1]
        gain = np.where(open_[size:] > 0, 2 * (left - open_[size:]) + 2, np.iinfo(np.int64).max)
        if open_[size]:
            gain[0] = 1 - 2 * open_[size]  # a full sequence has no gap to count
        rest = int(gain.argmin())
        if gain[rest] > (2 * left[-1] + 1 if size < length else 0):
            rest, sequences[i], offsets[i] = length - size, used, 0
            used += 1
        else:
            open_[rest + size] -= 1
            sequences[i], offsets[i] = by_gap[rest + size].pop(), length - size - rest
        if rest:
            open_[rest] += 1
            by_gap[rest].append(int(sequences[i]))
    return sequences, offsets


def pack(docs: DataFrame, vocabulary: str, end_id: int, length: int = 4096) -> DataFrame:
    """The pieces of every document of ``docs`` with their ids, and their places in sequences of at most ``length``."""
    return place(cut(docs, vocabulary, end_id, length), length)
