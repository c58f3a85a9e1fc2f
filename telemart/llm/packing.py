"""Packing documents into training sequences of bounded length, in their order.

The cuts between sequences are chosen for the whole stretch at once: each costs the padding of the
sequence before it plus a penalty if it falls inside a document, less at the end of a sentence.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from telemart.llm.arrays import slices
from telemart.llm.tokens import encoder

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
#: With the piece's ids as little-endian unsigned 32-bit integers.
PIECE_WITH_IDS = f"{PIECE}, ids binary"
#: What a cut costs in tokens of padding, by where it falls.
AT_SENTENCE, INSIDE = 8, 64
#: Where a long stretch has no sentence end, a cut is allowed every so many tokens.
STEP = 64


def pack(docs: DataFrame, vocabulary: str, end_id: int, length: int = 4096, with_ids: bool = False) -> DataFrame:
    """The pieces of every document of ``docs``, packed into sequences of at most ``length`` tokens.

    Documents keep the order of their table inside each partition of it, and every token lies in one
    piece.  A sequence shorter than ``length`` is padded to it, unless its length is a power of two,
    which a partition's last sequences may choose.  A null text counts as empty and holds the end id alone.
    Repeated ids and texts are packed like any others; columns other than ``doc_id`` and ``text`` are
    ignored.  No rows give no pieces.  ``with_ids`` adds the tokens of each piece.
    """
    pieces = partial(_pieces, vocabulary=vocabulary, end_id=end_id, length=length, with_ids=with_ids)
    return docs.select("doc_id", "text").mapInArrow(pieces, PIECE_WITH_IDS if with_ids else PIECE)


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int, unpadded: Sequence[int] = ()) -> list[int]:
    """The cheapest increasing choice of cuts from 0 to the last place, at most ``length`` apart.

    ``places`` are the allowed cuts in increasing order, from 0 on and never over ``length`` apart.
    The best cost up to a place looks back over the places within reach, whose minimum a queue of
    rising costs keeps, so the work is linear.  Sequences of the ``unpadded`` lengths cost no padding.
    """
    at, costs = places.tolist(), penalties.tolist()
    index = {place: i for i, place in enumerate(at)} if unpadded else {}
    best, back = [0.0] * len(at), [0] * len(at)
    queue = deque([(0.0, 0)])  # cost up to a place plus the place, rising
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0][1]] < here - length:
            queue.popleft()
        least, back[j] = queue[0]
        best[j] = least + length - here
        for i in (index[here - size] for size in unpadded if here - size in index):
            if best[i] < best[j]:
                best[j], back[j] = best[i], i
        best[j] += costs[j]
        key = best[j] + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = back[j]
    return cuts[::-1]


def _allowed(ids: np.ndarray, ends: np.ndarray, closing: np.ndarray, step: int = STEP) -> tuple[np.ndarray, np.ndarray]:
    """Places where a cut may fall, and their penalties."""
    cost = np.full(len(ids) + 1, np.inf)
    cost[::step] = INSIDE
    cost[np.flatnonzero(np.isin(ids, closing)) + 1] = AT_SENTENCE
    cost[ends] = 0
    cost[0] = cost[-1] = 0
    places = np.flatnonzero(cost < np.inf)
    return places, cost[places]


def _pieces(
    batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int, length: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    tokens = encoder(vocabulary)
    closing = np.array(sorted({x[-1] for x in tokens.ids_of([".", "!", "?", "a.", "a!", "a?"])}), np.uint32)
    number = TaskContext.get().partitionId() << 33
    # the tokens that are not yet in a sequence, and for each of their documents: id, tokens before, tokens in all
    rest, open_docs = np.zeros(0, np.uint32), np.zeros((4, 0), np.int64)
    ids_of_docs: list = []
    for batch in slices(batches, "text"):
        ids, offsets = tokens.encode(batch.column("text"), end_id)
        sizes = np.diff(offsets)
        added = np.stack((len(rest) + offsets[:-1], len(rest) + offsets[1:], np.zeros_like(sizes), sizes))
        ids, open_docs = np.concatenate((rest, ids)), np.concatenate((open_docs, added), axis=1)
        ids_of_docs += batch.column("doc_id").to_pylist()
        cuts = [0, *choose_cuts(*_allowed(ids, open_docs[1], closing), length)][:-1]
        yield _rows(ids, open_docs, ids_of_docs, cuts, number, with_ids)
        number += len(cuts) - 1
        keep = int(np.searchsorted(open_docs[1], cuts[-1], "right"))
        rest, open_docs, ids_of_docs = ids[cuts[-1] :], open_docs[:, keep:], ids_of_docs[keep:]
        cut_off = np.maximum(cuts[-1] - open_docs[0], 0)
        open_docs = np.stack((open_docs[0] + cut_off - cuts[-1], open_docs[1] - cuts[-1], open_docs[2] + cut_off, open_docs[3]))
    if len(rest):
        powers = [1 << k for k in range(len(rest).bit_length())]
        cuts = [0, *choose_cuts(*_allowed(rest, open_docs[1], closing, step=1), length, powers)]
        yield _rows(rest, open_docs, ids_of_docs, cuts, number, with_ids)


def _rows(ids: np.ndarray, docs: np.ndarray, doc_ids: list, cuts: list[int], number: int, with_ids: bool) -> pa.RecordBatch:
    """The pieces between the first and the last cut."""
    cuts = np.asarray(cuts)
    edges = np.unique(np.concatenate((cuts, docs[0], docs[1])))
    edges = edges[(edges >= cuts[0]) & (edges <= cuts[-1])]
    starts, ends = edges[:-1], edges[1:]
    owner = np.searchsorted(docs[1], starts, "right")
    sequence = np.searchsorted(cuts, starts, "right") - 1
    parts = [ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends, strict=True)]
    columns = [
        [doc_ids[i] for i in owner], docs[2][owner] + starts - docs[0][owner], ends - starts, [*map(crc32, parts)],
        docs[3][owner], number + sequence, starts - cuts[sequence],
    ]
    arrays = [pa.array(x, pa.int64()) for x in columns] + [pa.array(parts, pa.binary())] * with_ids
    return pa.RecordBatch.from_arrays(arrays, [x.split()[0] for x in PIECE_WITH_IDS.split(", ")][: len(arrays)])
