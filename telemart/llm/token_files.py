"""Tokenised corpora on disk: frequency-ranked ids in variable-length bytes.

A file holds blocks of whole documents in ascending document id.  A block stores its distinct token ids
from the most to the least frequent; a token is written as its place in that list, so frequent tokens
take one byte.  Blocks stand alone: a lost task writes its own file again, and a reader opens any part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemart.llm import varbyte
from telemart.llm.arrays import slices
from telemart.llm.tokens import encoder

BLOCK = "part int, before long, tokens long, doc_ids array<long>, doc_tokens array<long>, ids binary, control binary, data binary"
DOCUMENT = "doc_id long, start long, n_tokens long, ids_crc32 long"


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode every whole ``text`` of ``docs`` into files under ``path``, in ascending ``doc_id``.

    A null text counts as empty and holds the end id alone.  A null ``doc_id`` comes first; rows that
    share an id follow each other in order of their text.  Other columns are ignored.  No rows give
    files without blocks.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(partial(_blocks, vocabulary=vocabulary, end_id=end_id), BLOCK).write.parquet(path)


def _blocks(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    before = 0
    for batch in slices(batches, "text"):
        ids, offsets = encoder(vocabulary).encode(batch.column("text"), end_id)
        counts = np.bincount(ids)
        by_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        ranks = np.zeros(len(counts), np.uint32)
        ranks[by_rank] = np.arange(len(by_rank))
        control, data = varbyte.encode(ranks[ids])
        values = [part, before, len(ids), batch.column("doc_id").to_pylist(), np.diff(offsets).tolist()]
        values += [by_rank.astype("<u4").tobytes(), control, data]
        before += len(ids)
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(values, _ARROW, strict=True)], _NAMES)


_ARROW = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 3]
_NAMES = [x.split()[0] for x in BLOCK.split(", ")]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: its id, the ids of all documents before it, its number of
    ids, and the checksum of its ids as little-endian unsigned 32-bit integers."""
    blocks = spark.read.schema(BLOCK).parquet(path)
    # one number per file
    totals = sorted((r["part"], r["tokens"]) for r in blocks.groupBy("part").agg(F.sum("tokens").alias("tokens")).collect())
    bases, total = {}, 0
    for part, tokens in totals:
        bases[part], total = total, total + tokens
    return blocks.drop("tokens").mapInArrow(partial(_documents, bases=bases), DOCUMENT)


def decode_block(ids: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The token ids of a block."""
    return np.frombuffer(ids, "<u4")[varbyte.decode(control, data, count)]


def _documents(batches: Iterator[pa.RecordBatch], bases: dict[int, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            x = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            ends = np.cumsum(x["doc_tokens"])
            starts = ends - x["doc_tokens"]
            ids = decode_block(x["ids"], x["control"], x["data"], int(ends[-1]))
            sums = [crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
            first = bases[x["part"]] + x["before"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, pa.int64()) for v in (x["doc_ids"], first + starts, x["doc_tokens"], sums)],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )
