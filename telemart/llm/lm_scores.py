"""Log probabilities of whole documents: by the context tree, and by plain word frequencies.

Neither the word counts nor the context tree of a large corpus fit a single task.  Documents are dealt into
blocks; each block names its words once, the counts of all blocks are added per word, and every block gets
the totals of its own words.  In the same way it names its codes, contexts with the byte after them, and
gets their chances.  Codes travel as sorted lists, one for each part of the code table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemart.llm import context_tree
from telemart.llm.arrays import LOWER, HashTable, cuts, flatten, mix, runs, span_hashes, sums_per_text, words
from telemart.session import scratch_path

#: Text in a block, in bytes.
BLOCK = 8 << 20
#: The code table has a part for so many blocks, and so many parts more.
SPREAD, LEAST = 16, 8
COUNTS = "block int, word long, n long"
PARTS = "doc_id long, training boolean, n_words long, known_words long, log_counts double, score double, new_words long"


def score(docs: DataFrame, training: Column) -> DataFrame:
    """Scores of every document, learned from the whole texts of those where ``training`` holds.

    Tokens are the words with ASCII letters lower-cased, and an end.  ``base_score`` adds up log10 of
    each token's frequency, one added to every count and one token kept for all unknown ones;
    ``score`` is log10 of the text's probability under the context tree.  A null text counts as empty
    and has its end alone.  Repeated ids are scored row by row; no rows give no rows.
    """
    codes = context_tree.count(docs, training)
    blocks = (codes.agg(F.sum("n")).first()[0] or 0) // BLOCK + 1
    dealt = docs.select(
        "doc_id", "text", training.alias("training"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block")
    )
    counted = dealt.groupBy("block").applyInArrow(_count_words, COUNTS)
    same = Window.partitionBy("word").orderBy("block")
    everywhere = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = counted.select(
        "block", "word", F.sum("n").over(everywhere).alias("n"), (F.row_number().over(same) == 1).alias("first")
    )
    shares = blocks // SPREAD + LEAST
    named = dealt.groupBy("block").applyInArrow(_name_codes(shares), "block int, part int, codes binary")
    chances = context_tree.weigh(codes).mapInArrow(_with_part(shares), "part int, code long, chance double")
    answers = named.groupBy("part").cogroup(chances.groupBy("part")).applyInArrow(_answer, "block int, codes binary, chances binary")
    told = totals.unionByName(answers, allowMissingColumns=True).groupBy("block")
    path = scratch_path(docs.sparkSession, "lm-scores")
    dealt.groupBy("block").cogroup(told).applyInArrow(_score_block, PARTS).write.parquet(path)

    parts = docs.sparkSession.read.parquet(path)
    read = F.col("training")
    seen = parts.agg(
        F.coalesce(F.sum(F.when(read, F.col("n_words") + 1)), F.lit(0)).alias("tokens"),
        F.count_if(read).alias("ends"), F.coalesce(F.sum("new_words"), F.lit(0)).alias("words"),
    ).first()
    distinct = seen["words"] + (seen["ends"] > 0)
    tokens = F.col("n_words") + 1
    base = F.col("log_counts") + float(np.log10(seen["ends"] + 1)) - tokens * float(np.log10(seen["tokens"] + distinct + 1))
    return parts.select(
        "doc_id", "training", tokens.alias("n_tokens"), (F.col("known_words") + int(seen["ends"] > 0)).alias("n_known"),
        F.lit(seen["tokens"]).cast("long").alias("train_tokens"), base.alias("base_score"), "score",
    )


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words, and each text's first."""
    data, offsets = flatten(texts)
    starts, ends, firsts = words(data, offsets)
    return span_hashes(LOWER[data], starts, ends).view(np.int64), firsts


def _count_words(block: pa.Table) -> pa.Table:
    texts, training = block["text"].combine_chunks(), block["training"].to_numpy()
    hashes, taught = [], []
    for start, length in cuts(texts, 2 << 20):
        found, firsts = _words(texts.slice(start, length))
        hashes.append(found)
        taught.append(found[np.repeat(training[start : start + length], np.diff(firsts))])
    ordered = np.sort(np.concatenate(hashes))
    distinct = ordered[runs(ordered)[0]]
    taught = np.sort(np.concatenate(taught))
    starts, counts = runs(taught)
    n = np.zeros(len(distinct), np.int64)
    n[np.searchsorted(distinct, taught[starts])] = counts
    number = pa.array(np.full(len(distinct), block["block"][0].as_py(), np.int32))
    return pa.table({"block": number, "word": distinct, "n": n})


def _part(codes: np.ndarray, parts: int) -> np.ndarray:
    """The part of the code table that holds each code; codes that differ in the last bytes stay together."""
    return (mix(codes.astype(np.uint64) >> np.uint64(16)) % np.uint64(parts)).astype(np.int32)


def _pack(codes: np.ndarray) -> bytes:
    """Sorted codes of 48 bits as steps, first all lowest bytes, then all second ones: they compress well."""
    return np.diff(codes, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    steps = np.zeros((len(packed) // 6, 8), np.uint8)
    steps[:, :6] = np.frombuffer(packed, np.uint8).reshape(6, -1).T
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64)


def _name_codes(parts: int) -> Callable[[pa.Table], pa.Table]:
    def apply(block: pa.Table) -> pa.Table:
        texts, found = block["text"].combine_chunks(), []
        for start, length in cuts(texts, 2 << 20):
            ordered = np.sort(context_tree.stream(texts.slice(start, length))[0])
            found.append(ordered[runs(ordered)[0]])
        ordered = np.sort(np.concatenate(found))
        codes = ordered[runs(ordered)[0]]
        part = _part(codes, parts)
        order = np.argsort(part, kind="stable")
        starts, lengths = runs(part[order])
        packed = [_pack(codes[order[start : start + length]]) for start, length in zip(starts, lengths, strict=True)]
        number = np.full(len(starts), block["block"][0].as_py(), np.int32)
        return pa.table([number, part[order[starts]], pa.array(packed, pa.binary())], ["block", "part", "codes"])

    return apply


def _with_part(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = pa.array(_part(batch.column("code").to_numpy(), parts))
            yield pa.RecordBatch.from_arrays([part, *batch.columns], ["part", "code", "chance"])

    return apply


def _answer(named: pa.Table, known: pa.Table) -> pa.Table:
    """The chances of the codes in each list."""
    known = known.sort_by("code")
    codes, chances = known["code"].to_numpy().astype(np.uint64), known["chance"].to_numpy().astype(np.float32)
    found = [chances[np.searchsorted(codes, _unpack(x.as_py()))].tobytes() for x in named["codes"]]
    return pa.table([named["block"], named["codes"], pa.array(found, pa.binary())], ["block", "codes", "chances"])


def _score_block(block: pa.Table, told: pa.Table) -> pa.Table:
    texts = block["text"].combine_chunks()
    lists, totals = told.filter(told["codes"].is_valid()), told.filter(told["codes"].is_null())
    codes = np.concatenate([_unpack(x.as_py()) for x in lists["codes"]]) + np.uint64(1)
    table = HashTable(1 << int(2 * len(codes)).bit_length())
    chances = np.zeros(len(table.keys), np.float32)
    chances[table.add(codes)] = np.concatenate([np.frombuffer(x.as_py(), np.float32) for x in lists["chances"]])
    order = np.argsort(totals["word"].to_numpy())
    known, counts = totals["word"].to_numpy()[order], totals["n"].to_numpy()[order]
    logs, columns = np.log10(counts + 1.0), []
    for start, length in cuts(texts, 2 << 20):
        part = texts.slice(start, length)
        hashes, firsts = _words(part)
        at = np.searchsorted(known, hashes)
        met, offsets = context_tree.stream(part)
        scores = sums_per_text(chances[table.find(met + np.uint64(1))[0]].astype(np.float64), offsets)
        columns.append((np.diff(firsts), sums_per_text(counts[at] > 0, firsts), sums_per_text(logs[at], firsts), scores))
    n_words, known_words, log_counts, scores = map(np.concatenate, zip(*columns, strict=True))
    new = np.zeros(len(texts), np.int64)  # words that this block is the first to name, told once
    new[0] = np.count_nonzero(totals["first"].to_numpy() & (totals["n"].to_numpy() > 0))
    return pa.table([block["doc_id"], block["training"], n_words, known_words, log_counts, scores, new], [x.split()[0] for x in PARTS.split(", ")])
