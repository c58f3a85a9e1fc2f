"""Language identification by rank order of character n-grams.

A language's profile lists its most frequent n-grams of up to three bytes inside words.  A text goes to
the language whose profile orders the text's own most frequent n-grams most alike: the distance adds up
how far each n-gram is out of place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemart.llm.arrays import flatten, only_letters, runs, slices, text_function

UNKNOWN = "und"
#: Length of a language's profile and of a text's.
PROFILE, TOP = 400, 300

class Profiles(NamedTuple):
    """Languages by name; known n-grams in order; each language's rank of each n-gram and of unknown ones."""

    names: list[str]
    grams: np.ndarray
    ranks: np.ndarray


def _grams(texts: pa.Array) -> np.ndarray:
    """All n-grams as text index * 2**26 + length * 2**24 + bytes, sorted."""
    data, offsets = flatten(texts)
    letters = only_letters(data)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64) << np.uint64(26), np.diff(offsets))
    wide, blank, found = letters.astype(np.uint64), letters == 32, []
    for n in (1, 2, 3):
        count = len(data) - n + 1
        if count <= 0:
            break
        code = sum(wide[i : i + count] << np.uint64(8 * (n - 1 - i)) for i in range(n)) + np.uint64(n << 24)
        whole = owner[:count] == owner[n - 1 :]
        # blanks stand only before or after the letters of a word
        whole &= ~blank[:count] if n == 1 else ~(blank[:-1] & blank[1:]) if n == 2 else ~blank[1:-1]
        found.append((owner[:count] + code)[whole])
    return np.sort(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def learn(docs: DataFrame) -> Profiles:
    """Profiles of every ``lang`` of ``docs`` from all their whole texts; null languages teach nothing."""
    counted = docs.where(F.col("lang").isNotNull()).select("lang", "text").mapInArrow(_counts, "lang string, gram long, n long")
    totals = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = totals.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < PROFILE).toPandas()
    names = sorted(top["lang"].unique())
    grams = np.unique(top["gram"].to_numpy(np.uint64))
    ranks = np.full((len(names), len(grams) + 1), PROFILE, np.int32)
    ranks[[names.index(x) for x in top["lang"]], np.searchsorted(grams, top["gram"].to_numpy(np.uint64))] = top["rank"]
    return Profiles(names, grams, ranks)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in slices(batches, "text", 1 << 20):
        for lang in batch.column("lang").unique().to_pylist():
            texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
            grams = np.sort(_grams(texts) & np.uint64((1 << 26) - 1))
            starts, counts = runs(grams)
            known, n = totals.get(lang, (grams[:0], counts[:0]))
            both, at = np.unique(np.concatenate((known, grams[starts])), return_inverse=True)
            totals[lang] = both, np.bincount(at, np.concatenate((n, counts)), len(both)).astype(np.int64)
    for lang, (grams, n) in totals.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n)), pa.array(grams.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])


def identify(text: Column, profiles: Profiles) -> Column:
    """A struct of ``lang``, the closest language, and ``score``, from 0 to 1 for texts whose n-grams
    all keep their places.

    A text that is null or has no letter is ``und`` with score 0, as is every text if no language was
    learned.  Equally close languages go by name.
    """
    return text_function(partial(_closest, profiles=profiles), "lang string, score double")(text)


def _closest(texts: pa.Array, profiles: Profiles) -> list:
    names, known, ranks = profiles
    grams = _grams(texts)
    starts, counts = runs(grams)
    owner, code = grams[starts] >> np.uint64(26), grams[starts] & np.uint64((1 << 26) - 1)
    rare = np.uint64((1 << 24) - 1) - np.minimum(counts, (1 << 24) - 1).astype(np.uint64)
    order = np.sort((owner << np.uint64(50)) + (rare << np.uint64(26)) + code)
    first = np.searchsorted(order, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(50))
    sizes = np.diff(first)
    rank = np.arange(len(order)) - np.repeat(first[:-1], sizes)
    order, rank = order[rank < TOP], rank[rank < TOP]
    code = order & np.uint64((1 << 26) - 1)
    at = np.minimum(np.searchsorted(known, code), max(len(known) - 1, 0))
    if len(known):
        at = np.where(known[at] == code, at, len(known))
    sizes = np.minimum(sizes, TOP)
    ends = np.concatenate(([0], np.cumsum(sizes)))
    distances = np.zeros((max(len(names), 1), len(texts)))
    for row, places in zip(distances, ranks, strict=False):
        off = np.where(places[at] < PROFILE, np.abs(places[at] - rank), PROFILE)
        total = np.concatenate(([0], np.cumsum(off)))
        row[:] = total[ends[1:]] - total[ends[:-1]]
    best = distances.argmin(0)
    score = 1 - distances.min(0) / np.maximum(sizes * PROFILE, 1)
    lettered = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False) & (len(names) > 0)
    return [[names[i] if ok else UNKNOWN for i, ok in zip(best, lettered, strict=True)], np.where(lettered, np.clip(score, 0, 1), 0.0)]
