"""A byte-level language model by context-tree weighting.

A byte is coded as eight binary decisions.  Each decision has a tree of contexts, the bytes before it up
to DEPTH back, and each context keeps a Krichevsky-Trofimov estimate from its counts.  Weighting mixes the
estimates of all depths by how well each would have coded the training texts.

Every context that occurs is kept, so the tree grows with the corpus and no task holds it whole.  Contexts
that end in the same ROOT bytes form a subtree, and subtrees are weighed in groups.  Only the contexts of
up to ROOT bytes, which are few in any corpus, come together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemart.llm.arrays import LOWER, flatten, runs, slices
from telemart.session import materialize

DEPTH, ROOT = 5, 2
#: Codes in a group of subtrees, on average.
GROUP = 1 << 14
#: Ends a text; this byte does not occur in UTF-8.
END = 0xFF


def stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts and for their ends, the byte with the DEPTH before it as one integer;
    and where each text begins.  ASCII letters are lower-cased."""
    data, offsets = flatten(texts)
    wide = np.insert(LOWER[data], np.repeat(offsets[1:], DEPTH), END)
    wide = np.concatenate((np.full(DEPTH, END, np.uint8), wide)).astype(np.uint64)
    codes = np.zeros(len(wide) - DEPTH, np.uint64)
    for back in range(DEPTH, -1, -1):
        codes = (codes << np.uint64(8)) + wide[DEPTH - back : len(wide) - back]
    # after an end, the further end marks are only context
    sizes = np.diff(offsets)
    keep = np.ones(len(codes), bool)
    ends = np.cumsum(sizes + DEPTH)
    for i in range(1, DEPTH):
        keep[ends - i] = False
    return codes[keep], np.concatenate(([0], np.cumsum(sizes + 1)))


def count(docs: DataFrame, training: Column) -> DataFrame:
    """How often each code occurs in the whole ``text`` of ``docs``, as ``n``, and in those where ``training``
    holds, as ``taught``.  A null text counts as empty."""
    counted = docs.select("text", F.coalesce(training, F.lit(False)).alias("training"))
    counted = counted.mapInArrow(_count, "code long, n long, taught long")
    return materialize(counted.groupBy("code").agg(F.sum("n").alias("n"), F.sum("taught").alias("taught")))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known, totals = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in slices(batches, "text"):
        codes, offsets = stream(batch.column("text"))
        training = batch.column("training").to_numpy(zero_copy_only=False).astype(np.uint64)
        ordered = np.sort((codes << np.uint64(1)) + np.repeat(training, np.diff(offsets)))
        starts, counts = runs(ordered)
        known, at = np.unique(np.concatenate((known, ordered[starts])), return_inverse=True)
        totals = np.bincount(at, np.concatenate((totals, counts)), len(known)).astype(np.int64)
    known = known.astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(known >> 1), pa.array(totals), pa.array(totals * (known & 1))], ["code", "n", "taught"])


def weigh(counted: DataFrame) -> DataFrame:
    """For every code, log10 of the ``chance`` of its last byte after the bytes before it.

    ``counted`` has each code once.  Codes that are not ``taught`` get a chance from the contexts that are.
    """
    groups = counted.count() // GROUP + 1
    ends = F.col("code").bitwiseAND(F.lit((1 << 8 * (ROOT + 1)) - 256))
    grouped = counted.select("code", "taught", F.pmod(F.xxhash64(ends), F.lit(groups)).alias("group")).groupBy("group")
    roots = grouped.applyInArrow(_weigh_roots, "node long, zeros double, ones double, weighted double").toArrow()
    return grouped.applyInArrow(_weigh_codes(_trunk(roots)), "code long, chance double")


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shifted, product = x + 6, x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    series = 1 / (12 * shifted) - 1 / (360 * shifted**3) + 1 / (1260 * shifted**5)
    return (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * np.log(2 * np.pi) + series - np.log(product)


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


class Level(NamedTuple):
    """All contexts of one length, each with the decisions taken so far for the next byte."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weighted: np.ndarray  # log of how well a context and all longer ones code what follows them
    stop: np.ndarray  # the weight of a context's own estimate against those of longer ones
    up: np.ndarray  # the place of the shorter context in its level


def _nodes(codes: np.ndarray, k: int) -> np.ndarray:
    """The context and the first ``k`` bits of the next byte, led by a 1, as one integer."""
    return (codes >> 8 << 8) + (1 << k) + ((codes & 0xFF) >> 8 - k)


def _shorten(nodes: np.ndarray, depth: int) -> np.ndarray:
    return nodes & (1 << 8 * (depth + 1)) - 1


def _climb(level: Level, depth: int, least: int) -> list[Level]:
    """The levels from ``least`` to ``depth``, of which the last is given."""
    levels = [level]
    for d in range(depth - 1, least - 1, -1):
        below = levels[0]
        nodes, up = np.unique(_shorten(below.nodes, d), return_inverse=True)
        zeros, ones, split = (np.bincount(up, x, len(nodes)) for x in (below.zeros, below.ones, below.weighted))
        own = _estimate(zeros, ones)
        weighted = np.logaddexp(own, split) - np.log(2)
        levels[0] = below._replace(up=up)
        levels.insert(0, Level(nodes, zeros, ones, weighted, np.exp(own - np.log(2) - weighted), up[:0]))
    return levels


def _subtrees(codes: np.ndarray, counts: np.ndarray, k: int) -> list[Level]:
    """The levels from ROOT to DEPTH for the decision on bit ``k``."""
    nodes, at = np.unique(_nodes(codes, k), return_inverse=True)
    ones = np.bincount(at, counts * (codes >> 7 - k & 1), len(nodes))
    zeros = np.bincount(at, counts, len(nodes)) - ones
    return _climb(Level(nodes, zeros, ones, _estimate(zeros, ones), np.ones(len(nodes)), at[:0]), DEPTH, ROOT)


Chances = list[tuple[np.ndarray, np.ndarray]]


def _descend(levels: list[Level], mixed: np.ndarray, left: np.ndarray) -> tuple[Chances, np.ndarray, np.ndarray]:
    """The nodes of each level with the chance of a 1 where a path ends at them; and what the last level
    hands on.  ``mixed`` is what shorter contexts contribute, and ``left`` the weight left for longer ones."""
    chances: Chances = []
    for level in levels:
        if chances:
            mixed, left = mixed[level.up], left[level.up]
        chance = (level.ones + 0.5) / (level.zeros + level.ones + 1)
        chances.append((level.nodes, mixed + left * chance))
        mixed, left = mixed + left * level.stop * chance, left * (1 - level.stop)
    return chances, mixed, left


class Trunk(NamedTuple):
    """The contexts shorter than ROOT, and what they hand on to each root of a subtree."""

    chances: Chances
    roots: np.ndarray
    mixed: np.ndarray
    left: np.ndarray


def _taught(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    codes, counts = group["code"].to_numpy(), group["taught"].to_numpy()
    return codes[counts > 0], counts[counts > 0]


def _weigh_roots(group: pa.Table) -> pa.Table:
    roots = [_subtrees(*_taught(group), k)[0] for k in range(8)]
    columns = [np.concatenate(x) for x in list(zip(*roots, strict=True))[:4]]
    return pa.table(columns, ["node", "zeros", "ones", "weighted"])


def _trunk(roots: pa.Table) -> Trunk:
    roots = roots.sort_by("node")
    nodes, zeros, ones, weighted = (roots[name].to_numpy() for name in ("node", "zeros", "ones", "weighted"))
    *levels, last = _climb(Level(nodes, zeros, ones, weighted, np.ones(len(nodes)), nodes[:0]), ROOT, 0)
    chances, mixed, left = _descend(levels, np.zeros(len(levels[0].nodes)), np.ones(len(levels[0].nodes)))
    return Trunk(chances, nodes, mixed[last.up], left[last.up])


def _weigh_codes(trunk: Trunk) -> Callable[[pa.Table], pa.Table]:
    def apply(group: pa.Table) -> pa.Table:
        codes, total = group["code"].to_numpy(), np.zeros(len(group))
        for k in range(8):
            levels = _subtrees(*_taught(group), k)
            at = np.searchsorted(trunk.roots, levels[0].nodes)
            one = _ones(_nodes(codes, k), trunk.chances + _descend(levels, trunk.mixed[at], trunk.left[at])[0])
            total += np.log10(np.where(codes >> 7 - k & 1, one, 1 - one))
        return pa.table([codes, total], ["code", "chance"])

    return apply


def _ones(nodes: np.ndarray, chances: Chances) -> np.ndarray:
    """The chance of a 1 at the longest known context of each node."""
    one, left = np.full(len(nodes), 0.5), np.arange(len(nodes))
    for depth in range(DEPTH, -1, -1):
        known, chance = chances[depth]
        if len(known):
            keys = _shorten(nodes[left], depth)
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            found = known[at] == keys
            one[left[found]] = chance[at[found]]
            left = left[~found]
    return one
