"""Connected components of links between ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemart.session import materialize

#: Up to so many links (8 MB) go to one task, which joins them at once.  More are joined by shuffles alone.
FEW = 500_000


def components(links: DataFrame, few: int = FEW) -> DataFrame:
    """``node`` and ``component``, the smallest id it reaches, for every node but those smallest ones.

    ``links`` has columns ``a`` and ``b``.  If they are more than ``few``, each round links every node's
    larger neighbours, then its smaller ones, to the smallest of them, until each component is one star;
    that takes few rounds even for long chains.  A node with very many links is aggregated before the shuffle.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    stars, last = materialize(stars), None
    if stars.count() <= few:
        return materialize(stars.coalesce(1).mapInArrow(_join, "node long, component long"))
    while last != (state := tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(20,0)"))).first())):
        last = state
        both = stars.union(stars.select("component", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("component"))
        larger = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), "component").distinct()
        least = larger.groupBy("node").agg(F.min("component").alias("least"))
        smaller = larger.join(least, "node").where("component <> least").select("component", "least")
        stars = materialize(smaller.union(least).toDF("node", "component").distinct())
    return stars


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All components of one task's links: each round hangs trees of nodes on smaller ones and flattens them."""
    tables = [np.stack((batch.column(0).to_numpy(), batch.column(1).to_numpy())) for batch in batches]
    ids, ends = np.unique(np.concatenate([np.zeros((2, 0), np.int64), *tables], axis=1), return_inverse=True)
    a, b = ends.reshape(2, -1)
    root = np.arange(len(ids))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    moved = np.flatnonzero(root != np.arange(len(ids)))
    yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["node", "component"])
