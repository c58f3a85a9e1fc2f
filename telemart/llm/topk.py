"""Exact search for the vectors with the largest integer inner product, as tiled matrix products."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOP = "query_id long, part int, top array<struct<less: long, vec_id: long>>"


def quantize(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: each component x of ``embedding`` as floor(scale * x).

    Rows without an id, without a vector, or with a null or non-finite component are left out.  Where
    an id repeats, its smallest vector stands for it.
    """
    x = F.col("embedding").cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad)
    whole = F.transform(x, lambda v: F.floor(v * scale))
    return usable.select("vec_id", whole.alias("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 5, query_rows: int = 8192, tile_rows: int = 2048, fan_in: int = 16
) -> DataFrame:
    """The ``k`` best ``vectors`` for each query among them: query_id, rank from 1, vec_id, score.

    Takes integer vectors as ``quantize`` makes them.  Queries and rows are dealt into blocks of about
    ``query_rows`` and ``tile_rows``.  A task multiplies one block by another and keeps k rows for each
    query; the short lists then merge ``fan_in`` at a time.  A query does not find itself, ties go to
    the smaller id, and fewer candidates than k give all of them.  A shorter vector counts as ending
    in zeros.
    """
    counts = vectors.agg(F.count("*").alias("rows"), F.count_if(is_query).alias("queries")).first()
    blocks, tiles = -(-counts["queries"] // query_rows) or 1, -(-counts["rows"] // tile_rows) or 1
    dealt = F.xxhash64("vec_id")
    queries = vectors.where(is_query).select(
        "vec_id", "vector", F.lit(True).alias("asks"), F.pmod(dealt, F.lit(blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"),
    )
    rows = vectors.select(
        "vec_id", "vector", F.lit(False).alias("asks"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.pmod(dealt, F.lit(tiles)).alias("tile"),
    )
    tops = queries.unionByName(rows).groupBy("block", "tile").applyInPandas(_product(k), TOP)
    while tiles > 1:
        tiles = -(-tiles // fan_in)
        merged = F.slice(F.array_sort(F.flatten(F.collect_list("top"))), 1, k)
        tops = tops.groupBy("query_id", F.floor(F.col("part") / fan_in).cast("int").alias("part")).agg(merged.alias("top"))
    return tops.select("query_id", F.posexplode("top").alias("at", "found")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "found.vec_id", (-F.col("found.less")).alias("score")
    )


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def _product(k: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """The k best rows of one tile for each query of one block."""

    def multiply(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        width = int(rows["vector"].map(len).max())
        asks = rows["asks"].to_numpy()
        queries, others = rows[asks], rows[~asks].sort_values("vec_id")
        a, b = _matrix(queries["vector"], width), _matrix(others["vector"], width)
        ids, found = others["vec_id"].to_numpy(), []
        largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(width, 1)
        kind = np.float64 if largest < 2**53 else np.int64 if largest < 2**63 else object  # the first that is exact
        other_side = b.T.astype(kind)
        for first in range(0, len(a) if len(b) else 0, 512):
            part = slice(first, first + 512)
            scores = a[part].astype(kind) @ other_side
            for query, row in zip(queries["vec_id"].to_numpy()[part], scores, strict=True):
                least = np.partition(row, -k - 1)[-k - 1] if kind != object and len(row) > k + 1 else min(row)
                near = np.flatnonzero((row >= least) & (ids != query))
                best = near[np.argsort(-row[near], kind="stable")][:k]
                if len(best):
                    found.append((query, key[1], [{"less": -int(row[i]), "vec_id": int(ids[i])} for i in best]))
        return pd.DataFrame(found, columns=["query_id", "part", "top"])

    return multiply
