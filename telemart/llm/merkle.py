"""A manifest of digests that proves every row of a table, and versions of it for rows that were changed.

The rows of each source are the leaves of a tree, in order of their ids: each three neighbouring nodes
have a parent, whose digest covers theirs.  The tops of all sources are the leaves of one more tree, whose
top is the manifest's root.  A changed leaf makes a new version of the tree, which copies the nodes above
that leaf and shares all others.  Tasks hold aligned blocks of some levels: a version copies its nodes
inside its block first, then goes on through the blocks above.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemart.llm.ordering import running_total
from telemart.session import materialize

CHILDREN = 3
#: Levels of a block: 6561 leaves.
HEIGHT = 8

_NODE = "tree long, place long, nodes long, above array<struct<left: string, right: string>>, top string"
_ABOVE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def row_digest(*columns: Column) -> Column:
    """The digest of a row: each value as its UTF-8 length, a colon and itself; null as a dash."""
    texts = [x.cast("string") for x in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def build(leaves: list[str], height: int) -> list[list[str]]:
    """The levels of a tree, from its leaves up."""
    levels = [leaves]
    for _ in range(height):
        below = levels[-1]
        levels.append([digest("".join(below[i : i + CHILDREN])) for i in range(0, len(below), CHILDREN)])
    return levels


def siblings(levels: list[list[str]], place: int) -> Iterator[tuple[str, str]]:
    """What stands left and right of a leaf's ancestors among the children of each parent, from the leaf up."""
    for level in levels[:-1]:
        first = place - place % CHILDREN
        yield "".join(level[first:place]), "".join(level[place + 1 : first + CHILDREN])
        place //= CHILDREN


def copy_path(shared: list[tuple[str, str]], leaf: str) -> str:
    """The top of the version that has ``leaf`` in that place; ``shared`` are the siblings of its new nodes."""
    return reduce(lambda node, beside: digest(beside[0] + node + beside[1]), shared, leaf)


def levels_above(nodes: int, most: int) -> int:
    """Levels above so many nodes up to a single one, or ``most``."""
    return next((n for n in range(most) if CHILDREN**n >= nodes), most)


def prove(rows: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Place ``rows`` in a manifest and check the digests that are ``presented`` for them against it.

    Takes doc_id, source, ``leaf`` (the row's digest when the manifest was made) and ``presented`` (its
    digest now).  Returns doc_id, leaf, the ``subroot`` of its source, the ``root``, the ``proof`` (its
    siblings' digests from the leaf up, end to end), and ``folded_root``, the root of the version with the
    presented leaf: it equals the root if the row is unchanged.

    A null source is a source, and comes first.  Rows with the same id follow each other by digest, a null
    id first; equal rows are leaves of their own.  No rows give no rows.  A task holds ``height`` levels of
    the tree, which changes no digest.
    """
    block = CHILDREN**height
    lean = rows.select("doc_id", "source", "leaf", "presented")
    placed = materialize(running_total(lean, "source", ["doc_id", "leaf", "presented"], F.lit(1), "place"))
    sources = placed.groupBy("source").agg(F.count("*").alias("nodes")).select(
        F.lit(0).alias("all"), F.col("source").isNotNull().alias("named"), F.col("source").alias("name"), "nodes"
    )
    sources = materialize(running_total(sources, "all", ["named", "name"], F.lit(1), "tree"))
    size = sources.agg(F.max("nodes").alias("longest"), F.count("*").alias("trees")).first()
    trees = sources.select("name", F.col("tree").cast("long").alias("tree"), "nodes")
    leaves = placed.join(trees, F.col("source").eqNullSafe(F.col("name"))).select(
        "tree", F.floor(F.col("place") / block).alias("block"), "place", "nodes", "doc_id", "leaf", "presented"
    )

    tops = leaves.groupBy("tree", "block").applyInArrow(lambda x: _block_top(x, height), "tree long, place long, nodes long, top string")
    inner = _climb(materialize(tops), -(-(size["longest"] or 0) // block), height)
    subroots = inner.where("place = 0").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(size["trees"]).cast("long").alias("nodes"), "top")
    outer = _climb(subroots, size["trees"], height).select(F.col("place").alias("tree"), F.col("above").alias("beyond"), F.col("top").alias("root"))
    upper = inner.join(outer, "tree").select(
        "tree", F.col("place").alias("block"), F.concat("above", "beyond").alias("above"), F.col("top").alias("subroot"), "root"
    )
    return leaves.groupBy("tree", "block").cogroup(upper.groupBy("tree", "block")).applyInArrow(
        lambda x, above: _versions(x, above, height), "doc_id long, leaf string, subroot string, root string, proof string, folded_root string"
    )


def _climb(nodes: DataFrame, most: int, height: int) -> DataFrame:
    """For each node of every tree: the siblings ``above`` it up to the top of its tree, and that ``top``.

    Takes tree, place, nodes (how many the tree has at this level) and their digests as ``top``; ``most`` is
    the largest number of nodes.
    """
    size = CHILDREN**height
    block = F.floor(F.col("place") / size)
    paths = nodes.groupBy("tree", block.alias("block")).applyInArrow(lambda x: _block_paths(x, height), _NODE)
    if most <= size:
        return paths.select("tree", "place", "above", "top")
    paths = materialize(paths)
    tops = paths.where(F.col("place") % size == 0).select("tree", block.alias("place"), F.ceil(F.col("nodes") / size).alias("nodes"), "top")
    higher = _climb(tops, -(-most // size), height).select("tree", F.col("place").alias("block"), F.col("above").alias("beyond"), F.col("top").alias("summit"))
    joined = paths.withColumn("block", block).join(higher, ["tree", "block"])
    return joined.select("tree", "place", F.concat("above", "beyond").alias("above"), F.col("summit").alias("top"))


def _levels(rows: pa.Table, column: str, height: int) -> list[list[str]]:
    return build(rows[column].to_pylist(), levels_above(rows["nodes"][0].as_py(), height))


def _block_top(rows: pa.Table, height: int) -> pa.Table:
    rows = rows.sort_by("place")
    nodes = -(-rows["nodes"][0].as_py() // CHILDREN**height)
    return pa.table({"tree": rows["tree"][:1], "place": rows["block"][:1], "nodes": [nodes], "top": _levels(rows, "leaf", height)[-1]})


def _block_paths(rows: pa.Table, height: int) -> pa.Table:
    rows = rows.sort_by("place")
    levels = _levels(rows, "top", height)
    above = [[{"left": left, "right": right} for left, right in siblings(levels, i)] for i in range(len(rows))]
    return pa.table({
        "tree": rows["tree"], "place": rows["place"], "nodes": rows["nodes"],
        "above": pa.array(above, _ABOVE), "top": levels[-1] * len(rows),
    })


def _versions(rows: pa.Table, upper: pa.Table, height: int) -> pa.Table:
    """The version of every presented leaf of one block, carried on through the blocks above."""
    rows = rows.sort_by("place")
    levels = _levels(rows, "leaf", height)
    above = [(x["left"], x["right"]) for x in upper["above"][0].as_py()]
    proofs, tops = [], []
    for i, leaf in enumerate(rows["presented"].to_pylist()):
        shared = [*siblings(levels, i), *above]
        proofs.append("".join(left + right for left, right in shared))
        tops.append(copy_path(shared, leaf))
    same = {name: upper[name].to_pylist() * len(rows) for name in ("subroot", "root")}
    return pa.table({"doc_id": rows["doc_id"], "leaf": rows["leaf"], **same, "proof": proofs, "folded_root": tops})
