"""Placing rows in shards by weighted draws down a tree of regions, racks and shards.

At each level every child draws a number from the row's key, scaled by the child's weight, and the best
draw wins.  A child's draw does not depend on its siblings, so when weights change a row moves only into
a subtree that gained weight or out of one that lost it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemart.llm.ordering import running_total

#: A tree maps the name of each child to its subtree, or to (shard number, weight) at the bottom.
Tree = dict[str, "Tree | tuple[int, float]"]


def even_tree(shards: int, added: int = 0, racks: int = 2, per_rack: int = 2) -> Tree:
    """``shards`` shards of equal weight in racks and regions, filled in order; each added shard stands in
    a region of its own, so that it takes rows from all others and no other shard gains any."""
    tree: Tree = {}
    for shard in range(shards):
        rack, region = shard // per_rack, shard // per_rack // racks
        tree.setdefault(f"region {region}", {}).setdefault(f"rack {rack}", {})[f"shard {shard}"] = (shard, 1.0)
    for shard in range(shards, shards + added):
        tree[f"region of {shard}"] = {f"rack of {shard}": {f"shard {shard}": (shard, 1.0)}}
    return tree


def weight(node: Tree | tuple[int, float]) -> float:
    return node[1] if isinstance(node, tuple) else sum(map(weight, node.values()))


def shard_of(key: Column, node: Tree | tuple[int, float]) -> Column:
    """The shard number for a key.  A null key is a key like any other."""
    if isinstance(node, tuple):
        return F.lit(node[0])
    children = [(name, child) for name, child in node.items() if weight(child) > 0]
    if len(children) == 1:
        return shard_of(key, children[0][1])
    # the smallest of exponential draws with rates w falls to each child in proportion to w
    draws = [-F.log((_bits(key, name) + 0.5) / F.lit(2.0**52)) / F.lit(weight(child)) for name, child in children]
    best = F.array_position(F.array(*draws), F.least(*draws))
    chosen = F.when(best == 1, shard_of(key, children[0][1]))
    for i, (_, child) in enumerate(children[1:], 2):
        chosen = chosen.when(best == i, shard_of(key, child))
    return chosen


def _bits(key: Column, name: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 12)


def place(docs: DataFrame, shards: int) -> DataFrame:
    """Every document's shard among ``shards``, its place there, and its shard if one more is added.

    The shard depends on ``doc_id`` alone, so rows that share an id share a shard.  ``size`` is the
    text's UTF-8 bytes plus 1 and ``text_crc32`` its checksum; a null text counts as empty.  ``slot``
    numbers a shard's rows from 0 in order of id, checksum and size.  No rows give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), even_tree(shards)).alias("shard"),
        shard_of(F.col("doc_id"), even_tree(shards, added=1)).alias("grown_shard"),
    )
    numbered = running_total(placed, "shard", ["doc_id", "text_crc32", "size"], F.lit(1), "slot")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard")
