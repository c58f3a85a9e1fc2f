"""The manifest against a tree built in one piece, with blocks so small that it has many of them."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from telemart.llm import merkle

SCHEMA = "doc_id long, source string, text string, place string"


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash("".join(levels[-1][i : i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def _beside(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    out = []
    for level in levels[:-1]:
        first = place // 3 * 3
        out.append(("".join(level[first:place]), "".join(level[place + 1 : first + 3])))
        place //= 3
    return out


def test_manifest_equals_a_tree_built_in_one_piece(spark):
    sources = ["web"] * 60 + ["Web"] * 9 + ["ähnlich"] * 4 + [None] * 3 + ["", "z", "y", "x", "w", "v", "u"]
    rows = [(i * 7 % 83, source, None if i % 9 == 0 else f"text {i}\n", "clash") for i, source in enumerate(sources)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    leaf = merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    now = merkle.row_digest(F.col("doc_id"), F.col("source"), F.when(F.col("doc_id") % 2 == 0, F.col("text")).otherwise(F.trim("text", F.lit("\n"))))
    found = {r["doc_id"]: r for r in merkle.prove(docs.select("doc_id", "source", leaf.alias("leaf"), now.alias("presented")), height=1).collect()}
    assert len(found) == len(rows)

    def digest(*values) -> str:
        return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    by_source = defaultdict(list)
    for doc_id, source, text, _ in sorted(rows, key=lambda r: r[0]):
        by_source[source].append((doc_id, text))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _levels([digest(i, s, t) for i, t in by_source[s]]) for s in order}
    summit = _levels([trees[s][-1][0] for s in order])
    for k, source in enumerate(order):
        for place, (doc_id, text) in enumerate(by_source[source]):
            beside = _beside(trees[source], place) + _beside(summit, k)
            node = digest(doc_id, source, text if doc_id % 2 == 0 or text is None else text.strip("\n"))
            for left, right in beside:
                node = _hash(left + node + right)
            expected = (doc_id, trees[source][0][place], trees[source][-1][0], summit[-1][0], "".join(a + b for a, b in beside), node)
            assert tuple(found[doc_id]) == expected
            assert (node == summit[-1][0]) == (doc_id % 2 == 0 or text is None)


def test_odd_tables(spark):
    repeated = spark.createDataFrame([(None, "a", "x", "x"), (1, "a", "x", "x"), (1, "a", "x", "x")], "doc_id long, source string, leaf string, presented string")
    found = merkle.prove(repeated).collect()
    assert len(found) == 3 and all(r["folded_root"] == r["root"] == _hash("xxx") for r in found)
    alone = merkle.prove(repeated.limit(1)).first()
    assert (alone["root"], alone["proof"]) == ("x", "")
    assert merkle.prove(repeated.where("false")).count() == 0
