"""Mixing sources to target weights by weighted sampling without replacement.

A source whose target is several times its size is taken whole that many times first.  What is left of
the target is filled by documents in order of an exponential key divided by the document's quality
weight, so better documents tend to come first, until the running total of their sizes reaches it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemart.llm.ordering import running_total
from telemart.session import materialize

#: Up to so many sources their table is sent to every task; beyond it, rows and sources are joined by shuffle.
FEW_SOURCES = 10_000


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """From 0.1 for texts full of symbols or shouting to 1 for plain prose."""
    plain = F.length(F.translate(text, "#*$%&|<>!{}[]=_~^\\/@", ""))
    return F.greatest(F.lit(0.1), F.coalesce(F.try_divide(plain, F.length(text)) * 3 - 2, F.lit(0.1)))


def source_targets(sizes: DataFrame, weights: list[int], most: int = 3) -> DataFrame:
    """The words to take from each ``source``, given its ``source_size``.

    Sources in order of their names, null last, get the weights in turn, over and over.  They share the
    words of all sources in these proportions; none gets over ``most`` times its size, and the others
    share the rest by weight.
    """
    named = sizes.withColumn("_last", F.col("source").isNull()).withColumn("_all", F.lit(0))
    ranked = running_total(named, "_all", ["_last", "source"], F.lit(1), "_rank").drop("_last", "_all")
    turn = (F.col("_rank") % len(weights) + 1).cast("int")
    ranked = materialize(ranked.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), turn)))
    total, share, last = ranked.agg(F.sum("source_size")).first()[0] or 0, 0.0, -1.0
    while share > last:  # words for each unit of weight; it only rises, so sources that are full stay so
        full = F.col("source_size") * most < F.col("_weight") * share
        taken, open_weight = ranked.agg(
            F.sum(F.when(full, F.col("source_size") * most)), F.sum(F.when(~full, F.col("_weight")))
        ).first()
        last, share = share, (total - (taken or 0)) / open_weight if open_weight else share
    target = F.least(F.col("_weight") * share, F.col("source_size") * float(most))
    return ranked.select("source", "source_size", target.cast("double").alias("target"))


def mix(docs: DataFrame, weights: list[int], most: int = 3, seed: int = 0) -> DataFrame:
    """For every row of ``docs``, as the struct ``document``: its ``size`` in words, the ``source_size`` and
    ``target`` of its source, and ``copies``: how often the mix takes it, from 0 to ``most`` times.

    Null ``source`` is a source.  Null, empty and blank texts have size 0 and follow the same order.
    Rows equal in ``doc_id`` and ``text`` share their key and so their fate; a source ends as near its
    target as whole documents allow.  The same rows give the same mix, and no rows give none.
    """
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 12) + 0.5) / F.lit(2.0**52)
    key = -F.log(draw) / quality_weight(F.col("text"))
    sized = docs.select(F.struct("*").alias("document"), "source", word_count(F.col("text")).alias("size"), key.alias("key"))
    lean = materialize(sized.select("source", "size", "key"))
    targets = source_targets(lean.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    epochs = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0)))
    targets = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    few = targets.count() <= FEW_SOURCES

    ordered = _with_source(running_total(lean, "source", ["key"], F.col("size"), "before"), targets, few)
    taken = ordered.where((F.col("rest") > 0) & (F.col("before") + F.col("size") / 2 <= F.col("rest")))
    limits = _with_source(targets, taken.groupBy("source").agg(F.max("key").alias("last_key")), few)
    extra = F.coalesce((F.col("key") <= F.col("last_key")).cast("long"), F.lit(0))
    return _with_source(sized, materialize(limits), few).select(
        "document", "size", "source_size", "target", (F.col("epochs") + extra).alias("copies")
    )


def _with_source(rows: DataFrame, sources: DataFrame, few: bool) -> DataFrame:
    """Each row with the columns of its source."""
    named = sources.withColumnRenamed("source", "_source")
    return rows.join(
        F.broadcast(named) if few else named, F.col("source").eqNullSafe(F.col("_source")), "left"
    ).drop("_source")
