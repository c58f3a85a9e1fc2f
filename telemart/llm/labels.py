"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemart.session import materialize


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id``, whole ``text`` and ``label`` (1 or 0) of up to ``rows`` labelled documents, those whose
    ids have the smallest hashes.

    The labels are chosen before the texts are read, so only they are sent around.  Null labels and ids
    are left out; of texts or labels that share an id, the smallest counts.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    chosen = known.groupBy("doc_id").agg(F.min(label).cast("int").alias(label)).orderBy(F.xxhash64("doc_id")).limit(rows)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return materialize(found.groupBy("doc_id").agg(F.min("text").alias("text"), F.min(label).alias(label)))
