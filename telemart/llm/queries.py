"""The corpus operators over the tables of one folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemart.llm import bin_packing, language, lm_scores, mixing, near_dup, packing, quality, shard_tree, token_files, topk, toxicity
from telemart.llm.tokens import read_vocabulary
from telemart.session import scratch_path

VOCABULARY = "word_bpe_49k.json"
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _vocabulary() -> str:
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tokenised corpus and read every document's ids back from its files."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, _vocabulary(), END_ID)
    return token_files.read_token_files(spark, path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among eight, and where it goes if a ninth is added."""
    return shard_tree.place(_table(spark, folder, "documents"), shards=8)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = topk.quantize(_table(spark, folder, "embeddings"))
    return topk.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2 and 1 in turn."""
    mixed = mixing.mix(_table(spark, folder, "documents"), weights=[5, 2, 1])
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("document.doc_id", "size", "source_size", "target", taken, "document.source", "copies")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 4096 tokens."""
    return packing.pack(_table(spark, folder, "documents"), _vocabulary(), END_ID)


def filled_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, whole where they fit, in as few sequences of 4096 tokens as possible."""
    pieces = bin_packing.cut(_table(spark, folder, "documents"), _vocabulary(), end_id=1)
    lean = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return bin_packing.place(lean)


def _remainder(divisor: int) -> Column:
    """Splits rows by the checksum of their id: learning skips one remainder, which tests then use."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % divisor


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document, with a classifier fitted on the labelled ones."""
    docs = _table(spark, folder, "documents")
    return quality.assess(docs, quality.learn(docs, _table(spark, folder, "labels")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    profiles = language.learn(docs.where(_remainder(4) != 2))
    found = docs.select("doc_id", (_remainder(4) == 2).alias("held_out"), language.identify(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    model = toxicity.learn(docs, _table(spark, folder, "labels").where(_remainder(5) != 0))
    scored = docs.select("doc_id", (_remainder(5) == 0).alias("held_out"), toxicity.score(F.col("text"), model).score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability, learned from six sevenths of them."""
    scored = lm_scores.score(_table(spark, folder, "documents"), _remainder(7) != 2)
    return scored.withColumn("held_out", ~F.col("training")).drop("training")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_dup.find(_table(spark, folder, "documents"), width=2)
