"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, from Parquet, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemart.llm import language, mixing, near_dup, packing, toxicity
from telemart.llm.tokens import read_vocabulary
from telemart.session import scratch_path

#: Texts at least this likely to be toxic go.
TOXIC = 0.5
#: Texts whose n-grams resemble no language even this much go; prose has twice as much.
LEAST_LIKE = 0.25
#: Near-duplicates share four fifths of their runs of so many words.
SHINGLE = 5
SOURCE_WEIGHTS = [5, 2, 1]
VOCABULARY, END_ID = "word_bpe_49k.json", 2


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier, fitted on the labelled ones, does not reject."""
    model = toxicity.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity.score(F.col("text"), model).score < TOXIC)


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that occur; texts that are null or have no letter go.

    If no document names its language, none can be told from another, and every text with a letter stays.
    """
    profiles = language.learn(docs)
    if not profiles.names:
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    found = language.identify(F.col("text"), profiles)
    return docs.where((found.lang != language.UNKNOWN) & (found.score >= LEAST_LIKE))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near-duplicates; the ids of documents play no part."""
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    found = near_dup.find(numbered.select(F.col("_row").alias("doc_id"), "text"), SHINGLE)
    copies = found.where("NOT kept").select(F.col("doc_id").alias("_row"))
    return numbered.join(copies, "_row", "left_anti").drop("_row")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mixing.mix(docs, SOURCE_WEIGHTS)
    return mixed.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of training sequences of 4096 tokens, with their token ids."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return packing.pack(docs, vocabulary, END_ID, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
