"""The last tokens of a partition, and the ids of packed pieces.  All texts are made up for the tests."""

from __future__ import annotations

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from telemart.llm import mixing, packing
from telemart.llm.tokens import encoder, read_vocabulary


def test_unpadded_lengths_cost_nothing_but_their_cuts():
    places = np.arange(0, 25)
    free = np.zeros(25)
    assert packing.choose_cuts(places, free, 100, [16, 8]) in ([16, 24], [8, 24])
    dear = np.full(25, 90.0)
    dear[-1] = 0
    assert packing.choose_cuts(places, dear, 100, [16, 8]) == [24]
    assert packing.choose_cuts(places, free, 100) == [24]


def test_ids_of_the_pieces_make_up_the_documents(spark):
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [None, "", "The tree stands by the river. " * 40, "One, two."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    parts, lengths = defaultdict(dict), defaultdict(int)
    for p in packing.pack(docs, vocabulary, end_id=2, length=128, with_ids=True).collect():
        assert p["ids_crc32"] == crc32(p["ids"]) and len(p["ids"]) == 4 * p["length"]
        parts[p["doc_id"]][p["start"]] = np.frombuffer(p["ids"], "<u4").tolist()
        lengths[p["sequence_id"]] += p["length"]
    for doc_id, text in enumerate(texts):
        assert sum((ids for _, ids in sorted(parts[doc_id].items())), []) == [*encoder(vocabulary).ids_of([text or ""])[0], 2]
    assert max(lengths.values()) <= 128


def test_blank_documents_of_a_full_source_are_taken_no_more_than_allowed(spark):
    rows = [(0, "a", " "), (1, "a", "one two"), *[(i, "b", "word " * 50) for i in range(2, 6)]]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, text string"), [5, 1])
    assert mixed.agg(F.max("copies")).first()[0] == 3
