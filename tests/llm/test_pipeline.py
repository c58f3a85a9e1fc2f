"""The corpus pipeline from end to end, on odd and on empty tables.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _run(spark, folder: str, rows: list, labels: list):
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, folder)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    prose = {"en": "the house and garden with that thing by a river", "de": "das haus und der garten mit dem ding am fluss"}
    texts = [(" ".join(rng.choices(words.split(), k=60)), lang) for lang, words in prose.items() for _ in range(30)]
    rows = [(i, text, lang, ("web", None)[i % 2], len(text)) for i, (text, lang) in enumerate(texts)]
    same_id = [(5, rows[40][1] + " noch ein wort", None, "web", None), (None, rows[3][1], "en", "web", 1)]
    return [*rows, *same_id, (90, None, None, None, None), (91, "", "en", "web", 0), (92, "123 !", "en", "web", 5)]


def test_odd_rows(spark, rows, tmp_path):
    pieces = _run(spark, str(tmp_path), rows, [(1, 1, 0), (2, None, None), (None, 1, 1)]).collect()
    assert all(len(np.frombuffer(p["ids"], "<u4")) == p["length"] for p in pieces)
    kept = {p["doc_id"] for p in pieces}
    assert kept and not kept & {90, 91, 92}


def test_every_stage_keeps_unlike_documents_that_share_an_id(spark, rows):
    docs = spark.createDataFrame([rows[0], (0, *rows[35][1:]), rows[0]], DOCUMENTS)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r["text"] for r in left) == sorted([rows[0][1], rows[35][1]])


def test_texts_stay_if_no_language_is_known(spark, rows):
    docs = spark.createDataFrame([(i, t, None, s, n) for i, t, _, s, n in rows], DOCUMENTS)
    assert corpus_pipeline.keep_languages(spark, docs, "").count() == len(rows) - 3


def test_empty_tables(spark, tmp_path):
    assert _run(spark, str(tmp_path), [], []).count() == 0
