"""Corpus operators against brute force and exact round trips, on small tables with odd rows.

All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from telemart.llm import arrays, context_tree, language, lm_scores, mixing, near_dup, packing, quality, shard_tree
from telemart.llm import token_files, topk, toxicity, varbyte
from telemart.llm.components import components
from telemart.llm.tokens import encoder, read_vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string"


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeo", k=rng.randint(2, 6))) for _ in range(300)]
    texts = [None, "", " \n\t", "Once", "one, TWO. three!!", "<|endoftext|> <|ENDOFTEXT|>.", "É(x)., ..", "a\x1cb\x85c 12,345.6 don't"]
    texts += [" ".join(rng.choices(vocabulary, k=rng.randint(5, 200))) for _ in range(60)]
    texts += [texts[-1], texts[-1].upper(), texts[-2] + " more", " ".join(rng.choices(vocabulary, k=9000)), "same words here " * 30]
    rows = [(i * 3, text, "de" if i % 2 else None, ("a", "b", None)[i % 3], "clash") for i, text in enumerate(texts)]
    return [*rows, rows[20], rows[20]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_variable_length_integers_survive_the_round_trip():
    for values in ([], [0], [255, 256, 65535, 65536, 2**24, 2**32 - 1], list(range(0, 70000, 7))):
        assert varbyte.decode(*varbyte.encode(np.array(values, np.uint32)), len(values)).tolist() == values


def test_words_and_their_hashes():
    texts = ["", "a", " b\x0bc ", "ab", None, "x y"]
    data, offsets = arrays.flatten(pa.array(texts))
    starts, ends, firsts = arrays.words(data, offsets)
    assert [data[a:b].tobytes().decode() for a, b in zip(starts, ends)] == ["a", "b", "c", "ab", "x", "y"]
    assert np.diff(firsts).tolist() == [0, 1, 2, 1, 0, 2]
    assert len(set(arrays.span_hashes(data, starts, ends).tolist())) == 6


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, rows, vocabulary, tmp_path):
    token_files.write_token_files(docs, f"{tmp_path}/files", vocabulary, end_id=2)
    found = sorted(map(tuple, token_files.read_token_files(spark, f"{tmp_path}/files").collect()))
    whole, start, expected = encoder(vocabulary), 0, []
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = [*whole.ids_of([text or ""])[0], 2]
        expected.append((doc_id, start, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == sorted(expected)


def test_packed_pieces_cover_every_token_once(docs, rows, vocabulary):
    pieces = packing.pack(docs, vocabulary, end_id=2, length=256).collect()
    filled = defaultdict(list)
    for p in pieces:
        filled[p["sequence_id"]].append((p["offset"], p["length"]))
    for parts in filled.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    counts = Counter({i: len(encoder(vocabulary).ids_of([t or ""])[0]) + 1 for i, t, *_ in rows})
    copies = Counter(r[0] for r in rows)
    total = Counter()
    for p in pieces:
        total[p["doc_id"]] += p["length"]
    assert total == Counter({i: n * copies[i] for i, n in counts.items()})


def test_cuts_cost_no_more_than_any_other_choice():
    rng = random.Random(1)
    for _ in range(50):
        places = [0, *sorted(rng.sample(range(1, 40), 12)), 40]
        if max(np.diff(places)) > 15:
            continue
        costs = [0, *[rng.randint(0, 9) for _ in places[2:]], 0]
        best = {0: 0}
        for j in range(1, len(places)):
            best[j] = min(best[i] + 15 - places[j] + places[i] + costs[j] for i in range(j) if places[j] - places[i] <= 15)
        cuts = [0, *packing.choose_cuts(np.array(places), np.array(costs), 15)]
        paid = sum(15 - b + a + costs[places.index(b)] for a, b in zip(cuts, cuts[1:]))
        assert paid == best[len(places) - 1]


def test_one_more_shard_takes_rows_only_into_itself(docs, rows):
    placed = shard_tree.place(docs, 8).collect()
    assert len(placed) == len(rows)
    assert all(r["grown_shard"] in (r["shard"], 8) for r in placed)
    for shard in range(8):
        slots = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    table = [(i, rng.integers(-3, 4, 6).astype(float).tolist()) for i in range(120)]
    odd = [(200, None), (201, [1.0, None]), (202, [float("nan")]), (None, [1.0])]
    vectors = topk.quantize(spark.createDataFrame([*table, *odd], "vec_id long, embedding array<double>"), 1)
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in topk.top_k(vectors, F.col("vec_id") % 10 == 0, tile_rows=9, query_rows=5, fan_in=3).collect()}
    for q, x in table[::10]:
        best = sorted((-int(np.dot(x, y)), i) for i, y in table if i != q)[:5]
        assert [found[q, k + 1] for k in range(5)] == [(i, -less) for less, i in best]


def test_sources_reach_their_targets(docs, rows):
    mixed = mixing.mix(docs, [5, 2, 1]).select("document.*", F.col("size").alias("words"), "target", "copies").toPandas()
    assert len(mixed) == len(rows)
    assert mixed["target"].groupby(mixed["source"].fillna("~")).first().sum() == pytest.approx(mixed["words"].sum())
    assert mixed["copies"].between(0, 3).all()
    for _, part in mixed.groupby("source", dropna=False):
        taken = (part["copies"] * part["words"]).sum()
        assert abs(taken - part["target"].iloc[0]) <= part["words"].max()  # whole documents come no nearer


def test_counts_over_whole_texts(docs, rows):
    found = {r["doc_id"]: tuple(r["n"]) for r in docs.select("doc_id", quality.count_rules(F.col("text")).alias("n")).collect()}
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        again = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        symbols = sum((text or "").count(c) for c in "#*$%&|<>")
        assert found[doc_id] == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again))


def test_languages_of_unseen_texts(spark):
    lines = {"en": "the house and the garden with that thing", "de": "das haus und der garten mit dem ding"}
    taught = spark.createDataFrame([(v, k) for k, v in lines.items()] + [("x", None)], "text string, lang string")
    profiles = language.learn(taught)
    texts = ["THE thing in the garden", "und das ding im garten", "123 !", None, ""]
    asked = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    assert [r[0] for r in asked.select(language.identify(F.col("text"), profiles).lang).collect()] == ["en", "de", "und", "und", "und"]


def test_toxic_texts_are_told_apart(spark):
    rng = random.Random(2)
    plain = [" ".join(rng.choices("river stone cloud window bread letter".split(), k=12)) for _ in range(60)]
    table = [(i, t + (" blorgish" if i % 5 == 0 else ""), int(i % 5 == 0)) for i, t in enumerate(plain)]
    docs = spark.createDataFrame([*table, (99, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.learn(docs, docs.select("doc_id", "toxic"))
    scored = docs.select("toxic", toxicity.score(F.col("text"), model).score.alias("score")).collect()
    assert all((r["score"] >= 0.5) == bool(r["toxic"]) for r in scored)


def test_base_scores_and_proper_chances(docs, rows):
    scored = lm_scores.score(docs, F.col("doc_id") % 2 == 0).collect()
    tokens = [(r[0], [*WORD.findall(_lower(r[1] or "")), None]) for r in rows]
    counts = Counter(t for i, ts in tokens if i % 2 == 0 for t in ts)
    total, distinct = sum(counts.values()), len(counts)
    expected = {i: sum(np.log10((counts[t] + 1) / (total + distinct + 1)) for t in ts) for i, ts in tokens}
    assert len(scored) == len(rows)
    for r in scored:
        assert r["base_score"] == pytest.approx(expected[r["doc_id"]])
        assert r["train_tokens"] == total and r["score"] < 0
    contexts = (0, 0x6162636465, 0xFFFFFFFFFF)
    asked = docs.sparkSession.createDataFrame([((c << 8) + b, 0, 0) for c in contexts for b in range(256)], "code long, n long, taught long")
    both = context_tree.count(docs, F.lit(True)).union(asked).groupBy("code").agg(F.sum("taught").alias("taught"))
    chances = {r["code"]: 10 ** r["chance"] for r in context_tree.weigh(both).collect()}
    for context in contexts:
        assert sum(chances[(context << 8) + b] for b in range(256)) == pytest.approx(1, abs=1e-4)


def test_rare_contexts_count_in_a_large_corpus(spark):
    rng = random.Random(4)
    common = [(i, "".join(rng.choices("abcde ", k=60_000))) for i in range(10)]
    rare = [(10 + i, "qzxwvk") for i in range(4)]
    docs = spark.createDataFrame([*common, *rare], "doc_id long, text string")
    scored = {r["doc_id"]: r["score"] for r in lm_scores.score(docs, F.col("doc_id") != 13).collect()}
    assert scored[13] > -15  # three in 600,000 at the first byte; the others follow from it


def test_a_group_that_hangs_together_by_one_text(spark):
    rng = random.Random(3)
    centre = [f"w{i}" for i in range(200)]
    texts = [(1000, " ".join(centre))]
    for doc_id in range(300):  # each is similar to the centre, but not to the others
        words = list(centre)
        for at in rng.sample(range(1, 199, 2), 9):
            words[at] = f"x{doc_id}-{at}"
        texts.append((doc_id, " ".join(words)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert {r["component_id"] for r in near_dup.find(docs).collect()} == {0}
    apart = near_dup.find(docs.where("doc_id < 1000")).collect()
    assert all(r["kept"] for r in apart) and len(apart) == 300


def test_near_duplicates_equal_brute_force(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall(_lower(text or ""))
        sets[doc_id] = set(zip(words, words[1:])) if len(words) > 1 else set(words)
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = near_dup.find(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), group[r["doc_id"]])
        assert r["kept"] == (r["doc_id"] == r["component_id"])


def test_small_bands_of_several_tasks_are_compared_in_full(spark):
    words = [f"w{i}" for i in range(100)]
    table = [(0, "something else"), (1, " ".join(words)), (2, " ".join([*words, "more"]))]
    docs = spark.createDataFrame(table, "doc_id long, text string")
    signed = docs.mapInArrow(lambda batches: near_dup.sign(batches, 2), near_dup.SIGNATURE)
    members = spark.createDataFrame([(i, 7, i) for i in range(3)], "id long, band long, component long")
    apart = spark.createDataFrame([], "a long, b long, component_a long, component_b long")
    links = near_dup._link_rest(members, apart, signed.select(F.col("doc_id").alias("id"), "n_shingles", "sketch"), docs, 2)
    assert [{*r} for r in links.collect()] == [{1, 2}]


def test_the_pipeline_keeps_texts_that_differ_in_every_twentieth_word(spark):
    words = [f"w{i}" for i in range(200)]
    other = [f"x{i}" if i % 20 == 10 else word for i, word in enumerate(words)]
    near = [*words[:-1], "end"]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate((words, other, near))], "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {0, 1}
    assert {r["component_id"] for r in near_dup.find(docs, 2).collect()} == {0}


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    for few in (1000, 10):
        assert {tuple(r) for r in components(links, few).collect()} == {(i, 0) for i in range(1, 200)}
    assert components(links.where("a < 0")).count() == 0


def test_empty_tables(spark, docs, vocabulary, tmp_path):
    none = docs.where("doc_id < 0")
    token_files.write_token_files(none, f"{tmp_path}/none", vocabulary, end_id=2)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0
    assert packing.pack(none, vocabulary, 2).count() == 0
    assert shard_tree.place(none, 8).count() == 0
    assert mixing.mix(none, [5, 2, 1]).count() == 0
    assert near_dup.find(none).count() == 0
    assert lm_scores.score(none, F.lit(True)).count() == 0
    labels = none.select("doc_id", F.lit(1).alias("toxic"), F.lit(1).alias("quality"))
    assert none.select(toxicity.score(F.col("text"), toxicity.learn(none, labels))).count() == 0
    assert quality.assess(none, quality.learn(none, labels)).count() == 0
    assert none.select(language.identify(F.col("text"), language.learn(none))).count() == 0
    assert topk.top_k(topk.quantize(spark.createDataFrame([], "vec_id long, embedding array<double>")), F.col("vec_id") % 2 == 0).count() == 0
