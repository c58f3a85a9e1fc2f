"""Runs of repeated words against a search of all periods.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemart.llm import periodic

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(12, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((start, end - start, period) for (start, end), period in found.items()), key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    out = [None, "", " \n", "one", "go " * 11, "go " * 12, "a b c d e f " * 2, "a b c d e f " * 2 + "a", "é ß\x1c " * 9, "x\ty\nx y\r" * 40]
    for _ in range(150):
        words = rng.choices("abcdefgh"[: rng.choice([1, 2, 3, 8])], k=rng.randint(1, 300))
        first = rng.randrange(len(words))
        period = rng.randint(1, len(words) // 2 + 1)
        for i in range(first, len(words) if rng.random() < 0.6 else first):
            words[i] = words[first + (i - first) % period]
        words[rng.randrange(len(words))] = "odd"
        out.append(rng.choice([" ", "\n", " \t "]).join(words))
    return out


def test_runs_equal_those_of_a_search_over_all_periods(spark, texts):
    docs = spark.createDataFrame([(i // 2, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = sorted((r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic.collapse(docs.repartition(3)).collect())
    expected = []
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = runs_of(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected.append((i // 2, len(words), runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert found == sorted(expected)
    assert periodic.collapse(docs.where(F.lit(False))).count() == 0


def test_blocks_larger_than_the_largest_are_found_in_several_windows(monkeypatch):
    monkeypatch.setattr(periodic, "LARGEST_BLOCK", 8)
    rng = np.random.default_rng(2)
    for period in (5, 40, 70, 149):
        part = rng.integers(1, 2**60, period).astype(np.uint64)
        words = np.concatenate((rng.integers(1, 2**60, 7).astype(np.uint64), np.resize(part, 2 * period + 11)))
        assert periodic.find_runs(words, np.array([0, len(words)])) == {0: [(7, len(words), period)]}


def test_transforms_are_exact_at_every_size():
    rng = np.random.default_rng(1)
    for size in (16, 64, 128, 4096, 8192):
        x = rng.integers(0, periodic.PRIME, (size, 2)).astype(float)
        back = periodic.restore(periodic.transform(x.copy()))
        assert not np.any((back.astype(np.int64) - x.astype(np.int64) * size) % periodic.PRIME)
