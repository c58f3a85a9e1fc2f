"""Sequences filled with whole documents: every token once, few gaps.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemart.llm import bin_packing
from telemart.llm.tokens import encoder, read_vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _check_places(places: list[tuple[int, int, int]], length: int) -> None:
    """Pieces (sequence, offset, size) stand end to end in each sequence."""
    filled = defaultdict(list)
    for sequence, offset, size in places:
        filled[sequence].append((offset, size))
    for parts in filled.values():
        end = 0
        for offset, size in sorted(parts):
            assert offset == end
            end += size
        assert end <= length


def test_packed_ids_are_those_of_the_tokenizer(spark, vocabulary):
    rng = random.Random(3)
    texts = [None, "", " ", "One. Two!", *[" ".join(rng.choices("red green blue tree river".split(), k=rng.randint(1, 150))) for _ in range(50)]]
    rows = [(i // 2, t, "clash") for i, t in enumerate([*texts, texts[-1]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    pieces = bin_packing.pack(docs, vocabulary, end_id=1, length=64).collect()
    _check_places([(p["sequence_id"], p["offset"], p["length"]) for p in pieces], 64)
    expected = Counter()
    for doc_id, text, _ in rows:
        ids = [*encoder(vocabulary).ids_of([text or ""])[0], 1]
        expected.update((doc_id, k // 64, k, *ids[k : k + 64]) for k in range(0, len(ids), 64))
    assert expected == Counter((p["doc_id"], p["piece"], p["start"], *np.frombuffer(p["ids"], "<u4").tolist()) for p in pieces)
    assert bin_packing.pack(docs.where(F.lit(False)), vocabulary, end_id=1).count() == 0


def test_each_piece_goes_where_the_sum_of_squares_becomes_least():
    rng = np.random.default_rng(4)
    sizes = rng.integers(1, 21, 300)
    sequences, offsets = bin_packing.fill(sizes, 20)
    _check_places(list(zip(sequences.tolist(), offsets.tolist(), sizes.tolist(), strict=True)), 20)
    gaps: dict[int, int] = {}

    def squares(changed: dict[int, int]) -> int:
        return sum(n * n for gap, n in Counter(changed.values()).items() if gap)

    for size, sequence in zip(sizes.tolist(), sequences.tolist(), strict=True):
        choices = {k: squares(gaps | {k: gap - size}) for k, gap in gaps.items() if gap >= size}
        choices[len(gaps)] = squares(gaps | {len(gaps): 20 - size})
        assert choices[sequence] == min(choices.values())
        gaps[sequence] = gaps.get(sequence, 20) - size


def test_few_tokens_of_padding():
    sizes = np.sort(np.random.default_rng(5).lognormal(6, 1, 5000).astype(int).clip(1, 4096))[::-1]
    sequences, _ = bin_packing.fill(sizes, 4096)
    assert sequences.max() + 1 <= 1.01 * sizes.sum() / 4096 + 1
