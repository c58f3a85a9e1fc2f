"""Toxicity by weak supervision: many unreliable voters stand in for labels.

Each voter looks for one word beginning: insults from a lexicon, and patterns found in labelled rows.  A
generative model of the votes estimates how often each voter fires in toxic and in clean texts, and how
much it repeats what others say.  Its posterior labels then train a linear classifier.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemart.llm.arrays import flatten, mix, only_letters, slices, text_function, words
from telemart.llm.labels import labelled_texts
from telemart.llm.linear import fit_few, sigmoid

#: Texts that the voters and the classifier are fitted on, at most.
SAMPLE = 20_000
#: Patterns taken from labelled rows, at most, the most telling first.
PATTERNS = 500
#: A pattern occurs in so many toxic texts, in this part of them, and this share of the texts with it are toxic.
LEAST_TEXTS, LEAST_PART, LEAST_SHARE = 4, 0.02, 0.9
SHORTEST, LONGEST = 4, 8
#: Votes less correlated than this count as independent.
ALIKE = 0.3

#: Common insults in English, German, French and Spanish.
LEXICON = (
    "idiot moron stupid loser pathetic worthless disgusting trash scum clown imbecile dumbass bastard "
    "arschloch dummkopf abschaum trottel widerlich connard abruti crétin ordure imbécile "
    "estúpido idiota basura escoria asqueroso"
).split()


class Classifier(NamedTuple):
    stems: np.ndarray
    weights: np.ndarray


def _stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first four to eight bytes of every word, and the text that each is in."""
    data, offsets = flatten(texts)
    letters = only_letters(data)
    starts, ends, firsts = words(letters, offsets)
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
    code, found = np.zeros(len(starts), np.uint64), []
    for n in range(1, LONGEST + 1):
        long = ends - starts >= n
        starts, ends, owner, code = starts[long], ends[long], owner[long], code[long]
        code = (code << np.uint64(8)) + letters[starts + n - 1]
        if n >= SHORTEST:
            found.append((mix(code), owner))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def _votes(texts: pa.Array, stems: np.ndarray) -> np.ndarray:
    """A row for each text and a column for each of the sorted ``stems``: 1 where a word begins so."""
    votes = np.zeros((len(texts), len(stems)), np.float32)
    hashes, owner = _stems(texts)
    if len(stems):
        maybe = np.zeros(1 << 16, bool)
        maybe[(stems & np.uint64(0xFFFF)).astype(np.int64)] = True
        near = np.flatnonzero(maybe[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
        at = np.minimum(np.searchsorted(stems, hashes[near]), len(stems) - 1)
        hit = stems[at] == hashes[near]
        votes[owner[near[hit]], at[hit]] = 1
    return votes


def learn(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit on the ``text`` of ``docs`` and ``toxic`` (1 or 0) of ``labels``, which only choose the patterns."""
    sample = labelled_texts(docs, labels, "toxic", SAMPLE)
    counts = sample.select("text", "toxic").mapInArrow(_count_stems, "stem long, toxic long, clean long").groupBy("stem")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    least = max(LEAST_TEXTS, LEAST_PART * sample.where("toxic = 1").count())
    telling = (F.col("toxic") >= least) & (F.col("toxic") >= LEAST_SHARE * (F.col("toxic") + F.col("clean")))
    best = counts.where(telling).orderBy(F.desc(F.col("toxic") - F.col("clean")), "stem").limit(PATTERNS)
    patterns = np.array([r["stem"] for r in best.collect()], np.int64).view(np.uint64)
    lexicon = [_stems(pa.array([word]))[0][-1] for word in LEXICON]  # the longest beginning
    stems = np.unique(np.concatenate((patterns, np.array(lexicon, np.uint64))))
    found = sample.select("text").mapInArrow(partial(_vote_rows, stems=stems), "votes array<int>").toArrow()["votes"]
    votes = np.zeros((len(found), len(stems)), np.float32)
    for row, columns in zip(votes, found.to_pylist(), strict=True):
        row[columns] = 1
    weights = fit_few(votes, label_model(votes), penalty=1e-5)
    return Classifier(stems, weights.astype(np.float32))


def label_model(votes: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The probability that each text is toxic, from its votes alone.

    Expectation maximisation over the hidden labels.  Where voters whose votes are correlated among toxic
    texts fire together, they share one voter's evidence, so that near copies do not count twice.
    """
    if not votes.size:
        return np.zeros(len(votes))
    prior = np.clip(votes.any(1).mean(), 1e-4, 0.5)  # the class balance is taken as given
    votes, place, size = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    toxic = np.where(votes.any(1), 0.9, 0.01)
    for _ in range(rounds):
        bad, good = toxic * size, (1 - toxic) * size
        hit, false = (bad @ votes + 0.1) / (bad.sum() + 1), (good @ votes + 0.01) / (good.sum() + 1)
        # no voter is wrong more often than this, which also keeps the two classes from trading places
        false = np.minimum(false, hit * prior / (1 - prior) * (1 - LEAST_SHARE) / LEAST_SHARE)
        centred = (votes - hit) * np.sqrt(bad)[:, None]
        together = centred.T @ centred
        spread = np.sqrt(np.diag(together)) + 1e-9
        alike = together / np.outer(spread, spread)
        alike = np.where(alike > ALIKE, alike, 0) + np.diag(alike.diagonal() <= ALIKE)
        present = votes / np.maximum(votes @ alike, 1) @ np.log(hit / false)
        absent = (1 - votes) @ (np.log((1 - hit) / (1 - false)) / np.maximum(alike.sum(1), 1))
        toxic = sigmoid(np.log(prior / (1 - prior)) + present + absent)
    return toxic[place]


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 2 << 20):
        hashes, owner = _stems(batch.column("text"))
        label = batch.column("toxic").to_numpy()
        order = np.lexsort((owner, hashes))
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        stems, at = np.unique(hashes[new], return_inverse=True)
        toxic = np.bincount(at, label[owner[new]], len(stems)).astype(np.int64)
        clean = np.bincount(at, minlength=len(stems)) - toxic
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (stems.view(np.int64), toxic, clean)], ["stem", "toxic", "clean"])


def _vote_rows(batches: Iterator[pa.RecordBatch], stems: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 2 << 20):
        rows = [np.flatnonzero(row) for row in _votes(batch.column("text"), stems)]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.int32()))], ["votes"])


def score(text: Column, model: Classifier) -> Column:
    """The probability, from 0 to 1, that a whole text is toxic, in field ``score``.  Null counts as empty."""
    return text_function(partial(_score, model=model), "score double")(text)


def _score(texts: pa.Array, model: Classifier) -> list[np.ndarray]:
    return [sigmoid(_votes(texts, model.stems) @ model.weights[:-1] + model.weights[-1]).astype(np.float64)]
