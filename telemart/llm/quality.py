"""Quality rules: plain counts for every text, and a classifier of word and character n-grams.

The classifier is a logistic regression on hashed n-gram frequencies, fitted on labelled rows; its
probabilities are calibrated on labelled rows it has not seen.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemart.llm.arrays import IS_SPACE, flatten, mix, span_hashes, sums_per_text, text_function, words
from telemart.llm.labels import labelled_texts
from telemart.llm.linear import calibrate, fit_logistic, sigmoid

#: Labelled rows that the classifier is fitted on, at most.
SAMPLE = 6_000
#: Buckets for each of: words, neighbouring words, and runs of three bytes.
BUCKETS = 1536
#: Texts less likely to be good than this are rejected.
LEAST = 0.5
#: A window of so many words that occurs again marks its words as repeated.
WINDOW = 8
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


class Classifier(NamedTuple):
    weights: np.ndarray
    slope: float
    intercept: float


def count_rules(text: Column) -> Column:
    """A struct of counts over the whole text, all 0 for null: words; code points in words; characters of
    ``#*$%&|<>``; lines with a word that equal an earlier line; and words inside windows of eight words
    that occur more than once in the text."""
    return text_function(_count, COUNTS)(text)


def _count(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = flatten(texts)
    starts, ends, firsts = words(data, offsets)
    return [
        np.diff(firsts),
        sums_per_text(~IS_SPACE[data] & (data & 0xC0 != 0x80), offsets),
        sums_per_text(_SYMBOL[data], offsets),
        _repeated_lines(data, offsets, starts),
        _repeated_words(span_hashes(data, starts, ends), firsts),
    ]


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(offsets[:-1], breaks + 1)
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = ends - ((data[ends - 1] == 10) & (ends > starts))
    full = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[full], ends[full]
    owner = np.searchsorted(offsets, starts, "right") - 1
    _, first = np.unique(span_hashes(data, starts, ends) ^ mix(owner.astype(np.uint64) + np.uint64(1)), return_index=True)
    count = len(offsets) - 1
    return np.bincount(owner, minlength=count) - np.bincount(owner[first], minlength=count)


def _repeated_words(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    count = len(hashes) - WINDOW + 1
    if count <= 0:
        return np.zeros(len(firsts) - 1, np.int64)
    owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    windows = np.zeros(count, np.uint64)
    for i in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + count]
    windows = mix(windows ^ mix(owner[:count].astype(np.uint64) + np.uint64(1)))
    inside = np.flatnonzero(owner[:count] == owner[WINDOW - 1 :])
    ordered = np.sort(windows[inside])
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    edges = np.zeros(len(hashes) + 1, np.int64)
    if len(again):
        at = np.minimum(np.searchsorted(again, windows[inside]), len(again) - 1)
        found = inside[again[at] == windows[inside]]
        edges[found] += 1
        edges[found + WINDOW] -= 1
    return sums_per_text(np.cumsum(edges[:-1]) > 0, firsts)


def frequencies(texts: pa.Array) -> np.ndarray:
    """Square roots of the share that each bucket has of a text's words, word pairs and byte triples."""
    data, offsets = flatten(texts)
    starts, ends, firsts = words(data, offsets)
    hashes = span_hashes(data, starts, ends)
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
    wide = data.astype(np.uint64)
    triples = mix((wide[:-2] << np.uint64(16)) + (wide[1:-1] << np.uint64(8)) + wide[2:])
    return np.concatenate([_shares(hashes, firsts, 1), _shares(pairs, firsts, 2), _shares(triples, offsets, 3)], axis=1)


def _shares(hashes: np.ndarray, offsets: np.ndarray, span: int) -> np.ndarray:
    """``span``: how many neighbours a hash covers; those that reach into the next text do not count."""
    count = len(offsets) - 1
    owner = np.repeat(np.arange(count), np.diff(offsets))
    whole = np.flatnonzero(owner[: len(hashes)] == owner[span - 1 :]) if len(hashes) else np.zeros(0, np.int64)
    cells = owner[whole] * BUCKETS + (hashes[whole] % np.uint64(BUCKETS)).astype(np.int64)
    table = np.bincount(cells, minlength=count * BUCKETS).reshape(count, BUCKETS).astype(np.float32)
    return np.sqrt(table / np.maximum(table.sum(1, keepdims=True), 1))


def learn(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit on the ``text`` of ``docs`` and ``quality`` (1 good, 0 bad) of ``labels``; a third calibrates."""
    rows = labelled_texts(docs, labels, "quality", SAMPLE).orderBy("doc_id").select("text", "quality")
    sample = rows.mapInArrow(_features, "features binary, quality int").toArrow()
    table = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float16).reshape(-1, 3 * BUCKETS)
    labels = sample["quality"].to_numpy().astype(float)
    held = np.arange(len(labels)) % 3 == 2
    weights = fit_logistic(table[~held].astype(np.float32), labels[~held], penalty=1e-4)
    slope, intercept = calibrate(table[held].astype(np.float32) @ weights[:-1] + weights[-1], labels[held])
    return Classifier(weights.astype(np.float32), slope, intercept)


def _features(batches):
    for batch in batches:
        for row in range(0, batch.num_rows, 256):
            part = batch.slice(row, 256)
            rows = [x.tobytes() for x in frequencies(part.column("text")).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), part.column("quality")], ["features", "quality"])


def good_probability(text: Column, model: Classifier) -> Column:
    """The calibrated probability that a text is good, in field ``good``.  Null counts as empty."""
    return text_function(partial(_score, model=model), "good double", max_bytes=1 << 20)(text)


def _score(texts: pa.Array, model: Classifier) -> list[np.ndarray]:
    parts = [frequencies(texts.slice(i, 1024)) @ model.weights[:-1] for i in range(0, len(texts), 1024)]
    return [sigmoid(model.slope * (np.concatenate(parts) + model.weights[-1]) + model.intercept)]


def assess(docs: DataFrame, model: Classifier) -> DataFrame:
    """The counts of every document, ``base_failed`` by plain rules on them, ``good`` from the classifier,
    and ``kept``: neither a rule nor the classifier rejects the text.

    The rules reject texts of under 20 words, so also null and empty ones, and texts with over 30% of
    their words repeated.  Every row is assessed by itself, repeated or not.
    """
    counted = docs.select("doc_id", count_rules(F.col("text")).alias("n"), good_probability(F.col("text"), model).good.alias("good"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        counted.select("doc_id", "n.*", "good")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("good") >= LEAST))
    )
