"""Token ids of whole texts with a vocabulary of the ``tokenizers`` library.

A vocabulary whose pre-tokenizer drops white space encodes each word alone, so a text's ids are its
words' ids end to end.  Words repeat, so each is encoded once and remembered by a 64-bit hash.  For
every other vocabulary the texts are encoded whole.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from telemart.llm.arrays import LOWER, HashTable, flatten, span_hashes, take_spans, words

#: Slots of the table of remembered words; it starts afresh when half full.
SLOTS = 1 << 20
_MARK = np.isin(np.arange(256), np.frombuffer(b".,!?;:", np.uint8))
_PLAIN = np.isin(np.arange(256), np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyz", np.uint8))
_LATIN = re.compile("[a-zß-öø-ÿ]+")
#: Byte-level vocabularies write printable bytes as themselves and the others from code point 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def read_vocabulary(path: str) -> str:
    """The vocabulary file as text, which is sent to the tasks: they need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@functools.lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


class Encoder:
    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        parts = ["one", "two", ".", "three", ",", "été"]
        whole, *alone = self.ids_of(["One two.\nthree, ÉtÉ", *parts])
        self.by_word = whole == [i for ids in alone for i in ids]
        self.bare = all(self._bare(x) == ids for x, ids in zip(parts, alone, strict=True) if x.isalpha())
        self._forget()

    def _forget(self) -> None:
        self.table = HashTable(SLOTS)
        self.places = np.zeros(SLOTS, np.uint32)
        self.sizes = np.zeros(SLOTS, np.uint32)
        self.used, self.ids = 0, np.zeros(1 << 16, np.uint32)

    def ids_of(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text, encoded whole."""
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _bare(self, word: str) -> list[int]:
        """The ids of a lower-case word of Latin letters, which no normalization changes."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_CHARS)
        return [x.id for x in self.tokenizer.model.tokenize(word)]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and the offset where each text begins."""
        if self.by_word:
            ids, counts = self._encode_words(*flatten(texts))
        else:
            each = self.ids_of(texts.fill_null("").to_pylist())
            counts = np.fromiter(map(len, each), np.int64, len(each))
            ids = np.fromiter((i for x in each for i in x), np.uint32, int(counts.sum()))
        ends = np.cumsum(counts)
        return np.insert(ids, ends, np.uint32(end_id)), np.concatenate(([0], ends + np.arange(1, len(ends) + 1)))

    def _encode_words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends, firsts = words(data, offsets)
        folded = LOWER[data]
        # "<" may open a special token, which is spelled exactly
        for i in np.unique(np.searchsorted(starts, np.flatnonzero(data == ord("<")), "right") - 1):
            folded[starts[i] : ends[i]] = data[starts[i] : ends[i]]
        cores, cut = _closing_marks(folded, starts, ends)
        places, sizes = self._find(
            folded, np.insert(starts, cut + 1, cores[cut]), np.insert(cores, cut + 1, ends[cut])
        )
        before = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        return take_spans(self.ids, places, sizes), np.diff(before[firsts + np.searchsorted(cut, firsts)])

    def _find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each span lie in ``self.ids``, and how many they are."""
        hashes = np.maximum(span_hashes(data, starts, ends), np.uint64(1))
        slots, absent = self.table.find(hashes)
        if len(absent):
            new, first = np.unique(hashes[absent], return_index=True)
            if not self.table.has_room(len(new)):
                self._forget()
                new, first = np.unique(hashes, return_index=True)
                absent = np.arange(len(hashes))
            self._learn(new, [data[starts[i] : ends[i]].tobytes().decode(errors="replace") for i in absent[first]])
            slots, _ = self.table.find(hashes)
        return self.places[slots].astype(np.int64), self.sizes[slots].astype(np.int64)

    def _learn(self, hashes: np.ndarray, spans: list[str]) -> None:
        each, rest = {}, []
        for i, word in enumerate(spans):
            if self.bare and _LATIN.fullmatch(lower := word.lower()):
                each[i] = self._bare(lower)
            else:
                rest.append(i)
        each |= zip(rest, self.ids_of([spans[i] for i in rest]), strict=True)
        sizes = np.array([len(each[i]) for i in range(len(spans))], np.int64)
        ids = np.fromiter((x for i in range(len(spans)) for x in each[i]), np.uint32, int(sizes.sum()))
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate((self.ids[: self.used], np.zeros(self.used + 2 * len(ids), np.uint32)))
        self.ids[self.used : self.used + len(ids)] = ids
        slots = self.table.add(hashes)
        self.places[slots], self.sizes[slots] = self.used + np.cumsum(sizes) - sizes, sizes
        self.used += len(ids)


def _closing_marks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word ends without its closing marks, and which words have any.  Marks count only
    after a plain letter or digit: there they are a run of their own for the vocabulary."""
    cores = ends.copy()
    left = np.flatnonzero(_MARK[data[ends - 1]])
    while len(left):
        cores[left] -= 1
        left = left[cores[left] > starts[left]]
        left = left[_MARK[data[cores[left] - 1]]]
    cores = np.where(cores > starts, cores, ends)
    cut = np.flatnonzero(cores < ends)
    last, lead = data[cores[cut] - 1], data[np.maximum(cores[cut] - 2, starts[cut])]
    plain = _PLAIN[last] | ((lead == 0xC3) & (last >= 0x80) & (last != 0x97) & (last != 0xB7))
    cores[cut[~plain]] = ends[cut[~plain]]
    return cores, cut[plain]
