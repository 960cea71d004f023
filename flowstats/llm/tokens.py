"""Token ids of texts, each distinct word going through the tokenizer once per worker."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from flowstats.llm.words import byte_span_hashes, chunks, text_bytes

#: Words whose ids a worker process remembers (about 60 bytes each); when full, it starts anew.
REMEMBERED_WORDS = 500_000
#: Words that go through the tokenizer at a time; what it returns takes far more memory than their ids.
ENCODED_WORDS = 4096

_encoders: dict[str, "Encoder"] = {}

# Bytes that may belong to white space: ASCII's, and the lead bytes of the characters of Unicode that hold others.
_MAYBE_SPACE = np.zeros(256, bool)
_MAYBE_SPACE[[0x20, *range(0x09, 0x0E), *range(0x1C, 0x20), 0xC2, 0xE1, 0xE2, 0xE3]] = True
_GAP = np.zeros(256, bool)
_GAP[[0x20, 0x0A]] = True


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str):
    """Broadcast a tokenizer file (a few MB), so that executors need no copy of it."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class HashTable:
    """Numbers 0, 1, 2, ... for distinct non-zero 64-bit keys, in numpy arrays."""

    def __init__(self, capacity: int):
        self.mask = np.uint64((1 << (2 * capacity - 1).bit_length()) - 1)
        self.keys = np.zeros(int(self.mask) + 1, np.uint64)
        self.numbers = np.zeros(int(self.mask) + 1, np.int32)
        self.size = 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        out, slot, left = np.full(len(keys), -1, np.int32), keys & self.mask, np.arange(len(keys))
        while len(left):
            there = self.keys[slot]
            hit = there == keys[left]
            out[left[hit]] = self.numbers[slot[hit]]
            on = ~hit & (there != 0)
            left, slot = left[on], (slot[on] + np.uint64(1)) & self.mask
        return out

    def add(self, keys: np.ndarray) -> None:
        """Number new, distinct keys in their order."""
        slot, left = keys & self.mask, np.arange(len(keys))
        while len(left):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = keys[left[free]]
            won = free & (self.keys[slot] == keys[left])
            self.numbers[slot[won]] = self.size + left[won]
            left, slot = left[~won], (slot[~won] + np.uint64(1)) & self.mask
        self.size += len(keys)


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer that adds no prefix space.

    Such a tokenizer never joins the characters on both sides of the place
    before a single space or newline between two words.  Texts are cut there
    and each distinct piece is encoded once and remembered by its 64-bit hash.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self.table = HashTable(REMEMBERED_WORDS)
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(1 << 16, np.uint32)

    def _encode_new(self, texts: list[str]) -> None:
        found = [e.ids for i in range(0, len(texts), ENCODED_WORDS)
                 for e in self.tokenizer.encode_batch_fast(texts[i:i + ENCODED_WORDS], add_special_tokens=False)]
        ends = self.starts[-1] + np.cumsum([len(ids) for ids in found])
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.starts[-1]:ends[-1]] = [i for ids in found for i in ids]
        self.starts = np.concatenate([self.starts, ends])

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The ids of a column of texts, in runs of texts: the first one's number, all
        ids (unsigned 32-bit) and the offsets of the texts' ids.  Nulls are empty."""
        for row, data, offsets in chunks(*text_bytes(column)):
            starts, ends = _pieces(data, offsets)
            keys = byte_span_hashes(data, starts, ends) | np.uint64(1)
            numbers = self.table.find(keys)
            if (numbers < 0).any():
                if self.table.size + len(keys) > REMEMBERED_WORDS and self.table.size:
                    self._forget()
                    numbers[:] = -1
                if len(keys) > REMEMBERED_WORDS:
                    self.table = HashTable(len(keys))
                new, where = np.unique(np.where(numbers < 0, keys, 0), return_index=True)
                new, where = new[new != 0], where[new != 0]
                self._encode_new([data[a:b].tobytes().decode() for a, b in zip(starts[where], ends[where])])
                self.table.add(new)
                numbers = self.table.find(keys)
            begin, count = self.starts[numbers], np.diff(self.starts)[numbers]
            total = np.concatenate([[0], np.cumsum(count)])
            ids = self.ids[np.repeat(begin - total[:-1], count) + np.arange(total[-1])]
            yield row, ids, total[np.searchsorted(starts, offsets)]


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces that the tokenizer treats independently start and end."""
    solid = ~_MAYBE_SPACE[data]
    # A character of several bytes is as solid as its lead byte.
    for back in (1, 2):
        rest = np.flatnonzero((data[back:] & 0xC0) == 0x80) + back
        rest = rest[(data[rest - back] >= 0xC0) & (rest >= back)]
        solid[rest] = solid[rest - back]
    cut = np.zeros(len(data), bool)
    cut[1:-1] = _GAP[data[1:-1]] & solid[:-2] & solid[2:]
    cut[offsets[1:-1] - 1] = False  # a text's last character has no next one
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(data))


def encoder(shared) -> Encoder:
    """This worker process's encoder for a shared tokenizer."""
    definition = shared.value
    key = f"{len(definition)}-{hash(definition)}"
    if key not in _encoders:
        _encoders[key] = Encoder(definition)
    return _encoders[key]
