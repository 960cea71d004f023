"""Phrases whose words belong together, from exact counts of all phrases in a corpus.

Each task counts phrases in a trie over the numbers that it gives to words.  The
trie is shallow: below its few prefixes lie hash containers, each holding all
phrases of its range of prefixes.  A container that grows too large bursts into
several under longer prefixes.  When a task holds too many phrases, its largest
subtrees leave it whole, as runs sorted by text.  Spark then deals all runs by
ranges of text, so that phrases with the same beginning meet, and adds them up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowstats.llm.tables import written
from flowstats.llm.tokens import HashTable
from flowstats.llm.words import Words, mix, words

#: Phrases in a container before it bursts, and in a task before subtrees leave it.
CONTAINER, HELD = 1 << 15, 2_000_000
#: Distinct words that a task numbers before it starts anew, and words that it looks at together.
VOCABULARY, STRETCH = 1_000_000, 1 << 17
#: Bits of the sieve that keeps long phrases with a rare part from being counted; when it fills up, it only sieves less.
SIEVE_BITS = 1 << 27

# A phrase is its words' numbers (from 1), 21 bits each; a shorter one sorts right before those that it begins.
_BITS = 21
_PREFIXES = [np.uint64((1 << 63) - (1 << shift)) for shift in (2 * _BITS, _BITS, 0)]

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_ENDS_WORD = _ENDS_PIECE.copy()
_ENDS_WORD[[0x20, 0x09]] = True


def _combined(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their counts added up."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


class Container:
    """Counts of the phrases below a range of prefixes, in a hash table."""

    def __init__(self):
        self.table = HashTable(CONTAINER)
        self.phrases = np.zeros(CONTAINER, np.uint64)
        self.counts = np.zeros(CONTAINER, np.int64)

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> bool:
        """Count distinct phrases; False, with nothing changed, if the container would grow too large."""
        hashes = mix(phrases)
        numbers = self.table.find(hashes)
        new = numbers < 0
        size = self.table.size
        if size + new.sum() > CONTAINER:
            return False
        self.table.add(hashes[new])
        self.phrases[size:self.table.size] = phrases[new]
        numbers[new] = np.arange(size, self.table.size)
        self.counts[numbers] += counts
        return True

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        return self.phrases[:self.table.size], self.counts[:self.table.size]


class PhraseTrie:
    """Containers by the first phrase that each may hold."""

    def __init__(self):
        self.lows, self.containers, self.size = np.zeros(1, np.uint64), [Container()], 0

    def add(self, phrases: np.ndarray) -> None:
        """Count phrases, repeats included."""
        phrases, counts = _combined(phrases, np.ones(len(phrases), np.int64))
        bounds = np.append(np.searchsorted(phrases, self.lows), len(phrases))
        full = []
        for i in np.flatnonzero(np.diff(bounds)):
            part = slice(bounds[i], bounds[i + 1])
            before = self.containers[i].table.size
            if self.containers[i].add(phrases[part], counts[part]):
                self.size += self.containers[i].table.size - before
            else:
                full.append((i, phrases[part], counts[part]))
        for i, more, n in reversed(full):
            self._burst(i, more, n)

    def _burst(self, i: int, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Deal a container's phrases and new ones to containers that are half full, at the shortest prefixes that part them."""
        held, n = self.containers[i].entries()
        phrases, counts = _combined(np.concatenate([held, phrases]), np.concatenate([n, counts]))
        self.size += len(phrases) - len(held)
        lows, containers, start = [self.lows[i]], [], 0
        while start < len(phrases):
            end = min(start + CONTAINER // 2, len(phrases))
            if end < len(phrases):
                low = next(phrases[end] & prefix for prefix in _PREFIXES if (phrases[end] & prefix) > phrases[start])
                end = int(np.searchsorted(phrases, low))
                lows.append(low)
            containers.append(Container())
            containers[-1].add(phrases[start:end], counts[start:end])
            start = end
        self.lows = np.concatenate([self.lows[:i], np.array(lows, np.uint64), self.lows[i + 1:]])
        self.containers[i:i + 1] = containers

    def take(self, left: int) -> tuple[np.ndarray, np.ndarray]:
        """Remove the largest subtrees until at most ``left`` phrases remain, and return theirs."""
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for i in sorted(range(len(self.containers)), key=lambda i: -self.containers[i].table.size):
            if self.size <= left:
                break
            found.append(self.containers[i].entries())
            self.size -= len(found[-1][0])
            self.containers[i] = Container()
        if not self.size:
            self.lows, self.containers = np.zeros(1, np.uint64), [Container()]
        return tuple(np.concatenate(x) for x in zip(*found))


class PhraseCounter:
    """A task's trie with the words that its numbers stand for; words of different groups have different numbers."""

    def __init__(self):
        self.trie = PhraseTrie()
        self._forget()

    def _forget(self) -> None:
        self.table = HashTable(VOCABULARY)
        self.texts, self.groups, self.group_numbers = [], [], {}

    def numbers(self, found: Words, hashes: np.ndarray, groups: pa.Array) -> np.ndarray:
        """The number, from 1, of each word; ``groups`` names the group of each text."""
        codes = groups.dictionary_encode()
        own = np.array([self.group_numbers.setdefault(g, len(self.group_numbers)) for g in codes.dictionary.to_pylist()], np.int64)
        group = own[codes.indices.to_numpy()][found.text_of()]
        keys = mix(hashes + group.astype(np.uint64)) | np.uint64(1)
        numbers = self.table.find(keys)
        if (numbers < 0).any():
            new, where = np.unique(np.where(numbers < 0, keys, 0), return_index=True)
            new, where = new[new != 0], where[new != 0]
            self.table.add(new)
            self.texts.append(_texts(found, where))
            self.groups.append(group[where])
            numbers = self.table.find(keys)
        return numbers.astype(np.uint64) + np.uint64(1)

    def run(self, left: int) -> Iterator[pa.RecordBatch]:
        """Phrases that leave the trie, sorted by group and text."""
        phrases, counts = self.trie.take(left)
        if len(phrases):
            texts, groups = pa.chunked_array(self.texts).combine_chunks(), np.concatenate(self.groups)
            names = pa.array(list(self.group_numbers), pa.string())
            order = pc.sort_indices(pa.table({"group": names.take(pa.array(groups)), "text": texts}),
                                    [("group", "ascending"), ("text", "ascending")]).to_numpy()
            rank = np.zeros(len(order) + 1, np.uint64)
            rank[order + 1] = np.arange(1, len(order) + 1)
            parts = [(phrases >> np.uint64(shift) & np.uint64((1 << _BITS) - 1)).astype(np.int64) for shift in (2 * _BITS, _BITS, 0)]
            order_of = rank[parts[0]] << np.uint64(2 * _BITS) | rank[parts[1]] << np.uint64(_BITS) | rank[parts[2]]
            for rows in np.array_split(np.argsort(order_of), len(phrases) // 50_000 + 1):
                pieces = [texts.take(pa.array(p[rows] - 1, mask=p[rows] == 0)) for p in parts if p[rows].any()]
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(groups[parts[0][rows] - 1])),
                     pc.binary_join_element_wise(*pieces, pa.scalar(" "), null_handling="skip"), pa.array(counts[rows])],
                    names=["group", "phrase", "n"])
        if not left:
            self._forget()


def _texts(found: Words, where: np.ndarray) -> pa.Array:
    """The texts of some of the words."""
    size = found.ends[where] - found.starts[where]
    offsets = np.concatenate([[0], np.cumsum(size)])
    data = found.data[np.repeat(found.starts[where] - offsets[:-1], size) + np.arange(offsets[-1])]
    return pa.StringArray.from_buffers(len(where), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _pair_places(hashes: np.ndarray) -> np.ndarray:
    """The place in the sieve of each word with the next one."""
    return (mix(hashes[:-1] * np.uint64(3) + hashes[1:]) % np.uint64(SIEVE_BITS)).astype(np.int64)


def _stretches(found: Words) -> Iterator[tuple[Words, int]]:
    """Cut the words into stretches that end with the next one's first two, and give how many words are a stretch's own."""
    for low in range(0, len(found.starts), STRETCH):
        high = min(low + STRETCH + 2, len(found.starts))
        yield Words(found.row, found.data, found.offsets, found.starts[low:high], found.ends[low:high],
                    np.clip(found.first - low, 0, high - low)), min(STRETCH, high - low)


def _count(batches: Iterator[pa.RecordBatch], sieve) -> Iterator[pa.RecordBatch]:
    """Runs of counts of single words and pairs or, with a sieve, of three words of which both pairs pass it."""
    counter = PhraseCounter()
    for batch in batches:
        for text_run in words(batch.column(1), lower=True, outside=_ENDS_WORD):
            groups = batch.column(0).slice(text_run.row, len(text_run.first) - 1)
            for found, own in _stretches(text_run):
                hashes, text, low = found.hashes(), found.text_of(), found.starts[0]
                piece = np.cumsum(_ENDS_PIECE[found.data[low:found.ends[-1]]], dtype=np.int32)[found.starts - low]
                joined = (text[1:] == text[:-1]) & (piece[1:] == piece[:-1])
                if sieve is None:
                    number = counter.numbers(found, hashes, groups)
                    first = number << np.uint64(2 * _BITS)
                    pairs = (first[:-1] | number[1:] << np.uint64(_BITS))[:own]
                    phrases = np.concatenate([first[:own], pairs[joined[:own]]])
                else:
                    place = _pair_places(hashes)
                    joined &= sieve.value[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1
                    at = np.flatnonzero((joined[1:] & joined[:-1])[:own])
                    used = np.zeros(len(hashes), bool)
                    used[at], used[at + 1], used[at + 2] = True, True, True
                    number = np.zeros(len(hashes), np.uint64)
                    number[used] = counter.numbers(found.only(used), hashes[used], groups)
                    phrases = number[at] << np.uint64(2 * _BITS) | number[at + 1] << np.uint64(_BITS) | number[at + 2]
                counter.trie.add(phrases)
                if counter.trie.size > HELD:
                    yield from counter.run(HELD // 2)
                if counter.table.size > VOCABULARY // 2:
                    yield from counter.run(0)
    yield from counter.run(0)


def _counts(texts: DataFrame, name: str, sieve=None) -> DataFrame:
    """Exact counts per group and phrase, merged from all tasks' runs."""
    runs = written(texts.mapInArrow(partial(_count, sieve=sieve), "group string, phrase string, n long"), name)
    return runs.repartitionByRange("group", "phrase").groupBy("group", "phrase").agg(F.sum("n").alias("n"))


def _sieve(pairs: DataFrame):
    """Share a bitmap of SIEVE_BITS that has a bit for every pair of words; others may share one by chance."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in words(batch.column(0), outside=_ENDS_WORD):
                yield pa.RecordBatch.from_arrays([pa.array(_pair_places(found.hashes())[::2] + 1)], names=["place"])  # from 1

    bits = (pairs.select("phrase").mapInArrow(places, "place long")
            .groupBy(F.bitmap_bucket_number("place").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    sieve = np.zeros((SIEVE_BITS // 8 // 4096, 4096), np.uint8)
    for row in bits.toLocalIterator():
        sieve[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return pairs.sparkSession.sparkContext.broadcast(sieve.ravel())


def count_phrases(texts: DataFrame, group: str, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to three words that occur ``least`` times or more in their group, and each group's number of words.

    Texts (column ``text``) are lower-cased (A-Z) and cut into pieces at line
    ends and ``.,;:!?``; phrases lie within a piece, and overlapping ones count
    each.  A phrase of three words can only be frequent if both pairs in it
    are, so the others are never counted.  Null texts have no words, and a null
    group is called ``und``, undetermined.  Returns
    stored tables (``group``, ``phrase``, ``n``) and (``group``, ``n``).
    """
    texts = texts.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("group"), "text")
    short = written(_counts(texts, "phrase-runs"), "phrase-counts")
    single = F.instr("phrase", " ") == 0
    totals = short.where(single).groupBy("group").agg(F.sum("n").alias("n"))
    frequent = short.where(F.col("n") >= least)
    longer = _counts(texts, "long-phrase-runs", _sieve(frequent.where(~single))).where(F.col("n") >= least)
    return written(frequent.unionByName(longer), "frequent-phrases"), totals


def cut_score() -> Column:
    """a * a / (l * r) in millionths, rounded down; decimals of 14 digits keep the products of counts exact."""
    a, l, r = (F.col(c).cast("decimal(14,0)") for c in "alr")
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)


def collocations(texts: DataFrame, group: str, least: int, top: int, covered: int = 50) -> DataFrame:
    """Per group, the ``top`` phrases of two or three words that hold together most.

    A phrase that occurs a times scores a * a / (l * r) in millionths, rounded
    down, where l and r count its two parts at the cut that scores lowest (of
    equals, the first).  Phrases of under ``least`` occurrences are left out,
    and pairs inside a frequent longer phrase that has ``covered`` percent of
    their occurrences or more.  Ties go to the more frequent phrase, then to the
    first by bytes.  Returns ``<group>``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (the group's words) and ``score``.
    """
    frequent, totals = count_phrases(texts, group, least)
    parts = F.split("phrase", " ")
    found = frequent.select("group", "phrase", F.col("n").alias("a"), parts.alias("words")).where(F.size("words") > 1)
    inner = (found.where(F.size("words") == 3).select("group", "a", F.explode(F.array(*[
        F.array_join(F.slice("words", i, 2), " ") for i in (1, 2)])).alias("phrase"))
        .groupBy("group", "phrase").agg(F.max("a").alias("longer")))
    kept = (found.join(inner, ["group", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))))
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    cuts = kept.select("group", "phrase", "a", "words", cut.alias("k")).select(
        "group", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest"))
    count_of = lambda part, name: frequent.select("group", F.col("phrase").alias(part), F.col("n").alias(name))
    counted = cuts.join(count_of("first", "l"), ["group", "first"]).join(count_of("rest", "r"), ["group", "rest"])
    lowest = (counted.withColumn("score", cut_score()).groupBy("group", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("group", "phrase", "a", "cut.*"))
    order = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "group").select(
        F.col("group").alias(group), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
