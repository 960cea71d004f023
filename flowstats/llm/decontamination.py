"""Find benchmark items inside documents, by SimHash over item-sized windows.

Every run of as many words as an item has is a window with a 64-bit SimHash of
its words.  A window and an item within RADIUS bits agree, in one of four
blocks of 16 bits, up to a quarter of them; the items are filed under all such
neighbours of their blocks, so every fingerprint within the radius is found.
Candidates then have to share enough word shingles with the item, each weighing
more the fewer items have it.

Window sizes form a ladder with steps of about a quarter.  An item is filed
with its first and its last run of the next lower size, so a document that
holds the item as it is has a window with the very same fingerprint.  A
document may also begin or end within an item.  For these, runs of a smaller
size are filed, so close to each other that any part of the item which is
similar enough holds one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowstats.llm.words import span_hashes, words

#: Differing bits within which windows become candidates, and the share of weight they must have in common.
RADIUS, SIMILARITY = 11, 0.8
SHINGLE = 5
_ONES = np.uint64(0x0101010101010101)


def ladder(largest: int) -> list[int]:
    """Window sizes up to ``largest``, each about a quarter above the last."""
    sizes = [1]
    while sizes[-1] < largest:
        sizes.append(max(sizes[-1] + 1, sizes[-1] * 5 // 4))
    return sizes


class WindowPrints:
    """SimHashes of all windows over a run of word hashes.

    Bit k of all words is summed in a lane of a 64-bit number, 8 bits wide for
    windows of up to 255 words and 16 or 32 for longer ones.  Differences of
    running sums give every window's counts, whatever overflows in between.
    """

    def __init__(self, hashes: np.ndarray):
        self.hashes, self.sums = hashes, {}

    def _running(self, width: int) -> list[np.ndarray]:
        if width not in self.sums:
            one = np.uint64(sum(1 << lane for lane in range(0, 64, width)))
            self.sums[width] = []
            for k in range(width):
                total = np.zeros(len(self.hashes) + 1, np.uint64)
                np.cumsum((self.hashes >> np.uint64(k)) & one, out=total[1:])
                self.sums[width].append(total)
        return self.sums[width]

    def of_size(self, size: int) -> np.ndarray:
        """The fingerprint of the window that starts at each word; a bit is 1 if over half of the words have it."""
        width = 8 if size < 256 else 16 if size < 1 << 16 else 32
        lanes = range(0, 64, width)
        top = np.uint64(sum(1 << (lane + width - 1) for lane in lanes))
        # With this added, a lane's top bit tells whether its count exceeds half; no lane overflows.
        add = np.uint64(sum(((1 << (width - 1)) - 1 - size // 2) << lane for lane in lanes))
        out = np.zeros(max(0, len(self.hashes) - size + 1), np.uint64)
        over = np.empty_like(out)
        for total in self._running(width):
            np.subtract(total[size:], total[:len(out)], out=over)
            over += add
            over &= top
            out >>= np.uint64(1)
            out |= over
        return out


@dataclass
class Items:
    """The benchmark as it goes to the tasks: a few hundred bytes an item."""

    ids: list
    sizes: np.ndarray  # words
    shingles: list[dict[int, float]]  # each with its weight
    filed: dict[int, list[tuple[int, int, int]]]  # by window size: fingerprint, item, where it starts in the item
    parts: dict[int, list[tuple[int, int, int]]]  # likewise, for documents that begin or end within an item


def _shingles(hashes: np.ndarray) -> np.ndarray:
    size = min(SHINGLE, len(hashes))
    at = np.arange(len(hashes) - size + 1)
    return span_hashes(hashes, at, at + size)


def _runs_of_parts(n_words: int, weights: list[float], steps: np.ndarray) -> tuple[int, list[int]]:
    """A window size and the places of runs, one of which lies in every part that is similar enough to the item."""
    enough = np.searchsorted(np.cumsum(sorted(weights, reverse=True)), SIMILARITY * sum(weights) - 1e-6) + 1
    least = int(enough) + min(SHINGLE, n_words) - 1  # no text with fewer words has enough of the shingles
    if least >= n_words:
        return 0, []
    # One size below the largest that fits, so that a few runs do.
    size = int(steps[max(0, np.searchsorted(steps, least, "right") - 2)])
    apart, last = least - size + 1, n_words - size
    return size, [*range(0, last, apart), last]


def prepare(items: list[tuple[object, str]]) -> Items:
    """Fingerprint items and weigh their shingles; items without words are left out."""
    ids, runs = [], []
    for part in words(pa.array([text for _, text in items], pa.string()), lower=True):
        hashes = part.hashes()
        for k in range(len(part.first) - 1):
            own = hashes[part.first[k]:part.first[k + 1]]
            if len(own):
                ids.append(items[part.row + k][0])
                runs.append(own)
    sets = [set(_shingles(run).tolist()) for run in runs]
    items_with: dict[int, int] = {}
    for shingles in sets:
        for shingle in shingles:
            items_with[shingle] = items_with.get(shingle, 0) + 1
    weight = {s: 1 + float(np.log(len(runs) / n)) for s, n in items_with.items()}
    filed: dict[int, list[tuple[int, int, int]]] = {}
    parts: dict[int, list[tuple[int, int, int]]] = {}
    steps = np.array(ladder(max(map(len, runs), default=1)))
    for item, run in enumerate(runs):
        size = int(steps[np.searchsorted(steps, len(run), "right") - 1])
        windows = WindowPrints(run)
        for into, size, places in ((filed, size, {0, len(run) - size}),
                                   (parts, *_runs_of_parts(len(run), [weight[s] for s in sets[item]], steps))):
            if places:
                prints = windows.of_size(size)
                into.setdefault(size, []).extend((int(prints[at]), item, at) for at in places)
    return Items(ids, np.array([len(r) for r in runs], int), [{s: weight[s] for s in sorted(x)} for x in sets],
                 filed, parts)


class BlockIndex:
    """Fingerprints of one window size, filed by their blocks' neighbours (about 2 kB a fingerprint)."""

    def __init__(self, entries: list[tuple[int, int, int]]):
        self.prints = np.array([p for p, _, _ in entries], np.uint64)
        self.item, self.at = (np.array([e[i] for e in entries], np.int64) for i in (1, 2))
        flips = np.array([0] + [sum(1 << b for b in bits) for n in range(1, RADIUS // 4 + 1)
                                for bits in combinations(range(16), n)])
        self.blocks = []  # of each: whether a value has entries, where they begin, the entries
        for k in range(4):
            values = (self.prints >> np.uint64(16 * k)).astype(np.int64) & 0xFFFF
            near = (values[:, None] ^ flips).ravel()
            order = np.argsort(near, kind="stable")
            begin = np.searchsorted(near[order], np.arange((1 << 16) + 1))
            self.blocks.append((np.diff(begin) > 0, begin, (order // len(flips)).astype(np.int32)))

    def search(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place, entry) within the radius, each once."""
        found = []
        for k, (filled, begin, entries) in enumerate(self.blocks):
            values = prints.astype("<u8", copy=False).view("<u2")[k::4]
            place = np.flatnonzero(filled[values])
            value = values[place].astype(np.int64)
            count = begin[value + 1] - begin[value]
            entry = entries[np.repeat(begin[value] - np.cumsum(count) + count, count) + np.arange(count.sum())]
            place = np.repeat(place, count)
            near = np.bitwise_count(prints[place] ^ self.prints[entry]) <= RADIUS
            found.append(place[near] * len(self.prints) + entry[near])
        return np.divmod(np.unique(np.concatenate(found)), len(self.prints))


class KnownShingles:
    """Tells windows that cannot be similar enough to an item from how many of their shingles any item has."""

    def __init__(self, items: Items):
        known = np.array([s for shingles in items.shingles for s in shingles], np.uint64)
        self.mask = np.uint64((1 << max(16, (16 * len(known)).bit_length())) - 1)
        self.table = np.zeros(int(self.mask) + 1, bool)  # by the hash's low bits: never misses one
        self.table[known & self.mask] = True
        self.sizes = items.sizes
        self.least = np.array([SIMILARITY * sum(s.values()) / max(s.values()) for s in items.shingles]) - 1e-6

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Running number of known shingles."""
        at = np.arange(max(0, len(hashes) - SHINGLE + 1))
        return np.concatenate([[0], np.cumsum(self.table[span_hashes(hashes, at, at + SHINGLE) & self.mask])])

    def may_match(self, counts: np.ndarray, item: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        short = (end - begin < SHINGLE) | (self.sizes[item] < SHINGLE)
        return short | (counts[np.where(short, 0, end - SHINGLE + 1)] - counts[np.where(short, 0, begin)] >= self.least[item])


def _similarity(window: np.ndarray, shingles: dict[int, float]) -> float:
    """Weight of the shared shingles over that of all; a shingle that no item has weighs as much as the rarest."""
    own = set(_shingles(window).tolist())
    shared = sum(shingles[s] for s in own & shingles.keys())
    total = sum(shingles.values())
    rest = (len(own) - len(own & shingles.keys())) * max(shingles.values())
    return shared / (total + rest)


def find_items(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id") -> DataFrame:
    """Places in whole documents that hold a benchmark item, or nearly so.

    Returns the document's id, the item's id, ``start`` and ``n_words`` of the
    best window and its ``similarity``, SIMILARITY or more, once per document
    and item.  A window has as many words as the item, or fewer where the
    document begins or ends within it.  Words are compared with A-Z as a-z.  Items and documents
    without words never match; an item in several copies is reported for each.
    The benchmark goes to every task, so it must fit in memory.
    """
    spark = docs.sparkSession
    items = prepare([(row[0], row[1]) for row in benchmark.select(item_column, F.col(text_column).cast("string")).collect()])
    shared = spark.sparkContext.broadcast(items)
    kinds = {f.name: f.dataType.simpleString() for f in [*benchmark.schema, *docs.schema]}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        indexes = {size: BlockIndex(entries) for size, entries in items.filed.items()}
        part_indexes = {size: BlockIndex(entries) for size, entries in items.parts.items()}
        # How far from a document's begin and end a run can start if the item reaches beyond.
        reach = {size: (index.at.max(), (items.sizes[index.item] - index.at).max()) for size, index in part_indexes.items()}
        known = KnownShingles(items)
        for batch in batches:
            rows = []
            for part in words(batch.column(1), lower=True):
                hashes, text = part.hashes(), part.text_of()
                prints, counts = WindowPrints(hashes), known.counts(hashes)
                best: dict[tuple[int, int], tuple[float, int, int]] = {}
                tried = set()
                for size in sorted(indexes.keys() | part_indexes.keys()):
                    starts, of_size = part.window_starts(size), prints.of_size(size)
                    searched = [(indexes[size], starts)] if size in indexes else []
                    if size in part_indexes:
                        before, after = reach[size]
                        own = text[starts]
                        near_edge = (starts - part.first[own] < before) | (part.first[own + 1] - starts < after)
                        searched.append((part_indexes[size], starts[near_edge]))
                    for index, starts in searched:
                        place, entry = index.search(of_size[starts])
                        own, items_near = text[starts[place]], index.item[entry]
                        whole = starts[place] - index.at[entry]
                        begins = np.maximum(part.first[own], whole)
                        # If the item would begin before the document, its first words are missing or replaced: try both.
                        for origin in (begins, whole):
                            ends = np.minimum(part.first[own + 1], origin + items.sizes[items_near])
                            maybe = known.may_match(counts, items_near, begins, ends)
                            for k, item, begin, end in zip(*(x[maybe].tolist() for x in (own, items_near, begins, ends))):
                                if (begin, end, item) in tried:
                                    continue
                                tried.add((begin, end, item))
                                likeness = _similarity(hashes[begin:end], items.shingles[item])
                                if likeness >= SIMILARITY and (likeness, -begin, end) > best.get((k, item), (0.0, 0, 0)):
                                    best[k, item] = likeness, -begin, end
                rows += [(part.row + k, item, int(-begin - part.first[k]), end + begin, likeness)
                         for (k, item), (likeness, begin, end) in best.items()]
            row, item, start, n_words, likeness = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array([items.ids[i] for i in item], item_type),
                 pa.array(start, pa.int32()), pa.array(n_words, pa.int32()),
                 pa.array(likeness, pa.float64())],
                names=[id_column, item_column, "start", "n_words", "similarity"])

    from pyspark.sql.pandas.types import to_arrow_type

    item_type = to_arrow_type(benchmark.schema[item_column].dataType)
    return docs.select(id_column, F.col(text_column).cast("string")).mapInArrow(
        find, f"`{id_column}` {kinds[id_column]}, `{item_column}` {kinds[item_column]}, start int, n_words int, similarity double")
