"""SimHash near-duplicates, found by covering locality-sensitive hashing.

A text's fingerprint is the bitwise majority of its shingles' hashes, so texts
that share most shingles differ in few bits.  To find all pairs within
``distance`` bits, every bit gets a random vector of distance + 1 bits, and
every non-zero vector v gives one table: its mask keeps the bits whose vectors
have an odd product with v.  The vectors of any ``distance`` differing bits
leave some v with which all their products are even; in that table the two
fingerprints agree on the whole mask and meet.  No pair is missed.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowstats.llm.components import components
from flowstats.llm.tables import written
from flowstats.llm.words import Words, words

#: Fingerprints of one bucket that are compared in one task at a time.
BLOCK = 4096


def _shingle_hashes(text: Words, size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of all shingles of consecutive texts, and each text's first shingle."""
    import xxhash

    # Words joined by one space: keep the words and, as a space, the byte behind all but a text's last.
    keep = np.zeros(len(text.data) + 1, np.int8)
    np.add.at(keep, text.starts, 1)
    np.add.at(keep, text.ends, -1)
    keep = np.cumsum(keep[:-1]).astype(bool)
    inner = np.ones(len(text.ends), bool)
    inner[text.first[1:][np.diff(text.first) > 0] - 1] = False
    keep[text.ends[inner]] = True
    data = text.data.copy()
    data[text.ends[inner]] = 0x20
    place = np.concatenate([[0], np.cumsum(keep)])
    joined = data[keep].tobytes()

    counts = np.diff(text.first)
    shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(shingles)])
    first = np.repeat(text.first[:-1] - begin[:-1], shingles) + np.arange(begin[-1])
    last = np.minimum(first + size, np.repeat(text.first[1:], shingles)) - 1
    spans = map(slice, place[text.starts[first]].tolist(), place[text.ends[last]].tolist())
    hashes = map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(seed))
    return np.fromiter(hashes, np.uint64, int(begin[-1])), begin


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42, column: str = "fingerprint",
                 text_column: str = "text") -> DataFrame:
    """Add each whole text's 64-bit SimHash as a long.

    A-Z count as a-z.  Features are all runs of ``shingle`` words, repeats
    included, joined by one space; a shorter text is one feature.  A bit is 1
    if it is set in over half the features' XXH64.  A text without words, or
    null, has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts), np.uint64)
        for part in words(texts, lower=True):
            hashes, begin = _shingle_hashes(part, shingle, seed)
            full = np.flatnonzero(np.diff(begin))
            if len(full):
                bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                ones = np.add.reduceat(bits, begin[full], axis=0, dtype=np.int32)
                major = 2 * ones > np.diff(begin)[full][:, None]
                out[part.row + full] = np.packbits(major, axis=1, bitorder="little").view("<u8").ravel()
        return pa.array(out.view(np.int64))

    return docs.withColumn(column, simhash(F.col(text_column).cast("string")))


def covering_masks(distance: int, seed: int = 0) -> list[int]:
    """Masks of 64 bits; any two values within ``distance`` bits agree on all bits of one of them."""
    draw = random.Random(seed)
    vectors = [draw.randrange(1 << (distance + 1)) for _ in range(64)]
    return [sum(((v & x).bit_count() & 1) << i for i, x in enumerate(vectors)) for v in range(1, 1 << (distance + 1))]


def _roots(n: int, a: np.ndarray, b: np.ndarray, root: np.ndarray | None = None) -> np.ndarray:
    """The smallest reachable number of each of n nodes, given links and earlier roots."""
    root = np.arange(n) if root is None else root
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return root
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]


def _linked(group: np.ndarray, values: np.ndarray, distance: int) -> np.ndarray:
    """Roots after linking values of one group within ``distance`` bits; ``group`` is sorted."""
    ends = np.searchsorted(group, group, "right")
    left, root, step = np.arange(len(group)), np.arange(len(group)), 1
    found: list[np.ndarray] = []
    held = 0
    while len(left := left[left + step < ends[left]]):
        near = left[np.bitwise_count(values[left] ^ values[left + step]) <= distance]
        near = near[root[near] != root[near + step]]
        found.append(np.stack([near, near + step]))
        held += len(near)
        if held > 1 << 18:
            root, found, held = _roots(len(root), *np.concatenate(found, axis=1), root), [], 0
        step += 1
    return _roots(len(root), *np.concatenate(found, axis=1), root) if found else root


def near_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that join all ``nodes`` (id, value) within ``distance`` bits.

    Values are distinct.  Nodes that are linked through others need no link of
    their own, so the result grows with the nodes, not with their pairs.  A
    bucket with very many values is compared block by block, each pair of
    blocks in its own group.
    """
    tables = F.array(*[F.struct(F.lit(i).alias("t"), F.col("value").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("key"))
                       for i, m in enumerate(covering_masks(distance))])
    met = nodes.select("id", "value", F.explode(tables).alias("bucket"))
    shared = (met.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
              .select("bucket", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    block = F.pmod(F.xxhash64("value"), F.col("blocks"))
    pairs = (met.join(shared.hint("rebalance"), "bucket").withColumn("own", block)
             .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
             .select("id", "value", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("group")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            if batch is not None:
                now = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
                rest = now if rest is None else np.concatenate([rest, now], axis=1)
            if rest is None or not rest.shape[1]:
                continue
            # The last group may go on in the next batch.
            end = rest.shape[1] if batch is None else int(np.searchsorted(rest[2], rest[2][-1]))
            ids, values, group = rest[:, :end]
            rest = rest[:, end:]
            if end:
                root = _linked(group, values.view(np.uint64), distance)
                far = np.flatnonzero(root != np.arange(len(root)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[far]), pa.array(ids[root[far]])], names=["a", "b"])

    return pairs.repartition("group").sortWithinPartitions("group").mapInArrow(link, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, seed: int = 42,
                    id_column: str = "doc_id", text_column: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns the id, ``fingerprint`` (16 lowercase hex digits) and
    ``component_id``, the smallest id reachable, for every row.  Equal
    fingerprints count as one node from the start, so copies cost one row each.
    Rows without words form one group, at fingerprint 0.  Rows without an id
    keep theirs null and get the component of their fingerprint.  Of the other
    columns only those named in ``keep`` are read, and returned last.
    """
    carried = [F.col(c).alias(f"kept{i}") for i, c in enumerate(keep)]
    prints = written(fingerprints(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *carried),
                                  shingle, seed, "value", "text").drop("text"), "fingerprints")
    nodes = written(prints.groupBy("value").agg(F.min("id").alias("id")), "nodes")
    labels = components(near_links(nodes.where("id is not null"), distance))
    named = nodes.join(labels.withColumnRenamed("node", "id"), "id", "left").select(
        "value", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named.hint("rebalance"), "value").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id",
        *[F.col(f"kept{i}").alias(c) for i, c in enumerate(keep)])
