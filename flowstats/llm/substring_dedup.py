"""Remove passages that already occur in an earlier document, with sharded FM-indexes.

A window is a fixed number of consecutive words of one document.  A word goes
if some window over it also occurs in a document with a smaller id.

A text that equals an earlier one repeats it as a whole and takes no part in the search.

1. Equal windows have the same smallest run of words (by hash), their anchor.
   Only windows whose anchor occurs in two documents can repeat; this leaves a
   small part of a corpus.
2. For those windows, the first document that holds each is found by a hash of
   the window, combined before the shuffle, so a passage that many documents
   share costs each task one row.
3. Windows seen again are searched for in an FM-index.  Each shard indexes the
   passages of its documents that are the first of their kind; later documents
   stream through the shard of the first one.  Hashes only route them: the
   index's matching statistics say what occurs.  A shard with many readers is
   built in several tasks, each taking a part of them.

Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowstats.llm.fm_index import FMIndex
from flowstats.llm.tables import written
from flowstats.llm.words import Words, span_hashes, words

#: Words of an anchor; at most half a window.
ANCHOR_WORDS = 16
#: Words that one index holds, and words that one task searches for, on average.
INDEX_WORDS, SEARCH_WORDS = 300_000, 3_000_000
#: Windows of one row of words to search; a longer passage is several rows.
PIECE_WINDOWS = 512
#: The end of a span that covers a text of any length.
WHOLE_TEXT = (1 << 31) - 1

_PIECES = "first_id long, id long, body long, at int, words array<long>"


def _anchors(part: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The starts of all windows and the anchor of each."""
    size = min(ANCHOR_WORDS, window // 2 or 1)
    at = np.arange(max(0, len(hashes) - size + 1))
    least, span, want = span_hashes(hashes, at, at + size), 1, window - size + 1
    while 2 * span <= want:
        least = np.minimum(least[:-span], least[span:]) if len(least) > span else least[:0]
        span *= 2
    if want > span:
        more = want - span
        least = np.minimum(least[:-more], least[more:]) if len(least) > more else least[:0]
    starts = part.window_starts(window)
    return starts, least[starts]


def _columns(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()],
                                      names=list(columns))


def _shared_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Per document, the anchors that another document has too."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for part in words(batch.column(1)):
                starts, anchors = _anchors(part, part.hashes(), window)
                text = part.text_of()[starts]
                new = np.ones(len(starts), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
                yield _columns(anchor=anchors[new].view(np.int64), id=ids[part.row + text[new]])

    found = written(texts.select("id", "text").mapInArrow(find, "anchor long, id long"), "anchors")
    shared = found.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    return (found.join(shared.select("anchor").hint("rebalance"), "anchor")
            .groupBy("id").agg(F.collect_set("anchor").alias("anchors")))


def _copies(texts: DataFrame) -> DataFrame:
    """Per document, the hashes of its texts that an earlier document equals."""
    bodies = texts.select("id", F.xxhash64("text").alias("body"))
    first = bodies.groupBy("body").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where(
        "first_id < last_id").select("body", "first_id")
    return (bodies.join(first.hint("rebalance"), "body").where("id > first_id")
            .groupBy("id").agg(F.collect_set("body").alias("copies")))


def _candidate_windows(candidates: DataFrame, window: int) -> DataFrame:
    """The hash and place of every window with a shared anchor."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bodies = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            shared = batch.column(3)
            for part in words(batch.column(2)):
                hashes = part.hashes()
                starts, anchors = _anchors(part, hashes, window)
                text = part.text_of()[starts]
                keep = np.zeros(len(starts), bool)
                bounds = np.searchsorted(text, np.arange(len(part.first)))
                for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    own = shared[part.row + k].values.to_numpy().view(np.uint64)
                    keep[a:b] = np.isin(anchors[a:b], own)
                starts, text = starts[keep], text[keep]
                yield _columns(window=span_hashes(hashes, starts, starts + window).view(np.int64),
                               id=ids[part.row + text], body=bodies[part.row + text],
                               at=(starts - part.first[text]).astype(np.int32))

    return candidates.select("id", "body", "text", "anchors").mapInArrow(
        find, "window long, id long, body long, at int")


def _passages(candidates: DataFrame, window: int) -> DataFrame:
    """The words of runs of repeated windows, each with the first document that has them.

    Rows whose ``id`` is ``first_id`` are the first of their kind; the others repeat them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bodies = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            rows: list[tuple] = []
            for part in words(batch.column(2)):
                hashes = part.hashes().view(np.int64)
                for k in range(len(part.first) - 1):
                    row, own = part.row + k, hashes[part.first[k]:part.first[k + 1]]
                    hits = batch.column(3)[row].values
                    at, first = (np.asarray(hits.field(i)) for i in (0, 1))
                    order = np.argsort(at, kind="stable")
                    at, first = at[order], first[order]
                    new = np.flatnonzero((np.diff(at) > 1) | (np.diff(first) != 0)) + 1
                    for a, b in zip([0, *new], [*new, len(at)]):
                        for start in range(int(at[a]), int(at[b - 1]) + 1, PIECE_WINDOWS):
                            end = min(start + PIECE_WINDOWS, int(at[b - 1]) + 1) + window - 1
                            rows.append((int(first[a]), int(ids[row]), int(bodies[row]), start, own[start:end]))
            first, own, body, at, texts = zip(*rows) if rows else ((),) * 5
            yield _columns(first_id=pa.array(first, pa.int64()), id=pa.array(own, pa.int64()),
                           body=pa.array(body, pa.int64()), at=pa.array(at, pa.int32()),
                           words=pa.array(texts, pa.list_(pa.int64())))

    windows = _candidate_windows(candidates, window)
    first = (windows.groupBy("window").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
             .where("first_id < last_id").select("window", "first_id"))
    hits = (windows.join(first.hint("rebalance"), "window")
            .groupBy("id", "body").agg(F.collect_set(F.struct("at", "first_id")).alias("hits")))
    once = candidates.dropDuplicates(["id", "body"]).select("id", "body", "text")
    return once.join(hits, ["id", "body"]).select("id", "body", "text", "hits").mapInArrow(cut, _PIECES)


def _search(passages: DataFrame, window: int) -> DataFrame:
    """Stream repeating passages through the indexes of their shards: (id, body, start, end) of matches."""
    size = F.size("words")
    is_first = F.col("id") == F.col("first_id")
    indexed = passages.agg(F.sum(F.when(is_first, size))).first()[0] or 0
    shards = 1 + indexed // INDEX_WORDS
    dealt = passages.withColumn("shard", F.pmod(F.xxhash64("first_id"), F.lit(shards)))
    readers = dealt.where(~is_first).groupBy("shard").agg(F.ceil(F.sum(size) / SEARCH_WORDS).alias("parts"))
    parts = F.when(is_first, F.expr("sequence(0L, parts - 1)")).otherwise(
        F.array(F.pmod(F.xxhash64("id", "at"), F.col("parts"))))
    # One row per shard: small beside the passages.
    tasks = (dealt.join(readers, "shard").withColumn("part", F.explode(parts))
             .select(F.xxhash64("shard", "part").alias("task"), (~is_first).alias("reads"), "id", "body", "at", "words"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, index, held = None, None, []
        for batch in batches:
            tasks = batch.column(0).to_numpy(zero_copy_only=False)
            reads = batch.column(1).to_numpy(zero_copy_only=False)
            change = np.flatnonzero((np.diff(tasks) != 0) | (reads[1:] != reads[:-1])) + 1
            for a, b in zip([0, *change], [*change, len(tasks)]) if len(tasks) else ():
                run = batch.slice(a, b - a)
                if tasks[a] != task:
                    task, index, held = tasks[a], None, []
                text = run.column(5)
                values, offsets = text.flatten().to_numpy().view(np.uint64), text.offsets.to_numpy()
                offsets = offsets.astype(np.int64) - offsets[0]
                if not reads[a]:
                    held.append(np.insert(values, offsets[1:], 0))
                    continue
                if index is None:
                    index, held = FMIndex(np.concatenate(held)), []
                row, start, end = index.long_matches(values, offsets[:-1], offsets[1:], window)
                at = run.column(4).to_numpy()[row] - offsets[row]
                yield _columns(id=run.column(2).take(pa.array(row)), body=run.column(3).take(pa.array(row)),
                               start=(start + at).astype(np.int32), end=(end + at).astype(np.int32))

    return (tasks.repartition("task").sortWithinPartitions("task", "reads")
            .mapInArrow(search, "id long, body long, start int, end int"))


def repeated_spans(docs: DataFrame, window: int = 50, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Words covered by windows that start in an earlier document too.

    Returns ``id``, ``body`` (the text's XXH64, which tells rows with the same
    id apart) and ``spans``, an array of (start, end) word numbers that may
    overlap, for the documents that have any.  A copy of an earlier text has
    one span that ends at WHOLE_TEXT.  Null ids are left out.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).where(
        "id is not null")
    copies = written(_copies(texts), "copies")
    searched = _shared_anchors(texts, window).join(copies, "id", "left")
    candidates = (texts.join(searched, "id").withColumn("body", F.xxhash64("text"))
                  .where("copies is null or not array_contains(copies, body)").drop("copies"))
    passages = written(_passages(written(candidates, "candidates"), window), "passages")
    copied = copies.select("id", F.explode("copies").alias("body"), F.lit(0).alias("start"), F.lit(WHOLE_TEXT).alias("end"))
    return (_search(passages, window).union(copied)
            .groupBy("id", "body").agg(F.collect_set(F.struct("start", "end")).alias("spans")))


def _kept(part: Words, spans: pa.Array, window: int) -> np.ndarray:
    """For each word, whether no span of its text covers it; texts shorter than a window stay whole."""
    change = np.zeros(len(part.starts) + 1, np.int64)
    for k, (first, end) in enumerate(zip(part.first[:-1], part.first[1:])):
        own = spans[part.row + k].values
        if own is not None and end - first >= window:
            np.add.at(change, first + np.asarray(own.field(0)), 1)
            np.add.at(change, np.minimum(first + np.asarray(own.field(1), np.int64), end), -1)
    return np.cumsum(change[:-1]) == 0


def without_repeats(docs: DataFrame, window: int = 50, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Cut the repeated words out of every text and count them.

    A changed text keeps its other words, joined by one space; an unchanged
    one stays as it is, null included.  Adds ``n_words`` (before) and
    ``n_removed``; all other columns stay.  Texts shorter than a window, rows
    without an id and equal texts under one id lose nothing.
    """
    kind = "struct<text:string,n_words:long,n_removed:long>"

    @F.arrow_udf(kind)
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out, total, removed = texts.to_pylist(), [], []
        for part in words(texts):
            kept = _kept(part, spans, window)
            gone = np.concatenate([[0], np.cumsum(~kept)])[part.first]
            total += np.diff(part.first).tolist()
            removed += np.diff(gone).tolist()
            for k in np.flatnonzero(np.diff(gone)):
                own = np.arange(part.first[k], part.first[k + 1])[kept[part.first[k]:part.first[k + 1]]]
                data = part.data[part.offsets[k]:part.offsets[k + 1]].tobytes()
                shift = part.offsets[k]
                out[part.row + k] = b" ".join(
                    data[a:b] for a, b in zip((part.starts[own] - shift).tolist(), (part.ends[own] - shift).tolist())).decode()
        return pa.StructArray.from_arrays(
            [pa.array(out, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
            names=["text", "n_words", "n_removed"])

    spans = repeated_spans(docs, window, id_column, text_column).select(
        F.col("id").alias("__id"), F.col("body").alias("__body"), F.col("spans").alias("__spans"))
    text = F.col(text_column).cast("string")
    match = (F.col(id_column).cast("long") == F.col("__id")) & (F.xxhash64(text) == F.col("__body"))
    return (docs.join(spans, match, "left").withColumn("__cut", cut(text, F.col("__spans")))
            .withColumns({text_column: F.col("__cut.text"), "n_words": F.col("__cut.n_words"),
                          "n_removed": F.col("__cut.n_removed")})
            .drop("__id", "__body", "__spans", "__cut"))
