"""Document fingerprints from closed syncmers.

A k-mer (here, a run of bytes) is a closed syncmer if the smallest of its inner
runs, by hash, is its first or its last one.  Whether it is chosen depends on
its own content alone, so an edit changes only the anchors it touches, and two
texts can be matched anchor by anchor and place by place.  Chosen k-mers
overlap, and texts are padded at both ends, so every byte lies in some anchor.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowstats.llm.words import BYTE_VALUES, chunks, span_hashes, text_bytes

#: Bytes of an anchor and of its inner runs; about 2 in (ANCHOR - INNER + 1) places hold an anchor.
ANCHOR, INNER = 48, 8

#: An anchor in a fingerprint: its distance from the one before (at most 65,535) and its hash.
_RECORD = np.dtype([("gap", "<u2"), ("hash", "<u4")])


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, place and hash of every anchor; equal neighbours count once."""
    rows = len(offsets) - 1
    pad = ANCHOR - 1
    text = np.repeat(np.arange(rows), np.diff(offsets))
    values = np.zeros(len(data) + pad * (rows + 1), np.uint64)
    values[np.arange(len(data)) + pad * (text + 1)] = BYTE_VALUES[data]
    at = np.arange(len(values) - INNER + 1)
    inner = span_hashes(values, at, at + INNER)
    solid = np.concatenate([[0], np.cumsum(values != 0)])
    inner[solid[at + INNER] == solid[at]] = np.iinfo(np.uint64).max  # padding is never the smallest
    least, span, want = inner, 1, ANCHOR - INNER + 1
    while 2 * span <= want:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if want > span:
        least = np.minimum(least[:span - want], least[want - span:])
    chosen = np.flatnonzero((inner[:len(least)] == least) | (inner[want - 1:] == least))
    chosen = chosen[solid[chosen + ANCHOR] > solid[chosen]]
    hashes = span_hashes(values, chosen, chosen + ANCHOR).astype(np.uint32)
    starts = offsets[:-1] + pad * np.arange(rows)  # of the padding before each text
    row = np.searchsorted(starts, chosen, "right") - 1
    new = np.ones(len(chosen), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return row[new], (chosen - starts[row])[new], hashes[new]


@F.arrow_udf(T.StringType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    out = []
    for _, data, offsets in chunks(*text_bytes(texts)):
        # An empty text has no padding of its own, so it never takes a neighbour's anchor.
        full = np.flatnonzero(np.diff(offsets))
        found = [""] * (len(offsets) - 1)
        if len(full):
            row, place, hashes = _anchors(data, np.append(offsets[full], offsets[-1]))
            records = np.zeros(len(row), _RECORD)
            first = np.searchsorted(row, np.arange(len(full) + 1))
            gap = np.diff(place, prepend=0)
            gap[first[:-1]] = place[first[:-1]]
            records["gap"], records["hash"] = np.minimum(gap, 65535), hashes
            for k, a, b in zip(full.tolist(), first[:-1].tolist(), first[1:].tolist()):
                found[k] = base64.b64encode(records[a:b].tobytes()).decode()
        out += found
    return pa.array(out, pa.string())


def fingerprint(text: Column) -> Column:
    """The anchors of a whole text in order, as Base64 text.

    Equal texts have equal fingerprints.  An empty or null text has an empty
    one.  The length grows with the text's: about a third of it.
    """
    return _fingerprint(text.cast("string"))


def matched_anchors(a: str, b: str) -> tuple[np.ndarray, np.ndarray, int, int]:
    """The places of anchors that two fingerprints share, by the first's places, and both counts of distinct anchors."""
    left, right = (np.frombuffer(base64.b64decode(x or ""), _RECORD) for x in (a, b))
    places = [np.cumsum(x["gap"], dtype=np.int64) for x in (left, right)]
    (own, at), (other, there) = (np.unique(x["hash"], return_index=True) for x in (left, right))
    found = np.minimum(np.searchsorted(other, own), max(0, len(other) - 1))
    same = other[found] == own if len(other) else np.zeros(len(own), bool)
    here, there = places[0][at[same]], places[1][there[found[same]]]
    order = np.argsort(here, kind="stable")
    return here[order], there[order], len(own), len(other)


@F.arrow_udf(T.DoubleType())
def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    out = []
    for x, y in zip(a.to_pylist(), b.to_pylist()):
        if (x or "") == (y or ""):
            out.append(1.0)
            continue
        _, there, own, other = matched_anchors(x, y)
        in_order = len(there) - int((np.diff(there) <= 0).sum())
        out.append(2 * in_order / (own + other))
    return pa.array(out, pa.float64())


def likeness(a: Column, b: Column) -> Column:
    """How much two fingerprints agree: twice their shared anchors over all anchors, 0 to 1.

    A shared anchor that breaks the order of the one before does not count.
    Equal fingerprints, two empty ones included, score 1.
    """
    return _likeness(a, b)
