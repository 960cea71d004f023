"""A quality classifier learned from good texts and from texts nobody has judged.

Judged bad texts are rare and one-sided, so none are used.  The model sees
trusted good texts and a sample of all texts, of which an unknown share, the
class prior, is good too.  That share is estimated first.  The classifier then
minimises the non-negative unbiased risk: the errors on bad texts are those on
the sample less the part that its good texts explain, and never below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowstats.llm.words import CHUNK_BYTES, mix, words

#: Good texts and texts of any quality that the model is fitted on, on average at most.
SAMPLE_GOOD, SAMPLE_ANY = 20_000, 40_000
#: Ranges that the values of a feature are cut into, each with a weight of its own.
RANGES = 12

# Characters counted per text: lower case, upper case, digits, control characters, bytes beyond ASCII, and every other one alone.
_CLASS = np.zeros(256, np.uint8)
_CLASS[[i for i in range(128) if chr(i).isupper()]] = 1
_CLASS[[i for i in range(128) if chr(i).isdigit()]] = 2
_CLASS[[i for i in range(128) if not chr(i).isprintable() and i != 10]] = 3
_CLASS[128:] = 4
_alone = [i for i in range(128) if i == 10 or chr(i).isprintable() and not chr(i).isalnum()]
_CLASS[_alone] = np.arange(5, 5 + len(_alone))
CLASSES = 5 + len(_alone)
FEATURES = CLASSES + 5


def text_features(texts: pa.Array) -> np.ndarray:
    """What each text looks like, whatever it says: an array (texts, FEATURES).

    Shares of the kinds of characters; numbers of bytes and words; the mean length of
    a word; shares of distinct words and of distinct pairs of words.
    """
    found = [np.zeros((0, FEATURES), np.float32)]
    for part in words(texts):
        n, size = len(part.first) - 1, np.diff(part.offsets)
        kinds = np.zeros((n, CLASSES))
        for i, (a, b) in enumerate(zip(part.offsets[:-1], part.offsets[1:])):
            for low in range(a, b, CHUNK_BYTES):
                kinds[i] += np.bincount(_CLASS[part.data[low:min(b, low + CHUNK_BYTES)]], minlength=CLASSES)
        count, text, hashes = np.diff(part.first), part.text_of(), part.hashes()
        length = np.bincount(text, part.ends - part.starts, n)
        pairs = part.window_starts(2)
        distinct = [_distinct(text, hashes, n), _distinct(text[pairs], mix(hashes[pairs] * np.uint64(3) + hashes[(pairs + 1)]), n)]
        found.append(np.column_stack([kinds / np.maximum(size, 1)[:, None], np.log1p(size), np.log1p(count),
                                      length / np.maximum(count, 1), distinct[0] / np.maximum(count, 1),
                                      distinct[1] / np.maximum(count - 1, 1)]).astype(np.float32))
    return np.concatenate(found)


def _distinct(text: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """How many different hashes each text has."""
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return np.bincount(text[new], minlength=texts)


@dataclass
class Model:
    cuts: np.ndarray  # (FEATURES, RANGES - 1), ascending
    weights: np.ndarray  # (FEATURES, RANGES)
    bias: float
    prior: float  # estimated share of good texts

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The probability that each text is good."""
        logits = np.full(len(features), self.bias)
        for feature, cuts, weights in zip(features.T, self.cuts, self.weights):
            logits += weights[np.searchsorted(cuts, feature, "right")]
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _minimise(ranges: np.ndarray, gradient, steps: int, bias: float) -> tuple[np.ndarray, float]:
    """Adam over the weights of ranges (rows, features); ``gradient`` gives the risk's slope in each row's logit.

    Weights are held near zero as if by one more row.
    """
    width = ranges.shape[1]
    place = ranges + RANGES * np.arange(width)
    w, mean, square = np.append(np.zeros(width * RANGES), bias), 0.0, 0.0
    for step in range(1, steps + 1):
        slope = gradient(w[place].sum(axis=1) + w[-1])
        grad = np.append(np.bincount(place.ravel(), np.repeat(slope, width), width * RANGES) + w[:-1] / len(ranges), slope.sum())
        mean, square = mean + 0.1 * (grad - mean), square + 0.001 * (grad * grad - square)
        w = w - 0.03 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-9)
    return w[:-1].reshape(width, RANGES), float(w[-1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def estimate_prior(good: np.ndarray, anything: np.ndarray) -> float:
    """The share of good texts in a sample, from scores that are higher for good texts.

    Among the texts above a threshold nearly all are good if it is high enough.
    The share of the sample above it, relative to the share of good texts above
    it, then is the prior.  Of all thresholds the smallest such ratio counts,
    after adding what chance may take away from it.
    """
    cuts = np.unique(good)
    above = lambda scores: 1 - np.searchsorted(np.sort(scores), cuts, "left") / len(scores)
    p, u = above(good), above(anything)
    chance = np.sqrt(np.log(40) / 2) * (len(good) ** -0.5 + len(anything) ** -0.5)
    best = np.argmin((u + chance) / p)
    return float(np.clip(u[best] / p[best], 0.01, 0.99))


def train(features: np.ndarray, good: np.ndarray, anything: np.ndarray, steps: int = 800) -> Model:
    """Fit the model to rows of features that belong to the good texts, to the sample of all texts, or to both."""
    cuts = np.quantile(features[anything], np.arange(1, RANGES) / RANGES, axis=0, method="nearest").T
    blank = Model(cuts, np.zeros((features.shape[1], RANGES)), 0.0, 0.5)
    if good.sum() < 2 or anything.sum() < 2:
        return blank
    ranges = np.column_stack([np.searchsorted(c, f, "right") for c, f in zip(cuts, features.T)])

    # Tell good texts from the sample on every other row; the rest then shows how many of the sample are good.
    half = np.arange(len(features)) % 2 == 0
    p, u = good & half, anything & half
    if not (p.any() and u.any() and (good & ~half).any() and (anything & ~half).any()):
        return blank
    told = lambda f: ((_sigmoid(f) - 1) * p / p.sum() + _sigmoid(f) * u / u.sum()) / 2
    weights, bias = _minimise(ranges, told, steps // 8, 0.0)
    guess = Model(cuts, weights, bias, 0.5).scores(features)
    prior = estimate_prior(guess[good & ~half], guess[anything & ~half])

    in_good, in_any = good / good.sum(), anything / anything.sum()

    def risk(f: np.ndarray) -> np.ndarray:
        wrong = np.logaddexp(0, np.clip(f, -30, 30))  # the loss of a bad text
        bad = (wrong * in_any).sum() - prior * (wrong * in_good).sum()
        bad_slope = _sigmoid(f) * (in_any - prior * in_good)
        return prior * (_sigmoid(f) - 1) * in_good + bad_slope if bad >= 0 else -bad_slope

    weights, bias = _minimise(ranges, risk, steps, float(np.log(prior / (1 - prior))))
    return Model(cuts, weights, bias, prior)


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "quality") -> Model:
    """Train on the ``labels`` of value 1 and on a sample of all ``docs``, both drawn by a hash of the id.

    ``docs`` should hold only documents that may be learned from.  Other labels
    are never looked at.  The samples have about SAMPLE_GOOD and SAMPLE_ANY rows,
    whole texts, of which only fixed-size features leave the executors.
    Without good texts, every text scores 0.5.
    """
    drawn = lambda size, rows, salt: F.pmod(F.xxhash64(id_column, F.lit(salt)), F.lit(1_000_000)) < int(1e6 * min(1.0, size / max(rows, 1)))
    trusted = labels.where(F.col(label_column) == 1).select(id_column).join(docs.select(id_column), id_column, "left_semi")
    chosen = (trusted.where(drawn(SAMPLE_GOOD, trusted.count(), "good")).distinct().withColumn("good", F.lit(True)))
    texts = docs.select(id_column, F.col(text_column).cast("string").alias("text"),
                        F.coalesce(drawn(SAMPLE_ANY, docs.count(), "any"), F.lit(False)).alias("anything"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for row in text_features(batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, pa.binary())],
                                             names=["good", "anything", "features"])

    # The chosen ids have a fixed bound, so they are few enough to go to every task.
    rows = (texts.join(F.broadcast(chosen), id_column, "left").where("good or anything")
            .select(F.coalesce("good", F.lit(False)), "anything", "text")
            .mapInArrow(describe, "good boolean, anything boolean, features binary").collect())
    rows.sort(key=lambda row: row.features)
    features = np.array([np.frombuffer(row.features, np.float32) for row in rows], np.float32).reshape(-1, FEATURES)
    if not len(rows):
        return Model(np.zeros((FEATURES, RANGES - 1)), np.zeros((FEATURES, RANGES)), 0.0, 0.5)
    return train(features, np.array([row.good for row in rows]), np.array([row.anything for row in rows]))


def score_quality(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """Add ``score``, the probability that the whole text is good; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(text_features(texts)).astype(float))

    return docs.withColumn("score", score(F.col(text_column).cast("string")))
