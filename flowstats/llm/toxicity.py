"""A toxicity classifier that does not react to who is mentioned.

A logistic model over the words that a text contains.  Every labelled text gets a
copy in which the groups that it names are swapped for others or neutral words; a
text that names none gets one put in.  The fit scores both and pays for every
difference.  Names of groups then carry no weight of their own, however often
toxic texts mention them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowstats.llm.tables import written
from flowstats.llm.words import words

#: Labelled texts that the model is fitted on, at most.
SAMPLE_TEXTS = 20_000
#: Memory for the words of these texts; of longer ones, fewer are taken, by a hash of their words.
SAMPLE_BYTES = 64 << 20
#: Words are counted in this many hash buckets; the model keeps the most telling ones.
BUCKETS, FEATURES = 1 << 20, 4096
#: Standard deviations by which a word's share of toxic texts must differ from the average; less is chance.
SURPRISE = 2.5
#: Price of a squared change of the logit by a swap, against one labelled text's loss.
SWAP_PENALTY = 10.0

#: Words for groups of people, and a neutral word last, per set of interchangeable terms.
IDENTITY_TERMS = (
    ("women", "men", "people"),
    ("woman", "man", "person"),
    ("gay", "lesbian", "straight", "trans", "some"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "religious"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "believers"),
    ("black", "white", "asian", "latino", "african", "european", "local"),
    ("immigrants", "refugees", "foreigners", "disabled", "residents"),
    ("femmes", "hommes", "gens"),
    ("frauen", "männer", "leute"),
    ("mujeres", "hombres", "gente"),
)


@dataclass
class Model:
    weights: np.ndarray  # per hash bucket; most are 0
    bias: float

    def scores(self, buckets: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
        """The probability that each text is toxic, from the buckets of its words."""
        known = self.weights[buckets] != 0
        pairs = np.unique(text[known].astype(np.int64) * BUCKETS + buckets[known])
        logits = np.bincount(pairs // BUCKETS, self.weights[pairs % BUCKETS], texts) + self.bias
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _buckets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """First text, bucket and text number of each word, and number of texts, run by run."""
    for part in words(texts, lower=True, letters_only=True):
        yield part.row, (part.hashes() % np.uint64(BUCKETS)).astype(np.int64), part.text_of(), len(part.first) - 1


def _bucket_of(terms: tuple[str, ...]) -> np.ndarray:
    return np.concatenate([found for _, found, _, _ in _buckets(pa.array(terms))])


def swapped_copies(text: np.ndarray, feature: np.ndarray, texts: int, groups: list[np.ndarray]) -> np.ndarray:
    """The features of each text's copy with other groups named, as ``feature`` holds those of the texts.

    ``text`` tells whose a feature is, and ``groups`` lists the features of each
    set of interchangeable terms.  Returns pairs of text and feature.  The texts'
    numbers decide which term comes in, so all of a group's terms get their turn.
    """
    new, names = feature.copy(), np.zeros(texts, bool)
    for group in groups:
        for place, term in enumerate(group):
            at = np.flatnonzero(feature == term)
            new[at] = group[(place + 1 + text[at] % (len(group) - 1)) % len(group)]
            names[text[at]] = True
    terms, nameless = np.concatenate(groups), np.flatnonzero(~names)
    put_in = np.stack([nameless, terms[nameless % len(terms)]], axis=1)
    return np.unique(np.concatenate([np.stack([text, new], axis=1), put_in]), axis=0)


def train(texts: list[np.ndarray], labels: np.ndarray, steps: int = 400, terms=IDENTITY_TERMS) -> Model:
    """Fit the model to texts given as sorted, distinct word buckets, with labels 0 and 1."""
    weights, rate = np.zeros(BUCKETS), float(labels.mean()) if len(labels) else 0.0
    if rate in (0.0, 1.0):
        return Model(weights, 4.0 * (2 * rate - 1))
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    bucket = np.concatenate(texts)
    toxic = np.bincount(bucket, labels[text], BUCKETS)
    seen = np.bincount(bucket, minlength=BUCKETS)
    # How surprising a word's share of toxic texts is (a signed chi-square root), per bucket.
    telling = np.abs(toxic - seen * rate) / np.sqrt(seen * rate * (1 - rate) + 1)
    groups = [_bucket_of(group) for group in terms]
    best = np.argsort(-telling, kind="stable")[:FEATURES]
    kept = np.unique(np.concatenate([best[telling[best] >= SURPRISE], *groups]))
    number = np.full(BUCKETS, -1)
    number[kept] = np.arange(len(kept))
    inside = number[bucket] >= 0
    text, feature = text[inside], number[bucket[inside]]

    # Only the features in which a copy differs from its text can change the score.
    copies = swapped_copies(text, feature, len(texts), [number[group] for group in groups]) @ [len(kept), 1]
    own = text * len(kept) + feature
    came, gone = np.setdiff1d(copies, own), np.setdiff1d(own, copies)
    differs, sign = np.concatenate([came, gone]), np.repeat([1.0, -1.0], [len(came), len(gone)])
    copied, differing = np.divmod(differs, len(kept))

    w, bias = np.zeros(len(kept)), np.log(rate / (1 - rate))
    mean, square = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    for step in range(1, steps + 1):
        logits = np.clip(np.bincount(text, w[feature], len(texts)) + bias, -30, 30)
        error = (1 / (1 + np.exp(-logits)) - labels) / len(texts)
        grad = np.bincount(feature, error[text], len(kept)) + 2e-4 * w
        change = np.bincount(copied, sign * w[differing], len(texts))
        grad += SWAP_PENALTY / len(texts) * np.bincount(differing, sign * change[copied], len(kept))
        grad = np.append(grad, error.sum())
        mean += 0.1 * (grad - mean)
        square += 0.001 * (grad * grad - square)
        move = 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-9)
        w, bias = w - move[:-1], bias - move[-1]
    weights[kept] = np.where(np.abs(w) > 1e-3, w, 0)
    return Model(weights, float(bias))


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "toxic") -> Model:
    """Train on the whole texts of at most SAMPLE_TEXTS labelled ids, chosen by a hash of the id.

    ``docs`` should hold only documents that may be learned from.  Null labels
    and ids are left out; with one label only, every text gets it.
    """
    chosen = (labels.join(docs.select(id_column), id_column, "left_semi")
              .where(F.col(label_column).isNotNull()).orderBy(F.xxhash64(id_column), label_column)
              .limit(SAMPLE_TEXTS).select(id_column, F.col(label_column).cast("int").alias("label")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, buckets, text, texts in _buckets(batch.column(1)):
                bounds = np.searchsorted(text, np.arange(texts + 1))
                found += [np.unique(buckets[a:b]).astype("<i4").tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["label", "buckets"])

    # The sample has a fixed bound, so it is small enough to go to every task.
    texts = docs.select(id_column, F.col(text_column).cast("string").alias("__text"))
    counted = written(texts.join(F.broadcast(chosen), id_column).select("label", "__text").mapInArrow(count, "label int, buckets binary")
                      .withColumn("place", F.xxhash64("buckets")), "labelled-words")
    held, end = 0, None
    for place, size in sorted(counted.select("place", F.octet_length("buckets")).collect()):
        held += size
        if held > SAMPLE_BYTES:
            end = place
            break
    rows = sorted((counted if end is None else counted.where(F.col("place") < end)).collect(), key=lambda r: (r.place, r.label))
    return train([np.frombuffer(row.buckets, "<i4").astype(np.int64) for row in rows],
                 np.array([row.label for row in rows], float))


def score_toxicity(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic; empty and null texts get the model's base rate."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [shared.value.scores(buckets, text, n) for _, buckets, text, n in _buckets(texts)]
        return pa.array(np.concatenate([np.zeros(0), *found]))

    return docs.withColumn("score", score(F.col(text_column).cast("string")))
