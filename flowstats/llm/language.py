"""Language identification with a small convolutional network over bytes.

Texts are cut into windows of a fixed number of bytes.  Filters of several
widths slide over a window; each keeps its strongest response (max pooling), and
a softmax layer turns these into probabilities of the languages.  A text's
prediction is the mean over all its windows.  The network is trained here, in
numpy, on a bounded sample of labelled texts, and has a few thousand numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowstats.llm.words import chunks, text_bytes

WINDOW, WIDTHS, FILTERS = 128, (2, 3, 4), 12
#: Labelled texts that a network is trained on, and bytes taken from a random place of each.
SAMPLE_TEXTS, SAMPLE_BYTES = 4_000, 512
UNDETERMINED = "und"


@dataclass
class Network:
    """``filters[w][j, b]`` is what byte b adds to each filter of the w-th width at its j-th place."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each window, and where it is."""
        best, where = [], []
        for table in self.filters:
            places = windows.shape[1] - len(table) + 1
            total = table[0][windows[:, :places]]
            for j in range(1, len(table)):
                total += table[j][windows[:, j:j + places]]
            at = total.argmax(axis=1)
            best.append(np.take_along_axis(total, at[:, None], axis=1)[:, 0])
            where.append(at)
        return np.concatenate(best, axis=1) + self.bias, np.concatenate(where, axis=1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        best = [np.zeros((0, len(self.languages)))]
        for part in np.array_split(windows, 1 + len(windows) // 512):
            strongest = []
            for table in self.filters:
                places = part.shape[1] - len(table) + 1
                total = table[0][part[:, :places]]
                for j in range(1, len(table)):
                    total += table[j][part[:, j:j + places]]
                strongest.append(total.max(axis=1))
            best.append(_softmax(np.maximum(np.concatenate(strongest, axis=1) + self.bias, 0) @ self.dense + self.dense_bias))
        return np.concatenate(best)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train(texts: list[bytes], labels: list[str], epochs: int = 12, seed: int = 0) -> Network:
    """Fit a network by Adam on windows of random length from labelled texts."""
    draw = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    outputs = FILTERS * len(WIDTHS)
    net = Network(languages, [draw.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                  np.zeros(outputs, np.float32), draw.normal(0, 0.3, (outputs, len(languages))).astype(np.float32),
                  np.zeros(len(languages), np.float32))
    weights = [*net.filters, net.bias, net.dense, net.dense_bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    # Every language counts alike, however many texts it has.
    share = (len(labels) / len(languages) / np.bincount(target))[target].astype(np.float32) if labels else np.zeros(0)
    step = 0
    for _ in range(epochs if len(languages) > 1 else 0):
        order = draw.permutation(len(texts))
        for batch in np.array_split(order, 1 + len(order) // 64):
            windows = np.zeros((len(batch), WINDOW), np.uint8)
            for row, i in enumerate(batch):
                size = int(draw.integers(4, WINDOW + 1)) if draw.random() < 0.5 else WINDOW
                start = int(draw.integers(0, max(1, len(texts[i]) - size + 1)))
                data = np.frombuffer(texts[i][start:start + size], np.uint8)
                windows[row, :len(data)] = data
            raw, where = net.pooled(windows)
            active = np.maximum(raw, 0)
            error = _softmax(active @ net.dense + net.dense_bias)
            error[np.arange(len(batch)), target[batch]] -= 1
            error *= (share[batch] / len(batch))[:, None]
            back = (error @ net.dense.T) * (raw > 0)
            grads = [np.zeros_like(t) for t in net.filters]
            rows = np.arange(len(batch))[:, None]
            for k, grad in enumerate(grads):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                for j in range(len(grad)):
                    np.add.at(grad[j], (windows[rows, where[:, own] + j], np.arange(FILTERS)[None]), back[:, own])
            step += 1
            for w, g, m, s in zip(weights, [*grads, back.sum(0), active.T @ error, error.sum(0)], means, squares):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return net


def fit(labelled: DataFrame, label_column: str = "lang", text_column: str = "text", key: str = "doc_id") -> Network:
    """Train on at most SAMPLE_TEXTS labelled texts, chosen by a hash of ``key``.

    Each gives a run of SAMPLE_BYTES characters from a place that the hash
    picks.  Rows with a null label or text are left out; without any labelled
    text, the network knows no language.
    """
    draw = F.xxhash64(F.col(key), F.lit("sample"))
    room = F.greatest(F.length("text") - SAMPLE_BYTES, F.lit(0)) + 1
    # A little more than the sample by hash, so that what tasks send for the final choice does not grow with them.
    share = min(1.0, 3 * SAMPLE_TEXTS / max(1, labelled.where(F.col(label_column).isNotNull()).count()))
    sample = (labelled.where(F.pmod(draw, F.lit(1 << 30)) < int(share * (1 << 30)))
              .select(F.col(text_column).alias("text"), F.col(label_column).alias("label"), draw.alias("draw"))
              .where("text is not null and label is not null")
              .select("label", "draw", F.substring("text", F.pmod("draw", room).cast("int") + 1, F.lit(SAMPLE_BYTES)).alias("text"))
              .orderBy("draw", "label", "text").limit(SAMPLE_TEXTS).collect())
    return train([row.text.encode() for row in sample], [row.label for row in sample])


def identify(docs: DataFrame, network: Network, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the mean probability over all windows of the whole text.

    Null texts and those without any letter get ``und`` and score 0.  When the
    network knows no language, texts with a letter get null and score 0.
    Other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    letters = np.zeros(256, bool)
    letters[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        net, names, scores = shared.value, [], []
        for _, data, offsets in chunks(*text_bytes(texts)):
            sizes = np.diff(offsets)
            count = -(-sizes // WINDOW)
            first = np.concatenate([[0], np.cumsum(count)])
            plain = np.concatenate([[0], np.cumsum(letters[data])])
            has_letter = [plain[b] > plain[a] or any(map(str.isalpha, data[a:b].tobytes().decode()))
                          for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            if not net.languages or not any(has_letter):
                names += [None if known else UNDETERMINED for known in has_letter]
                scores += [0.0] * len(sizes)
                continue
            text = np.repeat(np.arange(len(sizes)), sizes)
            windows = np.zeros(first[-1] * WINDOW, np.uint8)
            windows[np.arange(len(data)) + (first[:-1] * WINDOW - offsets[:-1])[text]] = data
            found = np.concatenate([np.zeros((1, len(net.languages))),
                                    np.cumsum(net.probabilities(windows.reshape(-1, WINDOW)), axis=0, dtype=np.float64)])
            mean = (found[first[1:]] - found[first[:-1]]) / np.maximum(count, 1)[:, None]
            for k, best in enumerate(mean.argmax(axis=1).tolist()):
                names.append(net.languages[best] if has_letter[k] else UNDETERMINED)
                scores.append(min(1.0, float(mean[k, best])) if has_letter[k] else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          names=["lang_pred", "score"])

    # Marked as not repeatable, the network runs once a text even if a filter on the language follows.
    once = predict.asNondeterministic()
    return (docs.withColumn("__found", once(F.col(text_column).cast("string")))
            .withColumns({"lang_pred": F.col("__found.lang_pred"), "score": F.col("__found.score")}).drop("__found"))
