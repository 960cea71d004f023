"""How the filters of a corpus interact: what each one removes, in every order.

Up to five filters can be applied in 32 combinations.  Each document becomes a
32-bit *survival word*, its truth table: bit s is set if the document survives
the filters of combination s, where filter i belongs to s if bit i of s is set.
Adding up the bits of all words, position by position, gives the survivors of
every combination at once, and from these follows what any order of the filters
keeps and removes at each step.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowstats.llm.tables import written

FILTERS = 5
COMBINATIONS = 1 << FILTERS
#: Groups of words that a task adds up before it hands them on.
HELD_GROUPS = 4096


def survival_word(failures: list[Column]) -> Column:
    """The survival word, an int, of a row that fails the filters whose column is true; null counts as passed."""
    if len(failures) > FILTERS:
        raise ValueError(f"{len(failures)} filters do not fit into a survival word, which holds {FILTERS}")
    word = F.lit(-1)
    for i, fails in enumerate(failures):
        without = sum(1 << s for s in range(COMBINATIONS) if not s >> i & 1)
        word = word.bitwiseAND(F.when(fails, F.lit(without - (1 << 32 if without >> 31 else 0))).otherwise(F.lit(-1)))
    return word


def positional_counts(words: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """How many words of each group have each bit set, as an array (groups, 32).

    Three words are added at a time, all 32 positions at once: their sum is one
    word of the same weight and one carry of twice the weight.  Only the last
    one or two words of a group and weight are taken apart into bits.
    """
    counts, weight = np.zeros((groups, COMBINATIONS), np.int64), 1
    order = np.argsort(group, kind="stable")
    words, group = words[order].astype(np.uint32), group[order]
    while len(words):
        carries, owners = [], []
        while True:
            size = np.bincount(group, minlength=groups)
            rank = np.arange(len(group)) - (np.cumsum(size) - size)[group]
            full = rank < (size - size % 3)[group]
            if not full.any():
                break
            a, b, c = words[full].reshape(-1, 3).T
            owner = group[full][::3]
            carries.append(a & b | c & (a | b))
            owners.append(owner)
            words, group = np.concatenate([a ^ b ^ c, words[~full]]), np.concatenate([owner, group[~full]])
            order = np.argsort(group, kind="stable")
            words, group = words[order], group[order]
        np.add.at(counts, group, weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).astype(np.int64))
        words, group = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (carries, owners))
        order = np.argsort(group, kind="stable")
        words, group, weight = words[order].astype(np.uint32), group[order], 2 * weight
    return counts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Survivors per (part, label) and combination; ``labels`` has bit j set if a row has label j - 1, bit 0 always."""
    held: dict[tuple, np.ndarray] = {}

    def flushed() -> pa.RecordBatch:
        keys = list(held)
        found = pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int32()),
             pa.array([held[k].tolist() for k in keys], pa.list_(pa.int64()))], names=["part", "label", "survivors"])
        held.clear()
        return found

    for batch in batches:
        parts = batch.column(0).dictionary_encode()
        code, labels = parts.indices.to_numpy(), batch.column(2).to_numpy()
        for label in range(int(labels.max()).bit_length() if len(labels) else 0):
            has = labels >> label & 1 == 1
            counts = positional_counts(batch.column(1).to_numpy()[has], code[has], len(parts.dictionary))
            for part in np.unique(code[has]):
                key = parts.dictionary[int(part)].as_py(), label
                held[key] = held.get(key, 0) + counts[part]
        if len(held) > HELD_GROUPS:
            yield flushed()
    yield flushed()


def survivors(rows: DataFrame, failures: list[Column], part: Column, labels: dict[str, Column]) -> DataFrame:
    """Per ``part``: the survivors of every combination of filters, of all rows and of those with each label.

    ``failures`` says for each filter whether a row fails it, and ``labels``
    whether a row has a label; null counts as no.  Returns ``part`` (null:
    empty) and arrays of 32 counts named ``total`` and as the labels.  Arrays
    are indexed by combination.
    """
    marks = reduce(lambda bits, x: bits.bitwiseOR(F.when(x[1], F.lit(2 << x[0])).otherwise(F.lit(0))),
                   enumerate(labels.values()), F.lit(1))
    words = rows.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), survival_word(failures).alias("word"),
                        marks.alias("labels"))
    found = words.mapInArrow(_count_words, "part string, label int, survivors array<long>")
    names = ["total", *labels]
    add = lambda label: F.array(*[F.sum(F.when(F.col("label") == label, F.col("survivors")[s]).otherwise(0))
                                  for s in range(COMBINATIONS)])
    return found.groupBy("part").agg(*[add(label).alias(name) for label, name in enumerate(names)])


def filter_orders(survived: DataFrame, filters: str, labels: list[str]) -> DataFrame:
    """What each filter removes at each step of every order, from the result of :func:`survivors`.

    ``filters`` names the filters by one letter each, in the order in which
    their failures were given.  Per part, order and step, with that step's
    filter: ``kept`` after it; ``removed`` by it; ``redundant``, the rows failing it
    that were gone before; ``unique_fails``, those failing it alone;
    ``<label>_lost``, the removed rows with a label; and ``shapley``, its removals
    summed over all orders.
    """
    n, every = len(filters), (1 << len(filters)) - 1
    steps = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append(F.struct(F.lit("".join(filters[j] for j in order)).alias("filter_order"), F.lit(step).alias("step"),
                                  F.lit(i).alias("i"), F.lit(before).alias("before"), F.lit(before | 1 << i).alias("after")))
            before |= 1 << i

    def over_orders(i: int) -> Column:
        """Removals by filter i over all orders; as many orders apply exactly the filters of s before it as the factor says."""
        return reduce(lambda a, b: a + b, [
            F.lit(factorial(s.bit_count()) * factorial(n - 1 - s.bit_count())) * (F.col("total")[s] - F.col("total")[s | 1 << i])
            for s in range(1 << n) if not s >> i & 1])

    alone = F.array(*[F.col("total")[every ^ 1 << i] - F.col("total")[every] for i in range(n)])
    failing = F.array(*[F.col("total")[0] - F.col("total")[1 << i] for i in range(n)])
    per_part = survived.withColumns({"__alone": alone, "__failing": failing,
                                     "__shapley": F.array(*[over_orders(i) for i in range(n)])})
    rows = per_part.withColumn("__s", F.explode(F.array(*steps))).select("*", "__s.*")
    lost = lambda name: F.col(name)[F.col("before")] - F.col(name)[F.col("after")]
    return rows.select("part", "filter_order", "step", F.col("total")[F.col("after")].alias("kept"), lost("total").alias("removed"),
                       (F.col("__failing")[F.col("i")] - lost("total")).alias("redundant"),
                       F.col("__alone")[F.col("i")].alias("unique_fails"), *[lost(x).alias(f"{x}_lost") for x in labels],
                       F.col("__shapley")[F.col("i")].alias("shapley"))


#: The text filters of :func:`audit_text_filters`, by letter.
TEXT_FILTERS = "ABCDE"


def words_of(text: Column) -> Column:
    """The words of a text as an array: runs of characters other than white space."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def text_failures(text: Column, words: Column) -> list[Column]:
    """Whether a text has under 200 words; under half of its words distinct; over 2 in 100 characters A-Z; a symbol of ``#$%&*|``."""
    return [F.size(words) < 200, 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text), text.rlike(r"[#$%&*|]")]


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The orders of five text filters per ``source`` of ``docs`` (doc_id, text, source), by :func:`filter_orders`.

    Filters A to D are those of :func:`text_failures`; E removes documents whose
    text a smaller doc_id has too.  Labels are ``good`` (quality 1) and ``toxic``
    (toxic 1) of ``labels`` (doc_id, quality, toxic); of repeated ids, any row
    counts.  Null texts count as empty, null sources as an empty one.  Rows
    repeated with id and text are no copies of each other, and a null id is
    not larger than any other.  Without documents there are no rows.
    """
    texts = docs.select("doc_id", F.col("source").alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    failures = text_failures(F.col("text"), F.col("words"))
    facts = texts.withColumn("words", words_of(F.col("text"))).select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
        *[fails.alias(name) for name, fails in zip(TEXT_FILTERS, failures)])
    facts = written(facts, "filter-facts")
    # The first document of each text; a join by id and digest spreads even a third of all rows with one text.
    first = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = (labels.where("quality = 1 or toxic = 1").groupBy("doc_id")
             .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    rows = facts.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
    copied = F.col("doc_id").isNotNull() & F.col("first").isNull()
    found = survivors(rows, [*[F.col(x) for x in TEXT_FILTERS[:4]], copied], F.col("part"),
                      {"good": F.col("good"), "toxic": F.col("toxic")})
    return filter_orders(found, TEXT_FILTERS, ["good", "toxic"])
