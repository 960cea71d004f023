"""Filter audit, quality and phrases on small made-up rows, odd ones included, against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowstats.llm import filter_audit, phrases, quality

DRAW = random.Random(11)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def text(n: int, stems=("w", "x"), distinct=4000) -> str:
    return " ".join(DRAW.choice(stems) + str(DRAW.randrange(distinct)) for _ in range(n))


# --- filter audit

def test_positional_counts_add_up_every_bit():
    random_words = np.random.default_rng(3)
    for n, groups in ((0, 1), (1, 3), (2, 1), (500, 7), (3000, 2)):
        words, group = random_words.integers(0, 1 << 32, n, np.uint32), random_words.integers(0, groups, n)
        expected = np.zeros((groups, 32), int)
        np.add.at(expected, group, words[:, None] >> np.arange(32) & 1)
        assert (filter_audit.positional_counts(words, group, groups) == expected).all()


def failures(rows: list[tuple]) -> list[set]:
    """The letters of the filters that each (id, text, ...) fails."""
    found = []
    for own, body, *_ in rows:
        body = body or ""
        words = WORD.findall(body)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", body)) > 2 * len(body), "D": bool(re.search(r"[#$%&*|]", body)),
                 "E": own is not None and any(i is not None and i < own and (t or "") == body for i, t, *_ in rows)}
        found.append({x for x, bad in fails.items() if bad})
    return found


@pytest.fixture(scope="module")
def filtered():
    long, doubled = text(250), text(30) * 9
    texts = [None, "", long, long, long, doubled, doubled + " #", text(300).upper(), text(210) + "&", long + " %", "A B", text(199),
             text(200), "é" * 40 + "A", "\n\t", long]
    rows = [(i * 7 % 17, t, [None, "", "a", "b"][i % 4]) for i, t in enumerate(texts)]
    return rows + [(rows[2][0], long, "a"), (None, long, "b")]


def test_filter_orders_match_brute_force(spark, filtered):
    docs = spark.createDataFrame([(*r, "x", 1) for r in filtered], "doc_id long, text string, source string, part string, first int")
    labels = {1: (1, 0), 2: (0, 1), 3: (1, 1), 4: (None, 1), 7: (1, None), 14: (1, 1)}
    label_rows = spark.createDataFrame([(i, *q, "y") for i, q in labels.items()], "doc_id long, quality int, toxic int, text string")
    found = {(r.part, r.filter_order, r.step): r for r in filter_audit.audit_text_filters(docs, label_rows).collect()}
    fails, count = failures(filtered), 0
    for part in {r[2] or "" for r in filtered}:
        own = [(r[0], f) for r, f in zip(filtered, fails) if (r[2] or "") == part]
        shapley, rows = Counter(), []
        for order in permutations("ABCDE"):
            left = own
            for step, x in enumerate(order, 1):
                gone = [(i, f) for i, f in left if x in f]
                left = [(i, f) for i, f in left if x not in f]
                shapley[x] += len(gone)
                rows.append((("".join(order), step), x, (
                    len(left), len(gone), sum(x in f for _, f in own) - len(gone), sum(f == {x} for _, f in own),
                    sum(labels.get(i, (0, 0))[0] == 1 for i, _ in gone), sum(labels.get(i, (0, 0))[1] == 1 for i, _ in gone))))
        for key, x, expected in rows:
            row = found[(part, *key)]
            assert tuple(row)[3:] == (*expected, shapley[x]), (part, key)
            count += 1
    assert count == len(found)
    assert filter_audit.audit_text_filters(docs.where("false"), label_rows).count() == 0


# --- quality

def clean() -> str:
    return ". ".join(text(12, ("the", "of", "and", "be"), 300).capitalize() for _ in range(DRAW.randint(2, 9))) + "."


def junk() -> str:
    return DRAW.choice([lambda: clean().upper() + "!!", lambda: " ".join([text(1)] * 60), lambda: clean().replace(" ", " | "),
                        lambda: clean().replace(" ", "$$$ ")])()


def test_quality_is_learned_from_good_texts_alone(spark):
    """Only some good texts carry a label; the share of bad ones, and what they look like, is never told."""
    good = [DRAW.random() < 0.7 for _ in range(3000)]
    docs = spark.createDataFrame([(i, clean() if g else junk(), 0.5) for i, g in enumerate(good)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, 1 if g else 0, "z") for i, g in enumerate(good) if i % 3 == 0], "doc_id long, quality int, text string")
    model = quality.fit(docs.where("doc_id < 2000"), labels)
    assert 0.6 < model.prior < 0.85
    held = {r.doc_id: r.score for r in quality.score_quality(docs.where("doc_id >= 2000"), model).collect()}
    right = sum((s >= 0.3) == good[i] for i, s in held.items())
    assert right > 0.9 * len(held)
    assert all(held[i] >= 0.3 for i in held if good[i])
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "a" * 2_000_000), (4, "a")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model).collect())


def test_quality_without_good_texts_is_undecided(spark):
    docs = spark.createDataFrame([(1, "a"), (None, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    for given in (docs, docs.where("false")):
        assert {r.score for r in quality.score_quality(docs, quality.fit(given, none)).collect()} == {0.5}


# --- phrases

def phrase_counts(rows: list[tuple]) -> tuple[Counter, Counter]:
    counts, totals = Counter(), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, body in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (body or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts.update((lang or "und", *words[i:i + n]) for i in range(len(words) - n + 1))
    return counts, totals


def expected_collocations(rows, least, top):
    counts, totals = phrase_counts(rows)
    found = defaultdict(list)
    candidates = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    for (lang, *words), a in candidates.items():
        if len(words) == 2 and any(q[0] == lang and len(q) == 4 and list(words) in [list(q[1:3]), list(q[2:])] and 100 * b >= 50 * a
                                   for q, b in candidates.items()):
            continue
        cuts = [(10**6 * a * a // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found[lang].append((-score, -a, " ".join(words).encode(), counts[(lang, *words[:k])], counts[(lang, *words[k:])]))
    return {(lang, rank): (p.decode(), -a, l, r, totals[lang], -score)
            for lang, rows in found.items() for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1)}


@pytest.mark.parametrize("small", [False, True], ids=["one run", "many runs"])
def test_collocations_match_brute_force(spark, monkeypatch, small):
    stems = ["New", "york", "é", "中文", "the", "of", " x", "a\xa0b", "City"]
    bodies = [DRAW.choice(["", "in "]) + "".join(DRAW.choice(stems) + DRAW.choice([" ", " ", " ", "\t", "  ", ", ", "\n", ".", "!"])
                                                 for _ in range(DRAW.randint(0, 60))) for _ in range(150)]
    rows = [(DRAW.choice(["en", "de", None, "und"]), b) for b in [*bodies, None, "", "...", bodies[0], "new york city " * 700]]
    if small:  # containers burst, subtrees leave the trie, and long texts are cut
        monkeypatch.setattr(phrases, "CONTAINER", 16)
        monkeypatch.setattr(phrases, "STRETCH", 50)
        table = pa.table({"group": [r[0] or "und" for r in rows], "text": [r[1] for r in rows]})
        monkeypatch.setattr(phrases, "HELD", 100)
        counts = Counter()
        for run in phrases._count(iter(table.to_batches()), None):
            keys = list(zip(run["group"].to_pylist(), run["phrase"].to_pylist()))
            assert keys == sorted(keys, key=lambda k: (k[0].encode(), [w.encode() for w in k[1].split(" ")]))
            counts.update(dict(zip(keys, run["n"].to_pylist())))
        brute = {(k[0], " ".join(k[1:])): n for k, n in phrase_counts(rows)[0].items() if len(k) < 4}
        assert counts == brute
        return
    docs = spark.createDataFrame([(*r, 1, "g") for r in rows], "lang string, text string, n int, group string").repartition(4)
    found = {(r.lang, r["rank"]): tuple(r)[2:] for r in phrases.collocations(docs, "lang", least=10, top=20).collect()}
    assert found == expected_collocations(rows, 10, 20)
    assert phrases.collocations(docs.where("false"), "lang", 10, 20).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 3_000_000_000_001, 3_000_000_000_007, 9_000_000_000_011
    row = spark.range(1).select(*[F.lit(v).alias(k) for k, v in (("a", a), ("l", l), ("r", r))]).select(phrases.cut_score())
    assert row.first()[0] == 10**6 * a * a // (l * r)
