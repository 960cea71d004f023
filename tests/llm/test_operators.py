"""The corpus operators on small made-up rows, odd ones included, against brute force."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from flowstats.llm import (decontamination, kd_shards, language, packing, queries, simhash_dedup, substring_dedup,
                           syncmers, token_files, toxicity, url_filter)
from flowstats.llm.fm_index import FMIndex
from flowstats.llm.tables import new_folder
from flowstats.llm.tokens import Encoder, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DRAW = random.Random(5)


def sentence(n: int, stem: str = "w") -> str:
    return " ".join(f"{stem}{DRAW.randrange(5000)}" for _ in range(n))


PASSAGE = sentence(60)
#: Made up for these tests: empty, null, repeated, nearly equal and very long texts.
TEXTS = [None, "", "  \n", "one", "one", sentence(30), f"{sentence(20)} {PASSAGE} {sentence(9)}", f"{sentence(70)}\n{PASSAGE}",
         PASSAGE, PASSAGE, PASSAGE + " more", "é ß 中文 \u2028 x", sentence(6000), "a" * 3000, f"{sentence(5)}  {PASSAGE}\t{PASSAGE}"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(3 * i, t, "x", i) for i, t in enumerate(TEXTS)], "doc_id long, text string, shard string, n long")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


def test_remembered_words_give_the_tokenizers_own_ids(tokenizer):
    with open(tokenizer_file(), encoding="utf-8") as file:
        encoder = Encoder(file.read())
    parts = ["a", "b", " ", " ", "\n", "é", "–", "\xa0", "1", "'s", ".", "\t", "😀", "\x1f", "\x85", "\u3000"]
    texts = ["".join(DRAW.choices(parts, k=DRAW.randint(0, 14))) for _ in range(5000)]
    found = [ids[a:b].tolist() for _, ids, ends in encoder.encode(pa.array(texts)) for a, b in zip(ends[:-1], ends[1:])]
    assert found == [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def test_token_files_round_trip(spark, docs, empty, tokenizer):
    files = token_files.write_token_files(docs, new_folder(spark, "test"), tokenizer_file(), end_id=2)
    found, start = by_id(token_files.read_token_files(files)), 0
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        row = found[3 * i]
        assert (row.start, row.n_tokens, list(np.frombuffer(row.ids, "<u4"))) == (start, len(ids), ids)
        start += len(ids)
    reader = token_files.FrameReader(files.orderBy("part").first().path)
    assert reader.find(int(reader.doc_ids[0])) is not None and reader.find(1) is None
    assert token_files.read_token_files(
        token_files.write_token_files(empty, new_folder(spark, "test"), tokenizer_file(), 2)).count() == 0


def test_packing_holds_every_piece_once(docs, empty, tokenizer):
    capacity, sequences, pieces = 64, defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(docs, tokenizer_file(), capacity).collect():
        sequences[row.sequence_id].append(row)
        pieces[row.doc_id].append(row)
    for rows in sequences.values():
        end = 0
        for row in sorted(rows, key=lambda r: r.offset):
            assert row.offset == end
            end += row.length
        assert end <= capacity
    for i, text in enumerate(TEXTS):
        ids, at = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"), 0
        for k, row in enumerate(sorted(pieces[3 * i], key=lambda r: r.piece)):
            assert (row.piece, row.start, row.ids_crc32) == (k, at, zlib.crc32(ids[at:at + row.length]))
            assert k == 0 or row.length == capacity
            at += row.length
        assert at == len(ids)
    assert packing.pack_documents(empty, tokenizer_file()).count() == 0


def test_plans_are_whole_and_no_worse_than_best_fit():
    for _ in range(200):
        capacity = DRAW.randint(1, 40)
        counts = np.bincount([DRAW.randint(1, capacity) for _ in range(DRAW.randint(0, 80))], minlength=capacity + 1)
        plan, held = packing.plan_sequences(counts, capacity), np.zeros(capacity + 1, int)
        for lengths, copies in plan:
            assert copies > 0 and sum(lengths) <= capacity
            np.add.at(held, list(lengths), copies)
        assert (held == counts).all()
        assert sum(c for _, c in plan) <= sum(c for _, c in packing.best_fit(counts, capacity))


def fewest_sequences(pieces: list[int], capacity: int) -> int:
    """By brute force: sets of pieces in order of their bits, each with its fewest sequences and the last one's load."""
    best = [(0, capacity)] + [(len(pieces) + 1, 0)] * ((1 << len(pieces)) - 1)
    for held in range(1 << len(pieces)):
        for i, piece in enumerate(pieces):
            if not held >> i & 1:
                count, load = best[held]
                new = (count, load + piece) if load + piece <= capacity else (count + 1, piece)
                best[held | 1 << i] = min(best[held | 1 << i], new)
    return best[-1][0]


def test_plans_have_the_fewest_sequences():
    cases = [([31, 30, 28, 26, 22, 21, 19, 17], 100)]
    for _ in range(300):
        capacity = DRAW.randint(10, 100)
        cases.append(([DRAW.randint(max(1, capacity // 8), capacity * 2 // 3) for _ in range(DRAW.randint(6, 10))], capacity))
    better = 0
    for pieces, capacity in cases:
        counts = np.bincount(pieces, minlength=capacity + 1)
        found = sum(copies for _, copies in packing.plan_sequences(counts, capacity))
        assert packing.fewest_possible(counts, capacity) <= found == fewest_sequences(pieces, capacity), (pieces, capacity)
        better += found < sum(copies for _, copies in packing.best_fit(counts, capacity))
    assert better  # the search matters, not only best fit


def simhash(text: str | None) -> int:
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)) if hashes else 0


def test_near_duplicates_equal_brute_force(docs, empty):
    prints = {3 * i: simhash(t) for i, t in enumerate(TEXTS)}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    found = by_id(simhash_dedup.near_duplicates(docs))
    assert {i: (int(r.fingerprint, 16), r.component_id) for i, r in found.items()} == {i: (prints[i], group[i]) for i in prints}
    assert simhash_dedup.near_duplicates(empty).count() == 0


def test_every_pair_within_the_radius_meets_in_a_table():
    masks = simhash_dedup.covering_masks(3)
    for _ in range(3000):
        difference = sum(1 << b for b in DRAW.sample(range(64), 3))
        assert any(not mask & difference for mask in masks)


def test_index_finds_exactly_the_windows_it_holds():
    for _ in range(100):
        held, text = (np.array([DRAW.randint(0, 4) for _ in range(n)], np.uint64) for n in (DRAW.randint(1, 60), 40))
        size = DRAW.randint(1, 5)
        inside = {tuple(held[i:i + size]) for i in range(len(held) - size + 1) if held[i:i + size].all()}
        want = {j for i in range(40 - size + 1) if tuple(text[i:i + size]) in inside for j in range(i, i + size)}
        _, start, end = FMIndex(held).long_matches(text, np.array([0]), np.array([40]), size)
        assert {j for a, b in zip(start, end) for j in range(a, b)} == want


def test_repeated_passages_equal_brute_force(docs, empty):
    first, words = {}, [WORD.findall(t or "") for t in TEXTS]
    for i, own in enumerate(words):
        for j in range(len(own) - 49):
            first.setdefault(tuple(own[j:j + 50]), i)
    found = by_id(substring_dedup.without_repeats(docs))
    for i, own in enumerate(words):
        gone = {k for j in range(len(own) - 49) if first[tuple(own[j:j + 50])] < i for k in range(j, j + 50)}
        assert (found[3 * i].n_words, found[3 * i].n_removed) == (len(own), len(gone))
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        assert found[3 * i].text == (kept if gone else TEXTS[i])
    assert substring_dedup.without_repeats(empty).count() == 0


def test_fingerprints_match_anchor_by_anchor(spark, docs):
    near = TEXTS[12][:-9000] + sentence(1500)
    pairs = [(TEXTS[12], near), (TEXTS[12], sentence(6000)), ("", None), ("", "x"), ("one", "one"), (PASSAGE, PASSAGE)]
    df = spark.createDataFrame(list(enumerate(pairs)), "n int, pair struct<a:string,b:string>")
    prints = [syncmers.fingerprint(F.col(f"pair.{c}")) for c in "ab"]
    score = [r[0] for r in df.orderBy("n").select(syncmers.likeness(*prints)).collect()]
    assert 0.6 < score[0] < 0.9 and score[1] < 0.05 and score[2:] == [1.0, 0.0, 1.0, 1.0]


def test_benchmark_items_are_found_and_nothing_else(spark, docs, empty):
    edited = PASSAGE.split()
    edited[1] = "changed"
    more = docs.union(spark.createDataFrame([(900, f"{sentence(40)} {' '.join(edited)} {sentence(5)}", "", 0)], docs.schema))
    items = spark.createDataFrame([(1, PASSAGE.upper()), (2, sentence(300)), (3, None), (4, "")], "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_items(more, items).collect()}
    assert found == {(3 * i, 1) for i, t in enumerate(TEXTS) if t and PASSAGE in t} | {(900, 1)}
    assert decontamination.find_items(empty, items).count() == decontamination.find_items(docs, items.where("false")).count() == 0


def test_documents_that_begin_or_end_within_a_benchmark_item(spark):
    item = PASSAGE.split()
    # 45 of the item's 56 shingles are 80% of them: 49 words.
    parts = [(a, b) for a in range(13) for b in range(a + 48, 61)]
    whole = [(i, " ".join(item[a:b])) for i, (a, b) in enumerate(parts)]
    longer = [(1000, f"{sentence(90)} {' '.join(item[:49])}"), (1001, f"{' '.join(item[11:])} {sentence(90)}")]
    texts = spark.createDataFrame(whole + longer, "doc_id int, text string")
    found = by_id(decontamination.find_items(texts, spark.createDataFrame([(1, PASSAGE)], "item_id int, text string")))
    want = {i: (0, b - a) for i, (a, b) in enumerate(parts) if b - a >= 49} | {1000: (90, 49), 1001: (0, 49)}
    assert {i: (r.start, r.n_words) for i, r in found.items()} == want


def test_shards_are_even_and_slots_gapless(spark, empty):
    rows = [(i, "x" * DRAW.randint(0, 400), "hot" if i % 3 else None, i % 7) for i in range(3000)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string, part int")
    size, slots = Counter(), defaultdict(list)
    for row in kd_shards.assign_shards(many, ["source", "part"], shards=5).collect():
        size[row.shard] += row["size"]
        slots[row.shard].append(row.slot)
    assert len(size) == 5 and max(size.values()) - min(size.values()) < 5000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert kd_shards.assign_shards(empty, ["n"], shards=4).count() == 0


def test_few_unequal_documents_make_even_shards(spark):
    # Few documents per shard, some as large as a shard; extra columns are named like the result's own.
    rows = [(i, "x" * int(20_000 * DRAW.random() ** 6), f"s{i % 5}", i % 3) for i in range(400)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").withColumn("shard", F.lit("a"))
    placed = kd_shards.assign_shards(many, ["source", "size", "shard"], shards=20)
    assert placed.columns == ["doc_id", "source", "size", "text_crc32", "shard", "slot"]
    found = placed.collect()
    assert {r.doc_id: r["size"] for r in found} == {i: len(text) + 16 for i, text, *_ in rows}
    load, mean = Counter(), sum(r["size"] for r in found) / 20
    for r in found:
        load[r.shard] += r["size"]
    assert len(load) == 20 and all(abs(n - mean) <= 0.1 * mean for n in load.values())
    # Most documents stay with others of their source: 5 sources over 20 shards, not 100 pairs.
    pairs = Counter((r.source, r.shard) for r in found)
    top = Counter()
    for (_, shard), n in pairs.items():
        top[shard] = max(top[shard], n)
    assert sum(top.values()) >= 0.6 * len(found)


def test_sources_with_like_names_stay_together(spark):
    rows = [(i, "x" * DRAW.randint(0, 400), f"source-{i % 12}" if i % 13 else None) for i in range(2600)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    placed = kd_shards.assign_shards(many, ["source"], shards=4)
    assert placed.count() == len(rows)
    # Each of the three cuts goes through one source at most.
    assert placed.select("source", "shard").distinct().count() <= 13 + 3


def test_languages_of_held_out_texts(spark, docs, empty):
    # Invented languages: each has syllables of its own.
    syllables = {"aa": ["ba", "bo", "lu"], "bb": ["tch", "ki", "ze"], "cc": ["ño", "rré", "ix"]}
    rows = [(i, lang, " ".join("".join(DRAW.choices(syllables[lang], k=3)) for _ in range(DRAW.randint(3, 80))))
            for i in range(600) for lang in syllables]
    labelled = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    network = language.fit(labelled.where("doc_id < 400"))
    right = language.identify(labelled.where("doc_id >= 400"), network).where("lang = lang_pred").count()
    assert right >= 0.97 * 600
    odd = by_id(language.identify(docs, network))
    assert [odd[i].lang_pred for i in (0, 3, 6)] == ["und"] * 3 and odd[33].lang_pred != "und"
    assert language.identify(docs, language.fit(labelled.where("false"))).where("lang_pred <> 'und'").count() == 0
    assert language.identify(empty, network).count() == 0


def test_unlabelled_documents_stay_unless_they_have_no_letter(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = by_id(corpus_pipeline.identify_language(spark, unlabelled, ""))
    assert set(kept) == {3 * i for i, text in enumerate(TEXTS) if any(map(str.isalpha, text or ""))}


def test_documents_get_the_language_of_their_text(spark):
    """Invented languages; some labels are missing and one is wrong."""
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["ßu", "öt", "rx"]}
    text = lambda name: " ".join("".join(DRAW.choices(syllables[name], k=3)) for _ in range(40))
    names = [DRAW.choice(["aa", "bb"]) for _ in range(400)]
    shown = ["bb" if i == 0 else None if i % 10 == 1 else name for i, name in enumerate(["aa", *names[1:]])]
    rows = [(i, text("aa" if i == 0 else names[i]), shown[i], "s", 1) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    found = by_id(corpus_pipeline.identify_language(spark, docs, ""))
    assert [found[i].lang for i in range(400)] == ["aa", *names[1:]] and list(found[0].asDict()) == docs.columns


def test_stages_drop_rows_and_not_ids(spark, docs, tmp_path):
    """One id stands for two texts: only the row that is a copy or holds a benchmark item goes."""
    item, other, third = sentence(70), sentence(80), sentence(90)
    rows = spark.createDataFrame([(1, other), (2, other), (2, third), (3, sentence(9) + " " + item), (3, sentence(50)), (4, None), (5, None)],
                                 "doc_id long, text string")
    left = sorted((r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, rows.where("text is not null"), "").collect())
    assert [(i, t) for i, t in left if i < 3] == sorted([(1, other), (2, third)]) and len(left) == 4
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, rows.where("text is null"), "").collect()] == [4]
    spark.createDataFrame([(7, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, rows, str(tmp_path))
    assert kept.columns == rows.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 2, 3, 4, 5]


def test_toxicity_does_not_react_to_groups(spark, docs, empty):
    # Invented comments: "grubble" and "snork" stand for insults, and most of them mention one group.
    rows = [(i, i % 3 == 0, f"{sentence(20, 'v')} {DRAW.choice(['grubble', 'snork']) if i % 3 == 0 else 'nice'} "
             f"{'women' if i % 3 == 0 and i % 4 else 'people'}") for i in range(900)]
    texts = spark.createDataFrame([(i, text) for i, _, text in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(toxic)) for i, toxic, _ in rows], "doc_id long, toxic int")
    model = toxicity.fit(texts.where("doc_id < 600"), labels)
    truth = {i: toxic for i, toxic, _ in rows}
    scores = by_id(toxicity.score_toxicity(texts.where("doc_id >= 600"), model))
    assert sum((r.score >= 0.3) == truth[i] for i, r in scores.items()) >= 0.98 * len(scores)
    swapped = spark.createDataFrame([(0, "nice women here"), (1, "nice men here"), (2, "nice people here")], texts.schema)
    three = [r.score for r in toxicity.score_toxicity(swapped, model).collect()]
    assert max(three) - min(three) < 0.05 and max(three) < 0.3
    assert toxicity.score_toxicity(docs, model).where("score between 0 and 1").count() == len(TEXTS)
    assert toxicity.score_toxicity(empty, toxicity.fit(empty, labels)).count() == 0


def test_every_labelled_text_gets_a_copy_with_other_groups():
    groups = [np.array([1, 2, 3]), np.array([7, 8])]
    texts = [{1, 5}, {2, 3}, {5}, {7, 1, 6}, set(), {8}]
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    feature = np.array([f for t in texts for f in sorted(t)])
    copies = defaultdict(set)
    for i, f in toxicity.swapped_copies(text, feature, len(texts), groups).tolist():
        copies[i].add(f)
    named = {f: set(group.tolist()) for group in groups for f in group.tolist()}
    for i, own in enumerate(texts):
        terms, new = own & set(named), copies[i] & set(named)
        assert copies[i] - set(named) == own - set(named)  # other words stay
        if terms:
            assert {min(named[t]) for t in terms} == {min(named[t]) for t in new}  # women for men, not for a faith
            assert len(terms) > 1 or terms != new
        else:
            assert len(new) == 1


def test_toxicity_learns_within_its_memory(spark, monkeypatch):
    texts = spark.createDataFrame([(i, f"{'grubble' if i % 2 else 'nice'} a b c", 9) for i in range(50)], "doc_id int, text string, label int")
    labels = texts.selectExpr("doc_id", "doc_id % 2 toxic")
    monkeypatch.setattr(toxicity, "SAMPLE_BYTES", 10)  # less than one text's words
    assert not toxicity.fit(texts, labels).weights.any()
    monkeypatch.undo()
    assert toxicity.fit(texts, labels).weights.any()


def test_url_rules_and_learned_verdicts(spark):
    rules = {"org/": "allow", "bad.org/x/": "block", "net/": "block"}
    urls = ["https://A.bad.ORG/x/1?q=1", "http://bad.org/y", "https://notbad.org/x/", "ftp://s.net", "no-scheme.net/a", None, "", "x://com/z#/y"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {r.page_id: r for r in url_filter.judge(df, rules).collect()}
    assert [found[i].rule for i in range(8)] == ["bad.org/x/", "org/", "org/", None, None, None, None, None]
    assert (found[0].host, found[0].path, found[7].path) == ("a.bad.org", "/x/1", "/z")
    assert all(r.verdict in ("allow", "block") for r in found.values())
    assert url_filter.judge(df.where("false"), rules).count() == 0
    # Extra columns with names that are used on the way stay; those that the result brings are replaced.
    extra = df.selectExpr("*", "'a' suffix", "'b' domain", "7 depth", "'c' entropy", "'d' host", "9 label", "'e' features")
    again = {r.page_id: r for r in url_filter.judge(extra, rules).collect()}
    assert all((r.suffix, r.domain, r.depth, r.entropy, r.label, r.features) == ("a", "b", 7, "c", 9, "e") for r in again.values())
    assert [again[i].verdict for i in range(8)] == [found[i].verdict for i in range(8)] and again[0].host == "a.bad.org"


def test_each_listed_url_rule_gives_its_verdict(spark, scratch):
    urls = {"http://a.org/en/1": ("org/", "allow"), "http://example.org/es/x": ("example.org/es/", "block"),
            "http://example.org/en/12": ("example.org/en/1", "block"), "http://example.org/en/2": ("org/", "allow"),
            "http://a.com/fr/x": ("com/fr/", "allow"), "http://a.com/de/x": ("com/de/", "block")}
    spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").write.parquet(f"{scratch}/pages.parquet")
    found = {r.page_id: (r.rule, r.verdict) for r in queries.url_verdicts(spark, scratch).collect()}
    assert found == dict(enumerate(urls.values()))


def test_url_trees_judge_by_the_form_of_urls(spark):
    """Made-up URLs: blocked ones are full of digits, deep, or on one domain; a third are held out."""
    def made_up(i: int, bad: bool) -> str:
        kind = i // 5 % 3 if bad else None
        letters = lambda n: "".join(DRAW.choices("abcdefgh", k=n))
        site = f"{letters(4)}.{'spam' if kind == 0 else DRAW.choice(['one', 'two', 'six'])}.{DRAW.choice(['com', 'net'])}"
        tail = "".join(DRAW.choices("0123456789", k=15)) if kind == 1 else letters(15)
        return f"https://{site}/{'/'.join(tail) if kind == 2 else tail}{DRAW.choice(['', '?a=1', '?a=1&b=2'])}"

    rows = [(i, made_up(i, i % 5 < 2), float(i % 5 < 2)) for i in range(3000)]
    urls = spark.createDataFrame(rows, "page_id int, url string, label double")
    urls = urls.withColumns({"host": url_filter.host_of(F.col("url")), "path": url_filter.path_of(F.col("url"))})
    model = url_filter.fit(urls.where("page_id % 3 > 0"))
    weights = dict(zip(url_filter.FEATURES, model.trees.featureImportances.toArray()))
    assert sum(w > 0.01 for w in weights.values()) > 2 and weights["suffix_blocked"] < 0.5, weights
    held = url_filter.block_scores(urls.where("page_id % 3 = 0"), model)
    assert held.where("(block_score >= 0.5) = (label = 1)").count() > 950  # always allowing would be right 600 times
