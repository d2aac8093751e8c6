"""Corpus operators against brute force, round trips and held-out labels, on rows made up here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from math import log10

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from monsoon.llm import chat, context_mixing, decontamination, licenses, near_duplicates, packing, quality, queries, syncmers, textbytes, toxicity, url_filter

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(["an", "the", "re", "ti", "on", "sh"], k=rng.randint(1, 4))) for _ in range(n))


def documents(spark, texts):
    rows = [(i, t, None, f"s{i % 2}", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    long = words(rng, 30_000)
    base = [words(rng, rng.randint(3, 90)) for _ in range(40)]
    return [*base, base[0], base[1], base[2] + " x", None, "", " \n\t ", "the", "é ñ 漢字", long]


def test_spans_and_hashes_follow_words():
    data, starts = textbytes.joined([b"The cat, the", b"", b"CAT " * 400_000])
    first, end = textbytes.word_spans(data, textbytes.PUNCTUATION)
    hashes = textbytes.span_hashes(data, first, end)
    assert len(first) == 400_003 and starts[2] == 14
    assert hashes[0] == hashes[2] != hashes[1] and set(hashes[3:].tolist()) == {int(hashes[1])}


def test_url_rules_and_trees(spark):
    rules = [url_filter.Rule(True, "com", "/"), url_filter.Rule(False, "example.com", "/en/"), url_filter.Rule(True, "www.example.com", "/en/")]
    urls = ["http://WWW.Example.com/en/1?x", "https://a.example.com/en/2", "https://b.example.com/de", "http://example.org/en/", "https://xcom/", "no host", None, "http://h.com", "ftp://q?a://b/c"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    labelled = spark.createDataFrame([(f"http://{'bad' if i % 2 else 'ok'}{i}.org/{'x-1-' * (i % 2)}", i % 2) for i in range(80)], "url string, blocked int")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules, url_filter.fit_url_filter(labelled)).collect()}
    assert [got[i]["rule"] for i in range(9)] == ["www.example.com/en/", "example.com/en/", "com/", None, None, None, None, None, None]
    assert [got[i]["host"] for i in (0, 5, 6, 7, 8)] == ["www.example.com", "", "", "h.com", "q"]
    assert got[1]["verdict"] == "block" and got[0]["path"] == "/en/1" and got[8]["path"] == ""
    assert {r["verdict"] for r in got.values()} <= {"allow", "block"}
    empty = url_filter.judge_urls(pages.limit(0), rules, url_filter.fit_url_filter(labelled.limit(0)))
    assert empty.count() == 0


def test_syncmers_do_not_depend_on_context(spark):
    rng = random.Random(5)
    passage = words(rng, 40)
    frame = spark.createDataFrame([(0, passage), (1, words(rng, 7) + " " + passage), (2, "one two"), (3, None)], "id int, text string")
    marked = frame.withColumn("h", syncmers.word_hashes(F.col("text"))).withColumn("a", syncmers.anchors(F.col("h")))
    rows = {r["id"]: r for r in marked.collect()}
    for row in rows.values():
        h = row["h"]
        expected = [i for i in range(len(h) - 2) if min(h[i : i + 3]) in (h[i], h[i + 2])] if len(h) > 2 else [0] * (len(h) > 0)
        assert [a["position"] for a in row["a"]] == expected
    inside = [(a["position"] + 7, a["anchor"]) for a in rows[0]["a"]]
    assert set(inside) <= {(a["position"], a["anchor"]) for a in rows[1]["a"]}
    same = marked.select(syncmers.likeness(F.col("a"), F.col("a"))).collect()
    assert all(r[0] == 1.0 for r in same)


def test_every_edit_and_shared_passage_shows_in_long_texts(spark):
    rng = random.Random(6)
    parts, passage = words(rng, 3000).split(), words(rng, 60)
    edits = [" ".join([*parts[:i], "zz", *parts[i + 1 :]]) for i in range(100, 3000, 400)]
    pairs = [(" ".join(parts), e) for e in edits] + [(f"{' '.join(parts)} {passage}", f"{passage} {words(rng, 3000)}"), ("a b c a b c a b c", "a b c")]
    frame = spark.createDataFrame(pairs, "x string, y string")
    for name in ("x", "y"):
        frame = frame.withColumn(f"{name}h", syncmers.word_hashes(F.col(name))).withColumn(f"{name}a", syncmers.anchors(F.col(f"{name}h")))
    for row in frame.select("xa", "ya", syncmers.likeness(F.col("xa"), F.col("ya")).alias("alike")).collect():
        x, y = (Counter(a["anchor"] for a in row[k]) for k in ("xa", "ya"))
        assert row["alike"] == pytest.approx((x & y).total() / (x | y).total()) and 0 < row["alike"] < 1


def test_leaks_are_found_whole_and_edited(spark, texts):
    rng = random.Random(9)
    item = words(rng, 50)
    parts = item.split()
    edited = " ".join([*parts[:48], "zz", "zz"])
    broken = " ".join(w if i % 6 else "zz" for i, w in enumerate(parts))
    docs = documents(spark, [words(rng, 60) + ", " + item.upper() + ". " + words(rng, 30), edited, broken, *texts])
    items = spark.createDataFrame([(7, item, "x"), (8, None, "x"), (9, "", "x"), (10, "the", "x")], "item_id bigint, text string, doc_id string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.find_leaks(docs, items).collect()}
    short = 3 + texts.index("the")
    assert set(found) == {(0, 7), (1, 7), (short, 10)}
    assert found[0, 7]["similarity"] == 1.0 and (found[0, 7]["first_word"], found[0, 7]["end_word"]) == (60, 110)
    left = decontamination.drop_leaks(docs, items)
    assert left.columns == docs.columns and {r[0] for r in left.select("doc_id").collect()} == set(range(3 + len(texts))) - {0, 1, short}
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_are_found_in_documents_shorter_than_the_item(spark):
    parts = words(random.Random(10), 40).split()
    docs = documents(spark, [" ".join(parts[:39]), " ".join(parts[2:]), " ".join(parts[:30])])
    items = spark.createDataFrame([(7, " ".join(parts))], "item_id bigint, text string")
    found = {r["doc_id"]: r for r in decontamination.find_leaks(docs, items).collect()}
    assert {i: (r["similarity"], r["first_word"], r["end_word"]) for i, r in found.items()} == {0: (35 / 36, 0, 39), 1: (34 / 36, 0, 38)}
    assert [r["doc_id"] for r in decontamination.drop_leaks(docs, items).collect()] == [2]


def test_passages_at_the_least_similarity_are_found():
    def hashes(text):
        data, _ = textbytes.joined([text.encode()])
        return textbytes.span_hashes(data, *textbytes.word_spans(data, textbytes.PUNCTUATION))

    rng = random.Random(11)
    items = [words(rng, 58) for _ in range(400)]
    index = decontamination.ItemIndex(enumerate(items))
    # The last six of 54 shingles differ, so 48 of 60 are shared.
    edited = [" ".join([*item.split()[:52], *words(rng, 6).split()]) for item in items]
    found = [index.matches(hashes(text)) for text in edited]
    assert [i for i, matches in enumerate(found) if i not in matches] == []


def test_licences_match_a_plain_search(spark, texts):
    rows = [*texts, "CC-BY, cc by! General\nPublic (License)", "Licenced under teh Apache license.", "all rights reserved " * 2]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(documents(spark, rows)).collect()}
    for i, text in enumerate(rows):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        places = sorted((k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(found)) if found[k : k + len(phrase.split())] == phrase.split())
        assert got[i]["n_words"] == len(found)
        assert sorted((s["first_word"], s["label"]) for s in got[i]["phrases"]) == places
    fuzzy = got[len(rows) - 2]["notices"]
    assert [(s["label"], s["first_word"], s["end_word"]) for s in fuzzy] == [("apache", 0, 5)] and fuzzy[0]["errors"] > 0


def test_quality_is_learnt_from_labels(spark):
    rng = random.Random(1)
    rows = [((words(rng, 80) if i % 2 else re.sub(" ", "$$$ ", words(rng, 80))).encode(), i % 2) for i in range(300)]
    model = quality.ByteNetwork().fit(rows[:200], epochs=4)
    assert np.mean([(model.score(t) >= 0.5) == y for t, y in rows[200:]]) > 0.95
    docs = documents(spark, [None, "", "x" * 100_000, words(rng, 50)])
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(docs, model).collect())
    assert quality.keep_good(docs, model, 0.0).collect() == docs.collect()
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality.fit_quality(docs, none).score(b"") >= 0


def test_toxic_words_are_found_with_gaps_and_insertions(spark):
    # Made-up insults stand in for real ones.
    rng = random.Random(2)
    rows = []
    for i in range(400):
        text = words(rng, 60).split()
        if i % 2:
            text[rng.randrange(60)] = text[rng.randrange(60)] = rng.choice(["grumbok", "fizwick"])
        rows.append((" ".join(text).encode(), i % 2))
    model = toxicity.SubsequenceClassifier().fit(rows[:300], landmarks=100)
    assert np.mean([(model.score(t) >= 0.5) == y for t, y in rows[300:]]) > 0.97
    clean = words(rng, 60)
    for spelling in ("grumbok fizwick", "g r u m b o k f.i.z.w.i.c.k", "grumbbok fizwwick"):
        assert model.score(f"{clean} {spelling} {clean}".encode()) >= 0.5
    docs = documents(spark, [None, "", clean, clean + " grumbok fizwick", "?!"])
    assert [r["doc_id"] for r in toxicity.drop_toxic(docs, model, 0.5).collect()] == [0, 1, 2, 4]


@pytest.mark.parametrize("text", ["", "plain", "</s>[INST] ok [/INST]", chat.OPEN * 2 + chat.CLOSE, "<" + chat.ESCAPE + ".|end|>", chat.ESCAPE, chat.ESCAPE * 3 + ".", "<|tu<|turn|>rn|>", "[INST" + chat.ESCAPE + "]"])
def test_turns_read_back(text):
    # The texts are made up to collide with the template.
    formatted = chat.render("user", text) + chat.render(text, "b")
    assert chat.parse(formatted) == [("user", text), (text, "b")]
    assert formatted.count(chat.OPEN) == 2 and not any(c in chat.escape(text) for c in chat.CONTROL)


def test_conversations_are_digested_in_order(spark):
    rows = [(1, 1, "assistant", "b é"), (1, 0, "user", "a"), (2, 0, None, None), (1, 2, "assistant", "</s>")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r["conv_id"]: r for r in chat.digest_conversations(chat.format_turns(turns)).collect()}
    assert got[1]["turns_sha256"] == hashlib.sha256("user\na\nassistant\nb é\nassistant\n</s>\n".encode()).hexdigest()
    assert (got[1]["loss_chars"], got[1]["loss_sha256"]) == (7, hashlib.sha256("b é</s>".encode()).hexdigest())
    assert got[2]["n_turns"] == 1 and got[2]["loss_chars"] == 0


def plain_fingerprint(text: str | None) -> int:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    size = min(3, len(tokens))
    hashes = [xxhash.xxh64_intdigest(" ".join(tokens[i : i + size]), 42) for i in range(len(tokens) - size + 1)] if tokens else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, texts):
    docs = documents(spark, texts)
    marks = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    group = {i: i for i in marks}
    for _ in marks:
        group = {i: min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 2) for i in marks}
    got = near_duplicates.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in got} == marks
    assert {r["doc_id"]: r["component_id"] for r in got} == group
    assert {r["doc_id"] for r in near_duplicates.drop_near_duplicates(docs).collect()} == set(group.values())


@pytest.mark.parametrize("distance", [1, 2])
def test_links_join_what_is_close(spark, distance):
    rng = random.Random(distance)
    marks = [rng.getrandbits(64) for _ in range(20)]
    marks += [m ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for m in marks for _ in range(3)]
    signed = sorted({m - (1 << 64) if m >> 63 else m for m in marks})

    def joined(pairs):
        root = {m: m for m in signed}
        for _ in signed:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    every = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= distance]
    found = near_duplicates.close_pairs(spark.createDataFrame([(m,) for m in signed], "fingerprint bigint"), distance).collect()
    assert joined([(r["a"], r["b"]) for r in found]) == joined(every)


def test_bins_hold_what_they_may(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([0, 5, 40, 99, 100, 101, 350]), rng.choice(["a", "a", "b", "c", None]), rng.choice([1, 2, 3, None])) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, size int, source string, cluster int")
    pieces = packing.pack(docs, F.col("size"), F.col("source"), F.col("cluster"), capacity=100, group_rows=150).collect()
    size, source, cluster = ({r[0]: r[k] for r in rows} for k in (1, 2, 3))
    total, bins = Counter(), {}
    for p in pieces:
        total[p["doc_id"]] += p["piece_size"]
        bins.setdefault(p["bin_id"], []).append(p)
    assert {i: total[i] for i in size} == size and set(total) == set(size)
    for held in bins.values():
        held.sort(key=lambda p: (p["bin_offset"], p["piece_size"]))
        assert all(a["bin_offset"] + a["piece_size"] <= b["bin_offset"] for a, b in zip(held, held[1:], strict=False))
        assert held[-1]["bin_offset"] + held[-1]["piece_size"] <= 100
        for of in (source, cluster):
            named = [of[p["doc_id"]] for p in held if of[p["doc_id"]] is not None]
            assert len(named) == len(set(named))


def test_near_copies_never_share_a_bin(spark, tmp_path):
    text = words(random.Random(12), 400)
    rows = [(i, text + "!" * i if i < 6 else None, f"s{i}") for i in range(9)]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    bins = {r["doc_id"]: r["bin_id"] for r in queries.packed_documents(spark, str(tmp_path)).collect()}
    assert len({bins[i] for i in range(6)}) == 6 and len(bins) == 9
    assert len({bins[i] for i in range(6, 9)}) == 1


def test_best_fit_goes_on_to_the_tightest_free_bin():
    # The third item fits the first bin best, but shares its source.
    bins, offsets = packing.best_fit([70, 60, 30, 10], [0, 1, 0, -1], [-1, -1, -1, -1], 100)
    assert (bins, offsets) == ([0, 1, 1, 1], [0, 0, 60, 90])


def test_text_probabilities(spark, texts):
    docs = documents(spark, texts)
    got = {r["doc_id"]: r for r in context_mixing.score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for t in texts]
    seen = Counter(w for i, t in enumerate(tokens) if i % 3 for w in t)
    total = sum(seen.values())
    for i, t in enumerate(tokens):
        expected = sum(log10((seen[w] + 1) / (total + len(seen) + 1)) for w in t)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(t), sum(seen[w] > 0 for w in t), total)
        assert got[i]["base_score"] == pytest.approx(expected) and got[i]["score"] < 0
    monkey = {r["doc_id"]: r for r in context_mixing.score_texts(docs, F.lit(False)).collect()}
    assert monkey[0]["train_tokens"] == 0 and monkey[0]["score"] < got[0]["score"]


def test_code_probabilities_sum_to_one():
    rows = [words(random.Random(i), 30).encode() for i in range(20)]
    keys = context_mixing.grams(rows)
    seen = np.ones(len(keys))
    cells = context_mixing.Coded.of_grams(keys).cells(seen)
    model = context_mixing.MixingModel(cells)
    for _ in range(3):
        model.weights -= context_mixing.newton_step(context_mixing.WeightSlopes(cells).sums(model.weights, keys, seen))
    # The probabilities of all continuations of one byte, an end after each, are those of a longer text.
    ends = model.run([bytes([b]) for b in range(1, 256)])
    assert np.exp(ends).sum() + np.exp(model.run([b""])[0]) < 1


def test_empty_tables(spark):
    docs = documents(spark, ["a"]).limit(0)
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert packing.pack(docs, F.lit(1), F.col("source"), F.lit(1)).count() == 0
    assert context_mixing.score_texts(docs, F.lit(True)).count() == 0
    assert licenses.scan_licenses(docs).count() == 0
