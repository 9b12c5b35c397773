"""Benchmark overlaps against a comparison of every alignment."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from gridlens.llm import decontaminate as D


def _slow(doc, item):
    """Length of the longest stretch with four fifths equal words, over all alignments."""
    a, b = (re.findall(r"\w+", (t or "").lower()) for t in (doc, item))
    best = 0
    for shift in range(-len(b), len(a)):
        equal = [a[q + shift] == b[q] for q in range(len(b)) if 0 <= q + shift < len(a)]
        for i in range(len(equal)):
            for j in range(i + 13, len(equal) + 1):
                if 5 * sum(equal[i:j]) >= 4 * (j - i):
                    best = max(best, j - i)
    return best


def test_masks_survive_two_replaced_words():
    places = [{s + p for p in m} for m in D.MASKS for s in range(13 - max(m))]
    assert all(any(not p & set(gone) for p in places) for gone in combinations(range(13), 2))


@pytest.mark.parametrize("n", range(13, 26))
def test_masks_survive_a_fifth_of_the_words_replaced(n):
    places = [sum(1 << s + p for p in m) for m in D.MASKS for s in range(n - max(m))]
    replaced = (sum(1 << i for i in gone) for gone in combinations(range(n), n // 5))
    assert all(any(not p & gone for p in places) for gone in replaced)


def test_three_replaced_words_of_fifteen_are_found(spark):
    item = [f"w{i}" for i in range(15)]
    doc = ["other" if i in (2, 6, 8) else w for i, w in enumerate(item)]
    frame, bench = (spark.createDataFrame([(1, " ".join(t))], f"{k} long, text string") for k, t in (("doc_id", doc), ("item_id", item)))
    assert [(r.n_words, r.n_equal) for r in D.benchmark_overlaps(frame, bench).collect()] == [(15, 12)]
    assert D.drop_contaminated(frame, bench).count() == 0


def test_overlaps_equal_all_alignments(spark):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(200)]
    make = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [make(n) for n in (13, 20, 45, 9, 3)] + [["same"] * 20]
    docs = []
    for k in range(60):
        words, item = make(60), list(items[k % len(items)])
        for _ in range(k // 6):  # more and more words replaced
            item[rng.randrange(len(item))] = "other"
        cut = rng.randrange(3)
        docs.append(" ".join(words[:20] + item[cut:] + words[20:]).capitalize() + ".")
    docs += [None, "", " ".join(items[1]), " ".join(items[1])]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(docs)], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None), (10, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.n_words for r in D.benchmark_overlaps(frame, bench).collect()}
    want = {(d, i): n for d, t in enumerate(docs) for i, item in enumerate(items) if len(item) >= 13 and (n := _slow(t, " ".join(item))) >= 13}
    assert {k: n for k, n in got.items() if k[1] != 3} == want
    assert {d for d, i in got if i == 3} == {d for d, t in enumerate(docs) if t and " ".join(items[3]) in t.lower()}
    clean = D.drop_contaminated(frame, bench)
    assert clean.columns == frame.columns and sorted(r.doc_id for r in clean.collect()) == sorted(set(range(len(docs))) - {d for d, _ in got})


def test_short_items_are_found_whole(spark):
    items = ["Name the largest moon, please", "What is the capital of Peru today", "Paris", "四足で歩く動物の名前を答えなさい", "ชื่อเมืองหลวงของประเทศ"]
    docs = [f"before {items[0]} after", "name the largest planet please", items[1] + "?", "he went to Paris", "paris!", f"問題：{items[3]}。", items[4], "四足の動物"]
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in D.benchmark_overlaps(frame, bench).collect())
    assert found == [(0, 0), (2, 1), (4, 2), (5, 3), (6, 4)]
    assert sorted(r.doc_id for r in D.drop_contaminated(frame, bench).collect()) == [1, 3, 7]


def test_blocks_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(D, "BLOCK_CHARS", 100)
    texts = [" ".join(f"{w}{i}" for i in range(15)) for w in "abcdef"]
    frame = spark.createDataFrame(list(enumerate([*texts, "clean text"])), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in D.benchmark_overlaps(frame, bench).collect()) == [(i, i) for i in range(6)]
    assert [r.doc_id for r in D.drop_contaminated(frame, bench).collect()] == [6]
    assert D.benchmark_overlaps(frame.limit(0), bench).collect() == []
    assert D.benchmark_overlaps(frame, bench.limit(0)).collect() == []
    assert D.drop_contaminated(frame, bench.limit(0)).count() == 7
