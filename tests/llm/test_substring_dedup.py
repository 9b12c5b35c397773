"""Removed passages against a direct search for earlier windows."""

from __future__ import annotations

import random
import re
from collections import Counter

from gridlens.llm.substring_dedup import remove_repeats


def _slow(rows):
    """Kept words of each row by comparing all windows of 20 words."""
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, words in split:
        for s in range(len(words) - 19):
            window = tuple(words[s:s + 20])
            first[window] = min(first.get(window, (i, s)), (i, s))
    out = []
    for i, words in split:
        gone = {s + k for s in range(len(words) - 19) if first[tuple(words[s:s + 20])] < (i, s) for k in range(20)}
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


def test_kept_words_equal_a_direct_search(spark):
    rng = random.Random(12)
    words = [*"abcdefghijklmnopqrstuvwxyz", "é", "ß\x1cß", "A,"]
    make = lambda n: [rng.choice(words) for _ in range(n)]
    passages = [make(n) for n in (19, 20, 21, 45, 130)] + [["same"] * 70, ["x", "y"] * 30]
    texts = [None, "", " \n", "a", " ".join(passages[3]), " ".join(passages[3])]
    for _ in range(120):
        parts = [make(rng.randrange(40)) if rng.random() < 0.5 else rng.choice(passages)[rng.randrange(3):] for _ in range(rng.randrange(1, 6))]
        texts.append(rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], "doc_id long, text string, row string, hash string").repartition(5)
    assert sorted(map(tuple, remove_repeats(docs).collect())) == sorted(_slow(rows))


def test_repeated_rows_and_keys(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text), (1, text), (1, text + " more"), (2, text)]
    got = Counter((r.doc_id, r.n_words, r.n_removed) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got[2, 30, 30] == 1 and sum(got.values()) == 4
    # one of the two texts under key 1 keeps the passage, in all of its rows
    assert got[1, 30, 0] == 2 and got[1, 31, 30] == 1 or got[1, 30, 30] == 2 and got[1, 31, 0] == 1
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
