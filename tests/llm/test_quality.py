"""Quality measures against plain Python, on odd texts and on whole tables."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

from gridlens.llm import queries
from gridlens.llm.quality import STOP_WORDS, Rule, drop_poor, judge


def _plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(w in STOP_WORDS for w in words),
            len(lines), len(lines) - len(set(lines)), len(covered))


def test_measures_of_odd_texts(spark):
    rng = random.Random(1)
    texts = [None, "", " ", "\n\n", "a", "a b", "a a a", "a a a a", "\x1ca b\x85c \x0b d", "x y\r\nx y\nx y\r\n", "é # 日本 $ |", "a b " * 3000]
    texts += ["".join(rng.choice("ab \n#é\t") for _ in range(rng.randrange(60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], "doc_id long, text string, words string, kept string")
    got = {r.doc_id: tuple(r)[1:8] for r in judge(docs).collect()}
    assert got == {i: _plain(t) for i, t in enumerate(texts)}
    rules = [Rule("few", "n_words", 2, 3), Rule("symbols", "symbol_ratio", None, 0.2)]
    kept = drop_poor(docs, rules)
    assert kept.columns == docs.columns
    want = [i for i, t in enumerate(texts) if 2 <= (m := _plain(t))[0] <= 3 and m[2] <= 0.2 * m[1]]
    assert sorted(r.doc_id for r in kept.collect()) == want
    assert judge(docs.limit(0)).collect() == [] and drop_poor(docs.limit(0)).collect() == []


def test_whole_table(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    texts = dict(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect())
    rows = queries.document_quality(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, chars, symbols, stop, lines, copies, repeated = _plain(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, copies, repeated)
        assert r.base_failed == (n < 50 or 2 * repeated > n) and not (r.base_failed and r.kept)
    labels = dict(spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality").collect())
    assert all(r.kept or r.base_failed for r in rows if labels.get(r.doc_id) == 1)
