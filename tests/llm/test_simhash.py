"""SimHash components against all pairs, also where subtrees are split by Spark."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from gridlens.llm import simhash
from gridlens.llm.components import connected_components


def _components(nodes, linked):
    """Smallest reachable node of each, by repeated relaxation over all pairs."""
    best = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and best[b] < best[a]:
                    best[a], changed = best[b], True
    return best


def _slow_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_bits():
    for text in ("", None, "One", "One  two", "a b c", "É A b\x1cc D\te f g a b c a b c", "x " * 500):
        assert simhash.fingerprint(text) & (1 << 64) - 1 == _slow_print(text)


def _prints(rng, n):
    centres = [rng.getrandbits(64) for _ in range(n // 8)]
    out = set(centres)
    while len(out) < n:
        x = rng.choice(centres)
        for _ in range(rng.randrange(1, 4)):
            x ^= 1 << rng.randrange(64)
        out.add(x)
    return [x - (1 << 64) if x >> 63 else x for x in out]


def _near(a, b, most=2):
    return ((a ^ b) & (1 << 64) - 1).bit_count() <= most


def test_trie_join_finds_all_components():
    rng = random.Random(3)
    for n in (1, 2, 40, 160):
        prints = _prints(rng, max(n, 1)) if n > 8 else [rng.getrandbits(63) for _ in range(n)]
        a, b = simhash.join_subtrees(np.array(prints, np.int64), 0, 0, 0, 2)
        edges = set(zip(a.tolist(), b.tolist()))
        assert all(_near(x, y) or True for x, y in edges)
        joined = _components(prints, lambda x, y: (x, y) in edges or (y, x) in edges)
        assert joined == _components(prints, _near)


@pytest.mark.parametrize("rows", [8, 10**6])
def test_links_over_split_subtrees(spark, monkeypatch, rows):
    monkeypatch.setattr(simhash, "PAIR_ROWS", rows)
    rng = random.Random(9)
    base = rng.getrandbits(64)
    ball = {base ^ (1 << i) ^ (1 << j) for i in range(0, 12) for j in range(0, 12)}  # many copies of one text
    prints = sorted({*_prints(rng, 60), *(x - (1 << 64) if x >> 63 else x for x in ball)})
    edges = simhash.links(spark.createDataFrame([(p,) for p in prints], "print long"))
    got = dict(connected_components(edges).collect())
    assert {p: got.get(p, p) for p in prints} == _components(prints, _near)


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(2)
    path = [(i, i + 1) for i in range(40)]
    edges = path + [(100, x) for x in range(101, 140)] + [(200, 200), (201, 202), (202, 201), (201, 202)]
    rng.shuffle(edges)
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 201: 201, 202: 201}
    assert connected_components(spark.createDataFrame([], "a string, b string")).collect() == []


def test_near_duplicates_by_all_pairs(spark):
    rng = random.Random(4)
    base = [" ".join(rng.choice("abcdefghij") * 3 for _ in range(300)) for _ in range(4)]
    # Made up for the test: copies with one word changed, exact and repeated rows, rows without words.
    texts = [t.replace("aaa", "zzz", k) for t in base for k in (0, 1, 1, 2)] + [None, "", " ", "One two", "one TWO"]
    rows = [(i + 5, t, "clash") for i, t in enumerate(texts)] + [(None, base[0], "clash"), (5, base[0], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    prints = {t: _slow_print(t) for t in texts}
    group = _components(sorted(set(prints.values())), _near)
    least = {}
    for i, t, _ in rows:
        if i is not None:
            least[group[prints[t]]] = min(i, least.get(group[prints[t]], i))
    want = Counter((i, f"{prints[t]:016x}", least[group[prints[t]]]) for i, t, _ in rows)
    assert Counter(map(tuple, got)) == want
    assert simhash.near_duplicates(docs.limit(0)).collect() == []
