"""Shards against the best contiguous partition found by trying all."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

from gridlens.llm.sharding import assign_shards


def _best_largest(sizes, shards):
    n = len(sizes)
    return min(max(sum(sizes[a:b]) for a, b in zip((0, *c), (*c, n))) for c in combinations(range(n + 1), shards - 1) if list(c) == sorted(c))


def _check(rows, got, shards):
    assert len(got) == len(rows)
    data = lambda t: (t or "").encode()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter((i, len(data(t)) + 1, zlib.crc32(data(t))) for i, t, *_ in rows)
    homes, slots, sizes = defaultdict(set), defaultdict(list), Counter()
    text_of = {i: data(t) for i, t, *_ in rows}
    for r in got:
        homes[text_of[r.doc_id]].add(r.shard)
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(len(s) == 1 for s in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(shards))
    groups = Counter()
    for i, t, *_ in rows:
        groups[data(t)] += len(data(t)) + 1
    return sizes, [groups[t] for t in sorted(groups, key=lambda t: hashlib.md5(t).hexdigest())]


def test_largest_shard_is_the_smallest_possible(spark):
    rng = random.Random(1)
    for shards, n in ((3, 12), (4, 9), (3, 2)):
        texts = [rng.choice("ab é") * rng.randrange(40) for _ in range(n)] + [None, ""]
        rows = [(i, rng.choice(texts), "clash") for i in range(2 * n)]
        got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string, shard string"), shards).collect()
        sizes, groups = _check(rows, got, shards)
        assert max(sizes.values()) == _best_largest(groups, shards)


def test_hot_text_leaves_the_others_even(spark):
    rows = [(i, "copy" * 50 if i % 3 == 0 else f"text {i} " + "x" * 190) for i in range(600)]
    sizes, groups = _check(rows, assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect(), 4)
    assert max(sizes.values()) == max(groups) and min(sizes.values()) > 0


def test_empty_table(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string")).collect() == []
