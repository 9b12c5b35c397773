"""Hard negatives and the tree's ranges against a direct search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from gridlens.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, leaf int"


def direct(rows, anchors):
    good = []
    for i, v, label, *_ in rows:
        if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v):
            good.append((i, [math.floor(256 * float(np.float32(x))) for x in v], label))
    out = []
    for a, va, la in sorted({r[0]: r for r in reversed(sorted(good))}.values()):
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, label) for i, v, label in good)
        for s, p, _ in [r for r in scored if r[2] == la and r[1] != a][:5]:
            fit = [r for r in scored if r[2] != la and 30 * -s <= 100 * -r[0] <= 90 * -s][:10]
            out += [(a, p, k, n, -s, -t) for k, (t, n, _) in enumerate(fit, 1)]
    return sorted(out)


def check(spark, rows, anchors):
    table = spark.createDataFrame(rows, SCHEMA)
    got = hn.hard_negatives(table, table.where(table.vec_id.isin(anchors)))
    assert sorted(tuple(r) for r in got.collect()) == direct(rows, set(anchors))


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_equals_a_direct_search(spark, monkeypatch, spread):
    # small limits, so that the tree has several levels and rows come in several parts
    for name, value in (("LEAF_ROWS", 20), ("FIRST_PART", 10), ("PART_GROWTH", 4), ("ANCHOR_BLOCK", 10), ("SAMPLE_ROWS", 300)):
        monkeypatch.setattr(hn, name, value)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 6))
    rows = []
    for i in range(900):
        v = centres[i % 12] + spread * rng.normal(size=6) if i % 3 else centres[0]  # a third of the rows are equal
        rows.append((i * 3, [float(x) for x in v], int(rng.integers(3)), "x", None))
    check(spark, rows, list(range(0, 2700, 90)))


def test_odd_rows(spark):
    rows = [(0, [0.5, 0.5], 1, None, 1), (1, [0.5, 0.4], 1, None, 1), (1, [0.5, 0.4], 1, None, 1), (2, [0.3, 0.3], 2, "", 2), (3, [0.3, 0.3], 2, "", 2),
            (4, None, 1, None, 3), (5, [0.1, None], 1, None, 3), (6, [math.nan, 0.1], 2, None, 3), (7, [math.inf, 0.1], 2, None, 3),
            (8, [0.3, 0.3], None, None, 4), (None, [0.3, 0.3], 2, None, 4), (9, [0.4], 2, None, 4), (10, [-0.5, -0.5], 1, None, 4), (11, [], 3, None, 4)]
    check(spark, rows, [0, 1, 2, 4, 11, 77])
    check(spark, [], [0])
    check(spark, rows[4:5], [3])


def test_a_subtree_left_out_holds_no_row_of_the_window():
    rng = np.random.default_rng(2)
    rows = np.floor(np.concatenate([rng.normal(c, 0.1, (200, 4)) for c in (-3, 0, 2, 5)]) * 256)
    tree, leaves = hn.grow(rows[::3], 20)
    leaf = np.zeros(len(rows), np.int64)
    hn.place(tree, rows, np.arange(len(rows)), leaf)
    anchors = rows[::40]
    scores = anchors @ rows.T
    low, high = np.quantile(scores, 0.95, axis=1), scores.max(axis=1)
    wanted = hn.visits(tree, anchors, low, high)
    met = np.zeros((len(anchors), leaves), bool)
    for x, at in wanted.items():
        met[at, x] = True
    inside = (scores >= low[:, None]) & (scores <= high[:, None])
    assert all(met[a, leaf[r]] for a, r in zip(*np.nonzero(inside)))
    assert met.mean() < 0.7
