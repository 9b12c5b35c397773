"""Runs and gaps against a direct search, also across the borders of chunks."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from gridlens.operators import episodes

T0 = dt.datetime(2023, 12, 30)


def runs(hours):
    out = []
    for h in sorted(hours):
        if out and h == out[-1][-1] + 1:
            out[-1].append(h)
        else:
            out.append([h])
    return out


@pytest.mark.parametrize("chunk", [7, 8192])
def test_gaps_and_present_hours_make_the_whole_stretch(spark, chunk):
    rng = random.Random(chunk)
    present = {(s, r): {h for h in range(rng.randrange(20), 100 + 20 * i) if rng.random() < 0.7} | {0}
               for i, (s, r) in enumerate([("demand", "A"), ("demand", "B"), ("generation", "A")])}
    present["demand", "C"] = {5}
    rows = [(s, r, T0 + dt.timedelta(hours=h)) for (s, r), hs in present.items() for h in [*hs, *list(hs)[:3]]]
    got = episodes.feed_gaps(spark.createDataFrame(rows, "source string, region string, datetime timestamp_ntz"), chunk).collect()
    last = {s: max(max(hs) for (t, _), hs in present.items() if t == s) for s, _ in present}
    want = {(s, r, T0 + dt.timedelta(hours=g[0]), T0 + dt.timedelta(hours=g[-1]), len(g), g[-1] == last[s])
            for (s, r), hs in present.items() for g in runs(set(range(min(hs), last[s] + 1)) - hs)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_episodes_equal_a_direct_search(spark):
    # few different ratios, so that ties meet the threshold; some hours missing, some without generation
    rng = random.Random(4)
    rows = [(r, T0 + dt.timedelta(hours=h), float(rng.choice([1, 2, 3, 9, 10, 11] if h % 50 < 6 else [1, 2, 3])), rng.choice([1.0] * 9 + [0.0, None]))
            for r in ("A", "B") for h in range(600) if rng.random() < 0.97]
    rows += [("C", T0 + dt.timedelta(hours=h), 1.0, 1.0) for h in range(30)] + [("D", T0, 5.0, 1.0)]
    got = episodes.stress_episodes(spark.createDataFrame(rows, "region string, datetime timestamp_ntz, demand_mwh double, total_gen_mwh double"))
    want = set()
    for region in "ABCD":
        ratio = {int((t - T0).total_seconds() // 3600): d / g for r, t, d, g in rows if r == region and g}
        stressed = [h for h, x in ratio.items() if 20 * sum(y >= x for y in ratio.values()) <= len(ratio)]
        for run in runs(stressed):
            top = max(ratio[h] for h in run)
            total = sum(ratio[h] for h in run)
            want.add((region, *(T0 + dt.timedelta(hours=h) for h in (run[0], run[-1])), len(run), top,
                      T0 + dt.timedelta(hours=next(h for h in run if ratio[h] == top)), total, float(len(run))))
    assert {tuple(r) for r in got.collect()} == want and len({w[0] for w in want}) == 2
