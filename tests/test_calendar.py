"""Completed demand, day-ahead stress and expansion scenarios on series made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from gridlens.models import day_ahead
from gridlens.operators.calendar import complete_demand
from gridlens.operators.scenarios import scenario_adequacy
from gridlens.session import scratch_path
from gridlens.sources.stored import StoredTable

START = dt.datetime(2024, 1, 1)


def series(days, seed=0, level=100.0):
    rng = random.Random(seed)
    for h in range(24 * days):
        t = START + dt.timedelta(hours=h)
        weekend = 0.8 if t.weekday() > 4 else 1.0
        yield t, weekend * level * (1 + 0.3 * math.sin(math.pi * t.hour / 12)) + rng.gauss(0, level / 50)


def test_missing_hours_are_estimated_and_known_ones_kept(spark):
    every = dict(series(60))
    gaps = [(100, 48), (400, 12), (700, 30), (1200, 24)]
    gone = {START + dt.timedelta(hours=a + i) for a, n in gaps for i in range(n)}
    rows = [("A", t, v) for t, v in every.items() if t not in gone]
    rows += [("one", START, -5.0), ("few", START, 0.0), ("few", START + dt.timedelta(hours=2), 10.0)]
    got = {(r.region, r.datetime): r for r in complete_demand(spark.createDataFrame(rows, "region string, datetime timestamp_ntz, demand_mwh double")).collect()}
    assert len(got) == len(every) + 1 + 3 and got["one", START].completed_mwh == -5.0
    assert got["few", START + dt.timedelta(hours=1)].completed_mwh == 5.0
    assert all(got[r, t].demand_mwh == got[r, t].completed_mwh == v for r, t, v in rows)
    assert all(got["A", t].demand_mwh is None for t in gone)
    error = sum(abs(got["A", t].completed_mwh - every[t]) for t in gone)
    repeated = sum(abs(every[START + dt.timedelta(hours=a - 1)] - every[START + dt.timedelta(hours=a + i)]) for a, n in gaps for i in range(n))
    assert error < repeated / 2


def test_forecasts_depend_on_earlier_days_only(spark):
    rows = [("A", t, v / 100) for t, v in series(60)] + [("B", t, 1.9) for t, _ in series(60)][:-30] + [("late", START + dt.timedelta(days=59), 1.0)]
    changed = START + dt.timedelta(days=55)
    schema = f"region string, datetime timestamp_ntz, {day_ahead.SCORE} double"

    def run(rows):
        store = StoredTable(spark, scratch_path(spark, "day-ahead"))
        out = {(r.region, r.datetime): r for r in day_ahead.stress_forecast(spark.createDataFrame(rows, schema), store).collect()}
        assert {r.input for r in store.read().collect()} == {*day_ahead.INPUTS, "intercept"}
        return out

    first, second = run(rows), run([(r, t, 0.1 if t >= changed else v) for r, t, v in rows])
    cutoff = START + dt.timedelta(days=48)
    assert sorted(t for r, t in first if r == "A") == [cutoff + dt.timedelta(hours=h) for h in range(24 * 13)]  # and the day to come
    assert {r for r, _ in first} == {"A", "B"} and all(0 <= r.predicted <= 2 for r in first.values())
    assert all(first[k].predicted == pytest.approx(second[k].predicted) for k in first if k[1] < changed + dt.timedelta(days=1))
    known = [r for (region, _), r in first.items() if region == "A" and r.actual is not None]
    truth = dict((t, v / 100) for t, v in series(60))
    mean = np.mean([v for t, v in truth.items() if t < cutoff])
    error = np.mean([abs(r.actual - r.predicted) for r in known])
    assert error < np.mean([abs(r.actual - mean) for r in known])
    assert error < np.mean([abs(r.actual - truth[r.datetime - dt.timedelta(days=1)]) for r in known])


def test_no_scores_give_no_forecast(spark):
    rows = spark.createDataFrame([("A", START, None)], f"region string, datetime timestamp_ntz, {day_ahead.SCORE} double")
    store = StoredTable(spark, scratch_path(spark, "day-ahead"))
    assert day_ahead.stress_forecast(rows, store).collect() == [] == day_ahead.stress_forecast(rows.limit(0), store).collect()


def test_storage_spans_months(spark):
    rng = random.Random(3)
    rows = [("A", START + dt.timedelta(hours=7 * i), 100.0 + rng.randrange(-30, 31), 100.0, 20.0, None, 5.0) for i in range(400)]
    panel = spark.createDataFrame(rows, "region string, datetime timestamp_ntz, demand_mwh double, total_gen_mwh double, gen_solar double, gen_wind double, gen_hydro double")
    grid = spark.createDataFrame([(1, 100, 100), (2, 50, 300), (3, 110, 50)], "scenario_id long, solar_scale int, wind_scale int")
    got = {r.scenario_id: r for r in scenario_adequacy(panel, grid).collect()}
    for i, solar in ((1, 20), (2, 10), (3, 22)):
        worst = level = short = 0.0
        for r in rows:
            gap = r[2] - (80 + solar)
            level = max(0.0, level + gap)
            worst, short = max(worst, level), short + max(0.0, gap)
        assert (got[i].hours, got[i].storage_mwh, got[i].short_mwh) == (400, pytest.approx(worst), pytest.approx(short))
        assert got[i].renewable_share == pytest.approx((solar + 5) / (80 + solar))
