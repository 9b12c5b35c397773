"""The monthly backtest against fits made one by one."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from gridlens.models.backtest import backtest


def rows_of(seed, bump=0.0):
    rng, rows = np.random.default_rng(seed), []
    for region, level, first in (("A", 100.0, 0), ("B", 5000.0, 0), ("C", 300.0, 40)):
        for day in range(first, 120):
            a, b = rng.random(2)
            time = dt.datetime(2023, 11, 15) + dt.timedelta(days=day)
            demand = level + 20 * a - 7 * b + rng.normal() + (bump if time >= dt.datetime(2024, 2, 1) else 0.0)
            rows.append((region, time, float(demand), float(a), float(b), level))
    return rows


SCHEMA = "region string, datetime timestamp_ntz, demand_mwh double, a double, b double, level double"


def test_each_month_is_predicted_from_earlier_ones_only(spark):
    rows = rows_of(1)
    got = {(r.year, r.month): r for r in backtest(spark.createDataFrame(rows, SCHEMA), ["a", "b", "level"]).collect()}
    assert sorted(got) == [(2023, 12), (2024, 1), (2024, 2), (2024, 3)]
    for (year, month), r in got.items():
        old = [x for x in rows if x[1] < dt.datetime(year, month, 1)]
        new = [x for x in rows if (x[1].year, x[1].month) == (year, month)]
        design = lambda part: np.array([[*x[3:], 1.0] for x in part])
        w = np.linalg.lstsq(design(old), np.array([x[2] for x in old]), rcond=None)[0]
        actual = np.array([x[2] for x in new])
        assert r.rows == len(new) and r.mae == pytest.approx(np.abs(actual - design(new) @ w).mean(), rel=1e-2)
        mean = lambda part: np.mean([x[2] for x in part])
        base = [mean([o for o in old if o[0] == x[0]] or old) for x in new]
        assert r.baseline_mae == pytest.approx(np.abs(actual - base).mean())
        assert r.mae < r.baseline_mae
    changed = {(r.year, r.month): r for r in backtest(spark.createDataFrame(rows_of(1, 1e4), SCHEMA), ["a", "b", "level"]).collect()}
    for month in ((2023, 12), (2024, 1)):
        assert changed[month].mae == pytest.approx(got[month].mae) and changed[month].baseline_mae == pytest.approx(got[month].baseline_mae)


def test_one_month_or_none_predicts_nothing(spark):
    table = spark.createDataFrame(rows_of(1)[:10], SCHEMA)
    assert backtest(table, ["a"]).collect() == [] == backtest(table.limit(0), ["a"]).collect()
