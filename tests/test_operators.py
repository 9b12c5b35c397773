"""Hand-worked cases for cleaning, ratios and positional windows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from gridlens.functions.parse import hour_period, numeric_value
from gridlens.functions.quantile import exact_percentile
from gridlens.operators import clean, features, generation
from gridlens.operators.series import add_position, chunked_window, fill_nearest, rolling_mean
from gridlens.sources.tables import RAW_SCHEMAS

T0 = dt.datetime(2024, 1, 1)
LOADED = dt.datetime(2025, 1, 2, 3)


def test_numeric_text_rules(spark):
    cases = [("900", 900.0), (" 12.5 ", 12.5), ("\t-3", -3.0), ("1e3", 1000.0), (".5", 0.5), ("NaN", None),
             ("12d", None), (" n/a", None), ("-", None), ("1e309", None), ("", None), (None, None),
             ("Infinity", None), ("0x10", None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "v string")
    got = [r[0] for r in df.select(numeric_value("v")).collect()]
    assert got == [e for _, e in cases]


def test_hour_period_rules(spark):
    cases = [("2024-01-20T05", dt.datetime(2024, 1, 20, 5)), ("2024-02-30T01", None), ("2024-01-20T24", None),
             ("2024-1-2T01", None), (" 2024-01-20T05", None), ("2024-02-29T23", dt.datetime(2024, 2, 29, 23))]
    df = spark.createDataFrame([(t,) for t, _ in cases], "p string")
    assert [r[0] for r in df.select(hour_period("p")).collect()] == [e for _, e in cases]


def _raw_demand(spark, rows):
    # made-up landings: (period, region, value, load_batch, loaded_at)
    return spark.createDataFrame(
        [(p, r, r, v, b, t) for p, r, v, b, t in rows],
        "period string, region string, respondent string, value string, load_batch bigint, loaded_at timestamp_ntz",
    )


def _raw_generation(spark, rows):
    return spark.createDataFrame(
        [(p, r, r, f, v, 1, LOADED) for p, r, f, v in rows],
        "period string, region string, respondent string, fueltype string, value string, load_batch bigint, "
        "loaded_at timestamp_ntz",
    )


def test_latest_load_wins_and_missing_never_erases(spark):
    later = LOADED + dt.timedelta(days=30)
    raw = _raw_demand(spark, [
        ("2024-01-01T00", "CAL", "900", 1, LOADED), ("2024-01-01T00", "CAL", "900", 1, LOADED),
        ("2024-01-01T00", "CAL", "950", 3, later), ("2024-01-01T01", "CAL", "800", 1, LOADED),
        ("2024-01-01T01", "CAL", "NaN", 3, later), ("2024-13-01T01", "CAL", "5", 1, LOADED),
    ])
    got = {r["datetime"].hour: r["demand_mwh"] for r in clean.load_demand(raw).collect()}
    assert got == {0: 950.0, 1: 800.0}
    bad = clean.quarantine_readings(raw, _raw_generation(spark, [])).collect()
    assert sorted(r["reason"] for r in bad) == ["bad_period", "bad_value"]


def test_ratio_edge_cases(spark):
    # made-up hours, one per case of the worked table
    demand = [(0, "900"), (1, "500"), (2, "-50"), (3, "100"), (4, "100"), (5, "100"), (6, "100")]
    gen = [(0, "COL", "100"), (0, "NG", "400"), (0, "NUC", "200"), (0, "WND", "300"), (1, "SUN", "100"),
           (2, "NG", "100"), (3, "NG", "100"), (3, " ng\t", "100"), (4, "OIL", "50"), (5, "NG", "10"),
           (5, "WAT", "-20")]

    def p(h):
        return f"2024-01-01T{h:02d}"

    raw_d = _raw_demand(spark, [(p(h), "CAL", v, 1, LOADED) for h, v in demand])
    raw_g = _raw_generation(spark, [(p(h), "CAL", f, v) for h, f, v in gen])
    keyed = clean.load_generation(raw_g)
    # the repeated fuel differs only in case and white space: the later landing is kept
    assert keyed.where("datetime = '2024-01-01 03:00:00'").count() == 1
    ratios = features.hourly_ratios(clean.load_demand(raw_d).select("region", "datetime", "demand_mwh"),
                                    generation.generation_wide(keyed))
    got = {r["datetime"].hour: r for r in ratios.collect()}

    def close(a, b):
        return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, abs_tol=1e-9))

    expect = {
        0: (1000, 0.9, 0.3, 0.5, 287.7), 1: (100, 2.0, 1.0, 0.0, 0.0), 2: (100, 0.0, 0.0, 1.0, 469.0),
        3: (100, 1.0, 0.0, 1.0, 469.0), 4: (0.0, None, None, None, None), 5: (-10, None, None, None, -469.0),
        6: (None, None, None, None, None),
    }
    for h, (tot, stress, ren, fos, co2) in expect.items():
        r = got[h]
        assert close(r["total_gen_mwh"], tot), (h, r)
        assert close(r["grid_stress_score"], stress), (h, r)
        assert close(r["renewable_pct"], ren), (h, r)
        assert close(r["fossil_pct"], fos), (h, r)
        assert close(r["fossil_co2_intensity"], co2), (h, r)


def _series(spark, values, region="CAL"):
    rows = [(region, T0 + dt.timedelta(hours=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "region string, datetime timestamp_ntz, demand_mwh double")


@pytest.mark.parametrize("chunk", [8192, 170])
def test_lags_and_rolling_mean(spark, chunk):
    df = features.with_demand_lags(_series(spark, [float(i) for i in range(1, 201)]), chunk=chunk)
    rows = {r["pos"]: r for r in df.collect()}
    assert rows[24]["demand_lag_24h"] is None and rows[25]["demand_lag_24h"] == 1.0
    assert rows[169]["demand_lag_168h"] == 1.0 and rows[168]["demand_lag_168h"] is None
    assert rows[23]["rolling_7d_avg"] is None
    assert rows[24]["rolling_7d_avg"] == pytest.approx(12.5)
    assert rows[200]["rolling_7d_avg"] == pytest.approx(116.5)


def test_lags_count_rows_not_hours(spark):
    rows = [("CAL", T0 + dt.timedelta(hours=2 * i), float(i)) for i in range(30)]
    df = spark.createDataFrame(rows, "region string, datetime timestamp_ntz, demand_mwh double")
    out = {r["pos"]: r["demand_lag_24h"] for r in features.with_demand_lags(df).collect()}
    assert out[25] == 0.0


def test_halo_chunks_match_one_window(spark):
    random.seed(7)
    values = [random.uniform(-5, 5) for _ in range(700)]
    df = add_position(_series(spark, values).unionByName(_series(spark, values[:300], region="NE")))

    def compute(frame, w):
        return frame.withColumns({"lag": F.lag("demand_mwh", 30).over(w),
                                  "roll": rolling_mean("demand_mwh", 40, 5, w),
                                  "lead": F.lead("demand_mwh", 7).over(w)})

    small = chunked_window(df, compute, behind=39, ahead=7, chunk=64).collect()
    big = chunked_window(df, compute, behind=39, ahead=7, chunk=8192).collect()

    def key(r):
        return (r["region"], r["pos"])

    for a, b in zip(sorted(small, key=key), sorted(big, key=key)):
        assert a["lag"] == b["lag"] and a["lead"] == b["lead"]
        assert (a["roll"] is None and b["roll"] is None) or a["roll"] == pytest.approx(b["roll"])


@pytest.mark.parametrize("chunk", [8192, 2])
def test_fill_nearest_later_then_earlier(spark, chunk):
    df = add_position(_series(spark, [None, 1.0, None, 3.0, None]))
    out = fill_nearest(df, ["demand_mwh"], chunk=chunk).orderBy("pos").collect()
    assert [r["demand_mwh"] for r in out] == [1.0, 1.0, 3.0, 3.0, 3.0]


def test_monthly_growth_rules(spark):
    months = [0.2, None, 0.3, 0.0, 0.0, 0.1]
    rows = [("CAL", dt.datetime(2024, m + 1, 1), v) for m, v in enumerate(months)]
    ratios = spark.createDataFrame(rows, "region string, datetime timestamp_ntz, renewable_pct double")
    got = [r["renewable_growth_mom"] for r in features.monthly_renewable(ratios).orderBy("month").collect()]
    assert got[:5] == pytest.approx([0.0, 0.0, 0.5, -1.0, 0.0])
    assert got[5] == float("inf")


def test_exact_percentile_matches_percentile(spark):
    random.seed(3)
    rows = [("hot", random.gauss(0, 1)) for _ in range(3000)] + [("cold", random.random()) for _ in range(7)]
    rows += [("one", 5.0), ("pair", 1.0), ("pair", 4.0), ("pair", None)]
    rows += [("ties", v) for v in [2.0] * 500 + [3.0] * 500] + [("wide", 10.0**e) for e in range(-6, 9)]
    rows += [("endless", v) for v in [-math.inf, 1.0, 2.0, math.inf, math.inf, math.inf]]
    df = spark.createDataFrame(rows, "g string, x double")
    for p in (0.5, 0.02, 0.8, 0.9):
        mine = {r["g"]: r["percentile"] for r in exact_percentile(df, "x", p, by=["g"]).collect()}
        ref = {r["g"]: r["q"] for r in df.groupBy("g").agg(F.percentile("x", p).alias("q")).collect()}
        assert mine.keys() == ref.keys()
        for g in ref:
            assert mine[g] == pytest.approx(ref[g], rel=1e-12, abs=1e-12), (p, g)
    assert exact_percentile(df, "x", 0.5).first()["percentile"] == pytest.approx(
        df.agg(F.percentile("x", 0.5)).first()[0])


def test_duplicate_report_moves_landed_rows_once(spark):
    # made-up readings: a key landed twice alike, one restated by a second load, one without a value
    at = dt.datetime(2024, 1, 2)
    demand = [("2024-01-01T00", "CAL", "CAL", "5", 1, at)] * 2 + [("2024-01-01T01", "CAL", "CAL", v, b, at) for v, b in (("5", 1), ("6", 2))]
    demand += [("2024-01-01T02", "CAL", "CAL", v, None, at) for v in (None, "7")]
    demand = spark.createDataFrame(demand, RAW_SCHEMAS["demand_readings"])
    found = clean.duplicate_report(demand, spark.createDataFrame([], RAW_SCHEMAS["generation_readings"]))
    assert [tuple(r) for r in found.collect()] == [("demand", "CAL", 6, 1, 3, 1, 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan  # no copy of the rows for each thing that is counted
