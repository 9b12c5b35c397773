"""Stored tables follow the landings, change in one step, and cost nothing when nothing landed."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridlens.operators import clean
from gridlens.plans import jobs
from gridlens.plans.store import GridStore
from gridlens.session import stored_path
from gridlens.sources.stored import StoredTable
from gridlens.sources.tables import read_table, table_path

TABLES = ("demand_readings", "generation_readings", "weather_readings", "grid_regions", "state_census", "state_gdp", "state_regions")


def land(spark, source, root, rows):
    """Append the rows of each reading table that ``rows`` names a condition for."""
    for name, condition in rows.items():
        read_table(spark, source, name).where(condition).coalesce(1).write.mode("append").parquet(table_path(root, name))


def landings(spark, source, root, **conditions):
    land(spark, source, root, {t: conditions.get(t, "true") for t in TABLES})
    return root


def assert_same_table(got, want):
    got, want = (df.toPandas().sort_values(["region", "datetime"], ignore_index=True) for df in (got, want))
    pd.testing.assert_frame_equal(got, want[got.columns], check_dtype=False, rtol=1e-9)


@pytest.mark.parametrize("late", [
    {"demand_readings": "load_batch > 1"},
    {"generation_readings": "period between '2024-01-20' and '2024-01-21' and region = 'CAL'"},
    {"weather_readings": "date > '2024-01-25'"},
    {"demand_readings": "region = 'CAL'", "generation_readings": "lower(trim(fueltype)) = 'nuc'"},
])
def test_refreshed_features_equal_a_full_build(spark, data_root, tmp_path, late):
    source = os.path.join(data_root, "sf0.001")
    root = landings(spark, source, str(tmp_path / "late"), **{t: f"not ({c})" for t, c in late.items()})
    before = jobs.build_features(spark, root).count()
    land(spark, source, root, late)
    store = GridStore(spark, root)
    got = store.features.read()
    assert got.count() >= before
    assert_same_table(got, GridStore(spark, root).build_features().read())


def test_a_small_load_rewrites_only_its_month(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.01")
    late = "period between '2024-03-10' and '2024-03-11'"
    root = landings(spark, source, str(tmp_path / "small"), demand_readings=f"not ({late})")
    jobs.load_demand(spark, root)
    table = GridStore(spark, root).demand
    before = table.manifest()
    land(spark, source, root, {"demand_readings": late})
    after = GridStore(spark, root).demand.manifest()
    changed = {f.split("/")[1] for f in set(after.folders) - set(before.folders)}
    assert len(before.folders) > 1 and changed == {"reading_month=2024-03"}
    want = clean.load_demand(read_table(spark, source, "demand_readings"))
    assert_same_table(jobs.load_demand(spark, root), want)


def test_without_new_landings_no_job_reads_them(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    first = [jobs.region_slice(spark, root), jobs.region_profiles(spark, root), jobs.anomaly_flags(spark, root)]
    tracker = spark.sparkContext.statusTracker()
    version = GridStore(spark, root).features.manifest().version
    spark.sparkContext.setJobGroup("second call", "")
    try:
        again = jobs.region_slice(spark, root)
        assert not tracker.getJobIdsForGroup("second call")
        assert again.collect() == first[0].collect()
    finally:
        spark.sparkContext._jsc.clearJobGroup()
    assert GridStore(spark, root).features.manifest().version == version
    plan = again._jdf.queryExecution().executedPlan().toString()
    assert "readings" not in plan and "EqualTo(region,CAL)" in plan


class Stopped(Exception):
    pass


def test_a_stop_between_any_two_writes_loses_nothing(spark, data_root, tmp_path, monkeypatch):
    source = os.path.join(data_root, "sf0.001")
    root = landings(spark, source, str(tmp_path / "stop"), demand_readings="load_batch = 1")
    jobs.refresh_features(spark, root)
    tables = [StoredTable(spark, stored_path(spark, root, n)) for n in ("demand_readings-keyed/table", "features")]
    before = [t.read().count() for t in tables]
    land(spark, source, root, {"demand_readings": "load_batch > 1"})
    want, publish = clean.load_demand(read_table(spark, source, "demand_readings")), StoredTable._publish
    for table in ("quarantine", "table", "features"):
        for published in (False, True):
            def stops(self, manifest):
                if os.path.basename(self.path) != table:
                    return publish(self, manifest)
                if published:
                    publish(self, manifest)
                raise Stopped

            monkeypatch.setattr(StoredTable, "_publish", stops)
            with pytest.raises(Stopped):
                jobs.refresh_features(spark, root)
            assert all(t.read().count() >= n for t, n in zip(tables, before))  # still whole
    monkeypatch.setattr(StoredTable, "_publish", publish)
    assert_same_table(jobs.load_demand(spark, root), want)
    assert_same_table(GridStore(spark, root).features.read(), GridStore(spark, root).build_features().read())
    bad = StoredTable(spark, stored_path(spark, root, "demand_readings-keyed/quarantine")).read()
    assert bad.count() == read_table(spark, source, "demand_readings").where(clean.hour_period("period").isNull()).count()


def test_two_writers_do_not_overwrite_each_other(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"), ("p",))
    with pytest.raises(ValueError):
        table.read()
    table.replace(spark.createDataFrame([(1, "a b"), (2, "1")], "v int, p string"), {"note": 1})
    first = table.manifest()
    table.rewrite(spark.createDataFrame([(3, "1")], "v int, p string"))
    assert sorted(map(tuple, table.read().collect())) == [(1, "a b"), (3, "1")]
    assert sorted(map(tuple, table.read(1).collect())) == [(1, "a b"), (2, "1")] and table.manifest(1).about == {"note": 1}
    with pytest.raises(RuntimeError):
        table._publish(first)
    table.replace(table.read().limit(0))
    assert table.read().count() == 0 and table.read().columns == ["v", "p"]
