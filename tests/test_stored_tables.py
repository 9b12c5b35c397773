"""Stored tables that later jobs read, and small laws of single jobs."""

from __future__ import annotations

import datetime
import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from gridlens.operators import clean
from gridlens.plans import jobs
from gridlens.sources.tables import read_table
from gridlens.streaming import landing


def copy_of_landings(source: str, target) -> str:
    """The tables as files that may be written; permissions are not copied."""
    target.mkdir()
    for name in os.listdir(source):
        shutil.copyfile(os.path.join(source, name), target / name)
    return str(target)


def test_region_slice_is_the_stored_table_of_one_area(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    whole = jobs.build_features(spark, root)
    region = whole.select("region").first()[0]
    part = jobs.region_slice(spark, root, region)
    rows = part.collect()
    assert [r.datetime for r in rows] == sorted(r.datetime for r in rows)
    want = whole.where(F.col("region") == region)
    assert len(rows) == want.count() > 0 and part.exceptAll(want).count() == 0
    assert jobs.region_slice(spark, root, region.lower()).collect() == []


def test_features_follow_a_file_rewritten_in_place(spark, data_root, tmp_path):
    root = copy_of_landings(os.path.join(data_root, "sf0.001"), tmp_path / "landings")
    before = {r.datetime: r.demand_mwh for r in jobs.region_slice(spark, root).collect()}
    path = os.path.join(root, "demand_readings.parquet")
    rows = pq.read_table(path)
    last = pc.max(rows["period"])
    rows = rows.filter(pc.equal(rows["period"], last))
    later = pc.add(rows["loaded_at"], pa.scalar(datetime.timedelta(days=900)))
    rows = rows.set_column(rows.schema.get_field_index("loaded_at"), "loaded_at", later)
    pq.write_table(rows.set_column(rows.schema.get_field_index("value"), "value", pa.array(["77"] * len(rows))), path)
    after = {r.datetime: r.demand_mwh for r in jobs.region_slice(spark, root).collect()}
    # earlier loads stay in the keyed table, and the restated hour has its new value
    assert after == before | {max(before): 77.0} != before


def test_a_later_load_merges_into_the_stored_table(spark, data_root, tmp_path):
    raw = read_table(spark, os.path.join(data_root, "odd"), "demand_readings")
    last = raw.agg(F.max("load_batch")).first()[0]
    path = str(tmp_path / "demand_readings.parquet")
    raw.where(F.col("load_batch") < last).write.parquet(path)
    before = jobs.load_demand(spark, str(tmp_path))
    n = before.count()
    raw.where(F.col("load_batch") == last).write.mode("overwrite").parquet(path)
    merged, again = (jobs.load_demand(spark, str(tmp_path)) for _ in range(2))
    want = clean.load_demand(raw).select("region", "datetime", "demand_mwh")
    assert before.count() == n and merged.count() == again.count() == want.count()
    assert merged.exceptAll(again).count() == 0 and merged.select(*want.columns).exceptAll(want).count() == 0


def test_landed_readings_move_once_to_the_month_they_are_stored_in(spark):
    rows = spark.sql("select 'CAL' region, timestamp_ntz '2024-01-01' + make_dt_interval(id) datetime, double(id) demand_mwh, "
                     "timestamp_ntz '2024-06-01' loaded_at, 1 merged from range(40) union all "
                     "select 'CAL', timestamp_ntz '2024-01-03', 99d, timestamp_ntz '2024-06-02', 1")
    found = landing._latest(rows, ["region", "datetime"], "demand_mwh")
    plan = found._jdf.queryExecution().executedPlan().toString()
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(moves) == 1 and landing.MONTH in moves[0]
    assert found.count() == 40 and found.where("day(datetime) = 3 and month(datetime) = 1").first().demand_mwh == 99
