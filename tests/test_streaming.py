"""Streaming landings: independent of batch split, restartable, equal to the batch table."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridlens.operators import clean
from gridlens.plans import jobs
from gridlens.session import stored_path
from gridlens.sources.tables import read_table
from gridlens.streaming import landing


def test_stream_in_batches_with_restart_equals_batch_table(spark, data_root):
    root = os.path.join(data_root, "odd")
    raw = read_table(spark, root, "demand_readings")
    work = tempfile.mkdtemp(prefix="gridlens-stream-test-")
    src = os.path.join(work, "src")
    batches = sorted(r[0] for r in raw.select("load_batch").distinct().collect())
    table, quarantine, ckpt = (os.path.join(work, p) for p in ("table", "quarantine", "ckpt"))
    src_files = os.path.join(src, "*")
    first_rows = None
    # the first run sees the first load only; the restart from its checkpoint sees the rest
    for i, b in enumerate(batches):
        part = raw.where(F.col("load_batch") == b)
        for j, piece in enumerate(part.randomSplit([0.5, 0.5], seed=i)):
            piece.write.parquet(os.path.join(src, f"b{i}-{j}"))
        if i == 0:
            q = landing.start_landing_stream(spark, landing.DEMAND, src_files, table, quarantine, ckpt,
                                             files_per_batch=1, file_glob="*.parquet")
            q.awaitTermination()
            first_rows = landing.read_keyed(spark, landing.DEMAND, table).count()
    q = landing.start_landing_stream(spark, landing.DEMAND, src_files, table, quarantine, ckpt,
                                     files_per_batch=2, file_glob="*.parquet")
    q.awaitTermination()
    assert first_rows and len(batches) > 1
    got = landing.read_keyed(spark, landing.DEMAND, table)
    want = clean.load_demand(raw).select("region", "datetime", "demand_mwh")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    bad = spark.read.parquet(quarantine)
    assert bad.count() == raw.where(clean.hour_period("period").isNull()).count()


@pytest.mark.parametrize("job, table", [(jobs.streaming_demand_landing, "demand_readings"), (jobs.streaming_generation_landing, "generation_readings")])
def test_folder_of_part_files_lands_like_a_single_file(spark, data_root, tmp_path, job, table):
    root = os.path.join(data_root, "odd")
    raw = read_table(spark, root, table)
    raw.repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    parts, single = job(spark, str(tmp_path)), job(spark, root)
    assert parts.count() == single.count() > 0
    assert parts.exceptAll(single).count() == 0


@pytest.mark.parametrize("job, kind, load", [(jobs.streaming_demand_landing, landing.DEMAND, clean.load_demand), (jobs.streaming_generation_landing, landing.GENERATION, clean.load_generation)])
def test_second_call_lands_only_what_is_new(spark, data_root, tmp_path, job, kind, load):
    raw = read_table(spark, os.path.join(data_root, "odd"), kind.table)
    path, first = str(tmp_path / f"{kind.table}.parquet"), raw.agg(F.min("load_batch")).first()[0]
    raw.where(F.col("load_batch") == first).write.parquet(path)
    job(spark, str(tmp_path))
    raw.where(F.col("load_batch") != first).write.mode("append").parquet(path)
    got = job(spark, str(tmp_path))
    want = load(raw).select(*got.columns)
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0
    quarantined = spark.read.parquet(os.path.join(stored_path(spark, str(tmp_path), f"{kind.table}-stream"), "quarantine"))
    assert quarantined.count() == raw.where(clean.hour_period("period").isNull()).count()


@pytest.mark.parametrize("job, kind, load", [(jobs.streaming_demand_landing, landing.DEMAND, clean.load_demand), (jobs.streaming_generation_landing, landing.GENERATION, clean.load_generation)])
def test_a_file_rewritten_in_place_lands_again(spark, data_root, tmp_path, job, kind, load):
    raw = read_table(spark, os.path.join(data_root, "odd"), kind.table)
    last = raw.agg(F.max("load_batch")).first()[0]
    path = tmp_path / f"{kind.table}.parquet"
    for part in (raw.where(F.col("load_batch") < last), raw.where(F.col("load_batch") == last)):
        pq.write_table(part.toArrow(), path)
        got = job(spark, str(tmp_path))
    want = load(raw).select(*got.columns)
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0
    base = stored_path(spark, str(tmp_path), f"{kind.table}-stream")
    assert job(spark, str(tmp_path)).count() == want.count() and not os.path.exists(os.path.join(base, "checkpoint-2"))
    malformed = part.where(clean.hour_period("period").isNull()).count()
    assert spark.read.parquet(os.path.join(base, "quarantine-1")).count() == malformed
