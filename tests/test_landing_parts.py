"""How landed readings are dealt out to tasks before they are merged."""

from pyspark.sql import functions as F

from gridlens.streaming import landing


def test_a_month_is_shared_by_more_tasks_when_there_are_more(spark):
    rows = spark.range(31 * 40).select(
        F.concat(F.lit("R"), F.floor(F.col("id") / 31)).alias("region"),
        F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(cast(id % 31 as int))").alias("datetime"),
        F.lit(1.0).alias("demand_mwh"), F.current_timestamp().alias("loaded_at"), F.lit(1).alias("merged"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "160")
    try:
        merged = landing._latest(rows, ["region", "datetime"], "demand_mwh")
        tasks = merged.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(t["count"] for t in tasks) == 31 * 40
    assert len(tasks) > landing.SLICES


def test_more_readings_are_sorted_by_more_tasks(spark, tmp_path, monkeypatch):
    """However few partitions the session asks for, no task gets a share that outgrows its memory."""
    monkeypatch.setattr(landing, "TASK_ROWS", 50)
    raw = spark.range(1200).select(
        F.date_format(F.expr("timestamp'2024-01-01 00:00:00' + make_dt_interval(0, cast(id as int))"), "yyyy-MM-dd'T'HH").alias("period"),
        F.lit("CAL").alias("region"), F.lit("CAL").alias("respondent"), F.lit("5").alias("value"), F.lit(1).cast("long").alias("load_batch"),
        F.expr("timestamp_ntz'2024-03-01 00:00:00'").alias("loaded_at"))
    table = landing.keyed_table(spark, str(tmp_path / "table"))
    landing.merge(landing.DEMAND, raw, table)
    assert table.read().count() == 1200
    writers = {f.name.split("-")[1] for f in (tmp_path / "table" / "data").rglob("part-*.parquet")}
    assert len(writers) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_few_readings_are_not_stored_in_many_small_files(spark, tmp_path):
    """However many partitions the session asks for."""
    raw = spark.range(1200).select(
        F.date_format(F.expr("timestamp'2024-01-01 00:00:00' + make_dt_interval(0, cast(id as int))"), "yyyy-MM-dd'T'HH").alias("period"),
        F.lit("CAL").alias("region"), F.lit("CAL").alias("respondent"), F.lit("5").alias("value"), F.lit(1).cast("long").alias("load_batch"),
        F.expr("timestamp_ntz'2024-03-01 00:00:00'").alias("loaded_at"))
    table = landing.keyed_table(spark, str(tmp_path / "table"))
    landing.merge(landing.DEMAND, raw, table)
    assert table.read().count() == 1200
    assert len(list((tmp_path / "table" / "data").rglob("part-*.parquet"))) == 2  # one for each month
