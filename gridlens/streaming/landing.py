"""Keyed landing of demand and generation readings, in batch or as a stream.

Each landed batch is parsed; rows with a malformed period go to a quarantine
table, and counting rows are merged into the keyed table so that, per key, the
row with the latest ``loaded_at`` wins (on ties the larger value). Rows with a
missing value never erase a value because they never enter the merge. The
merge is idempotent and order-free, so the final table does not depend on how
rows are split into batches, and a restart from the stream checkpoint neither
loses nor repeats a batch.

The keyed table is partitioned by month of the reading. A batch rewrites only
the months it touches, and they change together, by one new manifest. Each row
also tells which version of the table gave it its value (``merged``), so later
jobs find what changed since they last looked."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridlens.functions.parse import hour_period
from gridlens.operators.clean import DEMAND_KEY, GENERATION_KEY, parse_demand, parse_generation
from gridlens.session import checkpoint_root, materialize
from gridlens.sources.stored import StoredTable
from gridlens.sources.tables import RAW_SCHEMAS, files_of, landed_files, read_table, table_exists

MONTH = "reading_month"
SLICES = 16  # least number of parts of a month that are merged and stored side by side
TASK_ROWS = 1_000_000  # readings that a task can sort in a small part of its memory
FEWEST_ROWS = 250_000  # readings below which a task mostly starts and writes small files


@dataclass(frozen=True)
class Landing:
    """How one reading table lands: its parser, key and value column."""

    table: str
    key: tuple[str, ...]
    value: str

    def parse(self, raw: DataFrame) -> DataFrame:
        return parse_demand(raw) if self.table == "demand_readings" else parse_generation(raw)


DEMAND = Landing("demand_readings", tuple(DEMAND_KEY), "demand_mwh")
GENERATION = Landing("generation_readings", tuple(GENERATION_KEY), "generation_mwh")


def keyed_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, (MONTH,))


def merge(landing: Landing, raw: DataFrame, table: StoredTable, about: dict | None = None) -> None:
    """Merge the counting rows of a batch into the keyed table."""
    checkpoint_root(table.spark)
    before = table.manifest()
    step, key, value = before.version + 1 if before else 1, list(landing.key), landing.value
    landed = raw.count()  # reads no column
    new = _latest(_counting(landing, raw).withColumn("merged", F.lit(step)), key, value, landed)
    if before:
        new = materialize(new)
        months = [r[0] for r in new.select(MONTH).distinct().collect()]
        stored = table.read().where(F.col(MONTH).isin(months))
        new = _latest(stored.select(*new.drop(MONTH).columns).union(new.drop(MONTH)), key, value, stored.count() + landed)
    table.rewrite(new, about, dealt=True)


def _latest(rows: DataFrame, key: list[str], value: str, count: int | None = None) -> DataFrame:
    """Per key the row landed last. One that repeats a stored row does not count as a change.

    Rows are dealt out by month and day, as they are stored, so they move only
    once. A month has the more parts the more tasks there are to share them, so
    a part does not grow with the number of areas. Each task sorts its rows in
    memory, where they take far more room than moved, so the number of tasks
    follows the ``count`` of rows. It also stays low for few rows: every task
    writes a file for each month that it has."""
    won = F.max_by(F.struct(value, "loaded_at", "merged"), F.struct("loaded_at", value, -F.col("merged")))
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = usual if count is None else max(min(usual, 1 + count // FEWEST_ROWS), -(-count // TASK_ROWS))
    part = F.pmod(F.xxhash64("region", F.to_date("datetime")), F.lit(max(SLICES, tasks // 4)))
    dealt = rows.withColumn(MONTH, _month()).withColumn("slice", part).repartition(tasks, MONTH, "slice")
    return dealt.groupBy(MONTH, "slice", *key).agg(won.alias("won")).select(*key, "won.*", MONTH)


def merge_batch(spark: SparkSession, landing: Landing, raw: DataFrame, table: str, quarantine: str,
                batch_id: int) -> None:
    """Quarantine malformed periods of one streamed batch and merge its counting rows."""
    _malformed(raw).write.mode("overwrite").parquet(os.path.join(quarantine, f"batch_id={batch_id}"))
    merge(landing, raw, keyed_table(spark, table))


def _malformed(raw: DataFrame) -> DataFrame:
    return raw.where(hour_period("period").isNull())


def _counting(landing: Landing, raw: DataFrame) -> DataFrame:
    """The readings that have an hour and a value.

    Spark would move a filter on parsed columns below the parser and so parse
    all text twice; it leaves one on the columns of ``inline`` where it is."""
    parsed = landing.parse(raw).select(F.inline(F.array(F.struct(*landing.key, landing.value, "loaded_at"))))
    return parsed.where(F.col("datetime").isNotNull() & F.col(landing.value).isNotNull())


def _month() -> Column:
    return F.date_format("datetime", "yyyy-MM")


def land_new_files(spark: SparkSession, landing: Landing, root: str, base: str) -> StoredTable:
    """The keyed table below ``base``, after every file that is new or was
    rewritten since the last call has been merged into it.

    The table's manifest lists the files it holds. A stop at any point leaves
    the table and its list as they were, so the next call starts over with
    the same files. Rows of files that are gone stay in the table."""
    table, files = keyed_table(spark, os.path.join(base, "table")), files_of(spark, root, landing.table)
    before = table.manifest()
    held = before.about["files"] if before else {}
    new = [f for f in files if files[f] != held.get(f)]
    if before and not new:
        return table
    raw = read_table(spark, root, landing.table, new if before else None)
    step = before.version + 1 if before else 1
    StoredTable(spark, os.path.join(base, "quarantine"), ("step",)).rewrite(_malformed(raw).withColumn("step", F.lit(step)))
    merge(landing, raw, table, {"files": held | files})
    return table


def read_keyed(spark: SparkSession, landing: Landing, table: str) -> DataFrame:
    return keyed_table(spark, table).read().select(*landing.key, landing.value)


def rewritten_since(spark: SparkSession, source_dir: str, checkpoint: str) -> bool:
    """Whether a file that the stream of ``checkpoint`` has read was changed in
    place afterwards. The stream itself never reads a path twice."""
    log = f"{checkpoint}/sources/0"
    if not table_exists(spark, log):
        return False

    def path() -> Column:  # file:/x and file:///x are the same
        return F.regexp_replace("path", "^([^/:]+:)/+", "$1/").alias("path")

    read = spark.read.text(log).select(F.from_json("value", "path string, timestamp long").alias("file")).select("file.*")
    read = read.groupBy(path()).agg(F.max("timestamp").alias("timestamp"))
    return not landed_files(spark, source_dir).select(path(), "changed").join(read, "path").where("changed <> timestamp").isEmpty()


def start_landing_stream(spark: SparkSession, landing: Landing, source_dir: str, table: str, quarantine: str,
                         checkpoint: str, files_per_batch: int | None = None, file_glob: str | None = None,
                         available_now: bool = True, then: Callable[[], None] | None = None) -> StreamingQuery:
    """Stream Parquet landings from ``source_dir`` into the keyed table. ``then``
    runs after each batch, and again if the batch is repeated after a stop."""
    reader = spark.readStream.schema(RAW_SCHEMAS[landing.table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(source_dir)

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, landing, batch, table, quarantine, batch_id)
        if then:
            then()

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
