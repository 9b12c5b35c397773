"""Exact duplicates by sorting contents.

Texts are normalised (white space is deleted) and sorted. Spark samples
splitters and deals the rows into ranges of that order, then sorts each range
outside memory, which places equal texts next to each other, the best copy
first. One pass compares every text with its neighbour in full. Splitters hold
only a text's first characters and its digest, never whole texts, and they
also cut between copies of one text, so a group of copies as large as the
corpus still spreads over all tasks. Groups that cross the border of two
ranges are put together from one row for each end of a range."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.tables import store
from gridlens.session import ship_package

#: Characters that do not count when texts are compared.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: So many first characters of a text decide its place before its digest does.
ORDER_CHARS = 16

_RUNS = "range int, run long, place long, run_size long, best {key}, key {key}, digest binary, first_text string, last_text string"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers the runs of equal texts of one sorted range.

    Each row gets its run, its place in it, and the run's first key and size.
    Rows wait, without their texts, until their run ends. The first row also
    carries the range's first text, and the last row its last one."""
    part = TaskContext.get().partitionId()
    waiting: list[pa.RecordBatch] = []
    last, run, first = None, -1, True

    def ended(rows: pa.Table, last_text: str | None = None) -> Iterator[pa.RecordBatch]:
        runs = rows.column("run").to_numpy()
        starts = np.flatnonzero(np.diff(runs, prepend=-1))
        sizes = np.diff(starts, append=len(runs))
        at = np.repeat(starts, sizes)
        ends = pa.array([None] * (len(runs) - 1) + [last_text], pa.string())
        table = pa.table({
            "range": pa.array(np.full(len(runs), part, np.int32)), "run": runs, "place": np.arange(len(runs)) - at,
            "run_size": np.repeat(sizes, sizes), "best": rows.column("key").take(pa.array(at)), "key": rows.column("key"),
            "digest": rows.column("digest"), "first_text": rows.column("first_text"), "last_text": ends})
        yield from table.to_batches()

    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index("norm"))
        same = pc.equal(texts.slice(1), texts.slice(0, len(texts) - 1)).to_numpy(zero_copy_only=False)
        new = np.concatenate([[run < 0 or texts[0].as_py() != last], ~same.astype(bool)])
        runs = run + np.cumsum(new)
        opening = pa.array([texts[0].as_py() if first else None] + [None] * (len(texts) - 1), pa.string())
        last, first = texts[-1].as_py(), False
        rows = pa.RecordBatch.from_arrays([pa.array(runs), batch.column(0), batch.column(1), opening], ["run", "key", "digest", "first_text"])
        open_from = int(np.searchsorted(runs, runs[-1]))
        if runs[-1] != run:  # everything before the run that is still open has ended
            yield from ended(pa.Table.from_batches([*waiting, rows.slice(0, open_from)])) if waiting or open_from else ()
            waiting = [rows.slice(open_from)]
        else:
            waiting.append(rows)
        run = int(runs[-1])
    if waiting:
        yield from ended(pa.Table.from_batches(waiting), last)


def _joined_ends(rows: DataFrame) -> DataFrame:
    """For the first and last run of each range: how many copies lie before the
    run (``before``), and the first key and size of the whole group.

    There are at most two such runs in a range. Texts are compared in full
    across each border; only numbers and keys are then put in order."""
    ends = rows.where("first_text is not null or last_text is not null").groupBy("range").agg(
        F.max("first_text").alias("first_text"), F.max("last_text").alias("last_text"), F.max("run").alias("last_run"))
    order = Window.orderBy("range")
    before = ends.select("range", F.lag("range").over(order).alias("previous"))
    left = ends.select(F.col("range").alias("previous"), F.col("last_text").alias("text_before"))
    goes_on = ends.join(before, "range").join(left, "previous").where(F.col("first_text") == F.col("text_before")).select(
        "range", F.lit(0).cast("long").alias("run"), F.lit(True).alias("goes_on"))
    border = ends.select("range", F.explode(F.array_distinct(F.array(F.lit(0).cast("long"), "last_run"))).alias("run"))
    heads = rows.where("place = 0").select("range", "run", "run_size", "best").join(F.broadcast(border), ["range", "run"])
    in_order = Window.orderBy("range", "run")
    chains = heads.join(goes_on, ["range", "run"], "left").withColumn(
        "chain", F.sum(F.when(F.col("goes_on"), 0).otherwise(1)).over(in_order))
    chain = Window.partitionBy("chain").orderBy("range", "run")
    whole = chain.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return chains.select("range", "run", (F.sum("run_size").over(chain) - F.col("run_size")).alias("before"),
                         F.first("best").over(whole).alias("group_best"), F.sum("run_size").over(whole).alias("group_size"))


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (the normalised text's digest).

    Texts are equal when they are so without white space; null counts as
    empty, and empty texts are equal. Of equal texts the longest original
    stays, then the one with the smallest key (a null key comes last).
    Repeated rows are copies like any other: one of them stays. Other columns
    are ignored, and an empty table gives an empty result."""
    ship_package(docs.sparkSession)
    whole = F.coalesce(docs[text], F.lit(""))
    norm = F.translate(whole, WHITE_SPACE, "")
    rows = docs.select(docs[key].alias("key"), F.unhex(F.sha2(norm, 256)).alias("digest"), norm.alias("norm"), (-F.length(whole)).alias("shorter"))
    order = [F.substring("norm", 1, ORDER_CHARS), F.col("digest"), F.col("shorter"), F.col("key").asc_nulls_last()]
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    kind = docs.schema[key].dataType.simpleString()
    runs = store(dealt.select("key", "digest", "norm").mapInArrow(_runs, _RUNS.format(key=kind)), "equal-texts")
    ends = store(_joined_ends(runs), "equal-text-borders")
    joined = runs.join(F.broadcast(ends), ["range", "run"], "left")
    inside = F.col("group_size").isNull()
    return joined.select(
        F.col("key").alias(key), F.when(inside, F.col("best")).otherwise(F.col("group_best")).alias("keep_id"),
        F.coalesce("group_size", "run_size").alias("group_size"),
        (F.col("place") + F.coalesce("before", F.lit(0)) == 0).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs``, all columns as they are, without the copies that do not stay.
    Keys are taken to be unique."""
    gone = exact_duplicates(docs, key, text).where("not kept").select(F.col(key).alias("gone"))
    return docs.join(gone, docs[key] == F.col("gone"), "left_anti")
