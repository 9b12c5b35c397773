"""Exact, linearly interpolated percentiles per group without gathering a group.

An exact ``percentile`` aggregate buffers every value of a group in one task,
which fails when one group holds a large share of the data. Here the range in
which a group's percentile lies is divided into ``BINS`` equal bins, whose
counts (partial aggregation, no sort) tell the bin that holds the wanted rank.
That bin is the next range, until it holds a single value. Each pass moves at
most ``BINS`` counts per group and task, whatever the number of rows.

The result equals ``percentile(x, p)``: with sorted values v and h = p (n - 1),
(1 - f) v[floor h] + f v[ceil h], f = h - floor h."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.session import BROADCAST_GROUPS, join_per_group, materialize

BINS = 4096


def _bin() -> Column:
    """Number of a value's bin between ``lo`` and ``hi``; infinite values and NaN have their own."""
    x, lo, hi = F.col("x"), F.col("lo"), F.col("hi")
    share = F.try_divide(x / 2 - lo / 2, hi / 2 - lo / 2)  # halves, so that no difference overflows
    return (
        F.when(x == -math.inf, -1).when(x == math.inf, BINS).when(F.isnan("x"), BINS + 1)
        .otherwise(F.least(F.floor(F.coalesce(share, F.lit(0.0)) * BINS), F.lit(BINS - 1))).cast("int")
    )


def _narrowed(inside: DataFrame, keys: list[str]) -> DataFrame:
    """The range of each group cut to the bin with its ``rank``. Where the next
    rank, which interpolation needs, is the first of another bin, both values are known."""
    bins = inside.groupBy(*keys, "rank", "fraction", "before", _bin().alias("bin")).agg(
        F.count("*").alias("n"), F.min("x").alias("least"), F.max("x").alias("most"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(*keys).orderBy("bin"))
    last = F.col("rank") + F.ceil("fraction")
    found = bins.withColumn("upto", upto).where((F.col("upto") > F.col("rank")) & (F.col("upto") - F.col("n") <= last))
    two = F.count("*") > 1
    return found.groupBy(*keys, "rank", "fraction").agg(
        F.min(F.col("upto") - F.col("n")).alias("before"),
        F.when(two, F.min("most")).otherwise(F.min("least")).alias("lo"),
        F.when(two, F.max("least")).otherwise(F.max("most")).alias("hi"),
        (two | (F.min("least") == F.max("most"))).alias("known"))


def exact_percentile(df: DataFrame, value: str, p: float | Callable[[Column], Column], by: list[str] | None = None,
                     out: str = "percentile") -> DataFrame:
    """One row per group (with at least one non-NULL value): the group keys and ``out``.

    Instead of a share, ``p`` can be a function from a group's number of values
    to the wanted rank, counted from 0 for the smallest."""
    keys = [f"key{i}" for i in range(len(by or []))] or ["key"]
    groups = [F.col(c).alias(k) for c, k in zip(by or [], keys)] or [F.lit(0).alias("key")]
    rows = materialize(df.select(*groups, F.col(value).cast("double").alias("x")).where("x is not null"))
    finite = F.when(F.abs("x") < math.inf, F.col("x"))
    h = p(F.count("*")) if callable(p) else (F.count("*") - 1) * F.lit(p)
    ranges = rows.groupBy(*keys).agg(
        F.floor(h).alias("rank"), (h - F.floor(h)).alias("fraction"), F.lit(0).cast("long").alias("before"),
        F.min(finite).alias("lo"), F.max(finite).alias("hi"))
    ranges = materialize(_narrowed(join_per_group(rows, ranges, keys), keys))
    done = ranges.where("known")
    while n := (unknown := ranges.where("not known").drop("known")).count():
        inside = rows.join(F.broadcast(unknown) if n <= BROADCAST_GROUPS else unknown, keys)
        ranges = materialize(_narrowed(inside.where("x between lo and hi"), keys))
        done = done.union(ranges.where("known"))
    between = F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise((1 - F.col("fraction")) * F.col("lo") + F.col("fraction") * F.col("hi"))
    return done.select(*[F.col(k).alias(c) for c, k in zip(by or [], keys)], between.alias(out))
