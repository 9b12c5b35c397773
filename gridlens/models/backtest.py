"""How a demand model would have done month by month, fitted only on what came before.

The model is a linear regression. A month enters it only through the sums of
its normal equations, which are added up once per month in one pass over the
rows; the fit for any month solves the running total of the earlier ones. So
the data is read twice, for sums and for errors, however many months there are."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.models.prepare import REGRESSION_INPUTS
from gridlens.session import join_per_group, materialize

#: Inputs that do not contain the hour's own demand.
INPUTS = [c for c in REGRESSION_INPUTS if c not in ("per_capita_demand", "rolling_7d_avg")]
PENALTY = 1e-6


def monthly_weights(sums: list[tuple[int, int, np.ndarray]]) -> list[tuple[int, int, list[float]]]:
    """(year, month, weights) for every month but the first, from the months'
    sums in order of time: products of inputs, intercept and target with each other."""
    out, total = [], None
    for year, month, m in sums:
        if total is not None:
            g, b = total[:-1, :-1], total[:-1, -1]
            size = np.sqrt(np.maximum(np.diag(g), 1e-300))  # inputs differ by orders of magnitude
            scaled = g / np.outer(size, size) + PENALTY * np.eye(len(g))
            out.append((year, month, (np.linalg.solve(scaled, b / size) / size).tolist()))
        total = m if total is None else total + m
    return out


def backtest(rows: DataFrame, inputs: list[str] | None = None, target: str = "demand_mwh") -> DataFrame:
    """One row per calendar month except the first: ``rows`` predicted, ``mae`` of a model
    fitted on all earlier months of all regions, and ``baseline_mae`` of
    each region's mean over these months (of all regions, if it had no row yet).

    Later months never matter to an earlier one. ``rows`` has region, datetime,
    the target and inputs without missing values."""
    names = inputs or INPUTS
    spark = rows.sparkSession
    x = [*[F.col(c).cast("double") for c in names], F.lit(1.0), F.col(target)]
    dated = materialize(rows.select("region", F.year("datetime").alias("year"), F.month("datetime").alias("month"),
                                    F.col(target).alias("actual"), F.array(*x).alias("x")))
    n = len(x)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    found = dated.groupBy("year", "month").agg(F.array(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs]).alias("s"))
    sums = []
    for r in found.orderBy("year", "month").collect():  # one row of fixed size per month
        m = np.zeros((n, n))
        for (i, j), v in zip(pairs, r.s):
            m[i, j] = m[j, i] = v
        sums.append((r.year, r.month, m))
    weights = spark.createDataFrame(monthly_weights(sums), "year int, month int, w array<double>")
    means = dated.groupBy("region", "year", "month").agg(F.sum("actual").alias("s"), F.count("*").alias("n"))
    every = means.groupBy("year", "month").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))

    def before(table: DataFrame, *keys: str) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy("year", "month").rowsBetween(Window.unboundedPreceding, -1)
        return table.select(*keys, "year", "month", (F.sum("s").over(w) / F.sum("n").over(w)).alias("mean"))

    # one row per month, and one per region and month
    monthly = weights.join(before(every).withColumnRenamed("mean", "all_mean"), ["year", "month"])
    known = join_per_group(dated, monthly, ["year", "month"])
    known = join_per_group(known, before(means, "region"), ["region", "year", "month"])
    predicted = F.aggregate(F.zip_with("x", "w", lambda a, b: a * b), F.lit(0.0), lambda s, v: s + F.coalesce(v, F.lit(0.0)))
    return known.groupBy("year", "month").agg(
        F.count("*").alias("rows"), F.avg(F.abs(F.col("actual") - predicted)).alias("mae"),
        F.avg(F.abs(F.col("actual") - F.coalesce("mean", "all_mean"))).alias("baseline_mae"))
