"""Grid stress of a day, forecast at its midnight from the days before.

A linear model of the same clock hour's scores yesterday, a week ago and over
the last week and four weeks. It is fitted on the first part of the history
only, so no later reading can change a forecast made before it."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators.calendar import every_hour
from gridlens.session import join_per_group, materialize
from gridlens.sources.stored import StoredTable

FIT_SHARE = 0.8
INPUTS = ["yesterday", "week_ago", "week_mean", "month_mean", "region_mean"]
PENALTY = 1e-4
SCORE = "grid_stress_score"


def cutoff_of(first: dt.datetime, last: dt.datetime) -> dt.datetime:
    """The first midnight at or after FIT_SHARE of the way from ``first`` to ``last``."""
    at = first + FIT_SHARE * (last - first)
    midnight = dt.datetime.combine(at.date(), dt.time())
    return midnight if midnight == at else midnight + dt.timedelta(days=1)


def with_past(rows: DataFrame) -> DataFrame:
    """INPUTS for each row of a full calendar, from earlier days only; what is not known is the region's mean."""
    w = Window.partitionBy("region", F.hour("datetime")).orderBy("datetime")
    past = {
        "yesterday": F.last(SCORE, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)),
        "week_ago": F.lag(SCORE, 7).over(w),
        "week_mean": F.avg(SCORE).over(w.rowsBetween(-7, -1)),
        "month_mean": F.avg(SCORE).over(w.rowsBetween(-28, -1)),
    }
    return rows.withColumns({name: F.coalesce(value, "region_mean") for name, value in past.items()})


def stress_forecast(features: DataFrame, store: StoredTable) -> DataFrame:
    """``actual`` and ``predicted`` stress for every hour from the cutoff to the
    end of the day that holds the hour after the last one, for each region with a
    score before the cutoff. The weights are kept in ``store``. Without such
    scores the result is empty."""
    spark = features.sparkSession
    scores = features.select("region", "datetime", SCORE)
    ends = scores.agg(F.min("datetime").alias("first"), F.max("datetime").alias("last")).first()
    if ends.first is None:
        return scores.select("region", "datetime", F.col(SCORE).alias("actual"), F.col(SCORE).alias("predicted"))
    cutoff = cutoff_of(ends.first, ends.last)
    end = dt.datetime.combine((ends.last + dt.timedelta(hours=1)).date(), dt.time(23))
    means = materialize(scores.where(F.col("datetime") < F.lit(cutoff)).groupBy("region").agg(F.avg(SCORE).alias("region_mean")).where("region_mean is not null"))
    stretch = means.select("region", *[F.lit(t).cast("timestamp_ntz").alias(n) for n, t in (("first", ends.first), ("last", end))])
    rows = join_per_group(every_hour(stretch).join(scores, ["region", "datetime"], "left"), means, ["region"])
    rows = materialize(with_past(rows))
    known = rows.where((F.col("datetime") < F.lit(cutoff)) & F.col(SCORE).isNotNull())
    if not known.isEmpty():
        fit = LinearRegression(labelCol=SCORE, regParam=PENALTY).fit(VectorAssembler(inputCols=INPUTS, outputCol="features").transform(known))
        weights = [*zip(INPUTS, map(float, fit.coefficients)), ("intercept", float(fit.intercept))]
        store.replace(spark.createDataFrame(weights, "input string, weight double"), {"cutoff": cutoff.isoformat()})
        w = dict(store.read().collect())  # one number per input
        value = sum((F.col(c) * w[c] for c in INPUTS), F.lit(w["intercept"]))
    else:
        value = F.col("region_mean")
    return rows.where(F.col("datetime") >= F.lit(cutoff)).select(
        "region", "datetime", F.col(SCORE).alias("actual"), F.least(F.greatest(value, F.lit(0.0)), F.lit(2.0)).alias("predicted"))
