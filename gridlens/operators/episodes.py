"""Runs of hours in a series, and the gaps between them.

A run is a longest possible stretch of rows that follow each other on the
clock. The difference between an hour and its row's position stays the same
within a run and grows at every gap, so runs are plain groups: they stay whole
wherever their rows are computed, and none is gathered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.quantile import exact_percentile
from gridlens.operators.series import DEFAULT_CHUNK, add_position, chunked_window
from gridlens.session import join_per_group


def clock_hour(time: str = "datetime") -> Column:
    """Whole hours since 1970 of a zone-less timestamp."""
    return F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time))


def with_runs(rows: DataFrame) -> DataFrame:
    """``rows`` (one per region and hour) with ``run``: together with the region it names the row's run."""
    return add_position(rows).withColumn("run", clock_hour() - F.col("pos")).drop("pos")


def stress_episodes(ratios: DataFrame, rarest: int = 20) -> DataFrame:
    """Runs of stressed hours, with their length, peak and sums.

    Demand is measured against the area's own generation, in hours that have
    any. An hour is stressed when at most one in ``rarest`` of its area's hours
    have a ratio at least as high, so equal ratios are in or out together."""
    rows = ratios.where("total_gen_mwh > 0").select(
        "region", "datetime", "demand_mwh", "total_gen_mwh", (F.col("demand_mwh") / F.col("total_gen_mwh")).alias("ratio"))
    # with k = floor(n / rarest), only ratios above the (k + 1)-th largest are among the k highest
    limit = exact_percentile(rows, "ratio", lambda n: n - 1 - F.floor(n / rarest), by=["region"], out="limit")
    stressed = join_per_group(rows, limit, ["region"]).where("ratio > limit")
    highest = F.struct((-F.col("ratio")).alias("r"), "datetime")
    return with_runs(stressed).groupBy("region", "run").agg(
        F.min("datetime").alias("start_hour"), F.max("datetime").alias("end_hour"), F.count("*").alias("hours"),
        F.max("ratio").alias("peak_ratio"), F.min_by("datetime", highest).alias("peak_hour"),
        F.sum("demand_mwh").alias("demand_mwh"), F.sum("total_gen_mwh").alias("total_gen_mwh")).drop("run")


def feed_gaps(hours: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Runs of missing hours per source and region, from a series' first hour to
    the last hour that any region has in that source. ``hours`` may repeat.

    A gap is what lies between a present hour and the next one, so no calendar
    is generated, however long a series is silent."""
    present = hours.distinct().withColumn("series", F.struct("source", "region"))
    ends = present.groupBy("source").agg(F.max("datetime").alias("last"))
    numbered = add_position(present.join(F.broadcast(ends), "source"), key="series")
    hour = F.make_dt_interval(hours=F.lit(1))
    after = chunked_window(numbered, lambda rows, w: rows.withColumn("next", F.lead("datetime").over(w)), behind=0, ahead=1, key="series", chunk=chunk)
    gap_end = F.coalesce(F.col("next") - hour, F.col("last"))
    found = after.select("source", "region", (F.col("datetime") + hour).alias("gap_start"), gap_end.alias("gap_end"), F.col("next").isNull().alias("ongoing"))
    length = F.timestamp_diff("HOUR", F.col("gap_start"), F.col("gap_end")) + 1
    return found.where("gap_start <= gap_end").select("source", "region", "gap_start", "gap_end", length.alias("hours"), "ongoing")
