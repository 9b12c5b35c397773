"""Series on a full calendar of hours, where other rows of the same clock hour stand in for missing ones.

Windows run per area and hour of the week or day, so an area's series is spread
over 168 or 24 groups that grow by one row a week or a day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators.episodes import clock_hour
from gridlens.session import join_per_group


def every_hour(stretches: DataFrame) -> DataFrame:
    """(region, datetime) for each hour from ``first`` to ``last`` of every region."""
    hours = F.sequence("first", "last", F.make_dt_interval(hours=F.lit(1)))
    return stretches.select("region", F.explode(hours).alias("datetime"))


def _median(values: list[Column]) -> Column:
    known = F.array_sort(F.array_compact(F.array(*values)))
    n = F.size(known)
    low, high = (F.get(known, F.floor((n - k) / 2).cast("int")) for k in (1, 0))
    return F.when(n > 0, low / 2 + high / 2)


def complete_demand(demand: DataFrame) -> DataFrame:
    """One row for every hour from each region's first to its last, with the
    demand as it is known and ``completed_mwh``, in which missing hours are estimated.

    An estimate is the median of the same hour of the week one and two weeks
    before and after. Where none of them is known, it is the mean of the nearest
    known days' same hour, and failing that the region's mean."""
    known = demand.select("region", "datetime", "demand_mwh")
    of_region = known.groupBy("region").agg(F.min("datetime").alias("first"), F.max("datetime").alias("last"), F.avg("demand_mwh").alias("mean"))
    rows = every_hour(of_region).join(known, ["region", "datetime"], "left")
    rows = rows.withColumns({"week_hour": clock_hour() % 168, "day_hour": clock_hour() % 24})
    week = Window.partitionBy("region", "day_hour", "week_hour").orderBy("datetime")
    day = Window.partitionBy("region", "day_hour")
    before = day.orderBy("datetime").rowsBetween(Window.unboundedPreceding, -1)
    after = day.orderBy(F.desc("datetime")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({
        "weeks": _median([F.lag("demand_mwh", k).over(week) for k in (-2, -1, 1, 2)]),
        "days": _median([F.last("demand_mwh", ignorenulls=True).over(w) for w in (before, after)]),
    })
    rows = join_per_group(rows, of_region.select("region", "mean"), ["region"])
    return rows.select("region", "datetime", "demand_mwh", F.coalesce("demand_mwh", "weeks", "days", "mean").alias("completed_mwh"))
