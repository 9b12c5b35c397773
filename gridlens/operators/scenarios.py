"""Supply and storage under other amounts of solar and wind, over all history.

Every hour counts in every scenario, but only once per month of an area does a
task hold them side by side. A month leaves four sums per scenario, and the
months of an area are joined in order of time from these alone."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.session import materialize, ship_package

SCENARIO_BLOCK = 1000
_SUMS = ["hours", "short_hours", "short_mwh", "renewable", "supply", "gap", "first", "last", "worst"]


def month_sums(demand: np.ndarray, fixed: np.ndarray, solar: np.ndarray, wind: np.ndarray, hydro: np.ndarray,
               solar_share: np.ndarray, wind_share: np.ndarray) -> dict[str, np.ndarray]:
    """Sums over successive hours for each pair of shares.

    ``worst`` is the largest sum of gaps over successive hours, ``first`` and
    ``last`` the largest that starts with the first hour or ends with the last
    one (all at least 0), and ``gap`` the sum of all."""
    expanded = np.outer(solar, solar_share) + np.outer(wind, wind_share)
    supply = fixed[:, None] + expanded
    gap = np.round(demand[:, None] - supply, 3)
    run = np.vstack([np.zeros(gap.shape[1]), np.cumsum(gap, axis=0)])
    return {
        "hours": np.full(gap.shape[1], len(gap)), "short_hours": (gap > 0).sum(0), "short_mwh": np.maximum(gap, 0).sum(0),
        "renewable": (expanded + hydro[:, None]).sum(0), "supply": supply.sum(0), "gap": run[-1],
        "first": run.max(0), "last": run[-1] - run.min(0), "worst": (run - np.minimum.accumulate(run)).max(0),
    }


def _blocks(scenarios: DataFrame) -> Iterator[pd.DataFrame]:
    """The scenarios, at most about SCENARIO_BLOCK at once."""
    rows = materialize(scenarios.select("scenario_id", "solar_scale", "wind_scale"))
    blocks = 1 + rows.count() // SCENARIO_BLOCK
    for b in range(blocks):
        block = rows.where(F.pmod(F.xxhash64("scenario_id"), F.lit(blocks)) == b).toPandas()
        if len(block):
            yield block


def _by_month(block: pd.DataFrame) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(month: pd.DataFrame) -> pd.DataFrame:
        hours = month.sort_values("datetime")
        sums = month_sums(*(hours[c].to_numpy() for c in ("demand_mwh", "fixed", "gen_solar", "gen_wind", "gen_hydro")),
                          block["solar_scale"].to_numpy() / 100, block["wind_scale"].to_numpy() / 100)
        return block.assign(region=month["region"].iloc[0], month=month["month"].iloc[0], **sums)
    return run


def scenario_adequacy(panel: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Per region and scenario: hours and energy that the area's own generation
    falls short of demand, its renewable share, and the storage that would cover it.

    ``panel`` has one row per region and hour with demand, total generation and
    output by fuel; hours without generation data take no part, and missing
    fuels count as 0. Scales are percent of the present output. Storage is
    lossless, full at the start and refilled by surplus, so its smallest size is
    the largest sum of gaps over successive hours."""
    spark = panel.sparkSession
    ship_package(spark)
    fuels = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in ("gen_solar", "gen_wind", "gen_hydro")}
    hours = materialize(panel.where("total_gen_mwh is not null and demand_mwh is not null").withColumns(fuels).select(
        "region", "datetime", F.date_trunc("month", "datetime").alias("month"), "demand_mwh", *fuels,
        (F.col("total_gen_mwh") - F.col("gen_solar") - F.col("gen_wind")).alias("fixed")))
    schema = ("scenario_id long, solar_scale int, wind_scale int, region string, month timestamp_ntz, hours long, short_hours long, "
              + ", ".join(f"{c} double" for c in _SUMS[2:]))
    months = spark.createDataFrame([], schema)
    for block in _blocks(scenarios):
        months = months.union(hours.groupBy("region", "month").applyInPandas(_by_month(block), schema))

    def longer(so_far, m):
        return F.struct(F.greatest(m["last"], so_far["last"] + m["gap"]).alias("last"),
                        F.greatest(so_far["worst"], m["worst"], so_far["last"] + m["first"]).alias("worst"))

    every = F.array_sort(F.collect_list(F.struct("month", "gap", "first", "last", "worst")))  # one for each month
    nothing = F.struct(F.lit(0.0).alias("last"), F.lit(0.0).alias("worst"))
    return months.groupBy("region", "scenario_id", "solar_scale", "wind_scale").agg(
        F.sum("hours").alias("hours"), F.sum("short_hours").alias("short_hours"), F.sum("short_mwh").alias("short_mwh"),
        F.when(F.sum("supply") > 0, F.sum("renewable") / F.sum("supply")).alias("renewable_share"),
        F.aggregate(every, nothing, longer)["worst"].alias("storage_mwh"),
    ).select("region", "scenario_id", "solar_scale", "wind_scale", "hours", "short_hours", "short_mwh", "renewable_share", "storage_mwh")
