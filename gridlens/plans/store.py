"""The stored tables that jobs read: keyed readings, daily weather and features.

Each table knows what it was made from. Asked for it, the store first takes in
what has landed since; if nothing has, it returns the table without reading any
landing. The keyed tables merge new files. The feature table is computed anew
only for the areas and months that changed readings can touch:

* changed demand and generation hours are those that the keyed tables merged
  since the version that the features were made from; changed weather days are
  those that differ between two versions of the weather table;
* per area, everything from the first month touched is recomputed. Earlier
  hours stay, since lags, means and growth only look back;
* the recomputed hours and the others of the same months replace those months
  in one step.

A fuel that no hour had before turns missing values into zeros and back
everywhere, and new state tables change every hour; both lead to a full build."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.grid import FUEL_COLUMNS
from gridlens.operators import demographics, features, generation, weather
from gridlens.operators.series import latest_per_key
from gridlens.session import checkpoint_root, join_per_group, materialize, stored_path
from gridlens.sources.stored import Manifest, StoredTable
from gridlens.sources.tables import files_of, read_table
from gridlens.streaming import landing

STATE_TABLES = ("state_census", "state_gdp", "state_regions")
CONTEXT_ROWS = max(features.LAG_LONG, features.ROLLING_ROWS)


class GridStore:
    """The stored tables of the landings under ``root``. What has landed is looked up once per table."""

    def __init__(self, spark: SparkSession, root: str):
        checkpoint_root(spark)
        self.spark, self.root = spark, root

    def table(self, name: str, partition_by: tuple[str, ...] = ()) -> StoredTable:
        return StoredTable(self.spark, stored_path(self.spark, self.root, name), partition_by)

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def _keyed(self, kind: landing.Landing) -> StoredTable:
        return landing.land_new_files(self.spark, kind, self.root, stored_path(self.spark, self.root, f"{kind.table}-keyed"))

    @cached_property
    def demand(self) -> StoredTable:
        return self._keyed(landing.DEMAND)

    @cached_property
    def generation(self) -> StoredTable:
        return self._keyed(landing.GENERATION)

    @cached_property
    def weather(self) -> StoredTable:
        """Daily weather per area, replaced when readings or stations have changed."""
        table, files = self.table("weather-daily"), files_of(self.spark, self.root, "weather_readings", "grid_regions")
        before = table.manifest()
        if before is None or before.about["files"] != files:
            table.replace(weather.load_weather_daily(self.raw("weather_readings"), self.raw("grid_regions")), {"files": files})
        return table

    @cached_property
    def states(self) -> StoredTable:
        """State population, region and output."""
        table, files = self.table("state-profile"), files_of(self.spark, self.root, *STATE_TABLES)
        before = table.manifest()
        if before is None or before.about["files"] != files:
            table.replace(demographics.state_profile(*map(self.raw, STATE_TABLES)), {"files": files})
        return table

    @cached_property
    def features(self) -> StoredTable:
        """The hourly feature table by year and month, each month's rows in order of area and time."""
        table = self.table("features", ("year", "month"))
        before = table.manifest()
        made_from = {n: getattr(self, n).manifest().version for n in ("demand", "generation", "weather", "states")}
        if before is None or before.about["made_from"] != made_from:
            if before is None or before.about["made_from"]["states"] != made_from["states"] or not self._refresh(table, before, made_from):
                self._build(table, made_from)
        return table

    def build_features(self) -> StoredTable:
        """Compute the whole feature table again and replace the stored one."""
        table = self.table("features", ("year", "month"))
        self._build(table, {n: getattr(self, n).manifest().version for n in ("demand", "generation", "weather", "states")})
        self.__dict__["features"] = table
        return table

    def generation_sums(self) -> DataFrame:
        """Output per area, hour and known fuel."""
        return generation.fuel_sums(self.generation.read())

    def _build(self, table: StoredTable, made_from: dict[str, int]) -> None:
        presence = generation.fuels_read(self.generation.read()).first().asDict()
        rows = features.build_feature_table(
            self.demand.read(), generation.with_presence(self.generation_sums(), presence=self._one_row(presence)), self.weather.read(),
            demographics.region_demographics(self.states.read()), materialize=materialize,
            deal=lambda panel: table.dealt(panel.withColumns({"year": F.year("datetime"), "month": F.month("datetime")})))
        table.replace(rows, {"made_from": made_from, "fuels": presence}, ("region", "datetime"), dealt=True)

    def _one_row(self, values: dict[str, bool]) -> DataFrame:
        return self.spark.range(1).select(*[F.lit(v).alias(c) for c, v in values.items()])

    def _touched(self, made_from: dict[str, int]) -> DataFrame:
        """Per area, the first month with a reading that changed since."""
        hours = [t.read().where(F.col("merged") > made_from[n]).select("region", "datetime")
                 for n, t in (("demand", self.demand), ("generation", self.generation))]
        old, new = self.weather.read(made_from["weather"]), self.weather.read()
        days = old.exceptAll(new).union(new.exceptAll(old)) if made_from["weather"] != self.weather.manifest().version else new.limit(0)
        hours.append(days.select("region", F.col("date").cast("timestamp_ntz").alias("datetime")))
        every = hours[0].union(hours[1]).union(hours[2])
        return every.groupBy("region").agg(F.date_trunc("month", F.min("datetime")).alias("start"))

    def _refresh(self, table: StoredTable, before: Manifest, made_from: dict[str, int]) -> bool:
        """Bring the stored features up to date; False if only a full build can."""
        touched = materialize(self._touched(before.about["made_from"]))
        first = touched.agg(F.min("start")).first()[0]
        about = {"made_from": made_from, "fuels": before.about["fuels"]}
        if first is None:
            table.rewrite(table.read().limit(0), about)
            return True
        new_fuels = self.generation.read().where(F.col("merged") > before.about["made_from"]["generation"]).select("fuel_type").distinct()
        if any(not about["fuels"][f"has_{FUEL_COLUMNS[r.fuel_type]}"] for r in new_fuels.where(F.col("fuel_type").isin(list(FUEL_COLUMNS))).collect()):
            return False

        def since(rows: DataFrame, time: str = "datetime") -> DataFrame:
            found = rows.where(F.col(time) >= F.lit(first))
            return join_per_group(found, touched, ["region"]).where(F.col(time) >= F.col("start")).drop("start")

        recent = F.col(landing.MONTH) >= f"{first:%Y-%m}"
        sums = generation.fuel_sums(since(self.generation.read().where(recent)))
        stored = join_per_group(table.read(), touched, ["region"], "left")
        earlier = stored.where(F.col("datetime") < F.col("start")).select("region", "datetime", "demand_mwh", "pos", "renewable_level")
        fresh = features.build_feature_table(
            since(self.demand.read().where(recent)), generation.with_presence(sums, presence=self._one_row(about["fuels"])),
            since(self.weather.read(), "date"), demographics.region_demographics(self.states.read()), materialize=materialize,
            context=materialize(latest_per_key(earlier, CONTEXT_ROWS, rank="__rank").drop("__rank")))
        same_months = (F.col("year") > first.year) | ((F.col("year") == first.year) & (F.col("month") >= first.month))
        others = stored.where(same_months & (F.col("start").isNull() | (F.col("datetime") < F.col("start")))).select(*fresh.columns)
        table.rewrite(fresh.union(others), about, ("region", "datetime"))
        return True
