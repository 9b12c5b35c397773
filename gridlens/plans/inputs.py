"""Inputs shared by the jobs: landed tables as they are, and the stored tables made from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import demographics, generation
from gridlens.operators.features import FEATURE_COLUMNS, RATIO_COLUMNS
from gridlens.plans.store import GridStore
from gridlens.session import materialize
from gridlens.sources.tables import read_table


class GridInputs:
    """Tables over the landings under ``root``.

    Readings and features come from the store, which first takes in what has
    landed since the last job; Catalyst then prunes whatever a job does not use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @cached_property
    def store(self) -> GridStore:
        return GridStore(self.spark, self.root)

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def demand(self) -> DataFrame:
        """Keyed hourly demand."""
        return self.store.demand.read().select("region", "datetime", "demand_mwh")

    @property
    def generation(self) -> DataFrame:
        """Keyed hourly generation by fuel."""
        return self.store.generation.read().select("region", "datetime", "fuel_type", "generation_mwh")

    @property
    def generation_wide(self) -> DataFrame:
        """The fuel pivot, written once to the checkpoint folder, as it is read
        twice: for whole-input fuel presence and for the rows."""
        return generation.with_presence(materialize(self.store.generation_sums()))

    @property
    def weather(self) -> DataFrame:
        return self.store.weather.read()

    @property
    def state_profile(self) -> DataFrame:
        return self.store.states.read()

    @property
    def demographics(self) -> DataFrame:
        return demographics.region_demographics(self.state_profile)

    @property
    def features(self) -> DataFrame:
        """The stored hourly features, with each row's position ``pos`` in its area's series."""
        return self.store.features.read().select(*FEATURE_COLUMNS, "pos")

    @property
    def ratios(self) -> DataFrame:
        return self.features.select("region", "datetime", "demand_mwh", "total_gen_mwh", *RATIO_COLUMNS)

    def materialize(self, df: DataFrame) -> DataFrame:
        return materialize(df)
