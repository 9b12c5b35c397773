"""State population and output, and their roll-up to balancing areas.

The state tables are fixed-size reference data (about fifty rows), so they
are broadcast; facts never shuffle to meet them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.parse import whole_number


def state_profile(census: DataFrame, gdp: DataFrame, state_regions: DataFrame) -> DataFrame:
    """One row per census state: population, region, output and output per head."""
    people = census.select(
        "state_fips", "state_name", whole_number("population").alias("population"), "data_year"
    )
    regions = state_regions.select("state_fips", "region")
    out = people.join(F.broadcast(regions), "state_fips", "left").join(
        F.broadcast(gdp.select("state_name", "gdp_billions_usd")),
        "state_name",
        "left",
    )
    pop = F.col("population")
    per_head = F.when(pop > 0, F.col("gdp_billions_usd") * F.lit(1e9) / pop)
    return out.select(
        "state_fips",
        "state_name",
        "population",
        "region",
        "data_year",
        "gdp_billions_usd",
        per_head.alias("gdp_per_capita_usd"),
    )


def region_demographics(profile: DataFrame) -> DataFrame:
    """Population and output summed per region; output per head from the sums."""
    agg = profile.where(F.col("region").isNotNull()).groupBy("region").agg(
        F.coalesce(F.sum("population"), F.lit(0)).cast("bigint").alias("population"),
        F.coalesce(F.sum("gdp_billions_usd"), F.lit(0.0)).alias("gdp_billions"),
    )
    pop = F.col("population")
    return agg.withColumn(
        "gdp_per_capita", F.when(pop > 0, F.col("gdp_billions") * F.lit(1e9) / pop)
    )
