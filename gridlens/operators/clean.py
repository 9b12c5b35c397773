"""Cleaning of landed readings into keyed tables, and audits of what landed.

Landings are append-only: a row may land twice, a block may be reloaded and a
late load may restate values. The keyed tables keep, per key, the value of the
counting row with the latest ``loaded_at``. Rows whose value is missing never
erase an earlier good value, because only counting rows enter the aggregate.

``max_by`` over the landing time is a hash aggregate with a map-side partial
step, so duplicates collapse before the shuffle and no key's rows are ever
gathered into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.grid import calendar_columns
from gridlens.functions.parse import fuel_code, hour_period, numeric_value

DEMAND_KEY = ["region", "datetime"]
GENERATION_KEY = ["region", "datetime", "fuel_type"]


def parse_demand(raw: DataFrame) -> DataFrame:
    """Typed view of demand landings: datetime and demand_mwh may be NULL."""
    return raw.select(
        "region",
        hour_period("period").alias("datetime"),
        numeric_value("value").alias("demand_mwh"),
        "load_batch",
        "loaded_at",
    )


def parse_generation(raw: DataFrame) -> DataFrame:
    """Typed view of generation landings with a normalised fuel code."""
    return raw.select(
        "region",
        hour_period("period").alias("datetime"),
        fuel_code("fueltype").alias("fuel_type"),
        numeric_value("value").alias("generation_mwh"),
        "load_batch",
        "loaded_at",
    )


def latest_by_key(parsed: DataFrame, key: list[str], value: str) -> DataFrame:
    """One row per key holding the value of the counting row landed last.

    Rows whose value is missing get no landing time, and ``max_by`` skips NULL
    orderings, so they never win. Filtering after the aggregate (rather than
    before) keeps the text parsing in a single projection."""
    v = F.col(value)
    latest = parsed.groupBy(*key).agg(
        F.max_by(value, F.when(v.isNotNull(), F.col("loaded_at"))).alias(value)
    )
    return latest.where(F.col("datetime").isNotNull() & v.isNotNull())


def load_demand(raw: DataFrame, with_calendar: bool = True) -> DataFrame:
    """Keyed hourly demand per area, latest load winning, with calendar parts."""
    keyed = latest_by_key(parse_demand(raw), DEMAND_KEY, "demand_mwh")
    if not with_calendar:
        return keyed
    return keyed.withColumns(calendar_columns("datetime")).select(
        "region", "datetime", "demand_mwh", "hour", "day_of_week", "month", "year"
    )


def load_generation(raw: DataFrame) -> DataFrame:
    """Keyed hourly generation per area and normalised fuel code, latest load winning."""
    return latest_by_key(parse_generation(raw), GENERATION_KEY, "generation_mwh").select(
        "region", "datetime", "fuel_type", "generation_mwh"
    )


def quarantine_readings(demand_raw: DataFrame, generation_raw: DataFrame) -> DataFrame:
    """Landed rows that cannot be used, with the reason ('bad_period' before 'bad_value')."""

    def flagged(raw: DataFrame, source: str, fuel) -> DataFrame:
        reason = (
            F.when(hour_period("period").isNull(), F.lit("bad_period"))
            .when(numeric_value("value").isNull(), F.lit("bad_value"))
        )
        return raw.select(
            F.lit(source).alias("source"),
            "period",
            "region",
            fuel.alias("fueltype"),
            "value",
            "load_batch",
            F.col("loaded_at").cast("timestamp").alias("loaded_at"),
            reason.alias("reason"),
        ).where(F.col("reason").isNotNull())

    return flagged(demand_raw, "demand", F.lit(None).cast("string")).unionByName(
        flagged(generation_raw, "generation", F.col("fueltype"))
    )


def duplicate_report(demand_raw: DataFrame, generation_raw: DataFrame) -> DataFrame:
    """Per source and region: landed rows, exact repeats, keys, keys landed by
    several loads and keys whose value text changed.

    Rows are dealt out once, by key. Whole rows, keys and their changes are then
    counted where they are. Two value texts differ if their 64-bit hashes do."""

    def report(raw: DataFrame, source: str, key: list[str]) -> DataFrame:
        rows = raw.repartition(*key).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
        text = F.when(F.col("value").isNotNull(), F.xxhash64("value"))
        keys = rows.groupBy(*key).agg(
            F.sum("copies").alias("landed"),
            F.count(F.lit(1)).alias("distinct_rows"),
            (F.min("load_batch") < F.max("load_batch")).alias("reloaded"),
            (F.min(text) < F.max(text)).alias("changed"),
        )
        return keys.groupBy("region").agg(
            F.lit(source).alias("source"),
            F.sum("landed").cast("bigint").alias("landed"),
            (F.sum("landed") - F.sum("distinct_rows")).cast("bigint").alias("exact_repeats"),
            F.count(F.lit(1)).alias("keys"),
            F.count_if("reloaded").alias("multi_loaded_keys"),
            F.count_if("changed").alias("changed_keys"),
        ).select("source", "region", "landed", "exact_repeats", "keys", "multi_loaded_keys", "changed_keys")

    return report(demand_raw, "demand", ["period", "region"]).unionByName(
        report(generation_raw, "generation", ["period", "region", "fueltype"])
    )


def demand_restatements(raw: DataFrame) -> DataFrame:
    """Demand hours whose latest landed value differs from the first landed one."""
    counting = parse_demand(raw).where(F.col("datetime").isNotNull() & F.col("demand_mwh").isNotNull())
    per_key = counting.groupBy("region", "datetime").agg(
        F.min_by("demand_mwh", "loaded_at").alias("first_value"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max_by("demand_mwh", "loaded_at").alias("last_value"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count_distinct("demand_mwh").alias("versions"),
    )
    return per_key.where(F.col("first_value") != F.col("last_value")).select(
        "region",
        "datetime",
        "first_value",
        F.col("first_loaded_at").cast("timestamp").alias("first_loaded_at"),
        "last_value",
        F.col("last_loaded_at").cast("timestamp").alias("last_loaded_at"),
        "versions",
    )
