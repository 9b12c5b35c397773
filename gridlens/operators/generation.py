"""Generation by fuel from long to wide form, with total supply."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.grid import FUEL_COLUMNS, co2_kg


def fuel_sums(keyed: DataFrame, fuel_columns: dict[str, str] | None = None) -> DataFrame:
    """One row per (region, datetime) with a sum column per known fuel code.

    Written as conditional sums so the aggregate stays a hash aggregate on the
    panel key, co-partitioned with the demand table for the join that follows."""
    fuels = fuel_columns or FUEL_COLUMNS
    sums = [
        F.sum(F.when(F.col("fuel_type") == code, F.col("generation_mwh"))).alias(col)
        for code, col in fuels.items()
    ]
    return keyed.groupBy("region", "datetime").agg(*sums)


def fuel_presence(wide: DataFrame, fuel_columns: dict[str, str] | None = None) -> DataFrame:
    """One row telling for each fuel column whether any hour has a value."""
    fuels = fuel_columns or FUEL_COLUMNS
    return wide.agg(*[F.coalesce(F.max(F.col(c).isNotNull()), F.lit(False)).alias(f"has_{c}") for c in fuels.values()])


def fuels_read(keyed: DataFrame, fuel_columns: dict[str, str] | None = None) -> DataFrame:
    """``fuel_presence`` told from the readings themselves, before they are summed."""
    fuels = fuel_columns or FUEL_COLUMNS
    return keyed.where("generation_mwh is not null").agg(
        *[F.coalesce(F.max(F.col("fuel_type") == code), F.lit(False)).alias(f"has_{c}") for code, c in fuels.items()])


def with_presence(wide: DataFrame, fuel_columns: dict[str, str] | None = None, presence: DataFrame | None = None) -> DataFrame:
    """Absent-everywhere fuels become 0.0, and total_gen_mwh is added.

    Whole-input presence is a one-row aggregate, broadcast as a single row. It
    is given as ``presence`` where ``wide`` is only a part of the input."""
    fuels = fuel_columns or FUEL_COLUMNS
    out = wide.crossJoin(F.broadcast(fuel_presence(wide, fuel_columns) if presence is None else presence))
    cols = [
        F.when(F.coalesce(F.col(f"has_{c}"), F.lit(False)), F.col(c)).otherwise(F.lit(0.0)).alias(c)
        for c in fuels.values()
    ]
    out = out.select("region", "datetime", *cols)
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in fuels.values()), F.lit(0.0))
    return out.withColumn("total_gen_mwh", total)


def generation_wide(keyed: DataFrame, fuel_columns: dict[str, str] | None = None) -> DataFrame:
    """One row per (region, datetime) with a sum column per known fuel code.

    ``keyed`` is the keyed generation table (region, datetime, fuel_type,
    generation_mwh). An hour with only unknown fuels keeps its row. A code
    present somewhere in the input but absent in an hour is NULL there; a code
    absent from the whole input is 0.0 everywhere. total_gen_mwh sums the known
    columns with NULL as 0."""
    return with_presence(fuel_sums(keyed, fuel_columns), fuel_columns)


def emission_drivers(wide: DataFrame) -> DataFrame:
    """Carbon per region and month, and what moved it since the month before.

    The change, in tonnes an hour, splits exactly into the part that comes from
    generating more (at the two months' mean intensity) and the part that comes
    from another fuel mix (at their mean output). It is missing after a month
    without rows, and the two parts also unless both months' output is positive."""
    months = wide.groupBy("region", F.year("datetime").alias("year"), F.month("datetime").alias("month")).agg(
        F.count("*").alias("hours"), (F.sum(co2_kg()) / 1000).alias("co2_tonnes"), F.avg("total_gen_mwh").alias("g"))
    now = F.struct((F.col("year") * 12 + F.col("month")).alias("at"), (F.col("co2_tonnes") / F.col("hours")).alias("c"), "g")
    before = F.lag("now").over(Window.partitionBy("region").orderBy("year", "month"))
    rows = months.withColumn("now", now).withColumn("before", before)
    rows = rows.withColumn("before", F.when(F.col("before.at") == F.col("now.at") - 1, F.col("before")))
    c, g, c0, g0 = (F.col(x) for x in ("now.c", "now.g", "before.c", "before.g"))
    both = (g > 0) & (g0 > 0)
    i, i0 = F.try_divide(c, g), F.try_divide(c0, g0)
    return rows.select(
        "region", "year", "month", "hours", "co2_tonnes", (c - c0).alias("change"),
        F.when(both, (g - g0) * (i + i0) / 2).alias("volume_effect"), F.when(both, (i - i0) * (g + g0) / 2).alias("mix_effect"))
