"""Column builders for grid ratios and calendar encodings.

Ratios follow the feature definitions: fuels missing in an hour count as 0,
shares and stress are NULL unless total generation is positive, stress is
clipped to [0, 2] with the NULL guard outside the clip, and carbon intensity
divides by any non-zero total, negative included."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# feed fuel codes (lower case) and the generation column each one sums into
FUEL_COLUMNS = {
    "col": "gen_coal",
    "ng": "gen_gas",
    "nuc": "gen_nuclear",
    "wat": "gen_hydro",
    "sun": "gen_solar",
    "wnd": "gen_wind",
    "oth": "gen_other",
}
# fuels kept in the feature table and reported in the generation mix (gen_other is not)
MIX_FUELS = ["coal", "gas", "nuclear", "hydro", "solar", "wind"]
# kg of CO2 per MWh of coal and of gas generation
COAL_KG_PER_MWH = 1001.0
GAS_KG_PER_MWH = 469.0
# peak demand hours, inclusive ranges on the feed's clock
PEAK_HOURS = [(7, 9), (17, 21)]


def z(c: str) -> Column:
    """A fuel column with NULL read as 0."""
    return F.coalesce(F.col(c), F.lit(0.0))


def grid_stress(demand="demand_mwh", total="total_gen_mwh") -> Column:
    t = F.col(total)
    ratio = F.col(demand) / t
    return F.when(t > 0, F.least(F.greatest(ratio, F.lit(0.0)), F.lit(2.0)))


def renewable_share(total="total_gen_mwh") -> Column:
    t = F.col(total)
    return F.when(t > 0, (z("gen_wind") + z("gen_solar") + z("gen_hydro")) / t)


def fossil_share(total="total_gen_mwh") -> Column:
    t = F.col(total)
    return F.when(t > 0, (z("gen_coal") + z("gen_gas")) / t)


def co2_kg() -> Column:
    return F.lit(COAL_KG_PER_MWH) * z("gen_coal") + F.lit(GAS_KG_PER_MWH) * z("gen_gas")


def co2_intensity(total="total_gen_mwh") -> Column:
    t = F.col(total)
    return F.when(t.isNotNull() & (t != 0), co2_kg() / t)


def peak_hour_flag(hour="hour") -> Column:
    h = F.col(hour)
    cond = None
    for lo, hi in PEAK_HOURS:
        part = h.between(lo, hi)
        cond = part if cond is None else (cond | part)
    return cond.cast("int")


def cyclical(c: str, period: int) -> tuple[Column, Column]:
    angle = F.lit(2.0 * math.pi) * F.col(c) / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def calendar_columns(ts="datetime") -> dict[str, Column]:
    """hour, day_of_week (0 is Monday), month, year of a zone-less timestamp."""
    t = F.col(ts)
    return {
        "hour": F.hour(t).cast("int"),
        "day_of_week": F.weekday(t).cast("int"),
        "month": F.month(t).cast("int"),
        "year": F.year(t).cast("int"),
    }
