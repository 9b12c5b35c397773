"""The hourly feature table and its parts.

All parts key on (region, datetime). The panel is the keyed demand table; the
generation pivot comes out of a hash aggregate on that key and is left-joined
to it. Weather is daily and grows with the span covered, so its join is left to
adaptive execution (hashed on area and date, which spreads even the largest
area). Demographics hold one row per area and growth one per area and month;
both are broadcast up to a checked size: a join on the area alone would
otherwise send every hour of an area to one task.

The table can also be made for the hours from some point on. Rows before that
point then matter in two ways only, and ``context`` brings both: the latest of
them feed the lags and the trailing mean, and the last one tells the monthly
renewable share that growth is measured against.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import grid
from gridlens.operators.series import DEFAULT_CHUNK, add_position, chunked_window, rolling_mean
from gridlens.session import join_per_group

RATIO_COLUMNS = ["grid_stress_score", "renewable_pct", "fossil_pct", "fossil_co2_intensity"]
FUEL_FEATURES = ["gen_coal", "gen_gas", "gen_nuclear", "gen_hydro", "gen_solar", "gen_wind"]
WEATHER_FEATURES = ["tavg_c", "tmax_c", "tmin_c", "precip_mm", "wind_ms"]

# lag distances and the trailing mean window, in rows of a series
LAG_SHORT, LAG_LONG = 24, 168
ROLLING_ROWS, ROLLING_MIN = 168, 24
BROADCAST_MONTHS = 1_000_000  # five small columns for some 700 hours

FEATURE_COLUMNS = [
    "datetime", "region", "hour", "day_of_week", "month", "year", "demand_mwh", "total_gen_mwh",
    *FUEL_FEATURES, *WEATHER_FEATURES, "population", "gdp_per_capita", *RATIO_COLUMNS, "heat_index",
    "demand_lag_24h", "demand_lag_168h", "rolling_7d_avg", "per_capita_demand", "renewable_growth_mom",
    "peak_hour_flag", "hour_sin", "hour_cos", "month_sin", "month_cos",
]


def with_ratios(panel: DataFrame) -> DataFrame:
    return panel.withColumns(
        {
            "grid_stress_score": grid.grid_stress(),
            "renewable_pct": grid.renewable_share(),
            "fossil_pct": grid.fossil_share(),
            "fossil_co2_intensity": grid.co2_intensity(),
        }
    )


def hourly_panel(demand: DataFrame, gen_wide: DataFrame) -> DataFrame:
    """Keyed demand left-joined to the generation pivot, with the four ratios."""
    return with_ratios(demand.join(gen_wide, ["region", "datetime"], "left"))


def hourly_ratios(demand: DataFrame, gen_wide: DataFrame) -> DataFrame:
    return hourly_panel(demand, gen_wide).select(
        "region", "datetime", "demand_mwh", "total_gen_mwh", *RATIO_COLUMNS
    )


def with_demand_lags(df: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add demand 24 and 168 rows earlier and the trailing 168-row mean per area.

    Adds ``pos`` (row position in the area's series) as a by-product."""
    positioned = add_position(df)

    def compute(frame: DataFrame, w: Window) -> DataFrame:
        return frame.withColumns(
            {
                "demand_lag_24h": F.lag("demand_mwh", LAG_SHORT).over(w),
                "demand_lag_168h": F.lag("demand_mwh", LAG_LONG).over(w),
                "rolling_7d_avg": rolling_mean("demand_mwh", ROLLING_ROWS, ROLLING_MIN, w),
            }
        )

    return chunked_window(positioned, compute, behind=max(LAG_LONG, ROLLING_ROWS), chunk=chunk)


def monthly_renewable(ratios: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Per (region, year, month): mean renewable share and its change on the
    previous present month (NULL means carried forward; first month and 0/0
    give 0; x/0 gives a signed infinity). One row per area-month, so the
    per-area window here runs on a table of months, not hours.

    ``renewable_level`` is the mean carried forward, which the next month is
    measured against; ``before`` gives it per region where ``ratios`` start later."""
    months = ratios.groupBy(
        "region", F.year("datetime").alias("year"), F.month("datetime").alias("month")
    ).agg(F.avg("renewable_pct").alias("monthly_renewable_pct"))
    if before is not None:
        first = before.select("region", F.lit(0).alias("year"), F.lit(0).alias("month"), F.col("renewable_level").alias("monthly_renewable_pct"))
        months = months.unionByName(first)
    upto = Window.partitionBy("region").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    prev = Window.partitionBy("region").orderBy("year", "month")
    filled = months.withColumn("renewable_level", F.last("monthly_renewable_pct", ignorenulls=True).over(upto))
    filled = filled.withColumn("__p", F.lag("renewable_level", 1).over(prev)).where("year > 0")
    m, p = F.col("renewable_level"), F.col("__p")
    growth = (
        F.when(m.isNull() | p.isNull(), F.lit(0.0))
        .when((p == 0) & (m == 0), F.lit(0.0))
        .when((p == 0) & (m > 0), F.lit(float("inf")))
        .when(p == 0, F.lit(float("-inf")))
        .otherwise(m / p - F.lit(1.0))
    )
    return filled.select(
        "region", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        "monthly_renewable_pct", growth.alias("renewable_growth_mom"), "renewable_level",
    )


def renewable_growth(ratios: DataFrame) -> DataFrame:
    """Each hourly row with its month's mean renewable share and month-on-month change."""
    monthly = monthly_renewable(ratios)
    hourly = ratios.select(
        "region", "datetime", F.year("datetime").alias("year"), F.month("datetime").alias("month")
    )
    return hourly.join(monthly, ["region", "year", "month"], "left").select(
        "region", "datetime", "monthly_renewable_pct", "renewable_growth_mom"
    )


def calendar_features(demand: DataFrame) -> DataFrame:
    hs, hc = grid.cyclical("hour", 24)
    ms, mc = grid.cyclical("month", 12)
    base = demand.select("region", "datetime").withColumns(grid.calendar_columns("datetime"))
    return base.select(
        "region",
        "datetime",
        F.to_date("datetime").alias("date"),
        "hour",
        "day_of_week",
        "month",
        "year",
        grid.peak_hour_flag("hour").alias("peak_hour_flag"),
        hs.alias("hour_sin"),
        hc.alias("hour_cos"),
        ms.alias("month_sin"),
        mc.alias("month_cos"),
    )


def with_weather(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Add the day's weather. A left join; no carry-forward."""
    return df.withColumn("__date", F.to_date("datetime")).join(
        weather.withColumnRenamed("date", "__date"), ["region", "__date"], "left").drop("__date")


def with_demographics(df: DataFrame, demographics: DataFrame) -> DataFrame:
    """Add heat_index, the area's population and output per head, and demand per million people."""
    joined = join_per_group(df, demographics.select("region", "population", "gdp_per_capita"), ["region"], "left")
    pop = F.col("population")
    return joined.withColumns(
        {
            "heat_index": F.col("tmax_c"),
            "per_capita_demand": F.when(pop > 0, F.col("demand_mwh") / (pop / F.lit(1e6))),
        }
    )


def with_weather_demographics(df: DataFrame, weather: DataFrame, demographics: DataFrame) -> DataFrame:
    return with_demographics(with_weather(df, weather), demographics)


def weather_demographics_join(demand: DataFrame, weather: DataFrame, demographics: DataFrame) -> DataFrame:
    out = with_weather_demographics(demand.select("region", "datetime", "demand_mwh"), weather, demographics)
    return out.select(
        "region", "datetime", "tmax_c", "tmin_c", "tavg_c", "precip_mm", "wind_ms", "heat_index",
        "population", "gdp_per_capita", "per_capita_demand",
    )


def build_feature_table(
    demand: DataFrame,
    gen_wide: DataFrame,
    weather: DataFrame,
    demographics: DataFrame,
    chunk: int = DEFAULT_CHUNK,
    materialize=None,
    context: DataFrame | None = None,
    deal: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The 36-column hourly feature table, one row per keyed demand hour, with two
    more columns that later jobs need: ``pos``, the row's position in its
    area's series (from 1), and ``renewable_level`` (see ``monthly_renewable``).

    Lags and weather are added while the rows hold little but the demand, so
    that the wide rows move only once, for the join to the generation. The
    panel feeds both the rows and the monthly aggregate; with ``materialize``
    (for example a checkpoint) it is computed once for both. ``context`` has
    the latest rows of this table (168 or more of an area, if there are) from
    before the given demand. ``deal`` may deal the panel's rows out to tasks;
    what follows then leaves them there, and adds all columns that need not move."""
    series, last = demand.select("region", "datetime", "demand_mwh"), None
    if context is None:
        lagged = with_demand_lags(series, chunk=chunk)
    else:
        last = context.groupBy("region").agg(F.max_by("renewable_level", "datetime").alias("renewable_level"), (F.min("pos") - 1).alias("__skipped"))
        earlier = context.select("region", "datetime", "demand_mwh", F.lit(True).alias("__context"))
        series = series.withColumn("__context", F.lit(False)).unionByName(earlier)
        lagged = join_per_group(with_demand_lags(series, chunk=chunk).where("not __context"), last.select("region", "__skipped"), ["region"], "left")
        lagged = lagged.withColumn("pos", F.col("pos") + F.coalesce("__skipped", F.lit(0))).drop("__context", "__skipped")
    panel = hourly_panel(with_weather(lagged, weather), gen_wide)
    if materialize is not None:
        panel = materialize(panel)
    monthly = monthly_renewable(panel, last)
    cal = (deal(panel) if deal else panel).withColumns(grid.calendar_columns("datetime"))
    hs, hc = grid.cyclical("hour", 24)
    ms, mc = grid.cyclical("month", 12)
    cal = cal.withColumns(
        {
            "peak_hour_flag": grid.peak_hour_flag("hour"),
            "hour_sin": hs,
            "hour_cos": hc,
            "month_sin": ms,
            "month_cos": mc,
        }
    )
    withgrowth = join_per_group(cal, monthly.drop("monthly_renewable_pct"), ["region", "year", "month"], "left", BROADCAST_MONTHS)
    full = with_demographics(withgrowth, demographics)
    return full.select(*FEATURE_COLUMNS, "pos", "renewable_level")
