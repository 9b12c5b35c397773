"""Daily weather per area from station readings in long form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.parse import day_of_date_text

# station datatype codes and the daily column each one averages into
WEATHER_CODES = {
    "TMAX": "tmax_c",
    "TMIN": "tmin_c",
    "PRCP": "precip_mm",
    "AWND": "wind_ms",
    "SNOW": "snow_mm",
}


def _daily_means(sums: DataFrame, codes: dict[str, str]) -> DataFrame:
    """(region, date, datatype, s, n) partial sums to one row per (region, date)."""
    cols = []
    for code, name in codes.items():
        s = F.sum(F.when(F.col("datatype") == code, F.col("s")))
        n = F.sum(F.when(F.col("datatype") == code, F.col("n")))
        cols.append(F.when(n > 0, s / n).alias(name))
    out = sums.groupBy("region", "date").agg(*cols)
    return out.withColumn("tavg_c", (F.col("tmax_c") + F.col("tmin_c")) / F.lit(2.0))


def station_areas(regions: DataFrame) -> DataFrame:
    """(station_id, region) pairs; a shared station serves several areas."""
    return regions.where(F.col("station_id").isNotNull()).select("station_id", "region").distinct()


def load_weather_daily(readings: DataFrame, regions: DataFrame) -> DataFrame:
    """Clean landed station readings into one daily row per area.

    Exact repeated rows count once; for a (station, date, datatype) landed by
    several loads only the latest load's rows count. Days without a mean
    temperature are dropped with their other readings."""
    codes = {k: v for k, v in WEATHER_CODES.items() if k != "SNOW"}
    wanted = readings.where(F.col("datatype").isin(list(codes)))
    distinct_rows = wanted.distinct()
    per_load = distinct_rows.groupBy(
        "station_id", day_of_date_text("date").alias("date"), "datatype", "load_batch"
    ).agg(F.sum("value").alias("s"), F.count("value").alias("n"))
    latest = per_load.groupBy("station_id", "date", "datatype").agg(
        F.max_by("s", "load_batch").alias("s"), F.max_by("n", "load_batch").alias("n")
    )
    sums = latest.join(station_areas(regions), "station_id")
    daily = _daily_means(sums, codes)
    return daily.where(F.col("tavg_c").isNotNull()).select(
        "region", "date", "tmax_c", "tmin_c", "tavg_c", "precip_mm", "wind_ms"
    )


def weather_daily_from_readings(obs: DataFrame, regions: DataFrame) -> DataFrame:
    """Average flattened page readings (station_id, date, datatype, value) per area and day.

    Every reading counts as it arrives; the five variables and tavg_c are
    returned, NULL where a variable has no reading."""
    per_station = (
        obs.where(F.col("datatype").isin(list(WEATHER_CODES)))
        .groupBy("station_id", "date", "datatype")
        .agg(F.sum("value").alias("s"), F.count("value").alias("n"))
    )
    sums = per_station.join(station_areas(regions), "station_id")
    return _daily_means(sums, WEATHER_CODES).select(
        "region", "date", "tmax_c", "tmin_c", "tavg_c", "precip_mm", "wind_ms", "snow_mm"
    )
