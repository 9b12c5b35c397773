"""Merging one pull of feed responses into stored tables by key.

A stored table starts as the landed readings. Later pulls, and readings landed
since, rewrite only the months they touch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.parse import day_of_date_text, fuel_code, hour_period, numeric_value
from gridlens.operators.weather import WEATHER_CODES
from gridlens.session import materialize
from gridlens.sources.pages import ELECTRICITY_PAYLOAD, WEATHER_PAYLOAD
from gridlens.sources.stored import StoredTable

REQUEST = ["feed", "request_key", "request_start", "request_end"]
KEYS = {
    "demand": ["region", "datetime"],
    "generation": ["region", "datetime", "fuel_type"],
    "weather": ["station", "date", "datatype"],
}
MONTH = "in_month"
_BROKEN = "unreadable"


@dataclass(frozen=True)
class Merged:
    """What one pull did to a stored table."""

    pulled: int
    added: int
    changed: int
    stored: int


def _parsed(payload: T.StructType) -> Column:
    """The body, whose field ``unreadable`` holds the text of a body that is no JSON."""
    return F.from_json("body", T.StructType([*payload.fields, T.StructField(_BROKEN, T.StringType())]), {"columnNameOfCorruptRecord": _BROKEN})


def judged_pages(pages: DataFrame) -> DataFrame:
    """Pages of the three reading feeds with both ways to read their body, and ``bad`` where the page fails its request."""
    rows = pages.where(F.col("feed").isin(*KEYS)).withColumns({"electricity": _parsed(ELECTRICITY_PAYLOAD), "weather": _parsed(WEATHER_PAYLOAD)})
    body = F.when(F.col("feed") == "weather", F.col(f"weather.{_BROKEN}")).otherwise(F.col(f"electricity.{_BROKEN}"))
    unreadable = F.col("body").isNull() | (F.trim("body") == "") | body.isNotNull()
    status = F.col("http_status")
    return rows.withColumn("bad", F.coalesce(~status.isin(200, 204) | ((status == 200) & unreadable), F.lit(True)))


def requests(judged: DataFrame) -> DataFrame:
    """One row per request, with ``failed``."""
    return judged.groupBy(*REQUEST).agg(F.max("bad").alias("failed"))


def pulled_readings(judged: DataFrame, good: DataFrame, feed: str) -> DataFrame:
    """Key, ``value`` and ``loaded_at`` of every usable reading in the feed's requests that did not fail."""
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"g.{c}")) for c in REQUEST]
    pages = judged.where((F.col("feed") == feed) & (F.col("http_status") == 200)).alias("p").join(good.alias("g"), same, "left_semi")
    if feed == "weather":
        rows = pages.select("request_key", "fetched_at", F.explode("weather.results").alias("e"))
        key = [F.col("request_key").alias("station"), day_of_date_text("e.date").alias("date"), F.col("e.datatype").alias("datatype")]
        rows = rows.where(F.col("e.datatype").isin(*WEATHER_CODES))
    else:
        rows = pages.select("request_key", "fetched_at", F.explode("electricity.response.data").alias("e"))
        key = [F.col("request_key").alias("region"), hour_period("e.period").alias("datetime")]
        if feed == "generation":
            key.append(fuel_code("e.fueltype").alias("fuel_type"))
        else:
            rows = rows.where(F.col("e.type") == "D")
    return _usable(rows.select(*key, numeric_value("e.value").alias("value"), F.col("fetched_at").alias("loaded_at")), KEYS[feed][1])


def weather_landings(raw: DataFrame) -> DataFrame:
    """Landed station readings in the same form."""
    rows = raw.where(F.col("datatype").isin(*WEATHER_CODES))
    return _usable(rows.select(F.col("station_id").alias("station"), day_of_date_text("date").alias("date"), "datatype", "value", "loaded_at"), "date")


def _usable(rows: DataFrame, time: str) -> DataFrame:
    return rows.where(F.col(time).isNotNull() & (F.abs("value") < float("inf")))


def merge_pull(table: StoredTable, feed: str, landed: DataFrame, pulled: DataFrame, about: dict) -> Merged:
    """Bring readings landed since the last pull, then the pulled ones, into
    ``table``. Per key the value loaded last stays, of equally late ones the largest."""
    key = KEYS[feed]
    columns = [*key, "value", "loaded_at"]

    def marked(rows: DataFrame, is_pulled: bool) -> DataFrame:
        return rows.select(*columns, F.date_format(key[1], "yyyy-MM").alias(MONTH), F.lit(is_pulled).alias("is_pulled"))

    last = F.struct("loaded_at", "value")
    new = marked(landed, False).union(marked(pulled, True))
    if table.manifest() is not None:
        new = materialize(new)
        months = [r[0] for r in new.select(MONTH).distinct().collect()]
        new = new.union(marked(table.read().where(F.col(MONTH).isin(months)), False))
    best = materialize(new.groupBy(*key, MONTH).agg(
        F.max(last).alias("now"), F.max(F.when(~F.col("is_pulled"), last)).alias("before"), F.max("is_pulled").alias("is_pulled")))
    table.rewrite(best.select(*key, "now.value", "now.loaded_at", MONTH), about)
    before = F.col("before.value")
    counts = best.where("is_pulled").agg(F.count("*"), F.count_if(F.col("before").isNull()), F.count_if(before != F.col("now.value"))).first()
    return Merged(*counts, table.read().count())
