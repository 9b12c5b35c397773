"""Paged feed responses: flattening JSON bodies with declared schemas.

A page row carries the request (feed, request_key, dates), the offset sent,
the HTTP status and the body text. Bodies are parsed JVM-side with
``from_json`` against declared schemas; numbers may arrive as JSON numbers or
text and are read as text, then coerced. Error pages and 204 pages give no
rows and never fail a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.parse import day_of_date_text, hour_period, numeric_value, whole_number
from gridlens.operators.weather import weather_daily_from_readings

_S = T.StringType()

ELECTRICITY_PAYLOAD = T.StructType([
    T.StructField("response", T.StructType([
        T.StructField("total", _S),
        T.StructField("data", T.ArrayType(T.StructType([
            T.StructField("period", _S),
            T.StructField("respondent", _S),
            T.StructField("type", _S),
            T.StructField("fueltype", _S),
            T.StructField("value", _S),
        ]))),
    ])),
])

WEATHER_PAYLOAD = T.StructType([
    T.StructField("metadata", T.StructType([
        T.StructField("resultset", T.StructType([T.StructField("count", _S)])),
    ])),
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("date", _S),
        T.StructField("datatype", _S),
        T.StructField("value", _S),
    ]))),
])

POPULATION_PAYLOAD = T.ArrayType(T.ArrayType(_S))

# header names of the population response and the column each one becomes
POPULATION_HEADER = {"NAME": "state_name", "B01003_001E": "population", "state": "state_fips"}


def good_pages(pages: DataFrame, feed: str) -> DataFrame:
    """Pages of one feed that carry data: status 200 and a non-empty body."""
    return pages.where(
        (F.col("feed") == feed) & (F.col("http_status") == 200) & (F.length(F.trim(F.col("body"))) > 0)
    )


def _elements(pages: DataFrame, feed: str) -> DataFrame:
    parsed = good_pages(pages, feed).select(
        "request_key", F.from_json("body", ELECTRICITY_PAYLOAD).alias("p")
    )
    return parsed.select("request_key", F.explode("p.response.data").alias("e"))


def read_demand_pages(pages: DataFrame) -> DataFrame:
    """Hourly demand elements of type 'D'; region is the requested area."""
    e = _elements(pages, "demand").where(F.col("e.type") == "D")
    out = e.select(
        hour_period("e.period").alias("datetime"),
        F.col("request_key").alias("region"),
        numeric_value("e.value").alias("demand_mwh"),
    )
    return out.where(F.col("datetime").isNotNull() & F.col("demand_mwh").isNotNull())


def read_generation_pages(pages: DataFrame) -> DataFrame:
    """Hourly generation elements per requested area and fuel code as sent."""
    e = _elements(pages, "generation")
    out = e.select(
        hour_period("e.period").alias("datetime"),
        F.col("request_key").alias("region"),
        F.col("e.fueltype").alias("fuel_type"),
        numeric_value("e.value").alias("generation_mwh"),
    )
    return out.where(F.col("datetime").isNotNull() & F.col("generation_mwh").isNotNull())


def weather_page_readings(pages: DataFrame) -> DataFrame:
    """(station_id, date, datatype, value) elements of weather pages."""
    parsed = good_pages(pages, "weather").select(
        F.col("request_key").alias("station_id"), F.from_json("body", WEATHER_PAYLOAD).alias("p")
    )
    e = parsed.select("station_id", F.explode("p.results").alias("e"))
    return e.select(
        "station_id",
        day_of_date_text("e.date").alias("date"),
        F.col("e.datatype").alias("datatype"),
        numeric_value("e.value").alias("value"),
    ).where(F.col("date").isNotNull())


def read_weather_pages(pages: DataFrame, regions: DataFrame) -> DataFrame:
    """One daily row per area with the five weather variables averaged."""
    return weather_daily_from_readings(weather_page_readings(pages), regions)


def read_population_page(pages: DataFrame, state_regions: DataFrame, data_year: int = 2022) -> DataFrame:
    """One row per state from the population response; columns found by header name.

    A body that is not an array of text arrays fails the job."""
    wanted = (F.col("feed") == "population") & (F.col("http_status") == 200)
    parsed = pages.select(wanted.alias("__wanted"), F.from_json("body", POPULATION_PAYLOAD).alias("t"))
    # the guard sits inside the expression so that no other page can raise
    checked = parsed.select(
        "__wanted",
        F.when(F.col("__wanted") & F.col("t").isNull(),
               F.raise_error(F.lit("population body is not an array of arrays")))
        .otherwise(F.col("t"))
        .alias("t"),
    ).where(F.col("__wanted"))
    header = F.col("t")[0]

    def field(name: str) -> Column:
        idx = F.array_position(header, F.lit(name)).cast("int")
        return F.when(idx > 0, F.try_element_at(F.col("row"), idx))

    rows = checked.select(F.posexplode("t").alias("i", "row"), "t").where(F.col("i") > 0)
    states = rows.select(
        field("state").alias("state_fips"),
        field("NAME").alias("state_name"),
        whole_number(field("B01003_001E")).alias("population"),
        F.lit(data_year).cast("int").alias("data_year"),
    )
    return states.join(F.broadcast(state_regions.select("state_fips", "region")), "state_fips", "left").select(
        "state_fips", "state_name", "population", "data_year", "region"
    )


def request_completeness(pages: DataFrame) -> DataFrame:
    """Per feed request: pages, elements received, declared total, worst error
    status, and whether paging finished with every declared element."""
    elec = F.from_json("body", ELECTRICITY_PAYLOAD)
    wx = F.from_json("body", WEATHER_PAYLOAD)
    is_wx = F.col("feed") == "weather"
    data = F.when(is_wx, F.size(wx["results"])).otherwise(F.size(elec["response"]["data"]))
    declared = F.when(is_wx, wx["metadata"]["resultset"]["count"]).otherwise(elec["response"]["total"])
    ok = F.col("http_status") == 200
    per_page = pages.where(F.col("feed").isin("demand", "generation", "weather")).select(
        "feed", "request_key", "request_start", "request_end", "http_status",
        F.when(ok & data.isNotNull() & (data >= 0), data).otherwise(F.lit(0)).alias("n"),
        whole_number(declared).alias("declared"),
    )
    out = per_page.groupBy("feed", "request_key", "request_start", "request_end").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("n").cast("bigint").alias("rows"),
        F.max("declared").alias("declared"),
        F.max(F.when(~F.col("http_status").isin(200, 204), F.col("http_status"))).cast("int").alias("error_status"),
    )
    complete = (
        F.col("error_status").isNull() & F.col("declared").isNotNull() & (F.col("rows") == F.col("declared"))
    )
    return out.withColumn("complete", F.coalesce(complete, F.lit(False)))
