"""Declared schemas of the landed raw tables and a reader that applies them.

Tables live as Parquet datasets named ``<root>/<table>.parquet``. Reading with
a declared schema keeps jobs independent of what a file happens to infer and
lets Catalyst prune columns and push filters into the scan."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, D, I, TS = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "grid_regions": _schema(
        ("region", S), ("region_name", S), ("station_id", S), ("state_fips", S), ("time_zone", S)
    ),
    "demand_readings": _schema(
        ("period", S), ("region", S), ("respondent", S), ("value", S), ("load_batch", L), ("loaded_at", TS)
    ),
    "generation_readings": _schema(
        ("period", S), ("region", S), ("respondent", S), ("fueltype", S), ("value", S),
        ("load_batch", L), ("loaded_at", TS),
    ),
    "weather_readings": _schema(
        ("date", S), ("station_id", S), ("datatype", S), ("value", D), ("attributes", S),
        ("load_batch", L), ("loaded_at", TS),
    ),
    "feed_pages": _schema(
        ("page_id", L), ("feed", S), ("request_key", S), ("request_start", S), ("request_end", S),
        ("page_offset", L), ("http_status", I), ("fetched_at", TS), ("body", S),
    ),
    "state_census": _schema(("state_fips", S), ("state_name", S), ("population", S), ("data_year", I)),
    "state_gdp": _schema(("state_name", S), ("gdp_billions_usd", D)),
    "state_regions": _schema(("state_fips", S), ("region", S)),
    "scenario_grid": _schema(("scenario_id", L), ("solar_scale", I), ("wind_scale", I)),
}


# landed tables whose parsing is worth spreading when they arrive as few splits,
# with fine-grained columns to hash them by (hours or pages, never whole areas)
SPREAD_TABLES = {
    "demand_readings": ["period", "region"],
    "generation_readings": ["period", "region", "fueltype"],
    "weather_readings": ["date", "station_id", "datatype"],
    "feed_pages": ["page_id"],
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, files: list[str] | None = None) -> DataFrame:
    """Read one landed table, or some of its files, with its declared schema.

    A table stored as fewer splits than the cluster has task slots (one file
    with one row group, say) would parse on a handful of cores; such a scan is
    hash-spread over the slots on fine-grained columns (a hash split needs no
    sort, unlike a round-robin one). Large tables have many splits and are
    left as they are."""
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(*files or [table_path(root, name)])
    slots = spark.sparkContext.defaultParallelism
    if name in SPREAD_TABLES and df._jdf.rdd().getNumPartitions() < slots:
        df = df.repartition(slots, *[df[c] for c in SPREAD_TABLES[name]])
    return df


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and its constructor of paths."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def files_of(spark: SparkSession, root: str, *names: str) -> dict[str, list[int]]:
    """Time of the last change (in ms) and size of every data file of landed tables."""
    found = {}
    for name in names:
        fs, path = file_system(spark, table_path(root, name))
        if not fs.exists(path(table_path(root, name))):
            continue
        every = fs.listFiles(path(table_path(root, name)), True)
        while every.hasNext():
            f = every.next()
            if not f.getPath().getName().startswith(("_", ".")):
                found[f.getPath().toString()] = [f.getModificationTime(), f.getLen()]
    return found


def landed_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Path, time of the last change (in ms) and size of every file at ``paths``; none is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    return files.select(F.col("_metadata.file_path").alias("path"), F.unix_millis("_metadata.file_modification_time").alias("changed"),
                        F.col("_metadata.file_size").alias("size"))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a dataset exists at ``path``, on any Hadoop file system."""
    fs, make = file_system(spark, path)
    return fs.exists(make(path))
