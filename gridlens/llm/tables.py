"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.session import scratch_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and go on from there.

    Later steps read it as often as they like, a lost executor costs no
    recomputation, and the planner knows its real size."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
