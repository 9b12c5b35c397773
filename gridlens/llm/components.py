"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.tables import store


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _nearest(edges: DataFrame, at: str, to: str) -> DataFrame:
    """``edges`` with ``least``: the smallest neighbour of each ``at``. Written
    before the join, so that a node with very many edges can be split there."""
    least = store(edges.groupBy(at).agg(F.min(to).alias("least")), "component-least")
    return edges.join(least, at)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable from it) for every
    node with an edge to another one; ``edges`` has two columns of one type.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to the larger ones, then to the smaller ones. Each step keeps
    components whole, and the edges end as stars around the smallest nodes.
    Nothing but a count and a checksum reaches the driver."""
    a, b = (F.col(c) for c in edges.columns)
    edges = store(edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "component-edges")
    before, now = None, _signature(edges)
    while now != before and now[0]:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        larger = _nearest(both, "node", "other").where("other > node").select(
            F.col("other").alias("high"), F.least("node", "least").alias("low"))
        larger = store(larger.distinct(), "component-edges")
        smaller = _nearest(larger, "high", "low")
        edges = store(smaller.select("high", F.col("least").alias("low")).union(
            smaller.where("low > least").select(F.col("low").alias("high"), "least")).distinct(), "component-edges")
        before, now = now, _signature(edges)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())
