"""Dividing a corpus into shards of near-equal bytes, equal texts together.

Texts are grouped by their MD5 value and the groups kept in its order. A shard
is a contiguous run of groups, so a few boundary values place every document
without a join. The smallest possible largest shard is found by searching
capacities: each is tested by filling shards greedily along the running total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gridlens.llm.tables import store

CELL_DIGITS = 3
SLOT_CELLS = 1024
TRIED_AT_ONCE = 15


class _Totals:
    """Running totals of the group sizes, and lookups in them."""

    def __init__(self, groups: DataFrame):
        cells = groups.groupBy("cell").agg(F.sum("bytes").alias("bytes"))  # 4,096 rows at most
        before = F.coalesce(F.sum("bytes").over(W.orderBy("cell").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
        offsets = F.broadcast(cells.select("cell", before.alias("before")))
        inside = F.sum("bytes").over(W.partitionBy("cell").orderBy("digest").rowsBetween(W.unboundedPreceding, 0))
        # in order of the total, so that the files' statistics serve the range filters below
        self.table = store(groups.join(offsets, "cell").select("digest", "bytes", (inside + F.col("before")).alias("upto"))
                           .repartitionByRange("upto"), "shard-totals")
        row = self.table.agg(F.max("upto"), F.max("bytes")).first()
        self.total, self.largest = row[0] or 0, row[1] or 0

    def last_ends(self, limits: list[int]) -> list[int]:
        """For each limit, the last group end that is not beyond it."""
        near = self.table.where(F.col("upto").between(min(limits) - self.largest, max(limits)))
        found = near.agg(*[F.max(F.when(F.col("upto") <= x, F.col("upto"))) for x in limits]).first()
        return [x or 0 for x in found]

    def first_end(self, limit: int) -> int:
        """The first group end that is not before ``limit``."""
        if limit <= 0:
            return 0
        return self.table.where(F.col("upto").between(limit, limit + self.largest)).agg(F.min("upto")).first()[0]

    def feasible(self, capacities: list[int], shards: int) -> list[bool]:
        """Whether greedy filling needs no more than ``shards`` shards."""
        ends = [0] * len(capacities)
        for _ in range(shards):
            ends = self.last_ends([e + c for e, c in zip(ends, capacities)])
            if min(ends) == self.total:
                break
        return [e == self.total for e in ends]

    def capacity(self, shards: int) -> int:
        """The smallest feasible capacity. Each pass over the totals tests
        several, which narrows the range as several halvings would."""
        mean = -(-self.total // shards)
        low, high = max(mean, self.largest), mean + self.largest
        while low < high:
            step = max(1, (high - low) // (TRIED_AT_ONCE + 1))
            tried = list(range(low, high, step))[:TRIED_AT_ONCE]
            fits = self.feasible(tried, shards)
            first = fits.index(True) if True in fits else len(tried)
            high = tried[first] if first < len(tried) else high
            low = tried[first - 1] + 1 if first else low
        return high

    def cuts(self, shards: int) -> list[int]:
        """Ends of the shards: none is larger than the capacity,
        and each end is as near to its fair place as that allows."""
        capacity, earliest = self.capacity(shards), [self.total]
        for _ in range(shards - 1):
            earliest.append(self.first_end(earliest[-1] - capacity))
        ends = [0]
        for i, least in enumerate(reversed(earliest), 1):
            ends += self.last_ends([min(ends[-1] + capacity, max(self.total * i // shards, least))])
        return ends[1:]


def assign_shards(docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and
    ``slot`` (0, 1, ... within the shard) of every row.

    A null text counts as an empty one. Repeated rows get slots of their own.
    An empty table gives an empty result; with fewer texts than shards some
    shards stay empty."""
    text_ = F.coalesce(docs[text], F.lit(""))
    rows = store(docs.select(
        docs[key].alias("key"), (F.octet_length(text_) + 1).cast("long").alias("size"), F.crc32(text_).alias("text_crc32"),
        F.md5(text_).alias("digest")), "shard-rows")
    groups = rows.groupBy("digest").agg(F.sum("size").alias("bytes")).withColumn("cell", F.substring("digest", 1, CELL_DIGITS))
    totals = _Totals(groups)
    cuts = totals.cuts(shards)[:-1] if totals.total else []
    last = {r.upto: r.digest for r in totals.table.where(F.col("upto").isin(cuts)).collect()} if cuts else {}
    shard = sum((F.when(F.col("digest") > last[c], 1).otherwise(0) for c in cuts if c), F.lit(sum(not c for c in cuts)))
    placed = rows.withColumn("shard", shard.cast("int")).withColumn("cell", F.pmod(F.xxhash64("key"), F.lit(SLOT_CELLS)))
    counts = placed.groupBy("shard", "cell").count()  # 1,024 a shard at most
    before = F.sum("count").over(W.partitionBy("shard").orderBy("cell").rowsBetween(W.unboundedPreceding, -1))
    offsets = counts.select("shard", "cell", F.coalesce(before, F.lit(0)).alias("before"))
    number = F.row_number().over(W.partitionBy("shard", "cell").orderBy("key", "digest"))
    return placed.join(F.broadcast(offsets), ["shard", "cell"]).select(
        F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("before") + number - 1).cast("long").alias("slot"))
