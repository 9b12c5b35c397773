"""The prefix trie of a set of conversations, as a table of its nodes.

A node stands for a sequence of first turns, and its members are the
conversations that begin with it. Turns become ids, eight of which lie side by
side as columns, so one ROLLUP over these columns groups the members of all
prefixes at once, and ``grouping_id`` tells how long each one is. Longer
conversations go on in further rows of eight columns, which are grouped
together with the node that the row before ended at. Nodes and turns are told
apart by 128 bits of hash values."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.tables import store
from gridlens.session import ship_package

WIDTH = 8
ID_RANGE = 8192

_TURNS = [f"t{i}" for i in range(1, WIDTH + 1)]


def _rows_of_turns(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """``conv``, ``block``, the eight turn ids t1 to t8, ``node_a``/``node_b`` (the
    node that the row before ended at), ``upto`` (characters before each of the
    turns and after the last) and the conversation's ``depth``, ``chars`` and last node."""
    rows = turns.where(turns[key].isNotNull()).select(
        turns[key].alias("conv"), turns[turn].alias("turn"),
        F.coalesce(turns[role], F.lit("")).alias("role"), F.coalesce(turns[text], F.lit("")).alias("text"))
    place = F.row_number().over(Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "text")) - 1
    ids = F.struct(*[F.xxhash64(F.lit(seed), "place", "role", "text").alias(side) for seed, side in ((1, "a"), (2, "b"))])
    rows = rows.withColumn("place", place).select("conv", "place", ids.alias("id"), F.length("text").cast("long").alias("chars"))

    def at(i: int, value: str):
        return F.max(F.when(F.pmod("place", F.lit(WIDTH)) == i, F.col(value)))

    blocks = rows.groupBy("conv", F.floor(F.col("place") / WIDTH).alias("block")).agg(
        *[at(i, "id").alias(t) for i, t in enumerate(_TURNS)], F.array(*[F.coalesce(at(i, "chars"), F.lit(0)) for i in range(WIDTH)]).alias("lengths"),
        F.count("*").alias("turns"), F.sum("chars").alias("chars"), F.bit_xor("id.a").alias("a"), F.bit_xor("id.b").alias("b"))
    every = Window.partitionBy("conv")
    before = every.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    blocks = blocks.withColumns({
        "node_a": F.coalesce(F.bit_xor("a").over(before), none), "node_b": F.coalesce(F.bit_xor("b").over(before), none),
        "chars_before": F.coalesce(F.sum("chars").over(before), none), "depth": F.sum("turns").over(every), "all_chars": F.sum("chars").over(every),
        "end_a": F.bit_xor("a").over(every), "end_b": F.bit_xor("b").over(every)})
    upto = F.transform(F.sequence(F.lit(0), F.lit(WIDTH)), lambda i: F.aggregate(F.slice("lengths", F.lit(1), i), F.col("chars_before"), lambda s, x: s + x))
    return blocks.select("conv", "block", *_TURNS, "node_a", "node_b", upto.alias("upto"), "depth", F.col("all_chars").alias("chars"), "end_a", "end_b")


def _nodes(rows: DataFrame, measures: str = "") -> DataFrame:
    """One row per node: its id, its parent's, ``depth``, ``conv_id`` (the smallest
    member), ``n_convs``, ``before`` (characters of the turns above its last one)."""
    turns = ", ".join(_TURNS)
    grouped = rows.sparkSession.sql(
        f"SELECT node_a, node_b, block, {turns}, {WIDTH} - bit_count(grouping_id()) AS level, min(conv) AS conv_id, "
        f"count(*) AS n_convs, any_value(upto) AS upto {measures} FROM {{rows}} GROUP BY node_a, node_b, block, ROLLUP({turns})", rows=rows)
    level, ids = F.col("level"), F.array(*_TURNS)
    # a conversation that ends above this level is no member; a later row's top is the node of the row before
    real = (F.size(F.array_compact(ids)) == level) & ((level > 0) | (F.col("block") == 0))
    last = F.when(level > 0, F.try_element_at(ids, level))

    def joined(side: str):
        return F.aggregate(F.array_compact(ids), F.col(f"node_{side}"), lambda s, t: s.bitwiseXOR(t[side]))

    found = grouped.where(real).withColumns({"a": joined("a"), "b": joined("b"), "last": last})
    kept = [c for c in grouped.columns if c not in ("node_a", "node_b", "block", "level", "upto", *_TURNS)]
    return found.select(
        "a", "b", F.col("a").bitwiseXOR(F.col("last.a")).alias("parent_a"), F.col("b").bitwiseXOR(F.col("last.b")).alias("parent_b"),
        (F.col("block") * WIDTH + level).cast("long").alias("depth"), *kept,
        F.when(level > 0, F.try_element_at("upto", F.greatest(level, F.lit(1)))).otherwise(0).alias("before"))


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, comma-joined; its pieces come in order, one at a time."""
    node, digest, count = None, None, 0
    done: list[tuple] = []
    for batch in batches:
        for a, b, n, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if (a, b) != node:
                if node:
                    done.append((*node, count, digest.hexdigest()))
                node, digest, count = (a, b), hashlib.sha256(), 0
            digest.update((b"," if count else b"") + ids.encode())
            count += n
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["a", "b", "n_ends", "ends_sha256"])
            done = []
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, count, digest.hexdigest())], ["a", "b", "n_ends", "ends_sha256"])


def _ends(conversations: DataFrame) -> DataFrame:
    """Per node at which conversations end: their number and the digest of their ids.

    Ids are first joined within short ranges of numbers, so that a node at
    which a large part of all conversations end reaches its task as few rows."""
    pieces = conversations.groupBy("end_a", "end_b", F.floor(F.col("conv") / ID_RANGE).alias("piece")).agg(
        F.count("*").alias("n"), F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
    in_order = pieces.repartition("end_a", "end_b").sortWithinPartitions("end_a", "end_b", "piece")
    return in_order.select("end_a", "end_b", "n", "ids").mapInArrow(_digest_ids, "a long, b long, n_ends long, ends_sha256 string")


def prefix_trie(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the root (no turns) on.

    ``conv_id`` is its smallest member and names it together with ``depth``;
    ``parent_conv_id`` is its parent's; ``n_convs`` counts members, ``n_children``
    children and ``n_leaves`` childless nodes below it or itself. ``saved_tokens``
    is what sharing saves from this node down: each node's last text in
    characters, once for every member but one. ``ends_sha256`` digests the ids of
    members that have no further turn, ascending and comma-joined.

    Turns are ordered by ``turn``, null first, then by role and text; repeated
    rows are turns of their own. A null role or text counts as empty. Keys are
    whole numbers; rows without one belong to no conversation. Keys of
    ``conversations`` that have no turns are members of the root alone. Other
    columns are ignored. Without conversations there are no nodes."""
    ship_package(turns.sparkSession)
    rows = _rows_of_turns(turns, key, turn, role, text)
    if conversations is not None:
        every = conversations.select(F.col(key).alias("conv")).where("conv is not null").distinct()
        rows = rows.join(every, "conv", "full_outer")
        zero = F.lit(0).cast("long")
        rows = rows.withColumns({c: F.coalesce(c, zero) for c in ("block", "node_a", "node_b", "depth", "chars", "end_a", "end_b")})
    rows = store(rows, "turn-rows")
    whole = rows.where("block = 0")
    ends = store(_ends(whole), "trie-ends")
    nodes = _nodes(rows).join(ends, ["a", "b"], "left")
    # what a conversation shares with smaller ones lies above the first node that it names
    named = nodes.groupBy(F.col("conv_id").alias("conv")).agg(
        F.min_by("before", "depth").alias("shared"), F.count_if(F.col("n_ends") == F.col("n_convs")).alias("leaves"))
    shares = whole.select("conv", "chars").join(named, "conv", "left").select(
        "conv", F.coalesce("shared", "chars").alias("shared"), F.coalesce("leaves", F.lit(0)).alias("leaves"))
    measured = rows.join(shares, "conv")
    nodes = store(_nodes(measured, ", sum(shared) AS shared, min_by(shared, conv) AS own, sum(leaves) AS n_leaves"), "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    saved = F.col("shared") - F.col("own") - (F.col("n_convs") - 1) * F.col("before")
    return nodes.join(ends, ["a", "b"], "left").join(children, ["a", "b"], "left").join(parents, ["parent_a", "parent_b"], "left").select(
        F.col("conv_id").cast("long").alias("conv_id"), "depth", F.col("parent_conv_id").cast("long").alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", saved.alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
