"""Near duplicates by SimHash: fingerprints that differ in a few bits are linked.

All linked pairs are found by joining the binary trie of the fingerprints with
itself. Pairs of subtrees go down together, add up the bits in which their
paths differ, and stop once those exceed the allowance. Spark splits the upper
levels until a pair of subtrees is small; a task finishes each such pair."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.components import connected_components
from gridlens.llm.tables import store
from gridlens.session import ship_package

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
PAIR_ROWS = 65_536
SPLIT_BITS = 4
FRONTIER = 100_000

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64 majority bits over the XXH64 values of a text's word shingles; 0 without words."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    count = max(1, len(tokens) - words + 1)
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    by_byte = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(by_byte[:, i], minlength=256) @ _BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and ``print`` (the fingerprint as a signed long) of every row."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(x.as_py(), words) for x in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["key", "print"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(run, f"key {kind}, print long").toDF(key, "print")


def _split(pairs: DataFrame, depth: int, bits: int, most: int) -> DataFrame:
    """Rows (left, right, print) of subtree pairs at ``depth``, sent on to the
    pairs of subtrees ``bits`` further down that can still hold links.

    A fingerprint lies in one subtree of its pair; for each way in which the
    other's next bits may differ it joins one new pair."""
    rest = 64 - depth - bits
    own = F.shiftleft(F.shiftright("print", rest), rest)
    top = F.shiftleft(F.shiftright("print", 64 - depth), 64 - depth) if depth else F.lit(0).cast("long")
    other = F.when(F.col("left") == top, F.col("right")).otherwise(F.col("left"))
    ways = F.array(*[F.shiftleft(F.lit(m).cast("long"), rest) for m in range(1 << bits) if m.bit_count() <= most])
    change = F.explode(F.filter(ways, lambda m: F.bit_count(m) + F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) <= most))
    sent = pairs.select("print", own.alias("own"), top.alias("top"), other.alias("other"), change.alias("change"))
    # the other side's path: its bits so far, then this side's next bits with the change
    across = F.col("other").bitwiseXOR(F.col("own").bitwiseXOR(F.col("top"))).bitwiseXOR(F.col("change"))
    return sent.select(F.least("own", across).alias("left"), F.greatest("own", across).alias("right"), "print")


def join_subtrees(prints: np.ndarray, left: int, right: int, depth: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints under two paths of ``depth`` bits (or
    under one, if they are equal), thinned to a forest that connects the same ones."""
    prints = np.unique(prints.astype(np.int64)).view(np.uint64)
    prints.sort()
    parent = np.arange(len(prints))

    def connect(a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            while (parent[parent] != parent).any():
                parent[:] = parent[parent]
            a, b = parent[a], parent[b]
            apart = a != b
            a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
            np.minimum.at(parent, a, b)

    def span(path: int) -> tuple[int, int]:
        if not depth:
            return 0, len(prints)
        high = (path & (1 << 64) - 1) >> 64 - depth
        tops = prints >> np.uint64(64 - depth)
        return int(np.searchsorted(tops, np.uint64(high), "left")), int(np.searchsorted(tops, np.uint64(high), "right"))

    zeros = {}

    def zeros_before(level: int) -> np.ndarray:
        """Number of fingerprints before each place whose bit at ``level`` is 0."""
        if level not in zeros:
            zeros[level] = np.concatenate([[0], np.cumsum((prints >> np.uint64(63 - level)) & np.uint64(1) == 0)])
        return zeros[level]

    (a, b), (c, d) = span(left), span(right)
    stack = [(depth, np.array([[a], [b], [c], [d], [((left ^ right) & (1 << 64) - 1).bit_count()]], np.int64))]
    while stack:
        level, nodes = stack.pop()
        if nodes.shape[1] > FRONTIER:  # one part first, so that memory stays bounded
            half = nodes.shape[1] // 2
            stack += [(level, nodes[:, :half]), (level, nodes[:, half:])]
            continue
        few = (nodes[1] - nodes[0]) * (nodes[3] - nodes[2]) <= 16
        if level == 64:
            few[:] = True
        ends, nodes = nodes[:, few], nodes[:, ~few]
        if ends.shape[1]:
            wide = ends[3] - ends[2]
            sizes = (ends[1] - ends[0]) * wide
            at = np.repeat(np.arange(len(sizes)), sizes)
            k = np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            i, j = ends[0][at] + k // wide[at], ends[2][at] + k % wide[at]
            near = np.bitwise_count(prints[i] ^ prints[j]) <= most
            connect(i[near], j[near])
        if nodes.shape[1]:
            z = zeros_before(level)
            a, b, c, d, bits = nodes
            m, n, same = a + z[b] - z[a], c + z[d] - z[c], (a == c) & (b == d)
            below = np.concatenate([np.stack(x) for x in (
                (a, m, c, n, bits), (m, b, n, d, bits), (a, m, n, d, bits + 1), (m, b, c, n, np.where(same, most + 1, bits + 1)))], axis=1)
            stack.append((level + 1, below[:, (below[1] > below[0]) & (below[3] > below[2]) & (below[4] <= most)]))
    while (parent[parent] != parent).any():
        parent[:] = parent[parent]
    linked = np.flatnonzero(parent != np.arange(len(prints)))
    return prints[linked].view(np.int64), prints[parent[linked]].view(np.int64)


def _finisher(depth: int, most: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def finish(key: tuple, table: pa.Table) -> pa.Table:
        a, b = join_subtrees(table.column("print").to_numpy(), key[0].as_py(), key[1].as_py(), depth, most)
        return pa.table({"a": a, "b": b})

    return finish


def links(prints: DataFrame, most: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``print``) at
    ``most`` or fewer differing bits, directly or through others."""
    ship_package(prints.sparkSession)
    rows, depth, found = prints.count(), 0, None
    pairs = prints.select(F.lit(0).cast("long").alias("left"), F.lit(0).cast("long").alias("right"), "print")
    bits = max(0, math.ceil(math.log2(max(1, 2 * rows / PAIR_ROWS)))) if rows > PAIR_ROWS else 0
    while True:
        if bits:
            pairs, depth = store(_split(pairs, depth, bits, most), "simhash-pairs"), depth + bits
        large = None
        if bits and depth < 64:
            sizes = pairs.groupBy("left", "right").count().where(F.col("count") > PAIR_ROWS)
            large = store(sizes.select("left", "right"), "simhash-large")
            large = None if large.isEmpty() else large
        small = pairs if large is None else pairs.join(large, ["left", "right"], "left_anti")
        done = small.groupBy("left", "right").applyInArrow(_finisher(depth, most), "a long, b long")
        found = done if found is None else found.union(done)
        if large is None:
            return found
        pairs, bits = pairs.join(large, ["left", "right"], "left_semi"), min(SPLIT_BITS, 64 - depth)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, most: int = MAX_BITS) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` (the smallest
    key that links lead to, its own included) of every row.

    Null and empty texts share the fingerprint 0, which links like any other.
    Repeated rows each keep their row. A null key is no candidate for the
    smallest; a component of only such rows has a null ``component_id``."""
    rows = store(fingerprints(docs, key, text, words).toDF("key", "print"), "simhash-rows")
    distinct = store(rows.groupBy("print").agg(F.min("key").alias("first")), "simhash-prints")
    groups = store(connected_components(links(distinct.select("print"), most)), "simhash-groups")
    member = distinct.join(groups, distinct["print"] == groups["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    least = store(member.groupBy("component").agg(F.min("first").alias("component_id")), "simhash-least")
    labels = store(member.join(least, "component").select("print", "component_id"), "simhash-labels")
    return rows.join(labels, "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, most: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest key.

    Rows that repeat both key and text count once. Rows without a key cannot
    be told apart and all stay."""
    groups = store(near_duplicates(docs, key, text, words, most).select(F.col(key).alias("key"), "component_id"), "simhash-kept")
    # few keys would be broadcast, which no large corpus allows: the same plan at every size
    gone = groups.where("key <> component_id").select("key").distinct().hint("merge")
    kept = docs.join(gone, docs[key] == gone["key"], "left_anti")
    repeated = groups.where("key = component_id").groupBy("key").count().where("count > 1").select("key")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, kept[key] == repeated["key"], "left_semi").dropDuplicates([key, text])
    return kept.join(repeated, kept[key] == repeated["key"], "left_anti").union(once)
