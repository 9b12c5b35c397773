"""Hard negatives: rows of other labels that score almost like a positive.

All rows are placed in a tree of split points. At each node a row belongs to
the nearest of several points (the hyperplanes between them are the borders),
and the node keeps, for every point, the least and greatest distance to the
rows of each of its siblings' subtrees. A search asks for scores within a
window, which is a ring of distances around the anchor; a subtree whose ranges
do not meet the ring is left out, and the rows of the others are scored
exactly.

Anchors are searched in blocks that every task holds, against rows that never
move. Rows are visited in a few parts, each sixteen times as large as the
one before: what the smaller parts found narrows the windows for the next,
so that tasks pass on few candidates."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm.tables import store
from gridlens.session import ship_package

POSITIVES, NEGATIVES = 5, 10
#: A negative's score lies between these shares (in percent) of the positive's.
LEAST, MOST = 30, 90
POINTS = 8
LEAF_ROWS = 8192
SAMPLE_ROWS = 20_000
PART_GROWTH, FIRST_PART = 16, 100_000
ANCHOR_BLOCK = 10_000
STEPS = 256


@dataclass
class Node:
    """Split points and, for each point i and child j, the range of distances
    from i to the rows of j, and of the squared lengths of these rows."""

    points: np.ndarray
    children: list[Node | int]
    near: np.ndarray = field(init=False)
    far: np.ndarray = field(init=False)
    short: np.ndarray = field(init=False)
    long: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        m = len(self.points)
        self.near, self.far = np.full((m, m), np.inf), np.full((m, m), -np.inf)
        self.short, self.long = np.full(m, np.inf), np.full(m, -np.inf)


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows * rows).sum(1)[:, None] + (points * points).sum(1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


def grow(sample: np.ndarray, leaves: int, first: int = 0) -> tuple[Node | int, int]:
    """A tree of about ``leaves`` leaves over the sample, and the next free leaf number.

    Each split point is the sample row farthest from those chosen before it."""
    if leaves <= 1 or len(sample) < 2 * POINTS:
        return first, first + 1
    chosen = [0]
    nearest = distances(sample, sample[:1])[:, 0]
    while len(chosen) < POINTS and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(sample, sample[chosen[-1:]])[:, 0])
    if len(chosen) == 1:
        return first, first + 1
    home = distances(sample, sample[chosen]).argmin(1)
    children = []
    for j in range(len(chosen)):
        child, first = grow(sample[home == j], round(leaves * (home == j).mean()), first)
        children.append(child)
    return Node(sample[chosen], children), first


def place(node: Node | int, rows: np.ndarray, at: np.ndarray, leaf: np.ndarray) -> None:
    """Writes the leaf of rows ``at`` and widens the ranges of the nodes on their way."""
    if isinstance(node, int):
        leaf[at] = node
        return
    far = distances(rows[at], node.points)
    home = far.argmin(1)
    squares = (rows[at] * rows[at]).sum(1)
    for j, child in enumerate(node.children):
        here = home == j
        if here.any():
            node.near[:, j] = np.minimum(node.near[:, j], far[here].min(0))
            node.far[:, j] = np.maximum(node.far[:, j], far[here].max(0))
            node.short[j], node.long[j] = min(node.short[j], squares[here].min()), max(node.long[j], squares[here].max())
            place(child, rows, at[here], leaf)


def nodes_of(tree: Node | int) -> list[Node]:
    return [] if isinstance(tree, int) else [tree, *(n for c in tree.children for n in nodes_of(c))]


def ranges_of(tree: Node | int) -> np.ndarray:
    """All ranges as one row of numbers that only shrink when more rows are placed."""
    return np.concatenate([np.zeros(0), *(np.concatenate([n.near.ravel(), -n.far.ravel(), n.short, -n.long]) for n in nodes_of(tree))])


def set_ranges(tree: Node | int, values: np.ndarray) -> None:
    for n in nodes_of(tree):
        m = len(n.points)
        near, far, n.short, long = np.split(values[:2 * m * m + 2 * m], [m * m, 2 * m * m, 2 * m * m + m])
        n.near, n.far, n.long = near.reshape(m, m), -far.reshape(m, m), -long
        values = values[2 * m * m + 2 * m:]


def visits(node: Node | int, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, at: np.ndarray | None = None) -> dict[int, np.ndarray]:
    """Per leaf, the anchors whose window of scores (low to high) it may hold."""
    at = np.arange(len(anchors)) if at is None else at
    if isinstance(node, int):
        return {node: at}
    found: dict[int, np.ndarray] = {}
    if not len(at):
        return found
    own = (anchors[at] * anchors[at]).sum(1)
    way = distances(anchors[at], node.points)
    for j, child in enumerate(node.children):
        if node.short[j] > node.long[j]:
            continue  # no rows
        # triangle inequality over every split point, with room for rounding
        least = np.maximum(way - node.far[:, j], node.near[:, j] - way).max(1).clip(0)
        greatest = (way + node.far[:, j]).min(1)
        slack = 1e-6 * (own + node.long[j] + 1)
        meets = (least ** 2 <= own + node.long[j] - 2 * low[at] + slack) & (greatest ** 2 >= own + node.short[j] - 2 * high[at] - slack)
        found |= visits(child, anchors, low, high, at[meets])
    return found


@dataclass
class Block:
    """Anchors with their searches: search s belongs to anchor ``of[s]`` (in
    ascending order) and wants the best ``top`` rows with scores from ``low[s]``
    to ``high[s]``, of the anchor's label or of any other."""

    ids: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    of: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    top: int


def search_rows(block: Block, ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(searches, row ids, scores) of the best rows for the anchors ``at``; rows are in order of their ids."""
    scores = block.vectors[at] @ vectors.T
    first, end = np.searchsorted(block.of, at), np.searchsorted(block.of, at, "right")
    for a, row, s0, s1 in zip(at.tolist(), scores, first.tolist(), end.tolist()):
        if s0 == s1:
            continue
        fits = (labels == block.labels[a]) == block.same_label
        fits &= (row >= block.low[s0:s1].min()) & (row <= block.high[s0:s1].max())
        if block.same_label:
            fits &= ids != block.ids[a]
        near = np.flatnonzero(fits)
        if not len(near):
            continue
        near = near[np.argsort(-row[near], kind="stable")]
        down = -row[near]
        for s in range(s0, s1):
            start = int(np.searchsorted(down, -block.high[s], "left"))
            stop = min(start + block.top, int(np.searchsorted(down, -block.low[s], "right")))
            if stop > start:
                yield np.full(stop - start, s), ids[near[start:stop]], row[near[start:stop]]


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width).astype(np.float64)


def _search(spark: SparkSession, rows: DataFrame, width: int, tree: Node | int, block: Block) -> DataFrame:
    """The best rows per search as (search, id, score)."""
    shared = spark.sparkContext.broadcast((tree, block))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, block = shared.value
        low, high = np.full(len(block.ids), np.inf), np.full(len(block.ids), -np.inf)
        np.minimum.at(low, block.of, block.low)
        np.maximum.at(high, block.of, block.high)
        wanted = visits(tree, block.vectors, low, high)
        for batch in batches:
            ids, labels, leaf = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1, 3))
            vectors = _vectors(batch.column(2), width)
            found = []
            for x in np.unique(leaf).tolist():
                here = np.flatnonzero(leaf == x)
                here = here[np.argsort(ids[here], kind="stable")]
                at = wanted.get(x, ())
                for k in range(0, len(at), 1024):  # bounds the matrix of scores
                    found += search_rows(block, ids[here], vectors[here], labels[here], at[k:k + 1024])
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)], ["search", "id", "score"])

    best = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return rows.select("id", "label", "vector", "leaf").mapInArrow(run, "search long, id long, score long").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= block.top)


def _search_parts(spark: SparkSession, parts: list[DataFrame], width: int, tree: Node | int, block: Block) -> DataFrame:
    """``_search`` over one part after the other, with windows narrowed by what was found."""
    found = None
    for part in parts:
        new = _search(spark, part, width, tree, block).drop("rank")
        both = new if found is None else found.union(new)
        best = Window.partitionBy("search").orderBy(F.desc("score"), "id")
        found = store(both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= block.top).drop("rank"), "negatives-found")
        if part is not parts[-1]:
            last = found.groupBy("search").agg(F.count("*").alias("n"), F.min("score").alias("score")).where(F.col("n") == block.top)
            for r in last.collect():  # one number per search of this block
                block.low[r.search] = max(block.low[r.search], r.score)
    return found


def _tree(spark: SparkSession, rows: DataFrame, count: int, width: int) -> tuple[Node | int, DataFrame]:
    """The tree with exact ranges, and the rows with their leaf and part."""
    sampled = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 + count // SAMPLE_ROWS)) == 0).orderBy("id").limit(2 * SAMPLE_ROWS)
    sample = np.array([r.vector for r in sampled.select("vector").collect()], np.float64).reshape(-1, width)
    tree, _ = grow(sample, math.ceil(count / LEAF_ROWS))
    shared = spark.sparkContext.broadcast(tree)

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = np.zeros(batch.num_rows, np.int64)
            place(shared.value, _vectors(batch.column(2), width), np.arange(batch.num_rows), leaf)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["id", "label", "vector", "leaf"])

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        for node in nodes_of(tree):
            node.__post_init__()
        for batch in batches:
            place(tree, _vectors(batch.column(0), width), np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64))
        values = ranges_of(tree)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["i", "value"])

    growth = [PART_GROWTH ** k for k in range(max(0, math.ceil(math.log(count / FIRST_PART, PART_GROWTH))), 0, -1)]
    part = F.lit(0)
    for k, share in enumerate(growth):  # the first part is the smallest
        part = part + F.when(F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(share)) != 0, 1).otherwise(0)
    placed = rows.mapInArrow(leaves, "id long, label int, vector array<long>, leaf long").withColumn("part", part)
    placed = store(placed.repartitionByRange("part", "leaf", "id").sortWithinPartitions("part", "leaf", "id"), "negatives-rows")
    least = placed.select("vector").mapInArrow(ranges, "i long, value double").groupBy("i").agg(F.min("value").alias("value"))
    set_ranges(tree, np.array([r.value for r in least.orderBy("i").collect()]))  # a few numbers per split point
    return tree, placed


def hard_negatives(rows: DataFrame, anchors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its ``POSITIVES`` best rows of the same label,
    the ``NEGATIVES`` best rows of another label whose score lies between
    ``LEAST`` and ``MOST`` percent of the positive's: ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id`` and both scores.

    ``anchors`` holds keys of rows. Components are rounded down to whole steps
    of 1/256, and a score is the inner product of these numbers, exact up to
    2^53. Ties go to
    the smaller key. Rows without key, label or vector, or with a component that
    is null or not finite, take no part; shorter vectors are filled up with
    zeros. Repeated rows are candidates of their own, but no row with an
    anchor's key is its positive; a repeated anchor counts once. Fewer rows than asked for are all returned; other columns are
    ignored, and empty tables give an empty result."""
    spark = rows.sparkSession
    ship_package(spark)
    value = F.col("vector")
    whole = rows.select(rows[key].cast("long").alias("id"), rows[label].cast("int").alias("label"), rows[vector].cast("array<double>").alias("vector"))
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = store(whole.where(F.col("id").isNotNull() & F.col("label").isNotNull() & value.isNotNull() & finite).withColumn(
        "vector", F.transform(value, lambda x: F.floor(x * STEPS).cast("long"))), "negatives-whole")
    count, width = whole.agg(F.count("*"), F.max(F.size("vector"))).first()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not count or not width:
        return spark.createDataFrame([], schema)
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))
    whole = whole.withColumn("vector", F.concat("vector", missing))
    tree, placed = _tree(spark, whole, count, width)
    parts = [placed.where(F.col("part") == r.part) for r in placed.select("part").distinct().orderBy("part").collect()]
    asked = placed.join(anchors.select(F.col(key).cast("long").alias("id")), "id", "left_semi")
    wanted = store(asked.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "negatives-anchors")
    blocks = 1 + wanted.count() // ANCHOR_BLOCK
    result = None
    for b in range(blocks):
        found = _mine(spark, parts, width, tree, wanted.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).orderBy("id").collect())
        if found is not None:
            result = found if result is None else result.union(found)
    return spark.createDataFrame([], schema) if result is None else result


def _mine(spark: SparkSession, parts: list[DataFrame], width: int, tree: Node | int, anchors: list) -> DataFrame | None:
    """Both searches for one block of anchors."""
    if not anchors:
        return None
    ids, labels = (np.array([r[c] for r in anchors], np.int64) for c in ("id", "label"))
    vectors = np.array([r.vector for r in anchors], np.float64).reshape(-1, width)
    n = len(ids)
    block = Block(ids, vectors, labels, np.arange(n), np.full(n, -np.inf), np.full(n, np.inf), True, POSITIVES)
    positives = _search_parts(spark, parts, width, tree, block).orderBy("search", F.desc("score"), "id").collect()
    if not positives:
        return None
    of, positive, score = (np.array([r[c] for r in positives], np.int64) for c in ("search", "id", "score"))
    # whole scores s with LEAST * positive <= 100 * s <= MOST * positive
    low, high = -(-LEAST * score // 100).astype(np.float64), (MOST * score // 100).astype(np.float64)
    block = Block(ids, vectors, labels, of, low, high, False, NEGATIVES)
    found = _search_parts(spark, parts, width, tree, block)
    pairs = spark.createDataFrame(
        list(zip(range(len(of)), ids[of].tolist(), positive.tolist(), score.tolist())), "search long, anchor_id long, positive_id long, positive_score long")
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "id"))
    return found.join(F.broadcast(pairs), "search").select(
        "anchor_id", "positive_id", rank.alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
