"""Per-row, per-input attributions and their summary."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.models.boost import gathered


def centred_attributions(df: DataFrame, inputs: list[str]) -> DataFrame:
    """Long (row, feature, value) attributions of a linear-in-inputs view: each
    input minus its mean over all rows (the exact Shapley values of a model
    that sums its inputs)."""
    means = df.agg(*[F.avg(c).alias(f"__m_{c}") for c in inputs])
    j = df.crossJoin(F.broadcast(means))
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), (F.col(c) - F.col(f"__m_{c}")).alias("value"))
                      for c in inputs])
    return j.select("region", "datetime", F.inline(pairs))


def top_attributions(long: DataFrame, k: int = 5, value: str = "value") -> DataFrame:
    """The ``k`` features with the largest mean absolute attribution, ties by name.

    Works on any long (row, feature, value) table: the centred view here or
    the tree-path attributions of a fitted model."""
    per = long.groupBy("feature").agg(F.avg(F.abs(value)).alias("mean_abs"))
    top = per.orderBy(F.col("mean_abs").desc(), F.col("feature").asc()).limit(k)
    w = Window.orderBy(F.col("mean_abs").desc(), F.col("feature").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "feature", "mean_abs")


# ---- tree-path attributions (Lundberg, Erion and Lee, 2018) ---------------------

BLOCK = 8192  # rows looked up at a time, few enough for a processor's cache
BATCH = 200_000  # rows for which a task works out a tree's tables once


def _shares(z: np.ndarray, value: np.ndarray) -> np.ndarray:
    """What each leaf gives to the inputs on its path, for every set of inputs that lead a row to it.

    ``z`` (leaves x inputs) is the share of training rows that an input sends on
    towards the leaf. The result is leaves x inputs x sets, a set being a bit mask.
    An input with a share of 1 that always leads on gets nothing and changes nothing."""
    k = z.shape[1]
    sets = np.arange(2 ** k)
    has = (sets[None, :] >> np.arange(k)[:, None]) & 1
    rank = np.array([math.factorial(s) * math.factorial(k - s - 1) / math.factorial(k) for s in range(k)] + [0.0])
    out = np.broadcast_to(rank[has.sum(0)], (len(z), k, len(sets))).copy()
    for i in range(k):
        others = np.arange(k) != i
        out[:, others] *= np.where(has[i], 1.0, z[:, i, None])[:, None]
        out[:, i] *= 1 - has[i]
    for i in range(k):  # sums over all subsets of each set
        halves = out.reshape(len(z), k, -1, 2, 2 ** i)
        halves[..., 1, :] += halves[..., 0, :]
    return out * (has[None] - z[:, :, None]) * value[:, None, None]


def _parts(tree: dict) -> list[tuple[list[int], dict[int, np.ndarray]]]:
    """The tree cut into parts of at most four leaves.

    Each part comes with the splits above and within it, and with what its
    leaves give to each input of these splits for each outcome (bit i of an
    outcome tells whether a row goes left at split i)."""
    left, right, feature, cover = (tree[c].tolist() for c in ("left", "right", "feature", "cover"))
    leaves: list[tuple[int, list[tuple[int, bool]], dict[int, float]]] = []

    def walk(node: int, steps: list[tuple[int, bool]], shares: dict[int, float]) -> None:
        if left[node] < 0:
            leaves.append((node, steps, shares))
            return
        d = feature[node]
        for child, goes_left in ((left[node], True), (right[node], False)):
            walk(child, [*steps, (node, goes_left)], shares | {d: shares.get(d, 1.0) * cover[child] / cover[node]})

    walk(0, [], {})
    k = max(len(shares) for _, _, shares in leaves)
    if not k:
        return []
    given = _shares(np.array([[*shares.values()] + [1.0] * (k - len(shares)) for _, _, shares in leaves]), tree["value"][[n for n, _, _ in leaves]])
    above = max(max(len(steps) for _, steps, _ in leaves) - 2, 0)
    parts: dict[tuple, list[int]] = {}
    for i, (_, steps, _) in enumerate(leaves):
        parts.setdefault(tuple(steps[:above]), []).append(i)
    found = []
    for members in parts.values():
        splits = list(dict.fromkeys(node for i in members for node, _ in leaves[i][1]))
        outcomes = np.arange(2 ** len(splits))
        goes = {node: (outcomes >> b & 1).astype(bool) for b, node in enumerate(splits)}
        gives = {feature[node]: np.zeros(len(outcomes)) for node in splits}
        for i in members:
            _, steps, shares = leaves[i]
            place = {d: b for b, d in enumerate(shares)}
            astray = np.zeros(len(outcomes), dtype=np.int64)  # the inputs that lead elsewhere
            for node, goes_left in steps:
                astray |= (goes[node] != goes_left).astype(np.int64) << place[feature[node]]
            for d, gift in zip(shares, given[i][:, 2 ** k - 1 - astray]):
                gives[d] += gift
        found.append((splits, gives))
    return found


def tree_shap(tree: dict, x: np.ndarray) -> np.ndarray:
    """Path-dependent attributions of one tree for every row of ``x`` (rows x features).

    What a row gets from a few neighbouring leaves depends only on how it is
    sent at the splits on their paths, so it is worked out once for each such
    outcome and looked up per row."""
    columns, phi, parts = np.ascontiguousarray(x.T), np.zeros(x.T.shape), _parts(tree)
    for start in range(0, len(x), BLOCK):
        rows = slice(start, start + BLOCK)
        left = {n: (columns[tree["feature"][n], rows] <= tree["threshold"][n]).view(np.uint8) for n in {n for splits, _ in parts for n in splits}}
        for splits, gives in parts:
            outcome = np.zeros(len(columns[0, rows]), dtype=np.min_scalar_type(2 ** len(splits) - 1))
            for b, node in enumerate(splits):
                outcome += left[node] * outcome.dtype.type(2 ** b)
            outcome = outcome.astype(np.intp)
            for d, gift in gives.items():
                phi[d, rows] += gift.take(outcome, mode="clip")  # never out of range; this mode is the fastest
    return phi.T


def expected_value(tree: dict) -> float:
    """Cover-weighted mean leaf value of a tree (its prediction with no input known)."""
    leaves = tree["left"] < 0
    return float((tree["value"][leaves] * tree["cover"][leaves]).sum() / tree["cover"][0])


def forest_attributions(trees: list[dict], x: np.ndarray) -> tuple[np.ndarray, float]:
    phi = np.zeros_like(x, dtype=np.float64)
    base = 0.0
    for t in trees:
        phi += t["weight"] * tree_shap(t, x)
        base += t["weight"] * expected_value(t)
    return phi, base


def attribution_table(spark: SparkSession, df: DataFrame, trees: list[dict], inputs: list[str],
                      key: list[str]) -> DataFrame:
    """Long table of (key, feature, attribution, expected_value) for every row,
    scored by a ``mapInPandas`` pass with the trees broadcast once. Python
    returns a column per input, which Spark turns into rows."""
    from gridlens.session import ship_package

    ship_package(spark)
    bt = spark.sparkContext.broadcast(trees)
    names = [f"__{i}" for i in range(len(inputs))]
    schema = T.StructType([*[df.schema[k] for k in key], *[T.StructField(n, T.DoubleType()) for n in names]])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in gathered(batches, BATCH):
            b = pd.concat(some, ignore_index=True)
            phi, _ = forest_attributions(bt.value, b[inputs].to_numpy(dtype=np.float64))
            yield pd.concat([b[key], pd.DataFrame(phi, columns=names)], axis=1)

    base = F.lit(sum(t["weight"] * expected_value(t) for t in trees)).cast("double")
    each = F.array(*[F.struct(F.lit(i).alias("feature"), F.col(n).alias("attribution")) for i, n in zip(inputs, names)])
    return df.select(*key, *inputs).mapInPandas(run, schema).select(*key, F.inline(each), base.alias("expected_value"))
