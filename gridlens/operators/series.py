"""Positional windows over per-area hourly series that stay parallel when one
area holds a large share of all rows.

Row position, not clock time, defines the series: "24 rows earlier" skips
missing hours. A plain ``Window.partitionBy("region")`` would put each area on
a single task, so one dominant area would serialise the job. Instead:

1. ``add_position`` numbers rows per area from per-(area, month) counts and
   their running offsets (a small table), plus a row number inside each
   (area, month) block, so no task sees more than one month of one area.
2. ``chunked_window`` cuts each series into fixed chunks of positions and
   copies the few rows a window needs from the neighbouring chunk (its halo)
   next to them. Windows then run per (area, chunk), and the halo copies are
   dropped. The extra data is halo / chunk, about 2% by default.
3. ``fill_nearest`` fills NULLs from the nearest later, else earlier, value
   with no bound on the distance: inside a chunk with running windows, across
   chunks through a small per-chunk summary table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POS = "pos"
DEFAULT_CHUNK = 8192


def add_position(df: DataFrame, key: str = "region", order: str = "datetime", pos: str = POS) -> DataFrame:
    """Add a 1-based row position per ``key`` in ``order`` (which must be unique per key)."""
    blk = "__blk"
    with_blk = df.withColumn(blk, F.date_trunc("month", F.col(order)))
    counts = with_blk.groupBy(key, blk).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.partitionBy(key).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, blk, F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__off"))
    inner = Window.partitionBy(key, blk).orderBy(order)
    numbered = with_blk.withColumn("__rn", F.row_number().over(inner))
    return (
        numbered.join(offsets, [key, blk])
        .withColumn(pos, (F.col("__off") + F.col("__rn")).cast("bigint"))
        .drop(blk, "__off", "__rn")
    )


def chunked_window(
    df: DataFrame,
    compute: Callable[[DataFrame, Window], DataFrame],
    behind: int,
    ahead: int = 0,
    key: str = "region",
    pos: str = POS,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Run window expressions that look at most ``behind`` rows back and
    ``ahead`` rows forward, per (key, chunk of positions) with halo rows.

    ``compute(frame, w)`` receives the frame with halo copies and the window
    ``w`` (partitioned by key and chunk, ordered by position) and returns it
    with new columns; rows are then cut back to their own chunk."""
    if behind > chunk or ahead > chunk:
        raise ValueError("chunk must be at least as long as the window reach")
    off = F.col(pos) - F.lit(1)
    own = F.floor(off / F.lit(chunk)).cast("bigint")
    within = off % F.lit(chunk)
    copies = F.array(own)
    if behind > 0:
        copies = F.when(within >= F.lit(chunk - behind), F.array_append(copies, own + 1)).otherwise(copies)
    if ahead > 0:
        copies = F.when(within < F.lit(ahead), F.array_append(copies, own - 1)).otherwise(copies)
    framed = df.withColumn("__own", own).withColumn("__chunk", F.explode(copies))
    w = Window.partitionBy(key, "__chunk").orderBy(pos)
    out = compute(framed, w)
    return out.where(F.col("__chunk") == F.col("__own")).drop("__chunk", "__own")


def lag_rows(value: str, n: int, w: Window) -> Column:
    return F.lag(value, n).over(w)


def rolling_mean(value: str, rows: int, min_rows: int, w: Window) -> Column:
    """Mean over the last ``rows`` rows including the current one; NULL below ``min_rows`` values."""
    frame = w.rowsBetween(-(rows - 1), 0)
    return F.when(F.count(value).over(frame) >= min_rows, F.avg(value).over(frame))


def fill_nearest(
    df: DataFrame, columns: list[str], key: str = "region", pos: str = POS, chunk: int = DEFAULT_CHUNK
) -> DataFrame:
    """Fill each NULL with the nearest later non-NULL value of its column in the
    same series; failing that, the nearest earlier one. Exact for any gap length.

    Running frames only (descending order for "later"), since a frame ending at
    unbounded following is recomputed per row."""
    ch = "__fchunk"
    framed = df.withColumn(ch, F.floor((F.col(pos) - F.lit(1)) / F.lit(chunk)).cast("bigint"))
    up = Window.partitionBy(key, ch).orderBy(F.col(pos).asc()).rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(key, ch).orderBy(F.col(pos).desc()).rowsBetween(Window.unboundedPreceding, 0)
    for c in columns:
        framed = framed.withColumn(f"__prev_{c}", F.last(c, ignorenulls=True).over(up))
        framed = framed.withColumn(f"__next_{c}", F.last(c, ignorenulls=True).over(down))
    # per chunk: its first and last non-NULL value of each column
    summary = framed.groupBy(key, ch).agg(
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col(pos))).alias(f"__first_{c}") for c in columns],
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(pos))).alias(f"__last_{c}") for c in columns],
    )
    later = Window.partitionBy(key).orderBy(F.col(ch).desc()).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(key).orderBy(F.col(ch).asc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        key,
        ch,
        *[F.last(f"__first_{c}", ignorenulls=True).over(later).alias(f"__carry_next_{c}") for c in columns],
        *[F.last(f"__last_{c}", ignorenulls=True).over(earlier).alias(f"__carry_prev_{c}") for c in columns],
    )
    out = framed.join(carry, [key, ch])
    for c in columns:
        out = out.withColumn(
            c,
            F.coalesce(
                F.col(c), F.col(f"__next_{c}"), F.col(f"__carry_next_{c}"),
                F.col(f"__prev_{c}"), F.col(f"__carry_prev_{c}"),
            ),
        )
    drop = [ch] + [f"__{p}_{c}" for c in columns for p in ("prev", "next", "carry_next", "carry_prev")]
    return out.drop(*drop)


def latest_per_key(df: DataFrame, n: int, key: str = "region", order: str = "datetime", rank: str = "pos") -> DataFrame:
    """Each key's ``n`` rows with the latest ``order``, ``rank`` 1 for the latest.

    A rank filter with a literal bound plans as a partial per-partition group
    limit before the shuffle, so at most n rows per key and map task move."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def series_counts(df: DataFrame, key: str = "region") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def ordered_offsets(counts: DataFrame, key: str = "region") -> DataFrame:
    """Running row offsets of each key in key order, over a per-key count table.

    The count table has one row per area, so its single ordered window is small."""
    w = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy()
    return counts.select(
        key,
        "n",
        F.coalesce(F.sum("n").over(w), F.lit(0)).alias("offset"),
        F.sum("n").over(total).alias("total"),
    )
