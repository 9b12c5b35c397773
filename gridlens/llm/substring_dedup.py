"""Removing passages that occurred earlier in the corpus.

A passage of 20 words is repeated if the same words start earlier: in a
document with a smaller key, or further up in the same one. Every such window
holds an anchor, eight words chosen by their hash alone, so equal windows have
equal anchors. Only windows around anchors that occur twice are looked up."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.tables import store
from gridlens.session import ship_package

WINDOW = 20
ANCHOR = 8
_PLACE = np.uint64((1 << 30) - 1)  # more words than a string can hold
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, WINDOW, dtype=np.uint64) | np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total += words[i:i + n] * _FACTORS[i]
    total ^= total >> np.uint64(31)
    return total * np.uint64(0x9E3779B97F4A7C15) ^ total >> np.uint64(17)


def _anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ANCHOR words, and the place of each window's anchor:
    the run with the smallest hash, the first of equals."""
    hashes = _runs(words, ANCHOR)
    width, spread = 1, WINDOW - ANCHOR + 1
    if len(hashes) < spread:
        return hashes, np.zeros(0, np.int64)
    # high bits of the hash with the place below them: one number to compare
    least = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
    while width < spread:
        step = min(width, spread - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return hashes, (least & _PLACE).astype(np.int64)


def _hashed(text: str | None, known: _WordHashes) -> tuple[list[bytes], np.ndarray]:
    words = (text or "").encode().split()
    return words, np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def _found(columns: dict[str, list[np.ndarray]]) -> pa.RecordBatch:
    """The arrays of all documents, one below the other."""
    return pa.RecordBatch.from_pydict({k: pa.array(np.concatenate([np.zeros(0, np.int64), *v])) for k, v in columns.items()})


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = _WordHashes()
    for batch in batches:
        columns: dict[str, list[np.ndarray]] = {"hash": [], "row": [], "at": []}
        for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            hashes, least = _anchors(_hashed(text.as_py(), known)[1])
            places = np.unique(least)
            for name, values in zip(columns, (hashes[places].view(np.int64), np.full(len(places), row), places)):
                columns[name].append(values)
        yield _found(columns)


def _candidates(words: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Starts of the windows whose anchor is at one of the places ``anchors``."""
    wanted = np.zeros(len(words), bool)
    wanted[anchors] = True
    return np.flatnonzero(wanted[_anchors(words)[1]])


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = _WordHashes()
    for batch in batches:
        columns: dict[str, list[np.ndarray]] = {"hash": [], "place": [], "start": []}
        for i, (text, anchors) in enumerate(zip(batch.column(2), batch.column(3))):
            words = _hashed(text.as_py(), known)[1]
            starts = _candidates(words, anchors.values.to_numpy())
            for name, values in zip(columns, (_runs(words, WINDOW)[starts].view(np.int64), np.full(len(starts), i), starts)):
                columns[name].append(values)
        found = _found(columns)
        docs = batch.select([0, 1]).take(found.column(1))
        yield pa.RecordBatch.from_arrays([found.column(0), docs.column(0), found.column(2), docs.column(1)], ["hash", "key", "start", "row"])


def _kept_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = _WordHashes()
    for batch in batches:
        out: tuple[list, ...] = ([], [], [])
        for text, anchors, firsts in zip(*batch.columns[1:]):
            words = (text.as_py() or "").encode().split()
            gone = np.zeros(len(words) + 1, np.int64)
            if anchors.is_valid:
                hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
                starts = _candidates(hashes, anchors.values.to_numpy())
                starts = np.setdiff1d(starts, firsts.values.to_numpy() if firsts.is_valid else [])
                np.add.at(gone, starts, 1)
                np.add.at(gone, starts + WINDOW, -1)
            kept = np.cumsum(gone)[:-1] == 0
            for column, value in zip(out, (len(words), len(words) - int(kept.sum()), b" ".join(w for w, k in zip(words, kept.tolist()) if k).decode())):
                column.append(value)
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, out[:2], [pa.int64()] * 2), pa.array(out[2], pa.string())], ["key", "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept`` (the words that stay,
    joined by one space) of every row.

    Windows are compared as given, not after removals. A null or empty text
    has no words; a null key comes before all others. Rows that repeat both
    key and text are one document: neither is earlier than the other."""
    ship_package(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    docs = docs.select(docs[key].alias("key"), F.xxhash64(docs[key], docs[text]).alias("row"), docs[text].alias("text"))
    anchors = docs.select("row", "text").mapInArrow(_anchor_rows, "hash long, row long, at long")
    twice = store(anchors.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "repeat-anchors")
    near = store(anchors.join(twice, "hash").groupBy("row").agg(F.collect_set(F.col("at")).alias("anchors")), "repeat-places")
    windows = docs.join(near, "row").select("key", "row", "text", "anchors").mapInArrow(_window_rows, f"hash long, key {kind}, start long, row long")
    first = windows.groupBy("hash").agg(F.min(F.struct("key", "start", "row")).alias("first"))
    firsts = store(first.select("first.*").groupBy("row").agg(F.collect_set("start").alias("firsts")), "repeat-firsts")
    known = store(near.join(firsts, "row", "left"), "repeat-known")
    return docs.join(known, "row", "left").select("key", "text", "anchors", "firsts").mapInArrow(
        _kept_rows, f"key {kind}, n_words long, n_removed long, kept string").withColumnRenamed("key", key)
