"""Byte-level BPE: texts to token ids and back.

Whole pre-tokens that are vocabulary entries are found by one probe of a
minimal perfect hash. The others start as linked single bytes whose adjacent
pairs wait in a heap, lowest rank first."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from gridlens.llm.pretokens import load_ranks, split_patterns, splitter
from gridlens.session import ship_package

MAX_KNOWN = 500_000


def _slot(key: bytes, seed: int, slots: int) -> int:
    return xxhash.xxh3_64_intdigest(key, seed) % slots


class PerfectHash:
    """Vocabulary bytes to rank: as many slots as keys, one probe a lookup.

    Keys fall into buckets by one part of their hash. The fullest buckets
    first, each gets the first hash seed that sends all its keys to free
    slots; buckets of one key point at a free slot directly."""

    def __init__(self, ranks: dict[bytes, int]):
        n = self.size = len(ranks)
        buckets: list[list[bytes]] = [[] for _ in range(n)]
        for key in ranks:
            buckets[_slot(key, 0, n)].append(key)
        self.seeds, self.keys, self.values = [0] * n, [b""] * n, [-1] * n
        free = set(range(n))
        for b in sorted(range(n), key=lambda i: -len(buckets[i])):
            keys = buckets[b]
            if not keys:
                break
            if len(keys) == 1:
                slots = [free.pop()]
                self.seeds[b] = -slots[0] - 1
            else:
                seed = 1
                while len(set(slots := [_slot(k, seed, n) for k in keys])) < len(keys) or not free.issuperset(slots):
                    seed += 1
                self.seeds[b] = seed
                free.difference_update(slots)
            for key, slot in zip(keys, slots):
                self.keys[slot], self.values[slot] = key, ranks[key]

    def get(self, key: bytes) -> int:
        """The rank, or -1 for bytes that are no vocabulary entry."""
        seed = self.seeds[_slot(key, 0, self.size)]
        slot = -seed - 1 if seed < 0 else _slot(key, seed, self.size)
        return self.values[slot] if self.keys[slot] == key else -1


def merge_bytes(word: bytes, rank: Callable[[bytes], int | None]) -> list[int]:
    """Token ids of ``word`` by repeated merging of the lowest-ranked adjacent
    pair, the leftmost of equals."""
    n = len(word)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(word[i:i + 2])) is not None]
    heapify(heap)
    while heap:
        _, i, stop = heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue  # one of the two has been merged since
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            if (r := rank(word[i:end[stop]])) is not None:
                heappush(heap, (r, i, end[stop]))
        if (left := before[i]) >= 0 and (r := rank(word[left:stop])) is not None:
            heappush(heap, (r, left, stop))
    ids, i = [], 0
    while i < n:
        ids.append(rank(word[i:end[i]]))
        i = end[i]
    return ids


class PieceIds(dict):
    """Pre-token to its ids, worked out once while it stays known. A worker
    process keeps what it knows from one task to the next."""

    def __init__(self, ranks: dict[bytes, int], most: int = MAX_KNOWN):
        super().__init__()
        self.table, self.ranks, self.most = PerfectHash(ranks), ranks, most

    def __missing__(self, piece: str) -> tuple[int, ...]:
        word = piece.encode()
        whole = self.table.get(word)
        ids = (whole,) if whole >= 0 else tuple(merge_bytes(word, self.ranks.get))
        if len(word) <= 256:
            if len(self) >= self.most:
                self.clear()
            self[piece] = ids
        return ids


def encode(docs: DataFrame, vocabulary: str, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``token_ids`` (array of int) of every whole text.

    A null or empty text gives an empty array. Special-token strings in a
    text are ordinary text. Repeated rows each keep their row; columns other
    than ``keys`` are dropped, so no name can clash."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(PieceIds(load_ranks(vocabulary)))
    patterns = split_patterns()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, known = splitter(patterns), shared.value
        for batch in batches:
            ids, ends = array("i"), array("i", [0])
            for x in batch.column(0):
                ids.extend(chain.from_iterable(map(known.__getitem__, split(x.as_py() or ""))))
                ends.append(len(ids))
            found = pa.ListArray.from_arrays(pa.array(np.frombuffer(ends, np.int32)), pa.array(np.frombuffer(ids, np.int32) if ids else [], pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], found], [*batch.schema.names[1:], "ids"])

    numbered = [f"key{i}" for i in range(len(keys))]
    fields = [T.StructField(n, docs.schema[k].dataType) for n, k in zip(numbered, keys)]
    return docs.select(docs[text].alias("text"), *[docs[k].alias(n) for n, k in zip(numbered, keys)]).mapInArrow(
        run, T.StructType([*fields, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    ).toDF(*keys, "token_ids")


def decode(encoded: DataFrame, vocabulary: str, keys: list[str], ids: str = "token_ids") -> DataFrame:
    """``keys``, ``ids`` and ``decoded``: the bytes that the ids stand for (null ids: none)."""
    ship_package(encoded.sparkSession)
    ranks = load_ranks(vocabulary)
    shared = encoded.sparkSession.sparkContext.broadcast(sorted(ranks, key=ranks.get))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = shared.value.__getitem__
        for batch in batches:
            texts = [b"".join(map(piece, x.values.to_numpy(zero_copy_only=False).tolist() if x.is_valid else ())) for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], batch.column(0), pa.array(texts, pa.binary())], [*batch.schema.names[1:], "ids", "decoded"])

    numbered = [f"key{i}" for i in range(len(keys))]
    fields = [T.StructField(n, encoded.schema[k].dataType) for n, k in zip(numbered, keys)]
    return encoded.select(encoded[ids].alias("ids"), *[encoded[k].alias(n) for n, k in zip(numbered, keys)]).mapInArrow(
        run, T.StructType([*fields, T.StructField("ids", encoded.schema[ids].dataType), T.StructField("decoded", T.BinaryType())])
    ).toDF(*keys, ids, "decoded")
