"""Benchmark passages in training texts, also with some words replaced.

Spaced seeds: fixed masks pick words at some positions of a window and skip
the others, so a replaced word at a skipped position does not matter. The
masks' hashes of all benchmark items go to every task in blocks of bounded
size; a document window with the same hash is a hit. Around each hit the two
texts are then compared word by word."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from gridlens.session import ship_package

#: Word positions that each mask reads. Any 13 to 25 words with up to a fifth
#: replaced hold at least one of them unharmed, and so do longer stretches,
#: which contain such a piece.
MASKS = ((0, 1, 2, 3, 4, 6), (0, 2, 3, 7, 8, 9), (0, 1, 2, 6, 8))
#: A leak is a stretch of so many words, equal in this share of places.
MIN_WORDS = 13
SIMILARITY = 0.8
#: Items with fewer than MIN_WORDS words must occur whole. This mask, which
#: skips nothing, finds those that are too short for the others.
SHORT_MASK = (0, 1, 2, 3, 4)
BLOCK_CHARS = 10_000_000
_SPAN = max(map(max, MASKS)) + 1
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, _SPAN, dtype=np.uint64) | np.uint64(1)
#: Scripts that put no spaces between words: Thai to Myanmar, Khmer, Japanese
#: kana and Chinese characters. Each character counts as a word.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_words = re.compile(rf"[^\W{_UNSPACED}]+|[{_UNSPACED}]").findall


class WordHashes(dict):
    """Word to a 64-bit hash, kept while there is room."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def word_hashes(text: str | None, known: WordHashes) -> np.ndarray:
    """Hashes of the lower-cased words, without punctuation."""
    words = _words((text or "").lower())
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def _seed_hashes(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """Hash of the masked words at every window start."""
    n = max(0, len(words) - max(mask))
    total = np.full(n, sum(mask), np.uint64)
    for place in mask:
        total += words[place:place + n] * _FACTORS[place]
    return total ^ total >> np.uint64(29)


def _longest_stretch(equal: np.ndarray) -> tuple[int, int]:
    """The longest run of places of which at least SIMILARITY are equal."""
    score = np.concatenate([[0], np.cumsum(np.where(equal, round(100 * (1 - SIMILARITY)), -round(100 * SIMILARITY)))])
    highest_after = np.maximum.accumulate(score[::-1])[::-1]
    ends = np.searchsorted(-highest_after, -score, side="right") - 1
    start = int(np.argmax(ends - np.arange(len(score))))
    return start, int(ends[start])


class Overlap(NamedTuple):
    row: int
    item: int
    doc_start: int
    item_start: int
    n_words: int
    n_equal: int


class Seeds:
    """Masked hashes of a block of benchmark items."""

    def __init__(self, texts: list[str | None]):
        known = WordHashes()
        self.items = [word_hashes(t, known) for t in texts]
        self.tiny: dict[bytes, list[int]] = {}
        found: list[list[np.ndarray]] = [[], [], []]
        short = False
        for i, words in enumerate(self.items):
            if 0 < len(words) < len(SHORT_MASK):
                self.tiny.setdefault(words.tobytes(), []).append(i)
            few = len(words) <= min(map(max, MASKS))
            short |= few and len(words) >= len(SHORT_MASK)
            for mask in (SHORT_MASK,) if few else MASKS:
                hashes = _seed_hashes(words, mask)
                for column, values in zip(found, (hashes, np.full(len(hashes), i), np.arange(len(hashes)))):
                    column.append(values)
        hashes, item, place = (np.concatenate([np.zeros(0, k), *x]).astype(k) for x, k in zip(found, (np.uint64, np.int64, np.int64)))
        self.masks = (*MASKS, SHORT_MASK) if short else MASKS
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.item, self.place = hashes[order], item[order], place[order]
        self.present = np.zeros(1 << 22, bool)  # sifts out most windows at one look
        self.present[self.hashes >> np.uint64(42)] = True

    def overlaps(self, texts: list[str | None], known: WordHashes) -> Iterator[Overlap]:
        """The longest stretch that each text shares with each item."""
        each = [word_hashes(t, known) for t in texts]
        starts = np.cumsum([0, *map(len, each)])
        words = np.concatenate([np.zeros(0, np.uint64), *each])
        aligned = {(row, i, 0) for row, doc in enumerate(each) if len(doc) < len(SHORT_MASK) for i in self.tiny.get(doc.tobytes(), ())}
        for mask in self.masks:
            hashes = _seed_hashes(words, mask)
            at = np.flatnonzero(self.present[hashes >> np.uint64(42)])
            first, last = (np.searchsorted(self.hashes, hashes[at], side) for side in ("left", "right"))
            for p, a, b in zip(at[last > first].tolist(), first[last > first].tolist(), last[last > first].tolist()):
                row = int(np.searchsorted(starts, p, "right")) - 1
                aligned.update((row, i, p - int(starts[row]) - q) for i, q in zip(self.item[a:b].tolist(), self.place[a:b].tolist()))
        best: dict[tuple[int, int], Overlap] = {}
        for row, i, shift in sorted(aligned):
            doc, item = each[row], self.items[i]
            a, b = max(0, -shift), min(len(item), len(doc) - shift)
            equal = doc[a + shift:b + shift] == item[a:b]
            if len(item) < MIN_WORDS:
                start, end = (0, b) if a == 0 and b == len(item) and equal.all() else (0, 0)
            else:
                start, end = _longest_stretch(equal)
            longest = best[row, i].n_words if (row, i) in best else min(MIN_WORDS, len(item)) - 1
            if end - start > longest:
                best[row, i] = Overlap(row, i, a + start + shift, a + start, end - start, int(equal[start:end].sum()))
        yield from best.values()


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[tuple[list, list[str]]]:
    """The items' keys and texts, at most about BLOCK_CHARS characters at once."""
    items = benchmark.select(benchmark[item].alias("item"), benchmark[text].alias("text")).where("text is not null")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).collect()
        if rows:
            yield [r.item for r in rows], [r.text for r in rows]


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document and benchmark item that share a passage: their
    keys, where it starts in each (in words), its length and equal words.

    A passage is a stretch of ``MIN_WORDS`` or more words of which the share
    ``SIMILARITY`` is equal. Items with fewer words must occur whole and
    unchanged; those under five words, which clean texts use as well, only count
    where they are a document's whole text. In scripts without spaces each
    character is a word.

    Clean documents have no row, nor have null or empty texts. Repeated
    documents or items each have their own rows."""
    ship_package(docs.sparkSession)
    kind, item_kind = docs.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    schema = f"key {kind}, item {item_kind}, doc_start long, item_start long, n_words long, n_equal long"
    names = [key, item if item != key else f"benchmark_{item}", "doc_start", "item_start", "n_words", "n_equal"]
    found = docs.sparkSession.createDataFrame([], schema)
    for keys, texts in _blocks(benchmark, item, item_text):
        shared = docs.sparkSession.sparkContext.broadcast((keys, Seeds(texts)))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            (items, seeds), known = shared.value, WordHashes()
            for batch in batches:
                hits = list(seeds.overlaps(batch.column(1).to_pylist(), known))
                rest = [pa.array([h[i] for h in hits], pa.int64()) for i in range(2, 6)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([h.row for h in hits], pa.int64())), pa.array([items[h.item] for h in hits], to_arrow), *rest],
                    ["key", "item", "doc_start", "item_start", "n_words", "n_equal"])

        to_arrow = to_arrow_type(benchmark.schema[item].dataType)
        found = found.union(docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(run, schema))
    return found.toDF(*names)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, that share no passage with
    the benchmark, by the rules of ``benchmark_overlaps``."""
    ship_package(docs.sparkSession)
    at = docs.columns.index(text)
    for _, texts in _blocks(benchmark, item_text, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(Seeds(texts))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known = WordHashes()
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[h.row for h in shared.value.overlaps(batch.column(at).to_pylist(), known)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
