"""Token counts of documents under a unigram language model.

A pre-token's tokens are the most probable way to cut it into vocabulary
pieces. The best score up to a byte depends only on the bytes before it, so
pre-tokens that begin alike share that work: each worker process keeps a trie
of the distinct pre-tokens it has met, with the forward score and token count
at every node. No row leaves its task, so nothing is shuffled."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from gridlens.llm.pretokens import load_ranks, split_patterns, splitter
from gridlens.session import ship_package

MAX_NODES = 1_000_000
SHARED_BYTES = 256


def zipf_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log-probability of each piece by Zipf's law over its rank."""
    total = math.log(sum(1 / (r + 1) for r in ranks.values()))
    return {piece: -math.log(rank + 1) - total for piece, rank in ranks.items()}


class ForwardTrie(dict):
    """Pre-token to token count; a missing one is inserted in the trie first.

    Ties between equally probable cuts go to the one with fewer tokens. The
    trie starts afresh beyond ``max_nodes``, which bounds memory and changes
    no count. Pre-tokens over ``SHARED_BYTES`` bytes run through the same
    recurrence without leaving nodes behind."""

    def __init__(self, scores: dict[bytes, float], max_nodes: int = MAX_NODES):
        super().__init__()
        self.max_nodes = max_nodes
        #: Every ending of a piece, with the score of those that are pieces themselves.
        self.endings = {piece[i:]: -math.inf for piece in scores for i in range(len(piece))} | scores
        self._start()

    def _start(self) -> None:
        """An empty trie. Nodes are numbers; an edge is its node's number and a byte."""
        self.clear()
        self.children: dict[int, int] = {}
        self.scores, self.counts = [0.0], [0]

    def _extend(self, word: bytes, scores: list[float], counts: list[int]) -> None:
        """Append the score and token count of the best cut up to the next byte.

        The last piece is tried from its end backwards, as far as any piece ends like this."""
        end, top, fewest, endings = len(scores), -math.inf, 0, self.endings
        for start in range(end - 1, -1, -1):
            score = endings.get(word[start:end])
            if score is None:
                break
            score += scores[start]
            if score > top or score == top and counts[start] < fewest:
                top, fewest = score, counts[start]
        scores.append(top)
        counts.append(fewest + 1)

    def __missing__(self, piece: str) -> int:
        word = piece.encode()
        scores, counts = [0.0], [0]
        if len(word) <= SHARED_BYTES:
            if len(self.scores) > self.max_nodes:
                self._start()
            node, children = 0, self.children
            for byte in word:
                edge = node << 8 | byte
                node = children.get(edge)
                if node is None:
                    self._extend(word, scores, counts)
                    node = children[edge] = len(self.scores)
                    self.scores.append(scores[-1])
                    self.counts.append(counts[-1])
                else:
                    scores.append(self.scores[node])
                    counts.append(self.counts[node])
        while len(scores) <= len(word):
            self._extend(word, scores, counts)
        self[piece] = counts[-1]
        return counts[-1]


def count_tokens(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and ``n_tokens``.

    A null or empty text has no tokens. Repeated rows each keep their row,
    other columns are ignored, and an empty table gives an empty result.
    ``vocabulary`` is a file of single-byte-complete pieces with ranks, so every text
    can be cut."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ForwardTrie(zipf_scores(load_ranks(vocabulary))))
    patterns = split_patterns()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, counts = splitter(patterns), shared.value
        for batch in batches:
            n = [sum(map(counts.__getitem__, split(x.as_py() or ""))) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64())], ["key", "n_tokens"])

    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("n_tokens", T.LongType())])
    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(
        run, T.StructType([T.StructField("key", schema[key].dataType), schema["n_tokens"]])
    ).toDF(key, "n_tokens")
