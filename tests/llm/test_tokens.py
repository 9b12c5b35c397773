"""Token counts and byte-level BPE against slow versions and the tokenizer library."""

from __future__ import annotations

import random

import pytest
import tiktoken

from gridlens.llm import bpe
from gridlens.llm.pretokens import load_ranks, split_patterns, splitter, vocabulary_path
from gridlens.llm.token_counts import ForwardTrie, count_tokens, zipf_scores

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made up for the test: odd spacing, contractions, other scripts, emoji, a very long word.
TEXTS = ["", None, " ", "it's we'll  they'VE\n\n x", "naïve café 12345 ½ ²", "日本語 текст עברית ՘ \U0001f600\U0001f600 \U00020000a",
         "a" * 3000, "\t\x1c\x85 end ", "<|endoftext|>", "the the the", "the the the", "x" + " " * 500 + "y"]


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=load_ranks(vocabulary_path()), special_tokens={})


def test_perfect_hash_is_minimal_and_exact():
    ranks = load_ranks(vocabulary_path())
    table = bpe.PerfectHash(ranks)
    assert len(table.keys) == len(set(table.keys)) == len(ranks)
    assert all(table.get(k) == r for k, r in ranks.items())
    assert table.get(b"no such entry") == -1


def test_ids_equal_the_library_and_decode_to_the_text(spark, library):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids string")
    encoded = bpe.encode(docs, vocabulary_path(), ["doc_id"])
    rows = {r.doc_id: r for r in bpe.decode(encoded, vocabulary_path(), ["doc_id"]).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert rows[i].token_ids == library.encode_ordinary(text or "")
        assert bytes(rows[i].decoded).decode() == (text or "")


def test_random_texts_encode_like_the_library(library):
    rng = random.Random(5)
    split, ids = splitter(split_patterns()), bpe.PieceIds(load_ranks(vocabulary_path()), most=50)
    for _ in range(300):
        text = "".join(rng.choice("aeths'r 12\n\té漢\U0001f600-.") for _ in range(rng.randrange(80)))
        assert [i for p in split(text) for i in ids[p]] == library.encode_ordinary(text)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode(docs, vocabulary_path(), ["doc_id"]).collect() == []
    assert count_tokens(docs, vocabulary_path()).collect() == []


def _brute_force(word: bytes, scores) -> int:
    """Token count of the best cut among all of them."""
    def cuts(w):
        if not w:
            yield 0.0, 0
        for i in range(1, len(w) + 1):
            if w[:i] in scores:
                for s, n in cuts(w[i:]):
                    yield scores[w[:i]] + s, n + 1
    return max(cuts(word), key=lambda x: (round(x[0], 9), -x[1]))[1]


def test_forward_scores_find_the_best_cut():
    scores = zipf_scores({b: i for i, b in enumerate([b"a", b"b", b"c", b"ab", b"bc", b"abc", b"ca", b"cab"])})
    for most in (3, 10**6):
        trie, rng = ForwardTrie(scores, max_nodes=most), random.Random(1)
        for _ in range(200):
            word = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 9)))
            assert trie[word] == _brute_force(word.encode(), scores), word


def test_long_words_count_the_same_outside_the_trie(monkeypatch):
    scores = zipf_scores(load_ranks(vocabulary_path()))
    words = ["internationalisation", "aaaaabbbbb", "éèê"]
    shared = [ForwardTrie(scores)[w] for w in words]
    monkeypatch.setattr("gridlens.llm.token_counts.SHARED_BYTES", 2)
    assert [ForwardTrie(scores)[w] for w in words] == shared


def test_counts_per_document(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")
    counts = dict(count_tokens(docs, vocabulary_path()).collect())
    assert len(counts) == len(TEXTS) and counts[0] == counts[1] == 0 and counts[2] == 1
    assert counts[9] == counts[10] == 3
