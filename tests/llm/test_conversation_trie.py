"""The trie against one built turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from gridlens.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, n_convs string"


def direct(turns, extra=()):
    convs = {c: [] for c in extra}
    for c, t, r, x, *_ in turns:
        if c is not None:
            convs.setdefault(c, []).append((t is not None, t or 0, r or "", x or ""))
    convs = {c: [(r, x) for *_, r, x in sorted(t)] for c, t in convs.items()}
    members = {}
    for c, t in convs.items():
        for d in range(len(t) + 1):
            members.setdefault(tuple(t[:d]), []).append(c)
    out = set()
    for node, inside in members.items():
        below = [m for m in members if m[:len(node)] == node]
        ends = sorted(c for c in inside if len(convs[c]) == len(node))
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(len(k) == len(m) + 1 and k[:len(m)] == m for k in members)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m)
        out.add((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children), len(leaves), saved,
                 hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def check(spark, turns, extra=None):
    ids = None if extra is None else spark.createDataFrame([(c,) for c in extra], "conv_id long")
    got = [tuple(r) for r in prefix_trie(spark.createDataFrame(turns, SCHEMA), conversations=ids).collect()]
    assert len(got) == len(set(got))
    assert set(got) == direct(turns, extra or ())


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_equals_a_direct_one(spark, seed):
    # made up turns; few different texts, so that many conversations begin alike
    rng, turns = random.Random(seed), []
    for c in range(60):
        for t in range(rng.choice([1, 2, 3, 7, 8, 9, 16, 17, 26])):
            turns.append((c * 5000, t, "user" if t % 2 else "assistant", "ab é"[: rng.choice([1, 1, 1, 4])] if t < 12 else "z", None))
    check(spark, turns)


def test_odd_rows(spark):
    turns = [
        (1, None, None, None, "x"), (1, 0, "", "", "x"), (1, 0, "", "", "x"),  # nulls, empty texts, repeated rows
        (2, 0, "user", "b", None), (2, 0, "user", "a", None),                 # a tie
        (None, 0, "user", "a", None), (3, 5, "user", "a", None), (4, 1, "user", "a" * 100_000, None),
        (5, 1, "use", "ra", None),
    ]
    check(spark, turns)
    check(spark, turns, extra=[1, 2, 7, 8])


def test_no_conversations_have_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    check(spark, [], extra=[3])


def test_a_text_shared_by_all_ends_in_one_node(spark):
    check(spark, [(c * 1000, 0, "user", "hello", None) for c in range(300)])
