"""Exact duplicates against plain grouping, also with groups over many ranges."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from gridlens.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

SCHEMA = "doc_id long, text string, norm string, digest int"


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def direct(rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[normal(text)].append((-len(text or ""), i is None, i))
    out = []
    for text, members in groups.items():
        members.sort(key=lambda m: (m[0], m[1], m[2] or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, members[0][2], len(members), at == 0, digest) for at, (*_, i) in enumerate(members)]
    return sorted(out, key=str)


def check(spark, rows, parts=1):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    assert sorted((tuple(r) for r in exact_duplicates(docs).collect()), key=str) == direct(rows)


@pytest.mark.parametrize("share", [0.0, 0.5, 1.0])
def test_groups_larger_than_a_range_stay_whole(spark, share):
    # made up texts; a share of them are copies of one text, differing in white space only
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        text = "one  two" if rng.random() < share else rng.choice("abcdefgh") * rng.randrange(1, 40)
        rows.append((i, text + " " * rng.randrange(3), "x", None))
    rng.shuffle(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        check(spark, rows, 4)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_odd_rows(spark):
    rows = [(1, None, None, 1), (2, "", None, 1), (3, " \n\t\x0b\x0c\r", None, 2), (4, "a b", None, 2), (5, "ab", None, 3), (6, "a b", "y", 3),
            (6, "a b", "y", 3), (None, "a b", None, 4), (7, "x" * 300_000, None, 4), (8, "x" * 300_000 + " ", None, 4), (9, " ", None, 0)]
    check(spark, rows)
    check(spark, [])
    check(spark, [(1, "alone", None, None)])


def test_one_copy_stays_with_all_its_columns(spark):
    rows = [(1, "a b", "x", 1), (2, "ab", "y", 2), (3, "c", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(tuple(r) for r in drop_exact_duplicates(docs).collect()) == [rows[0], rows[2]]
