"""Url verdicts and WARC archives."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest

from gridlens.llm import warc
from gridlens.llm.url_filter import Rule, judge_urls
from gridlens.session import scratch_path

RULES = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/")]


def test_rules_and_aliases(spark):
    link = '<html><LINK href="{}" rel="canonical"></html>'
    refresh = "<meta http-equiv='refresh' content='0; URL=/es/x'>"
    pages = [
        (1, "http://a.example.com/en/1", "", "example.com/en/", "block"),
        (2, "https://WWW.Example.com/en/1?q#f", None, "www.example.com/en/", "allow"),
        (3, "https://example.com", "", None, "allow"), (4, None, link.format("http://example.com/en/1"), None, "allow"), (5, "no scheme/es/", "", None, "allow"),
        (6, "http://mirror.org/1", link.format("http://b.net/es/1"), None, "block"),  # alias of a blocked address
        (7, "https://mirror.org/1/?utm_source=x#top", "", None, "block"),  # the same page
        (8, "http://second.org/", link.format("//mirror.org/1"), None, "block"),
        (9, "http://good.com/", link.format("http://b.net/es/2"), "com/", "allow"),  # its own rule comes first
        (10, "http://both.org/a", link.format("http://good.com/"), None, "allow"),  # an allowed alias as well
        (11, "http://b.net/es/2", "", "net/es/", "block"), (12, "http://b.net/x", refresh, None, "block"),
        (13, "http://notexample.org/en/", link.format("other"), None, "allow"), (13, "http://notexample.org/en/", link.format("other"), None, "allow"),
    ]
    frame = spark.createDataFrame([(*p[:3], "clash") for p in pages], "page_id long, url string, html string, rule string")
    got = judge_urls(frame, RULES).collect()
    assert sorted([(r.page_id, r.rule, r.verdict) for r in got], key=str) == sorted([(p[0], *p[3:]) for p in pages], key=str)
    assert {r.page_id: (r.host, r.path) for r in got}[2] == ("www.example.com", "/en/1")
    assert judge_urls(frame.limit(0), RULES).collect() == []


def test_a_link_to_a_blocked_folder_itself(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [(1, "http://copy.org/", link.format("http://example.com/en/")),
             (2, "http://b.net/es/1", link.format("http://example.com/en/")),  # no allow cancels this block either
             (3, "http://third.org/", link.format("http://b.net/es/1")),
             (4, "http://fourth.org/", link.format("http://www.example.com/en/")), (5, "http://fifth.org/", link.format("http://example.com/"))]
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES)
    assert {r.page_id: r.verdict for r in got.collect()} == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow"}


def test_pointer_jumping_equals_walking():
    rng = random.Random(3)
    for _ in range(200):
        offsets = sorted({0, *(rng.randrange(300) for _ in range(rng.randrange(40)))})
        successors = [rng.choice([*offsets, 301, -5]) if rng.random() < 0.3 else offsets[min(i + rng.randrange(1, 3), len(offsets) - 1)] + (i + 2 >= len(offsets)) * 999
                      for i in range(len(offsets))]
        successors = [s if s > o else 999 for o, s in zip(offsets, successors)]
        seen, at = set(), 0
        while at in offsets:
            seen.add(at)
            at = successors[offsets.index(at)]
        assert [o for o, r in zip(offsets, warc.reachable(np.array(offsets), np.array(successors))) if r] == sorted(seen)


@pytest.mark.parametrize("split", ["128m", "700b"])
def test_archives_return_every_payload(spark, split):
    inner = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = [None, "", "é\r\n\r\n x", inner, "a" + inner + inner + "WARC/1.0\r\n", "WARC/1.0\r\n", "same", "same", "same", "long " * 900, "z\r"]
    rows = [(i, None if i == 3 else f"http://a/ü {i}\r\nX: y", h, "clash") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, record_type string").repartition(3)
    path = scratch_path(spark, "warc-test")
    warc.write_archives(pages, path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        got = {r.id: r for r in warc.read_archives(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == len(html)
    for i, h in enumerate(html):
        data, r = (h or "").encode(), got[f"urn:page:{i}"]
        last = max(k for k, x in enumerate(html) if (x or "") == (h or ""))
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if i == last else ("revisit", f"urn:page:{last}"))
    empty = scratch_path(spark, "warc-test")
    warc.write_archives(pages.limit(0), empty)
    assert warc.read_archives(spark, empty).collect() == []
