"""The paged feed connector: paging rules, error handling and a round trip of
the landed page table through the replay transport."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from gridlens.sources import pages as P
from gridlens.sources.feed import RULES, date_slices, land_pages, page_through, read_feed, save_replay_pages
from gridlens.sources.tables import read_table

PAGE_COLS = ["feed", "request_key", "request_start", "request_end", "page_offset", "http_status", "body"]


def _elec(total, n):
    # made-up electricity page with n demand elements
    data = [{"period": f"2024-01-01T{i % 24:02d}", "type": "D", "value": str(i)} for i in range(n)]
    return json.dumps({"response": {"total": total, "data": data}})


def _wx(count, n):
    # made-up weather page with n elements
    results = [{"date": "2024-01-01T00:00:00", "datatype": "TMAX", "value": 1.5}] * n
    return json.dumps({"metadata": {"resultset": {"count": count}}, "results": results})


def test_paging_rules_stop_where_the_feed_says():
    def fetcher(pages):
        def fetch(offset, length):
            return pages.get(offset, (404, ""))
        return fetch

    elec = {0: (200, _elec(12000, 5000)), 5000: (200, _elec(12000, 5000)), 10000: (200, _elec(12000, 2000))}
    assert [o for o, _, _ in page_through(RULES["demand"], fetcher(elec))] == [0, 5000, 10000]
    # an exact multiple ends without asking for an empty page
    exact = {0: (200, _elec(5000, 5000))}
    assert [o for o, _, _ in page_through(RULES["demand"], fetcher(exact))] == [0]
    # an empty page ends paging even when the total promises more
    short = {0: (200, _elec(9000, 5000)), 5000: (200, _elec(9000, 0))}
    assert [o for o, _, _ in page_through(RULES["generation"], fetcher(short))] == [0, 5000]
    # weather counts from offset 1 and goes on while the next offset is within the count
    wx = {1: (200, _wx(1001, 1000)), 1001: (200, _wx(1001, 1))}
    assert [o for o, _, _ in page_through(RULES["weather"], fetcher(wx))] == [1, 1001]
    assert [s for _, s, _ in page_through(RULES["weather"], fetcher({1: (204, "")}))] == [204]
    # a short page moves the offset by what arrived, not by what was asked for
    shorter = {0: (200, _elec(7000, 3000)), 3000: (200, _elec(7000, 4000))}
    assert [o for o, _, _ in page_through(RULES["demand"], fetcher(shorter))] == [0, 3000]
    # an error page ends its request after being reported
    err = {0: (200, _elec(12000, 5000)), 5000: (500, "")}
    assert [(o, s) for o, s, _ in page_through(RULES["demand"], fetcher(err))] == [(0, 200), (5000, 500)]


def test_date_slices_cover_the_range_once():
    s = date_slices("2024-01-01", "2024-03-05", 31)
    assert s[0] == ("2024-01-01", "2024-01-31") and s[1] == ("2024-02-01", "2024-03-02") and s[-1] == ("2024-03-03", "2024-03-05")
    assert len(s) == 3
    assert date_slices("2024-02-29", "2024-02-29", 7) == [("2024-02-29", "2024-02-29")]


def test_connector_pages_each_request_in_its_own_partition(spark):
    rows = [
        ("demand", "AAA", "2024-01-01", "2024-01-31", 0, 200, _elec(7000, 5000)),
        ("demand", "AAA", "2024-01-01", "2024-01-31", 5000, 200, _elec(7000, 2000)),
        ("demand", "AAA", "2024-02-01", "2024-02-29", 0, 200, _elec(3, 3)),
        ("demand", "B/B", "2024-01-01", "2024-01-31", 0, 503, ""),
        ("weather", "ST1", "2024-01-01", "2024-01-31", 1, 204, ""),
    ]
    src = spark.createDataFrame(rows, PAGE_COLS)
    folder = os.path.join(tempfile.mkdtemp(prefix="gridlens-replay-"), "pages")
    save_replay_pages(src, folder)
    got = read_feed(spark, "demand", keys="AAA,B/B,CCC", start="2024-01-01", end="2024-02-29",
                    slice_days="31", replay_dir=folder)
    assert got.rdd.getNumPartitions() == 6
    have = sorted(tuple(r) for r in got.select(*PAGE_COLS).collect())
    want = sorted(
        [r for r in rows if r[0] == "demand"]
        + [("demand", "B/B", "2024-02-01", "2024-02-29", 0, 404, ""),
           ("demand", "CCC", "2024-01-01", "2024-01-31", 0, 404, ""),
           ("demand", "CCC", "2024-02-01", "2024-02-29", 0, 404, "")]
    )
    assert have == want
    assert got.select("page_id").distinct().count() == len(want)
    demand = P.read_demand_pages(got)
    assert demand.count() == 5000 + 2000 + 3
    # landing twice (a re-run of the same fetch) keeps one copy of each page
    landed = os.path.join(os.path.dirname(folder), "landed")
    land_pages(got, landed)
    land_pages(got, landed)
    assert sorted(tuple(r) for r in spark.read.parquet(landed).select(*PAGE_COLS).collect()) == want


def test_landed_pages_round_trip_through_the_connector(spark, data_root):
    for folder_name in ("sf0.001", "odd"):
        root = os.path.join(data_root, folder_name)
        landed = read_table(spark, root, "feed_pages").select(*PAGE_COLS)
        folder = os.path.join(tempfile.mkdtemp(prefix="gridlens-replay-"), "pages")
        save_replay_pages(landed, folder)
        requests = landed.select("feed", "request_key", "request_start", "request_end").distinct().collect()
        feeds = sorted({r["feed"] for r in requests})
        replayed = None
        for feed in feeds:
            req = [[r["request_key"], r["request_start"], r["request_end"]] for r in requests if r["feed"] == feed]
            part = read_feed(spark, feed, requests=json.dumps(req), replay_dir=folder).select(*PAGE_COLS)
            replayed = part if replayed is None else replayed.unionByName(part)
        # fetched once; the checks below then read the saved pages
        replayed = replayed.checkpoint(eager=True)
        # every page the connector asks for is a landed page, every request gets its
        # first page, and the readings flattened from both are the same
        want = landed.where(F.col("feed").isin(*RULES.keys()))
        assert replayed.subtract(want).count() == 0
        firsts = want.groupBy("feed", "request_key", "request_start", "request_end").agg(
            F.min("page_offset").alias("page_offset"))
        assert firsts.join(replayed, firsts.columns, "left_anti").count() == 0
        # where a page landed more than once, replay serves one copy: compare the readings
        # with those of the landed copies served, and with all landed pages when none repeats
        served = want.join(replayed, PAGE_COLS, "left_semi")
        repeats = want.groupBy(*PAGE_COLS[:5]).count().where("count > 1").count()
        if folder_name == "sf0.001":
            assert repeats == 0
        regions = read_table(spark, root, "grid_regions")
        state_regions = read_table(spark, root, "state_regions")
        for flatten in (P.read_demand_pages, P.read_generation_pages,
                        lambda p: P.read_weather_pages(p, regions),
                        lambda p: P.read_population_page(p, state_regions)):
            a = flatten(replayed)
            for b in [flatten(served)] + ([flatten(want)] if repeats == 0 else []):
                assert a.count() == b.count()
                assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
