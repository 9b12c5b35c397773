"""Merging a pull into stored tables, on pages made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from gridlens.operators import ingest
from gridlens.session import scratch_path
from gridlens.sources.stored import StoredTable

NOW = dt.datetime(2024, 2, 1)
PAGES = "feed string, request_key string, request_start string, request_end string, http_status int, fetched_at timestamp, body string"


def page(feed, key, status, body, at=NOW):
    return feed, key, "2024-01-01", "2024-01-31", status, at, body


def demand(*values):
    return json.dumps({"response": {"total": "1", "data": [{"period": p, "respondent": "X", "type": t, "value": v} for p, t, v in values]}})


def test_a_pull_adds_and_changes_by_key_once(spark):
    pages = spark.createDataFrame([
        page("demand", "A", 200, demand(("2024-01-01T00", "D", 7), ("2024-01-01T01", "D", "8.5"), ("2024-01-01T02", "D", "NaN"), ("2024-01-01T03", "DF", 1))),
        page("demand", "A", 200, demand(("2024-01-01T01", "D", 9), ("2024-02-01T00", "D", 5))),  # as late, but larger
        page("demand", "B", 200, demand(("2024-01-01T00", "D", 7))),
        page("demand", "B", 503, ""),
        page("demand", "C", 200, '{"response": {"data": ['),  # cut off
        page("demand", "D", 200, None),
        page("demand", "E", 204, ""),
        page("population", "state:*", 200, "[]"),
        page("weather", "S", 200, json.dumps({"results": [{"date": "2024-01-01T00:00:00", "datatype": d, "value": 3} for d in ("TMAX", "TOBS")]})),
    ], PAGES)
    judged = ingest.judged_pages(pages)
    asked = ingest.requests(judged)
    assert {(r.feed, r.request_key): r.failed for r in asked.collect()} == {
        ("demand", "A"): False, ("demand", "B"): True, ("demand", "C"): True, ("demand", "D"): True, ("demand", "E"): False, ("weather", "S"): False}
    good = asked.where("not failed")
    old, late = dt.datetime(2024, 1, 2), dt.datetime(2024, 3, 1)
    hour = lambda h, month=1: dt.datetime(2024, month, 1, h)
    landed = spark.createDataFrame(
        [("A", hour(0), 1.0, old), ("A", hour(0, 2), 4.0, late), ("Z", hour(0, 3), 2.0, old)], "region string, datetime timestamp_ntz, value double, loaded_at timestamp")
    table = StoredTable(spark, scratch_path(spark, f"pull-{uuid.uuid4().hex}"), (ingest.MONTH,))
    pulled = ingest.pulled_readings(judged, good, "demand")
    assert ingest.merge_pull(table, "demand", landed, pulled, {}) == ingest.Merged(pulled=3, added=1, changed=1, stored=4)
    rows = {(r.region, r.datetime): r.value for r in table.read().collect()}
    assert rows == {("A", hour(0)): 7.0, ("A", hour(1)): 9.0, ("A", hour(0, 2)): 4.0, ("Z", hour(0, 3)): 2.0}
    assert ingest.merge_pull(table, "demand", landed.limit(0), pulled, {}) == ingest.Merged(3, 0, 0, 4)
    assert {(r.region, r.datetime): r.value for r in table.read().collect()} == rows
    assert [(r.station, r.datatype, r.value) for r in ingest.pulled_readings(judged, good, "weather").collect()] == [("S", "TMAX", 3.0)]
