"""A partitioned connector for offset-paged feeds, as a PySpark Python data source.

Each feed request (an area or station and a date range) is one input
partition; the task pages through that request alone, so requests fetch in
parallel across executors and a failed task re-fetches only its request.
Every page becomes one row shaped like the landed ``feed_pages`` table, and
the JSON readers in :mod:`gridlens.sources.pages` flatten the bodies.

Paging rules per feed:

* electricity feeds (``demand``, ``generation``): up to 5,000 elements a page
  from offset 0; paging ends on an empty page or when the next offset reaches
  the declared ``response.total``;
* ``weather``: up to 1,000 elements a page from offset 1; paging ends on
  status 204, an empty page, or when the next offset passes
  ``resultset.count``;
* ``population``: one page.

The next offset is the current one plus the number of elements received, so
a server that sends shorter pages than asked for loses nothing.

A page with any status other than 200 ends its own request only; the other
requests carry on. Transports are pluggable: :class:`HttpTransport` fetches
from a URL template, :class:`ReplayTransport` serves pages saved earlier by
:func:`save_replay_pages` (for re-runs and tests without a network).

Usage::

    register_feed_source(spark)
    pages = (spark.read.format("gridfeed").option("feed", "demand")
             .option("keys", "CAL,TEX").option("start", "2024-01-01").option("end", "2024-12-31")
             .option("slice_days", "31").option("url", template).load())
"""

from __future__ import annotations

import datetime as dt
import json
import os
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FEED_SCHEMA = (
    "feed string, request_key string, request_start string, request_end string, page_offset bigint, "
    "http_status int, fetched_at timestamp_ntz, body string"
)
# status written when no HTTP response arrived at all (connection refused, time-out)
NO_RESPONSE = 0


@dataclass(frozen=True)
class PagingRule:
    """Where paging starts, how many elements a page asks for, and how a body
    reports its element count and the declared total."""

    first_offset: int
    page_size: int
    elements: Callable[[object], int]
    declared: Callable[[object], int | None]
    single_page: bool = False
    total_is_exclusive: bool = True


def _electricity_elements(doc) -> int:
    data = (doc.get("response") or {}).get("data") if isinstance(doc, dict) else None
    return len(data) if isinstance(data, list) else 0


def _electricity_total(doc) -> int | None:
    total = (doc.get("response") or {}).get("total") if isinstance(doc, dict) else None
    return _as_int(total)


def _weather_elements(doc) -> int:
    data = doc.get("results") if isinstance(doc, dict) else None
    return len(data) if isinstance(data, list) else 0


def _weather_count(doc) -> int | None:
    if not isinstance(doc, dict):
        return None
    return _as_int(((doc.get("metadata") or {}).get("resultset") or {}).get("count"))


def _as_int(v) -> int | None:
    try:
        return int(str(v).strip())
    except (TypeError, ValueError):
        return None


RULES: dict[str, PagingRule] = {
    "demand": PagingRule(0, 5000, _electricity_elements, _electricity_total),
    "generation": PagingRule(0, 5000, _electricity_elements, _electricity_total),
    "weather": PagingRule(1, 1000, _weather_elements, _weather_count, total_is_exclusive=False),
    "population": PagingRule(0, 0, lambda doc: 0, lambda doc: None, single_page=True),
}


def page_through(rule: PagingRule, fetch: Callable[[int, int], tuple[int, str]]) -> Iterator[tuple[int, int, str]]:
    """Yield ``(offset, status, body)`` for each page of one request, following ``rule``."""
    offset = rule.first_offset
    while True:
        status, body = fetch(offset, rule.page_size)
        yield offset, status, body
        if rule.single_page or status != 200 or not body.strip():
            return
        try:
            doc = json.loads(body)
        except ValueError:
            return
        n = rule.elements(doc)
        total = rule.declared(doc)
        nxt = offset + n
        if n == 0 or total is None:
            return
        if (nxt >= total) if rule.total_is_exclusive else (nxt > total):
            return
        offset = nxt


class HttpTransport:
    """Fetches a page by filling a URL template.

    The template may use ``{key}``, ``{start}``, ``{end}``, ``{offset}`` and
    ``{length}``; values are URL-quoted."""

    def __init__(self, template: str, timeout: float = 60.0):
        self.template = template
        self.timeout = timeout

    def __call__(self, feed: str, key: str, start: str, end: str, offset: int, length: int) -> tuple[int, str]:
        q = urllib.parse.quote
        url = self.template.format(key=q(key), start=q(start), end=q(end), offset=offset, length=length)
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, ""
        except (urllib.error.URLError, TimeoutError, OSError):
            return NO_RESPONSE, ""


class ReplayTransport:
    """Serves pages saved by :func:`save_replay_pages`.

    The folder must be readable as a file system path from every executor (a
    mounted shared folder). A page that was never saved answers 404, which
    ends that request like any other error."""

    def __init__(self, folder: str):
        self.folder = folder
        self._loaded: dict[tuple[str, str], dict[tuple[str, str, int], tuple[int, str]]] = {}

    def _pages(self, feed: str, key: str) -> dict[tuple[str, str, int], tuple[int, str]]:
        if (feed, key) not in self._loaded:
            pages: dict[tuple[str, str, int], tuple[int, str]] = {}
            folder = os.path.join(self.folder, f"feed={_escape(feed)}", f"request_key={_escape(key)}")
            if os.path.isdir(folder):
                for name in sorted(os.listdir(folder)):
                    if not name.endswith(".json"):
                        continue
                    with open(os.path.join(folder, name), encoding="utf-8") as fh:
                        for line in fh:
                            r = json.loads(line)
                            pages[(r["request_start"], r["request_end"], int(r["page_offset"]))] = (
                                int(r["http_status"]), r.get("body") or "",
                            )
            self._loaded[(feed, key)] = pages
        return self._loaded[(feed, key)]

    def __call__(self, feed: str, key: str, start: str, end: str, offset: int, length: int) -> tuple[int, str]:
        return self._pages(feed, key).get((start, end, offset), (404, ""))


def _escape(value: str) -> str:
    """Folder-name escaping as Spark's partitioned writer applies it."""
    special = set('"#%\'*/:=?\\\x7f{[]^') | {chr(c) for c in range(0x20)}
    return "".join(f"%{ord(ch):02X}" if ch in special else ch for ch in value)


def save_replay_pages(pages: DataFrame, folder: str) -> None:
    """Write landed page rows as a replay folder, one subfolder per feed and
    request key, so a replaying task reads only its own request's pages."""
    pages.select(
        "feed", "request_key", "request_start", "request_end", "page_offset", "http_status", "body"
    ).write.mode("overwrite").partitionBy("feed", "request_key").json(folder)


@dataclass(frozen=True)
class FeedRequest(InputPartition):
    key: str
    start: str
    end: str


def date_slices(start: str, end: str, days: int) -> list[tuple[str, str]]:
    """Split the inclusive date range ``[start, end]`` into slices of ``days`` days."""
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    out = []
    while lo <= hi:
        top = min(hi, lo + dt.timedelta(days=days - 1))
        out.append((lo.isoformat(), top.isoformat()))
        lo = top + dt.timedelta(days=1)
    return out


def plan_requests(options: dict[str, str]) -> list[FeedRequest]:
    """Requests from ``requests`` (a JSON list of ``[key, start, end]``) or from
    ``keys`` x date slices of ``[start, end]``."""
    if options.get("requests"):
        return [FeedRequest(str(k), str(s), str(e)) for k, s, e in json.loads(options["requests"])]
    keys = [k.strip() for k in options.get("keys", "").split(",") if k.strip()]
    days = int(options.get("slice_days", "31"))
    slices = date_slices(options["start"], options["end"], days)
    return [FeedRequest(k, s, e) for k in keys for s, e in slices]


class FeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = dict(options)
        self.feed = self.options["feed"]
        if self.feed not in RULES:
            raise ValueError(f"unknown feed {self.feed!r}; expected one of {sorted(RULES)}")

    def partitions(self) -> list[FeedRequest]:
        return plan_requests(self.options)

    def _transport(self):
        if self.options.get("replay_dir"):
            return ReplayTransport(self.options["replay_dir"])
        if self.options.get("url"):
            return HttpTransport(self.options["url"], float(self.options.get("timeout", "60")))
        raise ValueError("set either option 'url' or option 'replay_dir'")

    def read(self, partition: FeedRequest):
        transport = self._transport()
        rule = RULES[self.feed]

        def fetch(offset: int, length: int) -> tuple[int, str]:
            return transport(self.feed, partition.key, partition.start, partition.end, offset, length)

        for offset, status, body in page_through(rule, fetch):
            fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            yield (self.feed, partition.key, partition.start, partition.end, offset, status, fetched, body)


class FeedDataSource(DataSource):
    """``spark.read.format("gridfeed")``: pages of one feed, one partition per request."""

    @classmethod
    def name(cls) -> str:
        return "gridfeed"

    def schema(self) -> str:
        return FEED_SCHEMA

    def reader(self, schema) -> FeedReader:
        return FeedReader(self.options)


PAGE_KEY = ["feed", "request_key", "request_start", "request_end", "page_offset"]


def register_feed_source(spark: SparkSession) -> None:
    """Register the ``gridfeed`` format with the session."""
    from gridlens.session import ship_package

    ship_package(spark)
    spark.dataSource.register(FeedDataSource)


def read_feed(spark: SparkSession, feed: str, **options: str) -> DataFrame:
    """Pages of ``feed``. ``page_id`` is a hash of feed, request and offset: no two
    pages share one, and a page fetched again keeps its own."""
    register_feed_source(spark)
    reader = spark.read.format("gridfeed").option("feed", feed)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().withColumn("page_id", F.xxhash64(*PAGE_KEY))


def land_pages(pages: DataFrame, path: str) -> None:
    """Append fetched pages to the landed page table at ``path``, keyed by
    request and offset, so re-running a fetch adds no page twice.

    A live feed is fetched again by every action on ``pages``; land once with
    this and flatten the landed table rather than the fetch."""
    from gridlens.sources.sinks import append_rows

    append_rows(pages, path, key=PAGE_KEY)
