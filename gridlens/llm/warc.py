"""WARC archives written from pages and read back.

Pages with equal payloads are stored once; the others become revisit records.
Reading does not trust the version line that begins a record, because a payload
may hold the same bytes. Every such place is only a candidate, with the offset
at which its header says the next record starts. Jumping along those pointers
from the start of each file reaches the real records and no others."""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gridlens.llm.tables import store
from gridlens.session import ship_package

MAGIC = "WARC/1.0\r\n"
BREAK = "\r\n\r\n"
PAGE = "urn:page:"


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 of the SHA-1, four characters for every five hex digits."""
    digest = F.sha1(data)
    digits = F.concat(*[F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """One record for every row of ``pages``, uncompressed, in files under ``path``.

    Of equal payloads the row with the largest key is the response and the
    others revisit it. A null payload is an empty one; a null url is left out."""
    payload = F.coalesce(pages[html], F.lit(""))
    rows = pages.select(pages[key].alias("key"), pages[url].alias("url"), payload.alias("payload"), base32_sha1(payload).alias("digest"))
    copies = store(rows.groupBy("digest").agg(F.max("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "warc-copies")
    revisit = F.col("first") != F.col("key")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + BREAK), F.when(revisit, "").otherwise(F.col("payload")))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    header = F.concat(
        F.lit(MAGIC), _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", F.concat(F.lit(f"<{PAGE}"), F.col("key").cast("string"), F.lit(">"))), _line("WARC-Date", F.lit(now)),
        F.coalesce(_line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")), F.lit("")),
        F.when(revisit, F.concat(_line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
                                 _line("WARC-Refers-To", F.concat(F.lit(f"<{PAGE}"), F.col("first").cast("string"), F.lit(">"))))).otherwise(""),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _line("X-Payload-Length", F.octet_length("payload").cast("string")),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", F.octet_length("http").cast("string")), F.lit("\r\n"))
    records = rows.join(copies, "digest", "left").withColumn("http", http).select(F.concat(header, "http", F.lit("\r\n\r")).alias("value"))
    records.write.option("lineSep", "\n").text(path)  # the separator ends the record's closing blank lines


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What stands between the version lines of the files, with its place."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("number"), F.octet_length("value").cast("long").alias("length"), "value")


def _field(header: Column, name: str, pattern: str = r"([^\r\n]*)") -> Column:
    found = F.regexp_extract(header, rf"(?im)^{name}:[ \t]*{pattern}", 1)
    return F.when(found != "", found)


def _in_order(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The pieces of one file in order, and the offsets of their version lines."""
    table = table.sort_by([("block", "ascending"), ("number", "ascending")])
    ends = np.cumsum(table.column("length").to_numpy() + len(MAGIC))
    return table, np.concatenate([[-len(MAGIC)], ends[:-1] - len(MAGIC)])


def reachable(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Which of the sorted candidates the chain from offset 0 reaches, in a
    logarithmic number of jumps that double in length."""
    n = len(offsets)
    at = np.minimum(np.searchsorted(offsets, successors), n - 1)
    jump = np.append(np.where(offsets[at] == successors, at, n), n)
    reached = np.append(offsets == 0, False)
    while True:
        more = reached.copy()
        more[jump[np.flatnonzero(reached)]] = True
        more[n] = False
        if (jump == jump[jump]).all() and (more == reached).all():
            return reached[:n]
        reached, jump = more, jump[jump]


def _reached(table: pa.Table) -> pa.Table:
    """The real records among the pieces of one file."""
    table, offsets = _in_order(table)
    said = table.column("said").to_numpy()
    successors = np.where(said > 0, offsets + len(MAGIC) + said, -2 * len(MAGIC))
    table = table.append_column("offset", pa.array(offsets)).append_column("successor", pa.array(successors))
    return table.filter(pa.array(reachable(offsets, successors))).select(_RECORD)


_RECORD = ["file", "offset", "successor", "id", "record_type", "refers_to", "payload_bytes", "payload_digest", "whole"]
_RECORD_SCHEMA = ("file string, offset long, successor long, id string, record_type string, refers_to string, "
                  "payload_bytes long, payload_digest string, whole boolean")


def _described(pieces: DataFrame) -> DataFrame:
    """``pieces`` with what their headers say and, where the whole record is
    there, its payload's size and digest. ``said`` is the length from the
    version line to the next record, 0 without a header that tells it."""
    header = F.substring_index("value", BREAK, 1)
    length = _field(F.col("header"), "Content-Length", r"([0-9]{1,18})[ \t]*\r?$").cast("long")
    heads = F.when(_field(F.col("header"), "Content-Type").startswith("application/http"), 2).otherwise(1)
    before = F.octet_length(F.when(heads == 2, F.substring_index("value", BREAK, 2)).otherwise(F.col("header"))) + len(BREAK)
    payload = F.substring(F.col("value").cast("binary"), before + 1, F.col("said").cast("int") - before - len(BREAK))
    revisit = F.col("record_type") == "revisit"
    return (
        pieces.withColumn("header", header)
        .withColumn("said", F.coalesce(F.octet_length("header") + length + 2 * len(BREAK), F.lit(0)))
        .withColumn("record_type", _field(F.col("header"), "WARC-Type"))
        .withColumn("id", _field(F.col("header"), "WARC-Record-ID", "<([^>]*)>"))
        .withColumn("refers_to", _field(F.col("header"), "WARC-Refers-To", "<([^>]*)>"))
        .withColumn("whole", revisit | (F.octet_length("value") >= F.col("said")))
        .withColumn("payload", F.when(F.col("whole") & ~revisit & (F.col("said") > 0), payload))
        .withColumn("payload_bytes", F.when(revisit, _field(F.col("header"), "X-Payload-Length").cast("long")).otherwise(F.octet_length("payload")))
        .withColumn("payload_digest", F.when(revisit, _field(F.col("header"), "WARC-Payload-Digest", "sha1:([A-Z2-7]*)")).otherwise(base32_sha1(F.col("payload"))))
        .drop("value", "header", "payload")
    )


def _rejoined(spark: SparkSession, path: str, cut: DataFrame) -> DataFrame:
    """The records in ``cut``, whose payloads hold version lines, from all their pieces."""
    in_file = W.partitionBy("file").orderBy("block", "number")
    pieces = _pieces(spark, path).join(cut.select("file").distinct(), "file", "left_semi").withColumn(
        "offset", F.coalesce(F.sum(F.col("length") + len(MAGIC)).over(in_file.rowsBetween(W.unboundedPreceding, -1)), F.lit(0)) - len(MAGIC))
    starts = cut.select("file", "offset", F.struct("offset", "successor").alias("start"))
    owned = pieces.join(starts, ["file", "offset"], "left").withColumn("start", F.last("start", True).over(W.partitionBy("file").orderBy("offset")))
    parts = F.sort_array(F.collect_list(F.struct(owned["offset"], "value")))
    whole = owned.where("offset < start.successor").groupBy("file", "start").agg(
        F.array_join(F.transform(parts, lambda p: p["value"]), MAGIC).alias("value"))
    return _described(whole).select("file", F.col("start.offset"), F.col("start.successor"), *_RECORD[3:])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record: ``id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``. Sizes and digests of responses are those
    of the payload as read, those of revisits what their headers say. Records
    behind a damaged boundary cannot be reached and have no row."""
    ship_package(spark)
    described = _described(_pieces(spark, path))
    records = store(described.groupBy("file").applyInArrow(_reached, _RECORD_SCHEMA), "warc-records")
    cut = records.where("not whole")
    if not cut.isEmpty():
        records = records.where("whole").union(_rejoined(spark, path, cut))
    return records.drop("file", "offset", "successor", "whole")
