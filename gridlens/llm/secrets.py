"""Credentials in texts, judged by who else has them.

Every candidate value is counted over the whole corpus: in how many
repositories and with how many owners it occurs. What many owners copied is an
example from some manual; what only one has may be live, if it looks random or
its form or context tells what it is."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.tables import store
from gridlens.session import ship_package

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "bare")
EXAMPLE_OWNERS = 3

_assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_words = ("password", "passwd", "secret", "token", "apikey", "api_key")
_long_run = re.compile(r"[A-Za-z0-9]{16}")
_access = re.compile(r"AKIA[A-Z0-9]{14,}")
_hex = re.compile(r"[0-9a-f]{16,}")
#: Occurs in every text with a candidate, in the syntax of Spark's patterns.
SUSPECT = r"(?i:passw|secret|token|api_?key)|AKIA[A-Z0-9]{14}|[0-9a-f]{16}|[A-Za-z0-9]{24}"
_bare = re.compile(r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])(?=[a-z0-9]*[A-Z])(?=[A-Z0-9]*[a-z])[A-Za-z0-9]{24,}")
_placeholder = re.compile(r"example|placeholder|redacted|change[_-]?me|^your[_-]?(?:access|api|key|pass|secret|token)", re.I)
_called = re.compile(r"""\(|\[["']""")


def candidates(text: str | None) -> list[tuple[int, int, int, str]]:
    """(start, number of the kind, end, value) of all candidates, in order.

    ``bare`` ones have no telling context: long runs that mix cases and
    digits, outside the other kinds' spans."""
    text = text or ""
    found = []
    lower = text.lower()
    if any(w in lower for w in _words):
        found += [(m.start(), 0, m.end(), m[2]) for m in _assign.finditer(text) if len(m[2]) >= 12]
    if _long_run.search(text):
        found += [(m.start(), kind, m.end(), m[0]) for kind, p in ((1, _access), (2, _hex)) for m in p.finditer(text)]
        taken = list(found)
        found += [(m.start(), 3, m.end(), m[0]) for m in _bare.finditer(text) if all(m.end() <= a or m.start() >= b for a, _, b, _ in taken)]
    return sorted(found)


def _looks_random(value: str) -> bool:
    return len(set(value)) >= 8 and any(c.isdigit() for c in value) and any(c.isalpha() for c in value)


def _may_be_live(text: str, kind: int, end: int, value: str) -> bool:
    """Whether a value looks random or, after a telling word or with the form of
    an access key, is neither an evident placeholder nor code that is called or
    looked up, as in ``password = os.environ.get("PW")``."""
    if _looks_random(value):
        return True
    if KINDS[kind] not in ("assign", "access") or len(set(value.lower())) < 5 or _placeholder.search(value):
        return False
    quoted = text[end - len(value) - 1] in "\"'" if end > len(value) else False
    return quoted or not _called.match(text, end)


def find_secrets(docs: DataFrame, keys: list[str], text: str = "text", owner: str = "owner", repository: str = "repository") -> DataFrame:
    """``keys``, ``text_digest`` and ``spans`` of every row.

    A span has its kind, start and end (code points, end exclusive), the
    numbers of ``owners`` and ``repositories`` that have its value, and whether
    it is ``live``: with fewer than EXAMPLE_OWNERS owners, and random-looking
    unless a telling word or the form of an access key shows what it is.
    Bare candidates are spans only if live. Values leave the tasks as hashes
    only. Null and empty texts have no spans, a null owner or repository counts
    as one of its own, and repeated rows each keep their row."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"start": a, "kind": k, "end": b, "value": hashlib.sha256(v.encode()).digest(), "plausible": _may_be_live(text, k, b, v)}
                      for a, k, b, v in candidates(text)] for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, spans)], [*batch.schema.names[1:], "found"])

    spans = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.binary()), ("plausible", pa.bool_())]))
    kept = docs.select(docs[text].alias("text"), F.md5(docs[text]).alias("digest"), *[docs[k].alias(f"key{i}") for i, k in enumerate(keys)],
                       docs[owner].cast("string").alias("owner"), docs[repository].cast("string").alias("repository"))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.drop("text").schema)
    rows = store(kept.mapInArrow(run, fields + ", found array<struct<start:int,kind:int,end:int,value:binary,plausible:boolean>>")
                 .withColumn("row", F.monotonically_increasing_id()), "secret-rows")
    each = rows.select("row", "owner", "repository", F.inline("found"))
    by_owner = each.select("value", "owner", "repository").distinct().groupBy("value", "owner").agg(F.count("*").alias("n"))
    spread = store(by_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories")), "secret-spread")
    judged = each.join(spread, "value").withColumn("live", F.col("plausible") & (F.col("owners") < EXAMPLE_OWNERS))
    span = F.struct("start", "kind", "end", "owners", "repositories", "live")
    by_row = judged.where(f"live or kind < {KINDS.index('bare')}").groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    names = F.array(*map(F.lit, KINDS))
    named = F.transform(F.coalesce("spans", F.array()), lambda s: F.struct(
        F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        s["owners"].alias("owners"), s["repositories"].alias("repositories"), s["live"].alias("live")))
    return rows.join(by_row, "row", "left").select(
        *[F.col(f"key{i}").alias(k) for i, k in enumerate(keys)], F.col("digest").alias("text_digest"), named.alias("spans"))


def redact(docs: DataFrame, text: str = "text", owner: str = "owner", repository: str = "repository", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every live secret replaced by ``mark``; other texts, widely
    copied examples among them, stay as they are.

    Only texts that can hold a candidate meet the findings in a join; the bulk
    of the corpus is never shuffled."""
    suspect = F.coalesce(docs[text].rlike(SUSPECT), F.lit(False))
    docs, others = docs.where(suspect), docs.where(~suspect)
    found = find_secrets(docs, [], text, owner, repository)
    live = F.filter("spans", lambda s: s["live"])
    # spans that overlap become one; the last comes first, so that earlier places stay right
    merged = F.aggregate(live, F.array().cast("array<struct<start:int,end:int>>"), lambda done, s: F.when(
        (F.size(done) > 0) & (F.get(done, F.lit(0))["end"] > s["start"]),
        F.concat(F.array(F.struct(F.get(done, F.lit(0))["start"].alias("start"), F.greatest(F.get(done, F.lit(0))["end"], s["end"]).alias("end"))),
                 F.slice(done, 2, F.greatest(F.size(done), F.lit(1))))
    ).otherwise(F.concat(F.array(F.struct(s["start"].alias("start"), s["end"].alias("end"))), done)))
    cuts = store(found.where(F.size(live) > 0).select("text_digest", merged.alias("cuts")).dropDuplicates(["text_digest"]), "secret-cuts")
    clean = F.aggregate("cuts", docs[text], lambda t, s: F.overlay(t, F.lit(mark), s["start"] + 1, s["end"] - s["start"]))
    joined = docs.join(cuts, F.md5(docs[text]) == cuts["text_digest"], "left")
    return joined.select(*[F.when(F.col("cuts").isNull(), docs[c]).otherwise(clean).alias(c) if c == text else docs[c] for c in docs.columns]).union(others)
