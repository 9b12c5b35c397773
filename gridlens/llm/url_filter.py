"""Allowing and blocking urls, with decisions that reach their aliases.

A page under one address often redirects to another or names another as its
canonical one. Such links join addresses to components over the whole crawl. A
block by rule anywhere in a component holds for all its addresses, unless a
rule allows one of them; what a rule says of an address itself comes first."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.components import connected_components
from gridlens.llm.tables import store

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


class Rule(NamedTuple):
    """``allow`` or ``block`` for a host, its subdomains and the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) and path of a url; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.regexp_extract(url, parts, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def address(url: Column) -> Column:
    """What is the same page on every server: no scheme, fragment or tracking
    parameter, and no slash at the end."""
    host, path = host_and_path(url)
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), r"(?<![^&])utm_[^&]*(&|$)", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(path, "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def _absolute(link: Column, url: Column) -> Column:
    """A link as found on the page at ``url``, as a full url."""
    link = F.regexp_replace(link, "&amp;", "&")
    scheme, site = F.regexp_extract(url, r"^([^:/?#]*:)//", 1), F.regexp_extract(url, r"^([^/?#]*//[^/?#]*)", 1)
    folder = F.regexp_extract(url, r"^([^/?#]*//[^?#]*/)", 1)
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link).when(link.startswith("//"), F.concat(scheme, link))
            .when(link.startswith("/"), F.concat(site, link))
            .otherwise(F.concat(F.when(folder.rlike("//.*/"), folder).otherwise(F.concat(site, F.lit("/"))), link)))


def aliases(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Edges (a, b) between addresses: from pages to where they redirect and to
    what they call canonical."""
    links = F.filter(F.array(*[F.regexp_extract(html, p, 1) for p in (CANONICAL, REFRESH)]), lambda x: x != "")
    found = pages.select(F.col(url).alias("url"), F.explode(links).alias("link"))
    return found.select(address(F.col("url")).alias("a"), address(_absolute(F.col("link"), F.col("url"))).alias("b")).where("a <> b")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` (or null) and ``verdict`` of every page.

    Pages that no rule and no alias decides are allowed; so are those whose
    url is null or has no ``://``. Repeated rows each keep their row."""
    pages = pages.select(pages[key].alias("key"), pages[url].alias("url"), pages[html].alias("html"))
    groups = store(connected_components(aliases(pages)), "url-groups")
    host, path = host_and_path(F.concat(F.lit("://"), F.col("node")))
    # an address has lost its last slash, which a rule for the folder itself ends with;
    # with the slash, all rules for either form fit, and the longest decides
    says = matching_rule(host, F.concat(path, F.lit("/")), rules)["verdict"]
    blocked = store(groups.withColumn("says", says).groupBy("component").agg(
        F.bool_or(F.col("says") == "block").alias("block"), F.bool_or(F.col("says") == "allow").alias("allow")
    ).where("block and not coalesce(allow, false)").select("component"), "url-blocked")
    bad = groups.join(blocked, "component").select(F.col("node").alias("address"), F.lit("block").alias("inherited"))
    host, path = host_and_path(F.col("url"))
    split = pages.select("key", host.alias("host"), path.alias("path"), address(F.col("url")).alias("address"))
    ruled = split.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    return ruled.join(store(bad, "url-inherited"), "address", "left").select(
        F.col("key").alias(key), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "inherited", F.lit("allow")).alias("verdict"))
