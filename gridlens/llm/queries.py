"""The operators applied to whole tables under a root folder, one result each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import bpe, decontaminate, exact_dedup, quality, secrets, sharding, simhash, substring_dedup, token_counts, url_filter, warc
from gridlens.llm.pretokens import vocabulary_path
from gridlens.llm.tables import read
from gridlens.session import scratch_path

URL_RULES = (
    url_filter.Rule("allow", "com"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under the unigram model of the public vocabulary."""
    return token_counts.count_tokens(read(spark, root, "documents"), vocabulary_path())


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each crawled page may be used, by the url rules and its aliases."""
    return url_filter.judge_urls(read(spark, root, "pages"), URL_RULES)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of near-equal bytes. They are cut anew for another count,
    so no shard is known in advance for one more (``grown_shard`` is null)."""
    placed = sharding.assign_shards(read(spark, root, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    encoded = bpe.encode(read(spark, root, "documents"), vocabulary_path(), ["doc_id"])
    return bpe.decode(encoded, vocabulary_path(), ["doc_id"]).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return simhash.near_duplicates(read(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials found in every document. A source is taken for an owner, and
    its documents in one language for a repository."""
    docs = read(spark, root, "documents")
    docs = docs.select("doc_id", "text", F.col("source").alias("owner"), F.to_json(F.struct("source", "lang")).alias("repository"))
    found = secrets.find_secrets(docs, ["doc_id"])
    base = F.filter("spans", lambda s: s["kind"] != "bare")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    live = F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live")
    return found.select("doc_id", *map(count, secrets.KINDS[:3]), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), live)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain passages of benchmark items."""
    return decontaminate.benchmark_overlaps(read(spark, root, "documents"), read(spark, root, "benchmark"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document, the rules it breaks and whether it is kept.
    ``base_failed``: under 50 words, or over half of them in repeated windows."""
    judged = quality.judge(read(spark, root, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                         (F.col("kept") & ~failed).alias("kept"), "failed_rules", "n_stop_words", "n_lines")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages to WARC files in the shared scratch folder and reads them back."""
    path = scratch_path(spark, "page-archive")
    warc.write_archives(read(spark, root, "pages"), path)

    def number(urn: str) -> Column:
        return F.substring_index(urn, ":", -1).cast("long")

    return warc.read_archives(spark, path).select(
        number("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document in passages that occurred earlier, and a digest of the others."""
    found = substring_dedup.remove_repeats(read(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and which copy stays."""
    return exact_dedup.exact_duplicates(read(spark, root, "documents"))
