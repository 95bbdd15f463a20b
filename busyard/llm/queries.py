"""The corpus operators applied to a folder of corpus tables.

Every function takes the session and a folder with one Parquet table per name
(``documents``, ``pages``, ``labels``, ``benchmark``) and returns one result
row per document or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busyard.llm import (
    decontamination,
    mixing,
    personal_data,
    quality_rules,
    repeated_bytes,
    repeated_words,
    sharding,
    simhash,
    site_quality,
    url_filter,
    warc,
)
from busyard.llm.tables import saved
from busyard.session import scratch_path

URL_RULES = [
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"),
]
#: Words in host names that mark a page as spam, gambling, adult content or tracking.
BAD_HOST_WORDS = ["adult", "ads", "bets", "casino", "gambling", "pills", "porn", "spam", "viagra", "xxx"]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def trusted_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return _table(spark, tables_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts, repetition and closeness to the trusted documents, with the verdict."""
    verdicts = quality_rules.quality_rules(_table(spark, tables_dir, "documents"), trusted_ids(spark, tables_dir))
    return verdicts.select("doc_id", "verdict.*")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats ten-word phrases of the benchmark."""
    found = decontamination.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from each document when sources weigh 1, 2, 3, 1, ... in name order."""
    return mixing.mix(_table(spark, tables_dir, "documents"), F.col("place") % 3 + 1)


def curve_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty shards of equally many documents along language, source and length."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    shards = sharding.hilbert_shards(rows, ["lang", "source", "size"], ["text_crc32", "doc_id"], 40)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    groups = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def texts_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 100-byte strings that stand earlier."""
    left = repeated_bytes.remove_repeated_bytes(_table(spark, tables_dir, "documents")).select("doc_id", "left.*")
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.col("sha256").alias("kept_sha256"))


def texts_without_repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 13-word passages of earlier documents."""
    left = repeated_words.remove_repeated_words(_table(spark, tables_dir, "documents")).select("doc_id", "left.*")
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_site_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document by its text, its source and its language there."""
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    labels = _table(spark, tables_dir, "labels").select("doc_id", good.cast("int").alias("good"))
    return site_quality.classify_by_site(_table(spark, tables_dir, "documents"), labels, F.col("source"), F.col("lang"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds addresses, card and phone numbers, and secrets."""
    found = personal_data.personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == personal_data.KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in personal_data.PATTERNS),
        F.sha2(personal_data.listed(F.col("base")), 256).alias("base_sha256"), personal_data.listed(F.col("found")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page by the URL rules, else by its path template.

    Pages that a block rule fits or whose host names a bad business count as
    bad; other pages that an allow rule fits count as good.
    """
    spam = F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, BAD_HOST_WORDS)))
    bad = F.when(spam | (F.col("rule.verdict") == "block"), 1).when(F.col("rule.verdict") == "allow", 0)
    judged = url_filter.filter_urls(_table(spark, tables_dir, "pages"), URL_RULES, bad)
    return judged.select("page_id", "host", "path", "rule", "verdict", "template", "bad_share")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files, and list the captures that the archives hold."""
    path = scratch_path(spark, "page-archive")
    pages = _table(spark, tables_dir, "pages").select(F.col("page_id").alias("capture_id"), "url", F.col("html").alias("payload"))
    warc.write_captures(pages, path, date="2024-01-01T00:00:00Z")
    records = saved(warc.read_records(spark, path).drop("payload"), "warc-records")
    captures = warc.assemble_captures(records)
    page = lambda record: warc.capture_id(F.col(record)).cast("long")
    return captures.select(
        page("capture.record_id").alias("page_id"), "capture.payload_bytes", "capture.payload_digest",
        F.col("capture.type").alias("record_type"), page("capture.refers_to").alias("refers_to"),
    )
