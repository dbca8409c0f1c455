"""The corpus operators, applied to whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from . import (
    bpe_codec,
    credentials,
    decontaminate,
    exact_dedup,
    filter_audit,
    language_model,
    line_dedup,
    personal_data,
    quality,
    simhash,
    source_audit,
    spans,
    token_counts,
    url_filter,
)

# Longest text, in tokens, that fits a training sequence.
TOKEN_LIMIT = 2048


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat elsewhere in the corpus:
    ``doc_id``, ``text``, ``n_dropped``."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def run_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every page by the standard rules: ``page_id``,
    ``host``, ``path``, ``rule``, ``verdict``."""
    pages = _read(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, url_filter.rule_table(spark, url_filter.RULES)).drop("url")


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by form, a digest of the spans of
    known form, and all spans as text."""
    found = credentials.secret_spans(F.col("text")).alias("found")
    docs = _read(spark, data_dir, "documents").select("doc_id", found)
    return docs.select(
        "doc_id",
        *(spans.count_of(F.col("found"), kind).alias(f"n_{kind}") for kind in credentials.FORMS),
        F.sha2(spans.spans_text(spans.of_kinds(F.col("found"), credentials.FORMS)), 256).alias("base_sha256"),
        spans.spans_text(F.col("found")).alias("spans"),
    )


def run_personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, reported as in ``run_secret_scan``."""
    found = personal_data.personal_spans(F.col("text")).alias("found")
    docs = _read(spark, data_dir, "documents").select("doc_id", found)
    return docs.select(
        "doc_id",
        *(spans.count_of(F.col("found"), kind).alias(f"n_{kind}") for kind in personal_data.FORMS),
        F.sha2(spans.spans_text(spans.of_kinds(F.col("found"), personal_data.FORMS)), 256).alias("base_sha256"),
        spans.spans_text(F.col("found")).alias("spans"),
    )


def run_simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, up to
    three bits apart."""
    return simhash.near_duplicates(_read(spark, data_dir, "documents"), words=3, radius=3)


def run_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and their decoded text, as digests."""
    docs = _read(spark, data_dir, "documents").select("doc_id", bpe_codec.encode_and_decode(F.col("text")).alias("code"))
    return docs.select(
        "doc_id",
        bpe_codec.n_tokens(F.col("code.ids")).alias("n_tokens"),
        F.sha2("code.ids", 256).alias("ids_sha256"),
        F.sha2("code.decoded", 256).alias("decoded_sha256"),
    )


def run_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of identical texts of every document, and which row stays."""
    return exact_dedup.exact_groups(_read(spark, data_dir, "documents"))


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is too long
    for one training sequence."""
    docs = _read(spark, data_dir, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(F.col("text")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, nearly or exactly, one row per pair."""
    return decontaminate.find_leaks(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def run_quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents kept as good text: ``doc_id``, ``lang``, ``source``, ``n_chars``."""
    docs, labels = (_read(spark, data_dir, name) for name in ("documents", "labels"))
    return quality.resample(docs, labels).select("doc_id", "lang", "source", "n_chars")


def run_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in every order, by language."""
    return filter_audit.audit_filters(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))


def run_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ, and by which terms."""
    return source_audit.audit_sources(_read(spark, data_dir, "documents"))


def run_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document.  Of each seven ids, by their
    checksum, one is held out: the model doesn't learn from it."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    scores = language_model.score_texts(_read(spark, data_dir, "documents"), part != 2)
    return scores.select("doc_id", (part == 2).alias("held_out"), *scores.columns[1:])
