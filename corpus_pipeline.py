"""Turn a table of raw documents into token ids for training.

Each stage takes what the one before it kept, written as Parquet in the
shared folder, so that a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm import bpe_codec, decontaminate, exact_dedup, quality, simhash
from cohortflow.llm.staging import stage
from cohortflow.sources.tables import table_path


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and toxic documents, as learned from ``labels``."""
    return quality.resample(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return exact_dedup.keep_one_copy(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents whose fingerprints are linked."""
    return simhash.keep_one_near_duplicate(docs, words=3, radius=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold items of ``benchmark``."""
    return decontaminate.remove_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document (little-endian unsigned 32-bit numbers),
    their number and the text that they decode to."""
    coded = docs.select("doc_id", bpe_codec.encode_and_decode(F.col("text")).alias("code"))
    return coded.select("doc_id", bpe_codec.n_tokens(F.col("code.ids")).alias("n_tokens"), "code.ids", "code.decoded")


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
