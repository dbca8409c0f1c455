"""Find identical documents by comparing the chunks that they are made of."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import copied_if_small, row_key, stage, without

# A chunk ends at the first line break or end of a sentence after 512
# characters, and at 4,096 characters without one.  The cut depends on the
# text alone, so equal texts have equal chunks.
CHUNK = r"(?s).{512,4095}?[\n.!?。]|.{1,4096}"


def recipe(text: Column) -> Column:
    """The ordered identifiers of a text's chunks: their SHA-256 digests, which
    stand for the content.  An empty text has an empty recipe."""
    chunks = F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))
    return F.transform(chunks, lambda c: F.unhex(F.sha2(c, 256)))


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose texts are identical; the largest id stays.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``.

    Every document is reduced to its recipe where it is read, so that texts
    never move; documents are equal if their ordered recipes are, and the
    digest of the whole text confirms it.  Null texts count as empty and are
    equal to each other.  Of rows that also share the largest id, all are
    ``kept``; a null id counts as smaller than any other.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), recipe(whole).alias("recipe"), F.sha2(whole, 256).alias("text_sha256"))
    groups = rows.groupBy("recipe", "text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return rows.join(groups, ["recipe", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def keep_one_copy(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of identical texts: the one with the
    largest id, or any of several rows that share it."""
    key = row_key(docs, doc_id, text)
    groups = stage(exact_groups(docs.select(key.alias("doc_id"), F.col(text).alias("text"))), "copies")
    kept = without(docs, key, groups.where("not kept").select("doc_id"))
    repeated = groups.where("kept").groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("key"))
    repeated = copied_if_small(stage(repeated, "repeated-rows"))
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated, key == repeated["key"], "left_semi").dropDuplicates([doc_id, text])
    return kept.join(repeated, key == repeated["key"], "left_anti").union(again)
