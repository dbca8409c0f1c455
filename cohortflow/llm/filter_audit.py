"""Show how text filters overlap: what each removes first, again, or alone.

Every document is marked with the filters that it fails.  Only the number of
documents per combination of failures matters from there on, so all orders of
the filters are worked out from a table of a few rows per language.
"""

from __future__ import annotations

import itertools
import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import copied_if_small, stage

# Filters in the order of their bits: too few words, too repetitive, too many
# capitals, markup, and the text of an earlier document.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
# Copies of one text are dealt to shares of about so many rows.
SHARE_ROWS = 100


def own_failures(text: Column, words: Column) -> Column:
    """Bits of the filters that look at one document alone."""
    n_words = F.size(words)
    failed = [
        n_words < 100,
        100 * F.size(F.array_distinct(words)) < 80 * n_words,
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.char_length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(f, 1 << bit).otherwise(0) for bit, f in enumerate(failed)), F.lit(0))


def later_copies(texts: DataFrame) -> DataFrame:
    """Rows of ``texts`` (``doc_id``, ``text``, ``digest`` and others) whose
    text a row with a smaller ``doc_id`` has too.

    Only texts whose digest repeats are compared, each with one row per
    different text.  That row goes to every share of a large group of copies,
    so that no task meets the whole group.
    """
    repeated = texts.groupBy("digest").agg(F.count("*").alias("copies")).where("copies > 1")
    repeated = copied_if_small(stage(repeated, "repeated-texts"))
    shares = F.ceil(F.col("copies") / SHARE_ROWS)
    suspects = texts.join(repeated, "digest").withColumn("share", F.pmod(F.xxhash64("doc_id"), shares))
    first = suspects.groupBy("digest", "text").agg(F.min("doc_id").alias("first_id"), F.max(shares).alias("shares"))
    first = first.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
    one, other = suspects.alias("one"), first.alias("other")
    same = [F.col(f"one.{c}") == F.col(f"other.{c}") for c in ("digest", "share", "text")]
    return one.join(other, [*same, F.col("other.first_id") < F.col("one.doc_id")], "left_semi")


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` and combination of ``failed`` filters: ``n``, and
    how many of them are labelled ``good`` and ``toxic``."""
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
    texts = texts.withColumn("digest", F.xxhash64("text"))
    words = F.filter(F.split("text", "[ \\t-\\r]+"), lambda w: w != "")
    alone = texts.withColumn("words", words).withColumn("failed", own_failures(F.col("text"), F.col("words")))
    key = ["doc_id", "digest", "part"]
    marks = alone.select(*key, "failed", F.lit(1).alias("n")).union(
        later_copies(texts).select(*key, F.lit(COPY), F.lit(0))
    )
    rows = marks.groupBy(*key).agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n"))
    known = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic")
    )
    counts = (F.coalesce(F.sum(F.col("n") * F.col(c)), F.lit(0)).alias(c) for c in ("good", "toxic"))
    return rows.join(known, "doc_id", "left").groupBy("part", "failed").agg(F.sum("n").alias("n"), *counts)


def filter_orders() -> Column:
    """Every step of every order of the filters: the order, the step from 1,
    the bit of its filter, and the bits of the filters before it."""
    bits = {name: 1 << i for i, name in enumerate(FILTERS)}
    steps = [
        {"filter_order": "".join(order), "step": i + 1, "own": bits[name], "earlier": sum(bits[b] for b in order[:i])}
        for order in itertools.permutations(FILTERS)
        for i, name in enumerate(order)
    ]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,own:int,earlier:int>>")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order in which the five can
    be applied, one row per language, order and step.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``.  Of the documents of a ``part`` (a language;
    null counts as empty), ``kept`` are left after the step, ``removed`` go at
    it, ``redundant`` fail its filter but went earlier, and ``unique_fails``
    fail no other filter.  ``good_lost`` and ``toxic_lost`` are labelled ones
    among the removed.  ``shapley`` is what the filter removes over all orders.

    Null texts are empty.  A row without an id is nobody's copy and has no
    label.  Rows that repeat an id count each, and aren't copies of each
    other.  An empty table gives no rows.
    """
    steps = failures(docs, labels).select("*", F.inline(filter_orders()))
    fails, passed = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("earlier")) == 0

    def total(condition: Column, of: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0)).cast("long")

    rows = steps.groupBy("part", "filter_order", "step", "own").agg(
        total(passed & ~fails).alias("kept"),
        total(passed & fails).alias("removed"),
        total(~passed & fails).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(passed & fails, "good").alias("good_lost"),
        total(passed & fails, "toxic").alias("toxic_lost"),
    )
    share = F.sum("removed").over(Window.partitionBy("part", "own"))
    return rows.withColumn("shapley", share).drop("own")


# The same report for DuckDB, over the tables ``documents`` and ``labels``.
FILTER_AUDIT_SQL = r"""
WITH RECURSIVE texts AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS t FROM documents
),
words AS (
  SELECT *, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS w, doc_id > min(doc_id) OVER (PARTITION BY t) AS again
  FROM texts
),
marks AS (
  SELECT part, doc_id,
    concat(
      CASE WHEN len(w) < 100 THEN 'A' END,
      CASE WHEN 100 * len(list_distinct(w)) < 80 * len(w) THEN 'B' END,
      CASE WHEN 100 * length(regexp_replace(t, '[^A-Z]', '', 'g')) > 10 * length(t) THEN 'C' END,
      CASE WHEN regexp_matches(t, '[#$%&*|]') THEN 'D' END,
      CASE WHEN again THEN 'E' END
    ) AS failed
  FROM words
),
counts AS (
  SELECT part, failed, count(*) AS n, count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS toxic
  FROM marks LEFT JOIN labels USING (doc_id) GROUP BY ALL
),
orders AS (
  SELECT '' AS o
  UNION ALL
  SELECT o || f FROM orders, (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f) WHERE NOT contains(o, f)
),
steps AS (
  SELECT o, CAST(s AS INTEGER) AS step, o[s] AS own, o[1:s - 1] AS earlier FROM orders, range(1, 6) AS r(s)
  WHERE length(o) = 5
),
judged AS (
  SELECT *, contains(failed, own) AS fails, translate(failed, earlier, '') = failed AS here FROM counts, steps
),
report AS (
  SELECT part, o AS filter_order, step, own,
    coalesce(sum(n) FILTER (here AND NOT fails), 0) AS kept, coalesce(sum(n) FILTER (here AND fails), 0) AS removed,
    coalesce(sum(n) FILTER (NOT here AND fails), 0) AS redundant,
    coalesce(sum(n) FILTER (failed = own), 0) AS unique_fails,
    coalesce(sum(good) FILTER (here AND fails), 0) AS good_lost,
    coalesce(sum(toxic) FILTER (here AND fails), 0) AS toxic_lost
  FROM judged GROUP BY ALL
)
SELECT * EXCLUDE (own), sum(removed) OVER (PARTITION BY part, own) AS shapley FROM report
"""
