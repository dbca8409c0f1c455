"""Allow and block pages by rules on their host and path.

A rule names a host and the beginning of a path.  It fits that host and its
subdomains, and every path that starts with the rule's.  The longest fitting
rule decides; without one the default verdict holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# (host, path, verdict)
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or the
    end, with A-Z in lower case; empty for a null url or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules) -> DataFrame:
    """Rules as a table with the columns ``rule_host``, ``rule_path`` and ``rule_verdict``."""
    return spark.createDataFrame(rules, "rule_host string, rule_path string, rule_verdict string")


def _shapes(known: DataFrame) -> list[tuple[int, int]]:
    """The distinct pairs of host labels and path characters in the rules."""
    return sorted((r.labels, r.chars) for r in known.select("labels", "chars").distinct().collect())


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``.

    Each distinct url is expanded into its host suffixes combined with its
    path prefixes, only of the lengths that rules have.  An equi-join on the
    first four bytes of an expression's SHA-256 finds possible rules; the
    whole digest confirms them.  Of the rules that fit, the longest wins; of
    equal rules with both verdicts, ``block``.

    Null urls and urls without ``://`` have an empty host and path and get the
    default verdict.  Columns of ``urls`` that are named like an added one are
    replaced.
    """
    names = ["host", "path", "rule", "verdict"]
    rows = urls.drop(*(c for c in names if c != url)).withColumn("_url", F.col(url))
    digest = F.sha2(F.concat("rule_host", F.lit("\n"), "rule_path"), 256)
    known = rules.where("rule_host is not null and rule_path is not null").select(
        F.substring(digest, 1, 8).alias("short"),
        digest.alias("digest"),
        F.concat("rule_host", "rule_path").alias("rule"),
        "rule_verdict",
        F.size(F.split("rule_host", r"\.")).alias("labels"),
        F.length("rule_path").alias("chars"),
    )
    shapes = F.array(
        *(F.struct(F.lit(n).alias("labels"), F.lit(c).alias("chars")) for n, c in _shapes(known)),
    ).cast("array<struct<labels:int,chars:int>>")
    distinct = rows.where("_url is not null").select("_url").distinct()
    parts = distinct.select("_url", F.split(url_host(F.col("_url")), r"\.").alias("host"), url_path(F.col("_url")).alias("path"))
    shaped = parts.select("*", F.inline(shapes))
    fitting = shaped.where("labels <= size(host) and chars <= length(path)")
    expression = F.concat(
        F.array_join(F.slice("host", F.size("host") - F.col("labels") + 1, F.col("labels")), "."),
        F.lit("\n"),
        F.col("path").substr(F.lit(1), F.col("chars")),
    )
    hashed = fitting.select("_url", F.sha2(expression, 256).alias("found"))
    hits = hashed.withColumn("short", F.substring("found", 1, 8)).join(known, "short").where("found = digest")
    order = F.struct(F.length("rule"), F.col("rule_verdict") == "block", "rule", "rule_verdict")
    best = hits.groupBy("_url").agg(F.max(order).alias("best"))
    best = best.select("_url", F.col("best.rule").alias("rule"), F.col("best.rule_verdict").alias("_verdict"))
    out = rows.join(best, "_url", "left")
    kept = [F.col(c) for c in rows.columns if c != "_url"]
    return out.select(
        *kept,
        url_host(F.col("_url")).alias("host"),
        url_path(F.col("_url")).alias("path"),
        "rule",
        F.coalesce("_verdict", F.lit(default)).alias("verdict"),
    )
