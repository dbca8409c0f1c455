"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node it reaches.

    ``edges`` has two columns of one orderable type; the result has ``node``
    and ``component``.  Union-find by alternating stars: every node hangs its
    larger neighbours on the smallest one, then its smaller neighbours, until
    each component is one star.  Rounds grow with the logarithm of the
    longest path.  A node with very many neighbours only meets a minimum,
    which combines before the shuffle, and joins that split hot keys.
    """
    one, other = (F.col(c) for c in edges.columns)
    links = edges.select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low"))
    links = stage(links.where("high > low").distinct(), "links")
    before = None
    while (now := _summary(links)) != before:
        before = now
        links = stage(_small_star(_large_star(links)), "links")
    centres = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(centres)


def _summary(links: DataFrame) -> tuple:
    code = F.xxhash64("high", "low")
    return tuple(links.agg(F.count("*"), F.bit_xor(code), F.sum(F.shiftright(code, 32))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest of it and its neighbours."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("next")).union(
        links.select("low", "high")
    )
    least = both.groupBy("node").agg(F.min("next").alias("least"))
    least = least.select("node", F.least("node", "least").alias("low"))
    return both.where("next > node").join(least, "node").select(F.col("next").alias("high"), "low").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    hung = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), "least")
    return hung.union(least).distinct().withColumnRenamed("least", "low")
