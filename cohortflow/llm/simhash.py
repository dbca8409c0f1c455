"""Near-duplicate documents by SimHash fingerprints and a pivot table."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .staging import row_key, stage, without

BITS = 64
# Seed of the pivots, and how many there are.
PIVOT_SEED = 20
PIVOTS = 12
# Equal blocks of bits that two fingerprints are looked up by.
SHARED = 3


def text_fingerprint(text: str, words: int = 3) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number.

    A-Z are lower-cased, words are split at ASCII white space and every
    shingle is hashed with XXH64 (seed 42), repeats included.  A bit is set if
    more than half of the hashes have it.  A text of fewer words is one
    shingle; one without words gives zero.
    """
    parts = text.encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = [0, *ends[:-1].tolist()]
    stops = (ends[words - 1 :] - 1).tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in zip(starts, stops, strict=False)], dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """``text_fingerprint`` of a text column; null counts as empty."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t or "", words) for t in texts], dtype="int64")

    return fingerprints(text)


def _pivots() -> list[int]:
    return np.random.default_rng(PIVOT_SEED).integers(-(2**63), 2**63 - 1, PIVOTS).tolist()


def _signed(bits: int) -> int:
    """The 64-bit number with these bits."""
    return (bits + 2**63) % 2**64 - 2**63


def linked_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Pairs of distinct ``fingerprint`` values that differ in at most ``radius`` bits.

    The pivot table holds each fingerprint's Hamming distances to fixed
    reference fingerprints.  Those of two linked fingerprints differ by at
    most ``radius`` in every coordinate, so a pair is discarded by the largest
    difference, and only then compared bit by bit.

    Fingerprints meet if ``SHARED`` blocks of bits are equal, out of ``SHARED +
    radius``: linked ones differ in at most ``radius`` blocks.  With half of
    the bits in a key, few others meet, however many fingerprints there are.
    A pair counts at the first blocks that it shares alone.
    """
    near = [F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(p))).cast("byte").alias(f"d{i}") for i, p in enumerate(_pivots())]
    edges = np.linspace(0, BITS, SHARED + radius + 1).astype(int).tolist()
    masks = [_signed((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:], strict=False)]
    keys = [
        F.struct(
            F.lit(sum(1 << b for b in chosen)).alias("blocks"),
            F.lit((2 << chosen[-1]) - 1).alias("up_to"),
            F.col("fingerprint").bitwiseAND(F.lit(_signed(sum(masks[b] for b in chosen)))).alias("bits"),
        )
        for chosen in combinations(range(len(masks)), SHARED)
    ]
    table = prints.select("fingerprint", *near).select("*", F.inline(F.array(*keys)))
    left, right = (table.select(*(F.col(c).alias(f"{side}_{c}") for c in table.columns)) for side in ("a", "b"))
    apart = F.greatest(*(F.abs(F.col(f"a_d{i}") - F.col(f"b_d{i}")) for i in range(PIVOTS)))
    differ = F.col("a_fingerprint").bitwiseXOR(F.col("b_fingerprint"))
    equal = sum(F.when(differ.bitwiseAND(F.lit(m)) == 0, 1 << b).otherwise(0) for b, m in enumerate(masks))
    # Sizes are estimated before fingerprints are repeated for their keys, so
    # that without the hint a far too large table is copied to every task.
    pairs = left.hint("merge").join(
        right,
        (F.col("a_blocks") == F.col("b_blocks"))
        & (F.col("a_bits") == F.col("b_bits"))
        & (F.col("a_fingerprint") < F.col("b_fingerprint"))
        & (apart <= radius)
        & (F.bit_count(differ) <= radius)
        & (equal.bitwiseAND(F.col("a_up_to")) == F.col("a_blocks")),
    )
    return pairs.select("a_fingerprint", "b_fingerprint")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, radius: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id in the group, for every row of ``docs``.
    Copies share a fingerprint and are compared once.  Null texts count as
    empty; documents without words have fingerprint zero and are linked like
    any other.  Null ids are never a group's id unless it has no other.
    """
    rows = stage(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), words).alias("fingerprint")), "fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(linked_fingerprints(prints.select("fingerprint"), radius))
    labelled = prints.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    least = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = labelled.join(least, "component").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_near_duplicate(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, radius: int = 3
) -> DataFrame:
    """``docs`` with the row of the smallest id of each group.  A null id counts
    as the smallest; identical rows stay together."""
    key = row_key(docs, doc_id, text)
    groups = near_duplicates(docs.select(key.alias("doc_id"), F.col(text).alias("text")), words=words, radius=radius)
    return without(docs, key, groups.where("doc_id != component_id").select("doc_id"))
