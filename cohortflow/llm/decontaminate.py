"""Find documents that hold passages of a benchmark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import copied_if_small, row_key, stage, without

BITS = 64
# Blocks that fingerprints are looked up by; each may differ in up to two bits.
BLOCKS = 8
SLACK = 2
WIDTH = BITS // BLOCKS
RADIUS = BLOCKS * (SLACK + 1) - 1


def _words(text: Column) -> Column:
    """Lower-case words between white space; none for a null text."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")


def _shingles(words: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words in order; a shorter text is one run."""
    last = F.greatest(F.size(words) - length, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice(words, i + 1, length)))


def _counted(ordered: Column) -> Column:
    """Tell repeats apart in sorted shingles: the n-th occurrence of one becomes
    a value of its own, so that set operations respect how often it occurs."""
    return F.transform(ordered, lambda s, i: F.xxhash64(s, i + 1 - F.array_position(ordered, s)))


def _simhash(shingles: Column) -> Column:
    """64-bit SimHash: a bit is set if more than half of the hashes have it."""
    half = F.size(shingles) / 2
    bits = [
        F.when(F.size(F.filter(shingles, lambda s, b=b: F.getbit(s, F.lit(b)) == 1)) > half, F.lit(1 << b if b < 63 else -(1 << 63)))
        .otherwise(F.lit(0))
        .cast("long")
        for b in range(BITS)
    ]
    return F.aggregate(F.array(*bits), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


def _blocks(fingerprint: Column) -> Column:
    return F.array(
        *(F.shiftrightunsigned(fingerprint, WIDTH * b).bitwiseAND(F.lit((1 << WIDTH) - 1)).cast("int") for b in range(BLOCKS))
    )


def _variants() -> list[int]:
    """Masks that change at most ``SLACK`` bits of a block."""
    return [m for m in range(1 << WIDTH) if m.bit_count() <= SLACK]


def benchmark_index(items: DataFrame, item_id: str, text: str, length: int) -> DataFrame:
    """Items with their size in words, the size of their shingles (an item
    shorter than ``length`` is one shingle), shingles and fingerprint."""
    rows = items.select(F.col(item_id).alias("item_id"), _words(F.col(text)).alias("words")).where("size(words) > 0")
    rows = rows.select(
        "item_id", F.size("words").alias("n_words"), F.least(F.size("words"), F.lit(length)).alias("size"),
        F.sort_array(_shingles(F.col("words"), length)).alias("ordered"),
    )
    return rows.select(
        "item_id", "n_words", "size", "ordered", _simhash(F.col("ordered")).alias("fingerprint"), _counted(F.col("ordered")).alias("counted")
    )


def rare_shingles(index: DataFrame, similarity: float) -> DataFrame:
    """The shingles that items are found by: ``item_id``, ``n_words``, ``size``, ``shingle``.

    A window of the given similarity lacks at most a share of
    ``1 - similarity`` of an item's shingles.  It thus holds one of any larger
    choice of them; the choice falls on those that the fewest items have.
    """
    each = index.select("item_id", "n_words", "size", F.size("ordered").alias("n"), F.explode("ordered").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count("*").alias("uses"))
    order = Window.partitionBy("item_id", "n_words").orderBy("uses", "shingle")
    ranked = each.join(common, "shingle").withColumn("rank", F.row_number().over(order))
    chosen = ranked.where(F.col("rank") <= F.floor(F.col("n") * (1 - similarity) + 1e-9) + 1)
    return chosen.select("item_id", "n_words", "size", "shingle").distinct()


def candidate_windows(docs: DataFrame, index: DataFrame, length: int, similarity: float) -> DataFrame:
    """All windows of ``docs`` (``text_id``, ``words``) that are as long as an
    item and hold one of its rare shingles: ``text_id``, ``item_id``,
    ``n_words``, ``start`` and the window's sorted shingles, ``ordered``.

    A window belongs to the first such shingle in it, so that each is built
    once.  A shorter text is one window.  Copies of a text are searched once.
    """
    rare = stage(rare_shingles(index, similarity), "rare-shingles")
    hits = None
    for size in sorted(r.size for r in rare.select("size").distinct().collect()):
        places = docs.where(F.size("words") >= size).select(
            "text_id", "words", F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("place")
        )
        hashed = places.select(
            "text_id", "place", F.size("words").alias("total"), F.xxhash64(F.slice("words", F.col("place") + 1, size)).alias("shingle")
        )
        found = hashed.join(copied_if_small(rare.where(F.col("size") == size)), "shingle").drop("shingle")
        hits = found if hits is None else hits.union(found)
    if hits is None:
        return None
    before = F.lag("place", 1, -1).over(Window.partitionBy("text_id", "item_id", "n_words").orderBy("place"))
    within = F.least("n_words", "total")
    first = F.greatest(F.col("before") + 1, F.col("place") + F.col("size") - within, F.lit(0))
    spans = hits.distinct().withColumn("before", before).select(
        "text_id", "item_id", "n_words", first.alias("first"), F.least("place", F.col("total") - within).alias("last"), within.alias("within")
    )
    spans = stage(spans.where("first <= last"), "spans")
    texts = copied_if_small(stage(spans.select("text_id").distinct(), "searched"))
    passage = F.slice("words", F.col("first") + 1, F.col("last") - F.col("first") + F.col("within"))
    passages = docs.join(texts, "text_id", "left_semi").join(copied_if_small(spans), "text_id")
    passages = passages.select("text_id", "item_id", "n_words", "first", "last", "within", passage.alias("words"))
    passages = passages.dropDuplicates(["text_id", "item_id", "n_words", "first"])
    # Written first, so that shingles aren't hashed again for every window.
    hashed = stage(passages.withColumn("shingles", _shingles(F.col("words"), length)).drop("words"), "passages")
    starts = hashed.select("*", F.explode(F.sequence("first", "last")).alias("start"))
    shingles = F.slice("shingles", F.col("start") - F.col("first") + 1, F.greatest(F.col("within") - length + 1, F.lit(1)))
    return starts.select("text_id", "item_id", "n_words", "start", F.sort_array(shingles).alias("ordered"))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    length: int = 5,
    similarity: float = 0.8,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, nearly or exactly.

    Returns ``doc_id``, ``item_id``, the best window's ``start`` and
    ``n_words``, and its ``similarity``: the weighted Jaccard similarity of
    ``length``-word shingles, where a shingle weighs as often as it occurs.

    Every window that is as long as an item and holds one of its rare shingles
    gets a SimHash fingerprint, which is looked up in blocks of bits:
    fingerprints within ``RADIUS`` bits have at least one block that differs in
    no more than ``SLACK`` bits, and the index holds all such variants.  The
    exact similarity then decides.  Order doesn't matter: a window may hold the
    parts of an item in another order.

    Null and empty texts, documents and items alike, match nothing.  Rows that
    repeat an id are reported once, by their best window.
    """
    index = stage(benchmark_index(items, item_id, item_text, length), "benchmark")
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.unhex(F.md5(whole)).alias("text_id"), _words(whole).alias("words"))
    windows = candidate_windows(rows.drop("doc_id"), index, length, similarity)
    if windows is None:
        return docs.sparkSession.createDataFrame([], _leak_schema(docs, doc_id, items, item_id))
    place = ["text_id", "item_id", "n_words", "start"]
    windows = stage(windows.select(*place, _simhash(F.col("ordered")).alias("seen"), _counted(F.col("ordered")).alias("found")), "windows")
    looked_up = index.select("*", F.posexplode(_blocks(F.col("fingerprint"))).alias("block", "own"))
    looked_up = looked_up.withColumn("mask", F.explode(F.array(*map(F.lit, _variants()))))
    looked_up = looked_up.withColumn("bits", F.col("own").bitwiseXOR(F.col("mask")))
    keys = looked_up.select("item_id", "n_words", "block", "bits", "fingerprint")
    asked = windows.select(*place, "seen", F.posexplode(_blocks(F.col("seen"))).alias("block", "bits"))
    near = asked.join(keys, ["item_id", "n_words", "block", "bits"])
    near = near.where(F.bit_count(F.col("seen").bitwiseXOR(F.col("fingerprint"))) <= RADIUS).select(*place).distinct()
    both = near.join(windows, place).join(index.select("item_id", "n_words", "counted"), ["item_id", "n_words"])
    common = F.size(F.array_intersect("found", "counted"))
    alike = common / (F.size("found") + F.size("counted") - common)
    best = F.max(F.struct(F.col("similarity"), -F.col("start"), "n_words")).alias("best")
    scored = both.withColumn("similarity", alike).where(F.col("similarity") >= similarity)
    scored = stage(scored.groupBy("text_id", "item_id").agg(best), "leaks")
    leaks = rows.select("doc_id", "text_id").join(copied_if_small(scored), "text_id")
    return leaks.groupBy("doc_id", "item_id").agg(F.max("best").alias("best")).select(
        "doc_id", "item_id", (-F.col("best.col2")).alias("start"), "best.n_words", "best.similarity"
    )


def _leak_schema(docs: DataFrame, doc_id: str, items: DataFrame, item_id: str) -> str:
    kinds = dict(docs.dtypes)[doc_id], dict(items.dtypes)[item_id]
    return f"doc_id {kinds[0]}, item_id {kinds[1]}, start int, n_words int, similarity double"


def remove_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows that hold an item of the benchmark."""
    key = row_key(docs, doc_id, text)
    return without(docs, key, find_leaks(docs.select(key.alias("doc_id"), F.col(text).alias("text")), items).select("doc_id"))
