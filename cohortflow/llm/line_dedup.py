"""Remove lines that repeat, exactly or nearly, anywhere in a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .staging import BROADCAST_ROWS, copied_if_small, stage

SHINGLE = 5  # characters
SIMILARITY = 0.8
# Minima per line, how many bands are made of them, and the places of the first
# band, which the others repeat further on.  Two bands share one place at most.
# Lines of similarity 0.8 share a band with a probability of 99.7 %, and unlike
# lines far less often than with bands of fewer places.
MINIMA = 24
BANDS = 18
BAND = (0, 1, 4, 6)
LEAST_EQUAL = 13
# Shingles of a line, on average, that take part in the minima.
SAMPLED = 48


def line_rows(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row per line that isn't blank: ``doc``, ``place``, ``line`` and
    ``line_id``, the line's MD5 digest."""
    lines = F.posexplode(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).alias("place", "line")
    rows = docs.select(F.col(doc_id).alias("doc"), lines).where(F.trim("line") != "")
    return rows.withColumn("line_id", F.unhex(F.md5("line")))


def _code(line: Column) -> Column:
    """Two bytes for each UTF-16 unit, so that a shingle is found by position."""
    return F.encode(line, "UTF-16BE")


def _n_shingles(code: Column) -> Column:
    return F.greatest(F.floor(F.octet_length(code) / 2) - (SHINGLE - 1), F.lit(1)).cast("int")


def _shingle(code: Column, at: Column) -> Column:
    return F.substring(code, at * 2 + 1, F.lit(2 * SHINGLE))


def signatures(lines: DataFrame) -> DataFrame:
    """``line_id`` and ``minima``, the MinHash signature of each line.

    One hash is taken of every shingle.  The smallest hashes of a line, whose
    bound follows its length, are dealt to ``MINIMA`` classes, and the least
    of each class is kept; an empty class takes over that of the next two, or
    else the least of all.  Copies of a line meet in the minimum.
    """
    coded = lines.select("line_id", _code(F.col("line")).alias("code"))
    counted = coded.select("line_id", "code", _n_shingles(F.col("code")).alias("n"))
    placed = counted.select("line_id", "code", "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("at"))
    hashed = placed.select("line_id", "n", F.hash(_shingle(F.col("code"), F.col("at"))).bitwiseAND(F.lit(2**31 - 1)).alias("h"))
    small = hashed.where((F.col("h") < F.lit(float(SAMPLED * 2**31)) / F.col("n")) | (F.col("n") <= SAMPLED))
    minima = [F.min(F.when(F.col("h") % MINIMA == c, F.col("h"))).alias(f"m{c}") for c in range(MINIMA)]
    signed = small.groupBy("line_id").agg(*minima)
    signed = signed.withColumn("least", F.least(*(f"m{c}" for c in range(MINIMA))))
    filled = [F.coalesce(*(f"m{(c + i) % MINIMA}" for i in range(3)), "least") for c in range(MINIMA)]
    return signed.select("line_id", F.array(*filled).alias("minima"))


def band_keys(signed: DataFrame) -> DataFrame:
    """A row with its ``key`` for each band of a line's signature."""
    begins = [b * MINIMA // BANDS for b in range(BANDS)]
    keys = [F.xxhash64(F.lit(b), *(F.col("minima")[(b + i) % MINIMA] for i in BAND)) for b in begins]
    return signed.select("*", F.explode(F.array(*keys)).alias("key")).drop("minima")


def _shingle_set(line: Column) -> Column:
    """All shingles of a line; a shorter line is one by itself."""
    found = F.regexp_extract_all(line, F.lit(f"(?s)(?=(.{{{SHINGLE}}}))"), F.lit(1))
    return F.when(F.length(line) < SHINGLE, F.array(line)).otherwise(F.array_distinct(found))


def _sketch(minima: Column) -> list[Column]:
    """A byte of each minimum, eight to a number, to compare signatures by.

    Different minima may share their byte, so that a few pairs too many pass,
    but none too few.
    """
    byte = [F.shiftright(minima[i], 8).bitwiseAND(F.lit(255)).cast("long") for i in range(MINIMA)]
    return [
        sum((F.shiftleft(byte[low + j], 8 * j) for j in range(1, 8)), byte[low]).alias(f"s{low // 8}") for low in range(0, MINIMA, 8)
    ]


def _agree() -> Column:
    """Whether the sketches of lines ``a`` and ``b`` agree in ``LEAST_EQUAL``
    minima; similar lines rarely agree in fewer."""
    differ = [F.col(f"s{n}_a").bitwiseXOR(F.col(f"s{n}_b")) for n in range(MINIMA // 8)]
    same = [F.when(F.shiftrightunsigned(d, 8 * j).bitwiseAND(F.lit(255)) == 0, 1).otherwise(0) for d in differ for j in range(8)]
    return sum(same[1:], same[0]) >= LEAST_EQUAL


def _joined_twice(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """The rows of ``table`` for both lines of each pair of numbers (``a``, ``b``)."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(*(F.col(c).alias(side if c == "number" else f"{c}_{side}") for c in table.columns)), side)
    return pairs


def similar_pairs(pairs: DataFrame, lines: DataFrame, numbers: DataFrame) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose lines have a Jaccard similarity
    of ``SIMILARITY`` or more, by all their shingles.

    ``numbers`` has the ``number`` of each ``line_id``.  ``lines`` are read for
    their texts again, of which only those in a pair are moved."""
    pairs = stage(pairs, "pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("number")).distinct()
    ids = stage(ids.join(numbers, "number"), "line-ids")
    texts = lines.select("line_id", "line").join(copied_if_small(ids), "line_id").select("number", "line").distinct()
    sets = _joined_twice(pairs, stage(texts, "lines")).select(
        "a", "b", _shingle_set(F.col("line_a")).alias("set_a"), _shingle_set(F.col("line_b")).alias("set_b")
    )
    union = F.size(F.array_union("set_a", "set_b"))
    compared = sets.select("a", "b", ((F.size("set_a") + F.size("set_b")) / union - 1).alias("similarity"))
    # Written first: a filter on the plain column would compute the sets again.
    return stage(compared, "compared").where(F.col("similarity") >= SIMILARITY - 1e-9).select("a", "b")


def near_groups(lines: DataFrame) -> DataFrame:
    """``line_id`` and ``component`` of the lines that resemble another one.

    Lines that share a band are compared in two steps.  First, each one meets
    a single line of its bucket, another one in every band; this joins most of
    a large group without all its pairs.  Then lines in one bucket that are
    still in different components are compared with each other, so that no
    similar pair in a bucket is missed.  Signatures are compared before lines
    are fetched.  Lines are numbered for this, since a line has a key for each
    band, and digests would take most of the space of these rows.
    """
    signed = stage(signatures(lines).withColumn("number", F.monotonically_increasing_id()), "signatures")
    numbers = signed.select("number", "line_id")
    keys = band_keys(signed.select("number", "minima"))
    shared = keys.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1")
    buckets = stage(shared.drop("n"), "buckets")
    centres = buckets.groupBy("key").agg(F.min_by("number", F.xxhash64("number", "key")).alias("centre"))
    spokes = buckets.join(centres, "key").where("number != centre")
    spokes = spokes.select(F.least("number", "centre").alias("a"), F.greatest("number", "centre").alias("b"))
    spokes = stage(spokes.distinct(), "spokes")
    sketches = signed.select("number", *_sketch(F.col("minima")))
    promising = _joined_twice(spokes, sketches).where(_agree())
    links = similar_pairs(promising.select("a", "b"), lines, numbers)

    joined = connected_components(links).withColumnRenamed("node", "number")
    labelled = buckets.join(joined, "number", "left").withColumn("component", F.coalesce("component", "number"))
    mixed = labelled.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    labelled = labelled.join(mixed.where("least != most").select("key"), "key")
    labelled = stage(labelled.join(sketches, "number"), "mixed")
    left, right = (
        labelled.select("key", F.col("number").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("component", *sketches.columns[1:])))
        for side in ("a", "b")
    )
    apart = left.join(right, "key").where("a < b and component_a != component_b").where(_agree())
    rest = apart.select("a", "b").distinct()
    rest = rest.join(spokes, ["a", "b"], "left_anti")
    groups = connected_components(links.union(similar_pairs(rest, lines, numbers)))
    for column, name in (("node", "line_id"), ("component", "component")):
        groups = groups.join(numbers.toDF(column, "digest"), column).drop(column).withColumnRenamed("digest", name)
    return groups


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Lines to remove: ``doc``, the ``places`` of its lines counted from zero.

    Lines that are equal, or linked by a similarity of ``SIMILARITY`` or more,
    form a component; the one in the smallest document and place stays.
    """
    lines = line_rows(docs, doc_id, text)
    places = stage(lines.select("doc", "place", "line_id"), "places")
    near = near_groups(lines)
    by_doc = places.groupBy("line_id", "doc").agg(F.count("*").alias("n"), F.min("place").alias("place"))
    distinct = by_doc.groupBy("line_id").agg(
        F.sum("n").alias("n"), F.min("doc").alias("doc"), F.min_by("place", "doc").alias("place")
    )
    grouped = distinct.join(near, "line_id", "left").where("n > 1 or component is not null")
    grouped = stage(grouped.withColumn("component", F.coalesce("component", "line_id")), "groups")
    stays = grouped.groupBy("component").agg(F.min(F.struct("doc", "place")).alias("stays"))
    known = grouped.select("line_id", "component").join(stays, "component").select("line_id", "stays")
    dropped = places.join(known, "line_id").where("struct(doc, place) != stays")
    return dropped.groupBy("doc").agg(F.sort_array(F.collect_set("place")).alias("places"))


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without its repeated lines, and with ``n_dropped`` for each row.

    Blank lines stay.  A null text stays null.  Lines shorter than a shingle
    are compared whole.  Rows that share an id count as one document, and the
    same places are removed from each; rows without an id keep all lines.
    """
    found = repeated_lines(docs, doc_id, text).select(F.col("doc").alias("_doc"), F.col("places").alias("_places"))
    found = stage(found, "repeated")
    if (found.agg(F.sum(F.size("_places"))).first()[0] or 0) <= BROADCAST_ROWS:
        found = F.broadcast(found)
    rows = docs.drop("n_dropped").join(found, F.col(doc_id) == F.col("_doc"), "left")
    lines = F.filter(F.split(F.col(text), "\n"), lambda _, i: ~F.array_contains("_places", i))
    kept = F.when(F.col("_places").isNull(), F.col(text)).otherwise(F.array_join(lines, "\n"))
    return rows.withColumn(text, kept).withColumn("n_dropped", F.coalesce(F.size("_places"), F.lit(0))).drop("_doc", "_places")
