"""Show how the sources of a corpus differ in the words that they use."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .staging import copied_if_small, stage

# Terms in fewer documents of a language are left out.
LEAST_DOCS = 30
# Added to every count, so that a rare term proves little.
PRIOR = 5
TOP_TERMS = 50
# Bytes of text that are sorted at once; a longer text is sorted alone.
SLICE_BYTES = 1 << 22
# Terms are compared by so many bytes at a time, and by so many such blocks;
# what is left of longer ones is compared as a whole.
BLOCK, BLOCKS = 8, 8
# The first n bytes of a block, for every n.
MASKS = np.array([(1 << 64) - (1 << 8 * (BLOCK - n)) for n in range(BLOCK + 1)], np.uint64)

# What a byte becomes: letters in lower case, bytes of other scripts as they
# are, and zero for all that parts terms.
LETTERS = np.zeros(256, np.uint8)
LETTERS[ord("a") : ord("z") + 1] = LETTERS[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
LETTERS[0x80:] = np.arange(0x80, 0x100)

USAGE = "lang string, source string, term string, docs long, uses long"


def term_starts(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The letters of all texts in one buffer, and the start, length and text
    number of every term in it."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    # A gap after each text ends its last term.
    begins = offsets[:-1] - offsets[0] + np.arange(len(texts))
    data = np.zeros(len(raw) + len(texts) + BLOCK, np.uint8)
    filled = np.ones(len(raw) + len(texts), bool)
    filled[offsets[1:] - offsets[0] + np.arange(len(texts))] = False
    data[: len(filled)][filled] = LETTERS[raw]
    edges = np.flatnonzero(np.diff(data != 0, prepend=False))
    starts = edges[::2]
    return data, starts, edges[1::2] - starts, np.searchsorted(begins, starts, "right") - 1


def sort_terms(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort pointers to terms: their order, and for each place in it the place
    where its run of equal terms begins.

    A multikey quicksort: all pointers are sorted by the first block of their
    terms, then those that are still tied by the next one, and so on.  Equal
    terms stay in the order of the text.
    """
    blocks = np.ndarray(len(data) - BLOCK + 1, ">u8", data, strides=(1,))
    order, run = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    tied, depth = order.copy(), 0
    while len(tied):
        at, skip = order[tied], depth * BLOCK
        if depth < BLOCKS:
            left = np.clip(sizes[at] - skip, 0, BLOCK)
            key = blocks[np.minimum(starts[at] + skip, len(blocks) - 1)].astype(np.uint64) & MASKS[left]
        else:
            rest = [data[s + skip : s + n].tobytes() for s, n in zip(starts[at], sizes[at], strict=True)]
            rank = {r: i for i, r in enumerate(sorted(set(rest)))}
            key = np.array([rank[r] for r in rest], np.uint64)
        by = np.lexsort((key, run[tied])) if depth else np.argsort(key, kind="stable")
        order[tied], key = at[by], key[by]
        first = np.ones(len(tied), bool)
        first[1:] = (key[1:] != key[:-1]) | (run[tied][1:] != run[tied][:-1])
        begins = np.flatnonzero(first)
        members = np.diff(begins, append=len(tied))
        run[tied] = np.repeat(tied[begins], members)
        goes_on = (key & np.uint64(0xFF) != 0) & (np.repeat(members, members) > 1)
        tied, depth = tied[goes_on if depth < BLOCKS else slice(0)], depth + 1
    return order, run


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The terms at ``starts`` as an Arrow array."""
    ends = np.cumsum(sizes)
    places = np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[places])]
    return pa.Array.from_buffers(pa.large_string(), len(starts), buffers)


def count_terms(texts: pa.LargeStringArray, group: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Every term with its group, the documents that hold it and its uses.
    ``group`` numbers the group of each text, in ascending order."""
    data, starts, sizes, doc = term_starts(texts)
    order, run = sort_terms(data, starts, sizes)
    doc = doc[order]
    of = group[doc]
    new_run = np.diff(run, prepend=-1) != 0
    new_doc = new_run | (np.diff(doc, prepend=-1) != 0)
    begins = np.flatnonzero(new_run | (np.diff(of, prepend=-1) != 0))
    docs = np.add.reduceat(new_doc, begins, dtype=np.int64) if len(begins) else begins
    uses = np.diff(begins, append=len(order))
    first = order[begins]
    return _gather(data, starts[first], sizes[first]), of[begins], docs, uses


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.LargeStringArray, list[tuple[str, str]]]]:
    """Texts of a batch by group, in parts of about ``SLICE_BYTES``."""
    langs, sources = (batch[c].fill_null("").to_pylist() for c in ("lang", "source"))
    groups = list(zip(langs, sources, strict=True))
    order = sorted(range(len(groups)), key=groups.__getitem__)
    texts = batch["text"].cast(pa.large_string()).fill_null("").take(pa.array(order, pa.int64()))
    size = np.cumsum(np.diff(np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1]))
    cuts = np.flatnonzero(np.diff(size // SLICE_BYTES, prepend=0))
    for low, high in zip([0, *cuts], [*cuts, len(order)], strict=True):
        if high > low:
            yield texts[low:high], [groups[i] for i in order[low:high]]


def _count_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts, groups in _slices(batch):
            names = sorted(set(groups))
            number = {name: i for i, name in enumerate(names)}
            terms, of, docs, uses = count_terms(texts, np.array([number[g] for g in groups]))
            # One row without a term tells that the group exists.
            of, none = np.concatenate([of, np.arange(len(names))]), np.zeros(len(names), np.int64)
            lang, source = (pa.array([n[i] for n in names], pa.string()).take(pa.array(of)) for i in (0, 1))
            terms = pa.concat_arrays([terms, pa.array([""] * len(names), pa.large_string())]).cast(pa.string())
            columns = [lang, source, terms, pa.array(np.concatenate([docs, none])), pa.array(np.concatenate([uses, none]))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "docs", "uses"])


def term_usage(docs: DataFrame) -> DataFrame:
    """Documents that hold each term and its uses, by language and source.
    Every language and source also has a row with an empty term."""
    parts = docs.select("lang", "source", "text").mapInArrow(_count_shard, USAGE)
    return parts.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("uses").alias("uses"))


def _level(uses: str, n: str) -> str:
    """Smoothed share of a term in a billion, in whole numbers."""
    return f"1 + (1000000000BD * ({uses} + {PRIOR})) div ({n} + {PRIOR}BD * n_terms)"


def audit_sources(docs: DataFrame) -> DataFrame:
    """How far the sources of a language are apart, and by which terms.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as empty in
    each.  Terms are runs of letters in lower case; a language keeps those in
    at least ``LEAST_DOCS`` of its documents.  Rows of ``part`` ``pair`` rank
    all other sources by the summed difference of their terms' shares (parts
    of a billion); rows of ``part`` ``term`` rank the ``TOP_TERMS`` terms that
    a source uses most beyond the share in its language.

    Rows that repeat count each.  Sources without a kept term differ by
    zero in languages without one.  An empty table gives no rows.
    """
    usage = stage(term_usage(docs), "term-usage")
    by_source = F.map_from_entries(F.collect_list(F.struct("source", "uses"))).alias("by_source")
    terms = usage.where("term != ''").groupBy("lang", "term")
    terms = terms.agg(F.sum("docs").alias("docs"), F.sum("uses").alias("uses"), by_source)
    terms = stage(terms.where(F.col("docs") >= LEAST_DOCS), "kept-terms")

    langs = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("uses").alias("n"))
    sizes = terms.select("lang", F.explode("by_source").alias("source", "uses")).groupBy("lang", "source")
    sizes = usage.where("term = ''").join(sizes.agg(F.sum("uses").alias("n")), ["lang", "source"], "left")
    sources = F.sort_array(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("n"))))
    sizes = sizes.groupBy("lang").agg(sources.alias("sources"))
    # One row per language, however many terms and documents it has.
    sources = copied_if_small(stage(sizes.join(langs, "lang", "left"), "languages"))

    levels = terms.join(sources, "lang")
    uses = "coalesce(try_element_at(by_source, s.source), 0)"
    level = f"transform(sources, s -> struct(s.source, {uses} AS uses, {_level(uses, 's.n')} AS level))"
    levels = levels.selectExpr("lang", "term", f"{_level('uses', 'n')} AS usual", f"{level} AS levels")

    apart = levels.select("lang", "levels", F.explode("levels").alias("one"))
    apart = apart.select("lang", "one", F.explode("levels").alias("other")).where("one.source < other.source")
    apart = apart.groupBy("lang", F.col("one.source").alias("source"), F.col("other.source").alias("item"))
    apart = apart.agg(F.sum(F.abs(F.col("one.level") - F.col("other.level"))).alias("value"))
    apart = apart.union(apart.select("lang", "item", "source", "value"))
    pairs = sources.select("lang", "sources", F.explode("sources.source").alias("source"))
    pairs = pairs.select("lang", "source", F.explode("sources.source").alias("item")).where("source != item")
    pairs = pairs.join(apart, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0)))

    typical = levels.select("lang", "term", "usual", F.inline("levels")).where("uses > 0 AND level > usual")
    typical = typical.select("lang", "source", F.col("term").alias("item"), (F.col("level") - F.col("usual")).alias("value"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs, typical = (rows.withColumn("rank", F.row_number().over(best)) for rows in (pairs, typical))
    columns = [F.col(c) for c in ("item", "value", "rank")]
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), *columns)
    return pairs.union(
        typical.where(F.col("rank") <= TOP_TERMS).select("lang", "source", F.lit("term").alias("part"), *columns)
    )


# The same report for DuckDB, over the table ``documents``.
SOURCE_AUDIT_SQL = r"""
WITH texts AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
  FROM documents
),
uses AS (
  SELECT doc, lang, source, unnest(regexp_extract_all(t, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
),
kept AS (SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
langs AS (SELECT lang, count(*) AS v, sum(n) AS n FROM kept GROUP BY lang),
counts AS (SELECT lang, source, term, count(*) AS c FROM uses JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (
  SELECT lang, source, coalesce(sum(c), 0) AS n
  FROM (SELECT DISTINCT lang, source FROM texts) LEFT JOIN counts USING (lang, source) GROUP BY ALL
),
levels AS (
  SELECT lang, source, term, coalesce(c, 0) AS c,
    1 + (1000000000 * (coalesce(c, 0) + 5)::HUGEINT) // (groups.n + 5 * v)::HUGEINT AS p,
    1 + (1000000000 * (kept.n + 5)::HUGEINT) // (langs.n + 5 * v)::HUGEINT AS q
  FROM groups JOIN kept USING (lang) JOIN langs USING (lang) LEFT JOIN counts USING (lang, source, term)
),
apart AS (
  SELECT lang, a.source AS source, b.source AS item, sum(abs(a.p - b.p)) AS value
  FROM levels a JOIN levels b USING (lang, term) GROUP BY ALL
),
pairs AS (
  SELECT lang, a.source AS source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM groups a JOIN groups b USING (lang) LEFT JOIN apart USING (lang)
  WHERE a.source <> b.source AND (apart.source IS NULL OR apart.source = a.source AND apart.item = b.source)
),
rows AS (
  SELECT * FROM pairs
  UNION ALL
  SELECT lang, source, 'term', term, p - q FROM levels WHERE c > 0 AND p > q
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS rank FROM rows
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 50
"""
