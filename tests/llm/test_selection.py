"""Benchmark decontamination against brute force; quality sampling on held-out labels."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortflow.llm import decontaminate, quality


def _shingles(words):
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def _similarity(a, b):
    return sum((a & b).values()) / sum((a | b).values())


def test_leaks(spark, sample_docs, odd_docs, no_docs, small_dir):
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet").select("item_id", "text")
    first = items.where("length(text) > 150").first()
    words = first.text.split()
    # Passages with a word added, changed or left out, made up for the test.
    edited = [words[:9] + ["added"] + words[9:], words[:-3] + ["changed"] + words[-2:], words[1:], words[: len(words) // 2]]
    rows = [(300000 + i, "before it " + " ".join(w).upper() + " after it") for i, w in enumerate(edited)]
    items = items.union(spark.createDataFrame([(900, None), (901, " "), (902, "short text.")], items.schema))
    docs = sample_docs.select("doc_id", "text").union(odd_docs.selectExpr("doc_id + 100000", "text"))
    docs = docs.where("length(text) < 20000 or text is null").union(spark.createDataFrame(rows, "doc_id long, text string"))
    wanted = [(r.item_id, r.text.lower().split()) for r in items.collect() if r.text and r.text.strip()]
    want = {}
    for r in docs.collect():
        text = (r.text or "").lower().split()
        known = {s for i in range(len(text)) for s in (tuple(text[i : i + 5]), tuple(text[i : i + 2]))}
        for item, of_item in wanted:
            shingles = _shingles(of_item)
            if known.isdisjoint(shingles):
                continue
            starts = range(max(len(text) - len(of_item) + 1, 1))
            best = max(_similarity(_shingles(text[s : s + len(of_item)]), shingles) for s in starts)
            if best >= 0.8 and len(text) >= len(of_item):
                want[r.doc_id, item] = best
    found = {(r.doc_id, r.item_id): r.similarity for r in decontaminate.find_leaks(docs, items).collect()}
    assert (300002, first.item_id) in want and (300003, first.item_id) not in found
    assert found.keys() == want.keys()
    assert all(found[k] == pytest.approx(want[k]) for k in want)
    assert decontaminate.find_leaks(no_docs, items).count() == 0
    assert decontaminate.find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_in_another_order(spark):
    """An item whose halves stand in swapped order is still most of a window."""
    item = [f"part{i}" for i in range(56)]
    around = [f"other{i}" for i in range(80)]
    texts = [
        " ".join(around + item[28:] + item[:28] + around),
        " ".join(item[28:] + item[:28]),
        " ".join(around + item[20:] + around + item[:20]),
        " ".join(around + item[:52]),
    ]
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[0])], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, "an item of four")], "item_id long, text string")
    found = {r.doc_id: (r.start, r.n_words, round(r.similarity, 3)) for r in decontaminate.find_leaks(docs, items).collect()}
    assert found == {0: (80, 56, 0.857), 1: (0, 56, 0.857), 3: (76, 56, 0.857), None: (80, 56, 0.857)}


def test_quality_on_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    kept = {r.doc_id for r in quality.resample(docs, labels.where("doc_id % 3 != 0")).select("doc_id").collect()}
    held = labels.where("doc_id % 3 = 0").collect()
    good = [r.doc_id in kept for r in held if r.quality == 1 and r.toxic == 0]
    bad = [r.doc_id in kept for r in held if r.quality == 0 or r.toxic == 1]
    assert sum(good) / len(good) > 0.95
    assert sum(bad) / len(bad) < 0.5


def test_little_text_and_repeated_words(spark, data_root):
    kept = {}
    for size in ("sf0.01", "sf0.1"):
        docs, labels = (spark.read.parquet(f"{data_root}/{size}/{name}.parquet") for name in ("documents", "labels"))
        ids = {r.doc_id for r in quality.resample(docs, labels.where("doc_id % 3 != 0")).select("doc_id").collect()}
        held = labels.where("doc_id % 3 = 0").collect()
        kept[size, "toxic"] = [r.doc_id in ids for r in held if r.toxic == 1]
        kept[size, "low"] = [r.doc_id in ids for r in held if r.quality == 0]
    assert sum(kept["sf0.01", "toxic"]) / len(kept["sf0.01", "toxic"]) < 0.5
    assert sum(kept["sf0.1", "low"]) / len(kept["sf0.1", "low"]) < 0.1


def test_kth_largest(spark):
    keys = spark.range(1000).select((F.col("id") % 100).cast("double").alias("key"))
    assert [quality.kth_largest(keys, k) for k in (1, 10, 11, 1000)] == [99.0, 99.0, 98.0, 0.0]


def test_odd_tables(odd_docs, no_docs):
    labels = odd_docs.selectExpr("doc_id", "if(doc_id = 3, null, int(doc_id % 2)) as quality", "int(null) as toxic")
    out = quality.resample(odd_docs, labels)
    assert out.columns == odd_docs.columns and out.count() <= 12
    assert quality.resample(odd_docs, labels.limit(0)).count() == 12
    assert quality.resample(no_docs, labels).count() == 0
    assert quality.resample(odd_docs, labels, k=0).count() == 0
