"""Language-model scores against plain word counts and the laws of probability."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortflow.llm import language_model, queries

from .conftest import ODD_TEXTS


def _words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def _assert_base_scores(rows, texts, learned):
    known = Counter(w for i, t in texts if learned(i) for w in _words(t))
    n, v = sum(known.values()), len(known)
    want = {}
    for i, text in texts:
        words = _words(text)
        base = sum(math.log10((known[w] + 1) / (n + v + 1)) for w in words)
        old = want.get(i, (0, 0, 0))
        want[i] = (old[0] + len(words), old[1] + sum(w in known for w in words), old[2] + base)
    assert {r.doc_id: (r.n_tokens, r.n_known) for r in rows} == {i: w[:2] for i, w in want.items()}
    assert all(r.base_score == pytest.approx(want[r.doc_id][2]) and r.train_tokens == n for r in rows)


def test_scores_of_held_out_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    rows = queries.run_language_model(spark, medium_dir).collect()
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, in docs.select("doc_id").collect()}
    assert {r.doc_id: r.held_out for r in rows} == held_out
    _assert_base_scores(rows, docs.select("doc_id", "text").collect(), lambda i: not held_out[i])
    # Bits for each byte of texts that the model hasn't seen.
    size = {r.doc_id: r.size for r in docs.select("doc_id", F.octet_length("text").alias("size")).collect()}
    unseen = [r for r in rows if r.held_out]
    assert -sum(r.score for r in unseen) / math.log10(2) < 2.6 * sum(size[r.doc_id] or 0 for r in unseen)


def test_odd_documents(spark, odd_docs, no_docs):
    rows = language_model.score_texts(odd_docs, F.col("doc_id") % 2 == 0).collect()
    texts = [tuple(r) for r in odd_docs.select("doc_id", "text").collect()]
    _assert_base_scores(rows, texts, lambda i: i is not None and i % 2 == 0)
    assert all(r.score < 0 for r in rows)
    rows = language_model.score_texts(odd_docs, F.lit(False)).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 and r.score < 0 for r in rows)
    assert language_model.score_texts(no_docs, F.lit(True)).count() == 0


def test_starts_of_words():
    """Each word's first byte, behind a gap and three bytes of the word before."""
    texts = language_model.words_of(pa.array([*ODD_TEXTS, "a\0b \0 cd", "The end"]))
    starts = language_model.starts_of([w for words in texts for w in words])
    want = [b[-3:] + b" " + (w[:1] or b" ") for words in texts for b, w in zip([b"", *words[:-1]], words, strict=True)]
    assert [language_model.start_unit(s) for s in starts.tolist()] == want
    assert [language_model.start_number(unit) for unit in want] == starts.tolist()


def test_chances_add_up_to_one(spark):
    texts = [("the cat and the dog",), ("a cat; the end",), ("catalogue of the cats",)]
    docs = spark.createDataFrame(texts, "text string").withColumn("learned", F.lit(True))
    units = language_model.count_units(docs)
    model = language_model.fit(units, units.count())
    for unit in (b"the ", b"xyz "):
        after = [unit + bytes([b]) for b in range(256)]
        cost = model.cost(language_model.lay_out(after, np.zeros(256)), 256)
        assert np.exp2(-cost).sum() == pytest.approx(1)
