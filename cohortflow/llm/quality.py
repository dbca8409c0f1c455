"""Keep documents that look like good text, by importance resampling.

Two generative models count hashed n-grams: one over all documents, one over
labelled good ones.  An n-gram that good text uses far less than the corpus
does is evidence against a document.  The ratio of the models gives each
document a weight, and Gumbel noise on the log-weights turns "the k largest"
into a sample of k documents.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import row_key, stage, without

# Words and their beginnings have the first half of the bins, bigrams the rest.
HALF = 1 << 20
BINS = 2 * HALF
# Good documents and other labelled documents that are used: about so many
# each at most, by a hash of their id.
MAX_LABELS = 200_000
# Of the good ones, so many in ten fit the target model; the rest judges it.
FITTED = 8
# How far above its count, in standard deviations, the use of an n-gram by
# good text may lie: for words and for bigrams.
DEVIATIONS = (0.5, 2.0)
# Log-ratios above this are everyday differences in topic and don't count.
TOLERATED = -1.5
# Dropping a good document is as bad as keeping so many others.
GOOD_WORTH = 3
# Factor on log-weights before the noise: the larger, the closer the sample
# is to the documents of the largest weights.
SHARPNESS = 16.0
WORDS_AT_ONCE = 300_000


def word_bins(word: bytes) -> tuple[int, int, int]:
    """Bins of a word and of its first four and five bytes in lower case."""
    lower = word.lower()
    return tuple(zlib.crc32(gram) % HALF for gram in (b"w" + word, b"4" + lower[:4], b"5" + lower[:5]))


@dataclass
class Grams:
    """Hashed n-grams of ``n_docs`` texts, in order."""

    n_docs: int
    bins: np.ndarray  # three for each different word
    words: np.ndarray  # the row of ``bins`` of each word
    doc: np.ndarray  # the text of each word
    pairs: np.ndarray  # the bin of each bigram
    pair_doc: np.ndarray


def _hashed(known: dict[bytes, int], texts: list[np.ndarray]) -> Grams:
    words, doc = np.concatenate(texts), np.repeat(np.arange(len(texts)), list(map(len, texts)))
    codes = np.fromiter(map(zlib.crc32, known), np.uint64, len(known))[words]
    mixed = (codes[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ codes[1:]) * np.uint64(0xBF58476D1CE4E5B9)
    inside = doc[1:] == doc[:-1]
    pairs = HALF + (mixed[inside] >> np.uint64(32)).astype(np.int64) % HALF
    bins = np.array(list(map(word_bins, known)), np.int64).reshape(-1, 3)
    return Grams(len(texts), bins, words, doc, pairs, doc[1:][inside])


def grams(texts: Iterable[pa.Scalar]) -> Iterator[Grams]:
    """N-grams of all texts, some texts at a time."""
    known, found, size = {}, [], 0
    for text in texts:
        words = (text.as_py() or "").encode().split()
        found.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words)))
        size += len(words)
        if size >= WORDS_AT_ONCE:
            yield _hashed(known, found)
            known, found, size = {}, [], 0
    if found:
        yield _hashed(known, found)


def count_bins(docs: DataFrame, target_ids: set[int]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of every bin over all documents, and over the target documents.

    A word counts once a document, so that a few texts that favour it prove
    little; a bigram counts as often as it occurs, which tells text that
    repeats itself.  Each task sums its documents and hands on its filled
    bins; the result has ``BINS`` rows at most, whatever the number of
    documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, good = np.zeros(BINS, np.int64), np.zeros(BINS, np.int64)
        for batch in batches:
            target, first = np.array([i in target_ids for i in batch["doc_id"].to_pylist()], bool), 0
            for g in grams(batch["text"]):
                own = target[first : first + g.n_docs]
                first += g.n_docs
                n_words = max(len(g.bins), 1)
                doc, word = np.divmod(np.unique(g.doc * n_words + g.words), n_words)
                doc, word = np.divmod(np.unique(doc[:, None] * HALF + g.bins[word]), HALF)
                for d, bins in ((doc, word), (g.pair_doc, g.pairs)):
                    raw += np.bincount(bins, minlength=BINS)
                    good += np.bincount(bins[own[d]], minlength=BINS)
        filled = np.flatnonzero(raw)
        yield pa.RecordBatch.from_pydict({"bin": filled.astype(np.int32), "raw": raw[filled], "good": good[filled]})

    parts = docs.select("doc_id", "text").mapInArrow(count, "bin int, raw long, good long")
    rows = parts.groupBy("bin").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).toArrow()
    raw, good = np.zeros(BINS), np.zeros(BINS)
    raw[rows["bin"].to_numpy()], good[rows["bin"].to_numpy()] = rows["raw"].to_numpy(), rows["good"].to_numpy()
    return raw, good


@dataclass
class QualityModel:
    """What each bin says against a text: a log-ratio of the good and the
    general model, zero or less."""

    evidence: np.ndarray

    def log_weight(self, text: Column) -> Column:
        """Sum of a text's evidence: zero or less.  Null and empty texts have none."""
        evidence = self.evidence.astype("float32")

        @F.arrow_udf("double")
        def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                sums = [np.zeros(0)]
                for g in grams(texts):
                    of_word = evidence[g.bins].min(1)[g.words]
                    sums.append(np.bincount(g.doc, of_word, g.n_docs) + np.bincount(g.pair_doc, evidence[g.pairs], g.n_docs))
                yield pa.array(np.concatenate(sums), pa.float64())

        return weigh(text)


def labelled_sample(labels: DataFrame, doc_id: str = "doc_id") -> pd.DataFrame:
    """About ``MAX_LABELS`` good and as many other labelled documents at most.

    Good means a ``quality`` of 1 and no ``toxic`` mark.  Rows without an id
    or without a quality are left out.  ``FITTED`` in ten of the good ones are
    marked ``target``, to fit the model on; the rest judges it.
    """
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    rows = labels.where(F.col(doc_id).isNotNull() & F.col("quality").isNotNull())
    rows = rows.select(F.col(doc_id).alias("doc_id"), good.alias("good"))
    sizes = rows.agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("other")).first()
    share = F.when(F.col("good"), MAX_LABELS / max(sizes.good, 1)).otherwise(MAX_LABELS / max(sizes.other, 1))
    rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    target = F.col("good") & (F.pmod(F.xxhash64("doc_id", F.lit("target")), F.lit(10)) < FITTED)
    return rows.withColumn("target", target).toPandas()


def evidence(raw: np.ndarray, good: np.ndarray, deviations: float) -> np.ndarray:
    """Log-ratio of the most that good text may use an n-gram, given its count,
    and the use expected from all documents.  The root of a count has the same
    deviation, a half, for rare and frequent n-grams."""
    if not good.any():
        return np.zeros(len(raw))
    expected = raw * (good.sum() / raw.sum())
    most = (np.sqrt(good + 0.5) + deviations / 2) ** 2
    return np.minimum(0, np.log(most / np.maximum(expected, 1e-9)) - TOLERATED)


def fit(docs: DataFrame, labels: pd.DataFrame) -> QualityModel:
    """Fit both models on ``docs`` (``doc_id``, ``text``).  Without good
    documents, nothing speaks against any document."""
    raw, good = count_bins(docs, set(labels.loc[labels["target"], "doc_id"].tolist()))
    halves = zip(np.split(raw, 2), np.split(good, 2), DEVIATIONS, strict=True)
    return QualityModel(np.concatenate([evidence(*half) for half in halves]))


def _cut(scores: DataFrame, labels: pd.DataFrame) -> float:
    """The log-weight that best parts good from other documents, among the
    labelled ones that the model wasn't fitted on."""
    labels = labels.loc[~labels["target"], ["doc_id", "good"]]
    ids = scores.sparkSession.createDataFrame(labels.astype({"doc_id": "int64", "good": "bool"}), "doc_id long, good boolean")
    seen = scores.join(F.broadcast(ids), "doc_id").select("log_weight", "good").toPandas().sort_values("log_weight")
    if seen["good"].nunique() < 2:
        return -math.inf
    lost = seen["good"].cumsum() / seen["good"].sum()
    caught = (~seen["good"]).cumsum() / (~seen["good"]).sum()
    last = ~seen["log_weight"].duplicated(keep="last")
    gain = (caught - GOOD_WORTH * lost)[last]
    values = seen["log_weight"][last].tolist()
    best = int(gain.to_numpy().argmax())
    return (values[best] + values[min(best + 1, len(values) - 1)]) / 2 if gain.iloc[best] > 0 else -math.inf


def sampling_key(log_weight: Column, doc_id: Column) -> Column:
    """Sharpened log-weight plus Gumbel noise drawn from a hash of the id."""
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id), 12) + 0.5) / float(1 << 52)
    return log_weight * SHARPNESS - F.log(-F.log(uniform))


def kth_largest(keys: DataFrame, k: int) -> float:
    """The k-th largest value of the column ``key``, by counting ever finer
    ranges: no step sorts or moves the rows."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    while low < high:
        width = (high - low) / 1024
        if low + width == low or high - width == high:
            break
        part = F.least(F.floor((F.col("key") - low) / width), F.lit(1023))
        rows = keys.where(F.col("key").between(low, high)).groupBy(part.alias("part"))
        rows = rows.agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
        for r in sorted(rows.collect(), key=lambda r: -r.part):
            if r.n >= k:
                low, high = r.low, r.high
                break
            k -= r.n
    return low


def resample(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", k: int | None = None
) -> DataFrame:
    """The sampled rows of ``docs`` with all their columns.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``.  ``k`` is the size
    of the sample; by default the number of documents whose weight is on the
    good side of the labelled ones.  Documents of equal key (rows that repeat
    an id and text) are kept together.  Without usable labels, and for an
    empty table, all rows stay.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sample = labelled_sample(labels)
    if not sample["target"].any() or sample["target"].all():
        return docs
    weight = fit(rows, sample).log_weight
    row = row_key(docs, doc_id, text)
    scores = docs.select(row.alias("row"), docs[doc_id].alias("doc_id"), weight(docs[text]).alias("log_weight"))
    scores = stage(scores, "weights")
    if k is None:
        k = scores.where(F.col("log_weight") > _cut(scores, sample)).count()
    if k >= scores.count():
        return docs
    keys = scores.select("row", sampling_key(F.col("log_weight"), F.col("doc_id")).alias("key"))
    least = kth_largest(keys, k) if k > 0 else math.inf
    return without(docs, row, keys.where(F.col("key") < least).select("row"))
