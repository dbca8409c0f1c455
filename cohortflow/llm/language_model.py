"""Score texts with a language model learned from their own corpus.

The model predicts a text bit by bit.  Predictors with contexts of different
length look up how often the next bit was one after the same bytes; a
logistic mixer weighs them, with weights that depend on how often the word so
far was seen, and a last step corrects what the mixer gets wrong on average.

A text costs the sum of its words, so the work is done once for each different
word of the corpus, however often it occurs:

* the first byte of a word is predicted from the end of the word before it,
* its other bytes, and the gap after it, from the word so far.

These two pieces of words are called units here.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import stage

# Bytes of a word that the first byte of the next one depends on.
LOOK_BACK = 3
# Bits of the number of contexts, and of the number of counters, for contexts
# of one byte to four bytes.
CONTEXT_BITS = (8, 12, 15, 15)
COUNTER_BITS = (16, 19, 21, 21)
# Weights are chosen by how often the word so far was seen, as a power of two.
GATES = 10
# Predictions that the last step corrects, from almost surely 0 to surely 1.
LEVELS = np.linspace(-8, 8, 33)
INPUTS = len(CONTEXT_BITS) + 2
RATE, BATCH = 0.1, 4096
# Units that one task works on at once, and units that are counted before a
# task hands them on.
SLICE_UNITS = 40_000
COUNTED = 1_000_000
# Texts whose words are looked at together.
GROUP = 200
# A unit that makes up more than one in so many words, and isn't very long, is
# known to all tasks: at most twice as many units, about 16 MB.
FREQUENT = 100_000
FREQUENT_BYTES = 64

PRIME = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(PRIME), -1, 1 << 64))


def words_of(texts: pa.Array) -> list[list[bytes]]:
    """Words of each text in lower case (only A-Z change), and an empty word at
    its end.  Each word is a unit."""
    return [[*(text.as_py() or "").encode().lower().split(), b""] for text in texts]


def starts_of(words: list[bytes]) -> np.ndarray:
    """The other unit of each word, as a number: its first byte behind a gap and
    the end of the word before it.  The empty word begins with another gap.

    ``words`` are those of whole texts in a row.  The lowest byte of a number
    is the word's first one, the next ``LOOK_BACK`` are those before the gap,
    and the highest tells how many of them there are.
    """
    data = np.frombuffer(b" " * (LOOK_BACK + 1) + b" ".join(words) + b" ", np.uint8)
    gaps = np.flatnonzero(data[LOOK_BACK:-1] == ord(" ")) + LOOK_BACK
    before = np.minimum(np.diff(gaps, prepend=LOOK_BACK - 1) - 1, LOOK_BACK)
    starts = (before << 8 * (LOOK_BACK + 1)) + data[gaps + 1]
    for k in range(1, LOOK_BACK + 1):
        starts += np.where(before >= k, data[gaps - k].astype(np.int64) << 8 * k, 0)
    return starts


def start_unit(start: int) -> bytes:
    """The unit that a number of ``starts_of`` stands for."""
    before, *rest = start.to_bytes(LOOK_BACK + 2)
    return bytes(rest[LOOK_BACK - before : -1]) + b" " + bytes(rest[-1:])


def start_number(unit: bytes) -> int:
    return (len(unit) - 2 << 8 * (LOOK_BACK + 1)) + int.from_bytes(unit[:-2] + unit[-1:])


def count_units(docs: DataFrame) -> DataFrame:
    """Uses ``n`` of every unit of ``docs`` (``text``, ``learned``) in the
    texts that are learned from; units of other texts alone have zero."""

    def rows(total: Counter, others: set[bytes]) -> pa.RecordBatch:
        total.update(dict.fromkeys(others - total.keys(), 0))
        return pa.RecordBatch.from_pydict({"unit": pa.array(total, pa.binary()), "n": pa.array(total.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, others = Counter(), set()
        for batch in batches:
            for low in range(0, len(batch), GROUP):
                group = batch.slice(low, GROUP)
                texts, learned = words_of(group["text"]), group["learned"].to_pylist()
                for words, counts in zip(texts, learned, strict=True):
                    (total if counts else others).update(words)
                starts, where = np.unique(starts_of(list(chain.from_iterable(texts))), return_inverse=True)
                n = np.bincount(where, np.repeat(learned, list(map(len, texts)))).astype(np.int64)
                total.update(dict(zip(map(start_unit, starts.tolist()), n.tolist(), strict=True)))
                if len(total) + len(others) > COUNTED:
                    yield rows(total, others)
                    total, others = Counter(), set()
        yield rows(total, others)

    return docs.select("text", "learned").mapInArrow(count, "unit binary, n long").groupBy("unit").agg(F.sum("n").alias("n"))


@dataclass
class Bytes:
    """The predicted bytes of some units, with their contexts, ordered by the
    word so far and the byte."""

    unit: np.ndarray  # the unit of each byte
    value: np.ndarray
    contexts: list[np.ndarray]  # hashed, one array for each length
    prefix: np.ndarray  # number of the word so far; negative if unknown
    n: np.ndarray  # uses of the unit


def bits_of(value: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The eight bits of all bytes in turn, each behind the bits before it."""
    for i in range(8):
        yield (1 << i) | (value >> (8 - i)), (value >> (7 - i)) & 1


def _hash(value: np.ndarray, bits: int) -> np.ndarray:
    return ((value.astype(np.uint64) * PRIME) >> np.uint64(64 - bits)).astype(np.int64)


def lay_out(units: list[bytes], n: np.ndarray) -> Bytes:
    """Predicted bytes of units: those of words but for the first, and the gap
    after them; of the others, the last byte."""
    gap = b"\0" * LOOK_BACK + b" "
    whole = np.array([b" " not in u for u in units], bool)
    parts = [gap + u + b" " if w else u.rjust(len(gap) + 1, b"\0") for u, w in zip(units, whole, strict=True)]
    data = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    begins = np.cumsum(sizes) - sizes
    unit = np.repeat(np.arange(len(parts)), sizes)
    place = np.arange(len(data)) - begins[unit] - len(gap)
    at = np.flatnonzero(np.where(whole[unit], place > 0, place == 0))
    unit, recent, contexts = unit[at], np.zeros(len(at), np.uint64), []
    for k, bits in enumerate(CONTEXT_BITS):
        recent |= data[at - 1 - k].astype(np.uint64) << np.uint64(8 * k)
        contexts.append(_hash(recent, bits) if k else recent.astype(np.int64))
    prefix = np.where(whole[unit], _prefixes(data, begins[unit], at), -1)
    words = np.flatnonzero(whole)
    if len(words):
        # Words that begin like the first or the last one here may stand in
        # other slices too, so that what follows isn't fully known.
        edges = min(words, key=units.__getitem__), max(words, key=units.__getitem__)
        prefix[np.isin(prefix, prefix[np.isin(unit, edges)])] = -1
    value = data[at].astype(np.int64)
    order = np.argsort((prefix << 8) + value)
    return Bytes(unit[order], value[order], [c[order] for c in contexts], prefix[order], n[unit[order]])


def _prefixes(data: np.ndarray, begins: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Equal numbers for equal bytes from ``begins`` up to ``at``, by a rolling hash."""
    powers, back = (np.multiply.accumulate(np.full(len(data) + 1, p)) for p in (PRIME, INVERSE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers[:-1])])
    return np.unique((sums[at] - sums[begins]) * back[begins], return_inverse=True)[1]


@dataclass
class Model:
    """Counters of the hashed contexts, weights of the mixer and corrections."""

    counters: Broadcast  # see ``count_contexts``; about 20 MB
    weights: np.ndarray
    corrections: np.ndarray  # zeros and ones seen at each gate and level

    def inputs(self, units: Bytes, learning: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each of the eight bits: the predictors' log-odds, the gate and
        the true bit.  While learning, a word's own use doesn't count."""
        own = (units.n > 0).astype(np.float32) if learning else np.float32(0)
        seen = units.prefix >= 0
        for node, bit in bits_of(units.value):
            x = np.empty((INPUTS, len(bit)), np.float32)
            x[-1] = 0.3
            for k, (zeros, ones) in enumerate(self.counters.value):
                slot = _hash((units.contexts[k] << 8) + node, COUNTER_BITS[k])
                x[k] = _log_odds(zeros[slot].astype(np.float32), ones[slot].astype(np.float32), bit, own)
            # Bytes are ordered so that equal words with equal bits are neighbours.
            where = np.cumsum(np.diff((units.prefix << 8) + node, prepend=-(1 << 10)) != 0) - 1
            ones = np.bincount(where, units.n * bit)[where] * seen
            zeros = np.bincount(where, units.n * (1 - bit))[where] * seen
            x[-2] = _log_odds(zeros, ones, bit, own)
            times = np.maximum(zeros + ones - own, 0)
            yield x, np.minimum(np.log2(times + 1).astype(np.int64), GATES - 1), bit

    def learn(self, units: Bytes) -> None:
        """Adapt weights and corrections, a batch of bytes at a time."""
        chance = np.random.default_rng(0).permutation(len(units.value))
        for x, gate, bit in self.inputs(units, learning=True):
            for low in range(0, len(chance), BATCH):
                some = chance[low : low + BATCH]
                xs, g, b, n = x[:, some], gate[some], bit[some], units.n[some]
                odds = (self.weights[g].T * xs).sum(0)
                error = (b - _chance(odds)) * n
                total = np.maximum(np.bincount(g, n, GATES), 1)
                steps = [np.bincount(g, error * row, GATES) / total for row in xs]
                self.weights += RATE * np.array(steps).T
                cell = g * len(LEVELS) + np.rint(np.clip(odds, -8, 8) * 2 + 16).astype(np.int64)
                for value in (0, 1):
                    self.corrections[value] += np.bincount(cell, n * (b == value), GATES * len(LEVELS))

    def cost(self, units: Bytes, n_units: int) -> np.ndarray:
        """Bits that each unit costs."""
        cost = np.zeros(n_units)
        zeros, ones = self.corrections
        # A prior of a few bits keeps corrections near the mixer's own value.
        usual = np.tile(_chance(LEVELS), GATES)
        corrected = (ones + 4 * usual) / (zeros + ones + 4)
        for x, gate, bit in self.inputs(units, learning=False):
            odds = np.clip((self.weights[gate].T * x).sum(0), -8, 8)
            low = np.minimum((odds * 2 + 16).astype(np.int64), len(LEVELS) - 2)
            part, cell = odds * 2 + 16 - low, gate * len(LEVELS) + low
            p = (_chance(odds) + corrected[cell] * (1 - part) + corrected[cell + 1] * part) / 2
            cost -= np.bincount(units.unit, np.log2(np.where(bit == 1, p, 1 - p)), n_units)
        return cost


def _log_odds(zeros, ones, bit, own) -> np.ndarray:
    return np.log((np.maximum(ones - own * bit, 0) + 0.4) / (np.maximum(zeros - own * (1 - bit), 0) + 0.4))


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _sliced(units: DataFrame, n_units: int) -> DataFrame:
    """Units in partitions of neighbours in the alphabet."""
    return units.repartitionByRange(max(1, math.ceil(n_units / SLICE_UNITS)), "unit")


def _slice_of(batches: Iterator[pa.RecordBatch]) -> tuple[list[bytes], np.ndarray]:
    units, n = [], [np.zeros(0)]
    for batch in batches:
        units += batch["unit"].to_pylist()
        n.append(batch["n"].to_numpy())
    return units, np.concatenate(n)


def count_contexts(units: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """How often each next bit was zero and one, for contexts of one byte to
    four bytes.

    Contexts are hashed: there are at most 18 million pairs of a context and
    the next byte, whatever the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = lay_out(batch["unit"].to_pylist(), batch["n"].to_numpy())
            for k, context in enumerate(found.contexts):
                cell, where = np.unique((context << 8) + found.value, return_inverse=True)
                columns = {"k": np.full(len(cell), k, np.int32), "cell": cell.astype(np.int32)}
                yield pa.RecordBatch.from_pydict(columns | {"n": np.bincount(where, found.n, len(cell))})

    cells = units.where("n > 0").mapInArrow(count, "k int, cell int, n double")
    cells = cells.groupBy("k", "cell").agg(F.sum("n").alias("n")).toArrow()
    order, cell, n = (cells[c].to_numpy() for c in ("k", "cell", "n"))
    counters = []
    for k, bits in enumerate(COUNTER_BITS):
        context, value = np.divmod(cell[order == k].astype(np.int64), 256)
        zeros, ones = np.zeros((2, 1 << bits))
        for node, bit in bits_of(value):
            slot = _hash((context << 8) + node, bits)
            ones += np.bincount(slot, n[order == k] * bit, 1 << bits)
            zeros += np.bincount(slot, n[order == k] * (1 - bit), 1 << bits)
        # Large counts are scaled down together, which keeps their ratio.
        scale = np.maximum(np.maximum(zeros, ones) / 60000, 1)
        counters.append(((zeros / scale).astype(np.float16), (ones / scale).astype(np.float16)))
    return counters


def fit(units: DataFrame, n_units: int) -> Model:
    """Learn from counted units.  Every task adapts the mixer to its slice of
    the vocabulary; the model takes the mean of their weights."""
    counters = units.sparkSession.sparkContext.broadcast(count_contexts(units))
    model = Model(counters, np.full((GATES, INPUTS), 0.25), np.zeros((2, GATES * len(LEVELS))))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, n = _slice_of(batches)
        if units:
            own = Model(model.counters, model.weights.copy(), model.corrections.copy())
            own.learn(lay_out(units, n))
            values = np.concatenate([[1], own.weights.ravel(), own.corrections.ravel()])
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(values), dtype=np.int32), "value": values})

    learned = _sliced(units.where("n > 0"), n_units).mapInArrow(learn, "at int, value double")
    learned = learned.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").toArrow()["value"].to_numpy()
    if len(learned):
        slices, weights, corrections = np.split(learned, [1, 1 + model.weights.size])
        model.weights = weights.reshape(model.weights.shape) / slices
        model.corrections = corrections.reshape(model.corrections.shape)
    return model


def unit_costs(units: DataFrame, n_units: int, model: Model) -> DataFrame:
    """Units with their uses ``n`` and the bits that they ``cost``."""

    def cost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, n = _slice_of(batches)
        if units:
            bits = model.cost(lay_out(units, n), len(units))
            yield pa.RecordBatch.from_pydict({"unit": pa.array(units, pa.binary()), "n": n.astype(np.int64), "cost": bits})

    return _sliced(units, n_units).mapInArrow(cost, "unit binary, n long, cost double")


def text_sums(docs: DataFrame, costs: DataFrame, n_learned: int) -> DataFrame:
    """Sums over the units of each text: its words (``n_tokens``), those that
    were learned (``n_known``), the decimal logarithms of their uses plus one
    (``log_uses``), and ``bits``.

    Frequent units are added up where the text is read; only rare ones are
    joined to their costs.
    """
    frequent = costs.where((F.col("n") > n_learned / FREQUENT) & (F.octet_length("unit") <= FREQUENT_BYTES)).toArrow()
    frequent = {c: frequent[c].to_pylist() for c in ("unit", "n", "cost")}
    place = {unit: i for i, unit in enumerate(frequent["unit"])}
    is_word = np.array([b" " not in unit for unit in place], float)
    starts = sorted((start_number(unit), i) for unit, i in place.items() if b" " in unit)
    # The last number is larger than any start.
    starts, start_place = np.array([*starts, (1 << 62, -1)], np.int64).T
    values = np.array([is_word, is_word, is_word * np.log10(np.array(frequent["n"]) + 1), frequent["cost"]])
    # Units that aren't frequent add nothing here.
    values = np.concatenate([values.reshape(4, -1), np.zeros((4, 1))], axis=1)
    kinds = {"n_tokens": pa.int64(), "n_known": pa.int64(), "log_uses": pa.float64(), "bits": pa.float64()}

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, len(whole), GROUP):
                batch = whole.slice(low, GROUP)
                texts = words_of(batch["text"])
                text = np.repeat(np.arange(len(texts)), list(map(len, texts)))
                words = list(chain.from_iterable(texts))
                known = np.fromiter(map(place.get, words, repeat(-1)), np.int64, len(words))
                start = starts_of(words)
                at = np.searchsorted(starts, start)
                known_start = np.where(starts[at] == start, start_place[at], -1)
                sums = [np.bincount(text, v[known] + v[known_start], len(texts)) for v in values]
                sums = [pa.array(s).cast(t) for s, t in zip(sums, kinds.values(), strict=True)]
                # No unit is like the keys of these rows.
                keys = pa.array([b"  %d" % i for i in range(len(texts))], pa.binary())
                columns = {"doc_id": batch["doc_id"], "unit": keys, "uses": pa.nulls(len(texts), pa.int64())}
                yield pa.RecordBatch.from_pydict(columns | {"sums": pa.StructArray.from_arrays(sums, list(kinds))})
                at = np.flatnonzero(known < 0)
                rare = Counter(zip(text[at].tolist(), map(words.__getitem__, at.tolist()), strict=True))
                at = np.flatnonzero(known_start < 0)
                rare.update(zip(text[at].tolist(), map(start_unit, start[at].tolist()), strict=True))
                columns = {"doc_id": batch["doc_id"].take(pa.array([i for i, _ in rare], pa.int64()))}
                columns |= {"unit": pa.array([unit for _, unit in rare], pa.binary()), "uses": pa.array(rare.values(), pa.int64())}
                yield pa.RecordBatch.from_pydict(columns | {"sums": pa.nulls(len(rare), pa.struct(list(kinds.items())))})

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    sums = "struct<n_tokens:long,n_known:long,log_uses:double,bits:double>"
    parts = docs.select("doc_id", "text").mapInArrow(add_up, f"doc_id {doc_type}, unit binary, uses long, sums {sums}")
    words = F.when(F.col("unit").contains(F.lit(b" ")), 0).otherwise(F.col("uses"))
    rare = {
        "n_tokens": words,
        "n_known": F.when(F.col("n") > 0, words).otherwise(0),
        "log_uses": words * F.log10(F.col("n") + 1),
        "bits": F.col("uses") * F.col("cost"),
    }
    parts = parts.join(costs, "unit", "left")
    return parts.groupBy("doc_id").agg(*(F.sum(F.coalesce(f"sums.{c}", value)).alias(c) for c, value in rare.items()))


def score_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """Log-probability of every text of ``docs`` (``doc_id``, ``text``), under
    a model of the texts for which ``learned`` is true.

    ``score`` is the decimal logarithm of the model's probability of the text,
    as a sequence of words, and ``bits_per_byte`` its cost for each of their
    bytes, gaps included.  ``base_score`` is the one of a model that only counts words:
    ``train_tokens`` of them, the end of each text included.  ``n_tokens`` and
    ``n_known`` count the words of the text and those that were learned.

    Null and empty texts consist of their end.  Texts that share an id, or
    have none, are scored together.  If nothing was learned, all words are
    new.  An empty table gives no rows.
    """
    docs = docs.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned"))
    units = stage(count_units(docs), "units")
    costs = stage(unit_costs(units, units.count(), fit(units, units.where("n > 0").count())), "unit-costs")
    words = costs.where(~F.col("unit").contains(F.lit(b" ")) & (F.col("n") > 0))
    n, v = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    rows = text_sums(docs, costs, n)
    return rows.select(
        "doc_id",
        F.col("n_tokens").cast("long").alias("n_tokens"),
        F.col("n_known").cast("long").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("log_uses") - F.col("n_tokens") * math.log10(n + v + 1)).alias("base_score"),
        (F.col("bits") * -math.log10(2)).alias("score"),
    )
