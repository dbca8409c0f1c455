"""Duplicate finders against brute force on small tables."""

import hashlib
import random
from collections import defaultdict

import pytest
import xxhash

from cohortflow.llm import components, exact_dedup, line_dedup, simhash, staging


def _components(nodes, linked):
    """Smallest member of each node's component, by repeated merging."""
    of = {n: n for n in nodes}
    for a, b in linked:
        old, new = max(of[a], of[b]), min(of[a], of[b])
        of = {n: new if c == old else c for n, c in of.items()}
    return of


def test_components(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    edges += [(1000 + i, 1001 + i) for i in range(60)] + [(2000, 2001 + i) for i in range(60)] + [(5, 5)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    real = [(a, b) for a, b in edges if a != b]
    assert found == _components({n for e in real for n in e}, real)
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_exact_groups(spark, sample_docs, odd_docs, no_docs):
    docs = sample_docs.select("doc_id", "text").union(odd_docs.selectExpr("doc_id + 100000", "text"))
    groups = defaultdict(list)
    for r in docs.collect():
        groups[r.text or ""].append(r.doc_id)
    want = []
    for text, ids in groups.items():
        keep = max(i for i in ids if i is not None)
        want += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    key = str
    assert sorted(map(tuple, exact_dedup.exact_groups(docs).collect()), key=key) == sorted(want, key=key)
    assert exact_dedup.exact_groups(no_docs).count() == 0
    assert exact_dedup.keep_one_copy(odd_docs).columns == odd_docs.columns


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, sample_docs, odd_docs, no_docs):
    rng = random.Random(7)
    base = [rng.choice(["alpha", "beta", "gamma", "delta"]) + str(rng.randrange(900)) for _ in range(1500)]
    edited = []
    for i in range(60):
        words = list(base)
        for _ in range(i % 5):
            words[rng.randrange(len(words))] = f"new{i}"
        edited.append((200000 + i, " ".join(words)))
    docs = sample_docs.select("doc_id", "text").union(odd_docs.selectExpr("doc_id + 100000", "text"))
    docs = docs.union(spark.createDataFrame(edited, "doc_id long, text string"))
    texts = [(r.doc_id, _fingerprint(r.text)) for r in docs.collect()]
    prints = sorted({p for _, p in texts})
    near = [(a, b) for i, a in enumerate(prints) for b in prints[:i] if (a ^ b).bit_count() <= 3]
    assert near
    of = _components(prints, near)
    least = {}
    for i, p in texts:
        if i is not None:
            least[of[p]] = min(i, least.get(of[p], i))
    want = sorted(((i, f"{p:016x}", least[of[p]]) for i, p in texts), key=str)
    assert sorted(map(tuple, simhash.near_duplicates(docs).collect()), key=str) == want
    assert simhash.near_duplicates(no_docs).count() == 0


def test_fingerprint_keys_are_not_copied_to_all_tasks(spark):
    """Each fingerprint has many keys, so a table that looks small may not be."""
    prints = staging.stage(spark.range(1000).selectExpr("xxhash64(id) AS fingerprint"), "fingerprints")
    linked = simhash.linked_fingerprints(prints, 3)
    linked.collect()
    assert "BroadcastExchange" not in linked._jdf.queryExecution().executedPlan().toString()


def _shingles(line):
    return {line[i : i + 5] for i in range(max(len(line) - 4, 1))}


@pytest.fixture(scope="module")
def edited_lines(spark):
    """A group of nearly equal long lines, two short ones and blanks."""
    rng = random.Random(5)
    base = "".join(rng.choice("abcdefgh ijklm") for _ in range(300))
    rows = []
    for i in range(40):
        at = rng.randrange(290)
        own = "".join(rng.choice("nopqrstu vwxyz") for _ in range(120))
        rows.append((i, f"{base[:at]}{i:03d}{base[at + 3:]}\n\n{own}\nshort\n"))
    return spark.createDataFrame([*rows, (100, None), (101, ""), (None, "short\nshort")], "doc_id long, text string")


def test_repeated_lines(edited_lines, odd_docs, no_docs):
    lines = sorted((r.doc_id, n, t) for r in edited_lines.where("doc_id < 100").collect() for n, t in enumerate(r.text.split("\n")) if t.strip())
    texts = sorted({t for _, _, t in lines})
    sets = {t: _shingles(t) for t in texts}
    linked = [(a, b) for i, a in enumerate(texts) for b in texts[:i] if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    of, seen, want = _components(texts, linked), set(), defaultdict(set)
    for doc, n, text in lines:
        if of[text] in seen:
            want[doc].add(n)
        seen.add(of[text])
    out = {r.doc_id: r for r in line_dedup.remove_repeated_lines(edited_lines).collect()}
    before = {r.doc_id: r.text for r in edited_lines.collect()}
    for doc, row in out.items():
        if doc is None or before[doc] is None:
            assert row.text == before[doc] and row.n_dropped == 0
        else:
            assert row.text == "\n".join(t for n, t in enumerate(before[doc].split("\n")) if n not in want[doc])
            assert row.n_dropped == len(want[doc])
    odd = line_dedup.remove_repeated_lines(odd_docs)
    assert odd.columns == [*odd_docs.columns, "n_dropped"] and odd.count() == odd_docs.count()
    assert line_dedup.remove_repeated_lines(no_docs).count() == 0


def test_footers_that_differ_in_a_year(spark):
    """Short lines with one changed digit are versions of one line."""
    footer = "Copyright {} Example Press, all rights reserved worldwide."
    docs = spark.createDataFrame([(y, f"own line {y * 7919}\n{footer.format(2020 + y)}") for y in range(3)], "doc_id long, text string")
    assert {r.doc_id: r.n_dropped for r in line_dedup.remove_repeated_lines(docs).collect()} == {0: 0, 1: 1, 2: 1}


def test_unlike_lines_rarely_meet(spark):
    """Lines of the same few syllables share many shingles, but few bands."""
    rng = random.Random(2)
    syllables = ["".join(rng.choice("aeiou nrst") for _ in range(4)) for _ in range(60)]
    lines = [(str(i).encode(), "".join(rng.choice(syllables) for _ in range(60))) for i in range(1000)]
    keys = line_dedup.band_keys(line_dedup.signatures(spark.createDataFrame(lines, "line_id binary, line string")))
    met = sum(r["count"] * (r["count"] - 1) // 2 for r in keys.groupBy("key").count().collect())
    assert met < 100


def test_keys_are_stored_with_numbers(spark):
    """A line has many keys, so that its digest isn't repeated for each."""
    signed = line_dedup.signatures(spark.createDataFrame([(b"1", "a made-up line")], "line_id binary, line string"))
    keys = line_dedup.band_keys(signed.selectExpr("7L AS number", "minima"))
    assert keys.dtypes == [("number", "bigint"), ("key", "bigint")] and keys.count() == line_dedup.BANDS


@pytest.mark.parametrize("length", [45, 70, 600])
def test_share_of_similar_lines_found(spark, length):
    """Of pairs just above the limit of similarity, at least nine in ten are joined."""
    rng = random.Random(length)
    lines, pairs = [], []
    while len(pairs) < 300:
        line = "".join(rng.choice("abcdefghijklmnop    ") for _ in range(length)).strip()
        copy = line
        for _ in range(max(length // 60, 1)):
            at = rng.randrange(len(line))
            copy = copy[:at] + "Z" + copy[at + 1 :]
        one, other = _shingles(line), _shingles(copy)
        if 0.8 <= len(one & other) / len(one | other) < 0.9:
            pairs.append((len(lines), len(lines) + 1))
            lines += [line, copy]
    rows = spark.createDataFrame([(str(i).encode(), t) for i, t in enumerate(lines)], "line_id binary, line string")
    of = {int(bytes(r.line_id)): bytes(r.component) for r in line_dedup.near_groups(rows).collect()}
    found = sum(a in of and of[a] == of.get(b) for a, b in pairs)
    assert found >= 0.9 * len(pairs)
