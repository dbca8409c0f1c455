"""Token ids, their round trip and counts against the tokenizers library."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cohortflow.llm import bpe_codec, token_counts
from cohortflow.llm.tokenizer_file import load_tokenizer, read_tokenizer

from .conftest import ODD_TEXTS


def _library():
    return load_tokenizer(read_tokenizer())


def test_ids_and_text(spark, sample_docs, odd_docs):
    docs = sample_docs.select("text").union(odd_docs.select("text"))
    library = _library()
    for r in docs.select("text", bpe_codec.encode_and_decode(F.col("text")).alias("c")).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.c.ids, "<u4").tolist() == ids
        assert r.c.decoded == library.decode(ids, skip_special_tokens=False)


def test_counts(spark, sample_docs, odd_docs):
    docs = sample_docs.select("text").union(odd_docs.select("text"))
    library = _library()
    for r in docs.select("text", token_counts.token_count(F.col("text")).alias("n")).collect():
        assert r.n == len(library.encode(r.text or "", add_special_tokens=False).ids)


def test_empty_table(no_docs):
    assert no_docs.select(token_counts.token_count(F.col("text")), bpe_codec.encode_and_decode(F.col("text"))).count() == 0


def test_results_are_handed_on_in_groups():
    """A batch may hold thousands of long texts, whose results together fill the memory."""
    texts, library = [f"text {i}" for i in range(1000)], _library()
    groups = list(bpe_codec.coded_groups(library, iter([pa.array(texts), pa.array([], pa.string())])))
    assert max(map(len, groups)) <= bpe_codec.GROUP
    assert [t for g in groups for t in g.field("decoded").to_pylist()] == [library.decode(library.encode(t).ids) for t in texts]


def test_shared_passages_are_cut_alike():
    passage = " ".join(f"word{i * 7919 % 1009}" for i in range(3000)).encode()
    first, second = (
        {data[a:b] for a, b in zip(at, at[1:], strict=False)}
        for data in (b"one " + passage, b"another beginning " + passage)
        for at in [bpe_codec.cuts(data)]
    )
    assert len(first & second) > 0.8 * len(first)


def test_words_across_several_chunks():
    encoder, library = bpe_codec.ChunkEncoder(_library()), _library()
    for text in [*filter(None, ODD_TEXTS), "ab" * 5000 + " c", "é" * 3000]:
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
