import pytest

# Texts that every operator has to cope with, made up for the tests.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "The same short text.",
    "The same short text.",
    "word " * 3000,
    "x" * 30000,
    "<|startoftext|>Ünï ́ cödé<|endoftext|>'S 123\u2003end\x1cmark",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with repeated and null ids, and columns named like inner ones."""
    ids = [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]
    rows = [(i, t, "k", 1, None) for i, t in zip(ids, ODD_TEXTS, strict=True)]
    rows += [(6, "The same short text.", "k", 1, None), (None, "a", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, component int, label string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def sample_docs(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet")
