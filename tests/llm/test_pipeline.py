"""The whole pipeline, and which rows its stages keep."""

import corpus_pipeline
from cohortflow.llm import decontaminate, exact_dedup, simhash


def _ids(docs):
    return sorted((r.doc_id is not None, r.doc_id, r.text) for r in docs.collect())


def test_rows_that_stay(spark):
    long, near = ("This is how the made-up text of one document goes on for a while. " * n for n in (9, 10))
    rows = [(1, "same"), (1, "unique"), (2, "same"), (3, "twice"), (3, "twice"), (None, "same"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS key", "2 AS dropped")
    kept = exact_dedup.keep_one_copy(docs)
    assert kept.columns == docs.columns
    assert _ids(kept) == [(True, 1, "unique"), (True, 2, "same"), (True, 3, "twice"), (True, 5, "")]

    docs = spark.createDataFrame([(7, long), (7, "something else entirely"), (6, near)], "doc_id long, text string")
    assert _ids(simhash.keep_one_near_duplicate(docs)) == [(True, 6, near), (True, 7, "something else entirely")]

    item = "one two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(8, f"before {item} after"), (8, "clean text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert _ids(decontaminate.remove_leaks(docs, items)) == [(True, 8, "clean text")]


def test_all_stages_on_odd_rows(spark, odd_docs, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text").limit(300)
    docs = docs.union(docs.limit(5)).union(odd_docs.select("doc_id", "text"))
    for _, function in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, function(spark, docs, medium_dir)
        assert docs.columns == before.columns and 0 < docs.count() <= before.count()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, medium_dir).collect()
    assert [r.n_tokens * 4 for r in tokens] == [len(r.ids) for r in tokens]
    assert len({(r.doc_id, r.decoded) for r in tokens}) == len(tokens) == docs.count()


def test_runs_on_a_folder(spark, small_dir):
    tokens = corpus_pipeline.run(spark, small_dir)
    assert tokens.columns == ["doc_id", "n_tokens", "ids", "decoded"] and tokens.count() > 0
