"""Filter and source reports against DuckDB and plain restatements."""

from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from cohortflow.llm import filter_audit, queries, source_audit


def _same_rows(df, sql, **tables):
    con = duckdb.connect()
    for name, table in tables.items():
        con.register(name, table) if isinstance(table, pa.Table) else con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table}')"
        )
    want = con.execute(sql)
    assert df.columns == [d[0] for d in want.description]
    want = sorted(want.fetchall())
    assert sorted(map(tuple, df.collect())) == want
    return len(want)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_reports_match_sql(spark, data_root, size):
    folder = f"{data_root}/{size}"
    tables = {name: f"{folder}/{name}.parquet" for name in ("documents", "labels")}
    assert _same_rows(queries.run_filter_audit(spark, folder), filter_audit.FILTER_AUDIT_SQL, **tables) >= 600
    _same_rows(queries.run_source_audit(spark, folder), source_audit.SOURCE_AUDIT_SQL, **tables)


def test_larger_source_report(spark, medium_dir):
    documents = f"{medium_dir}/documents.parquet"
    n = _same_rows(queries.run_source_audit(spark, medium_dir), source_audit.SOURCE_AUDIT_SQL, documents=documents)
    assert n > 1000


def test_odd_documents(spark, odd_docs, no_docs):
    docs = odd_docs.selectExpr("doc_id", "text", "label AS lang", "key AS source", "component AS part", "1 AS failed")
    labels = odd_docs.where("doc_id is not null").selectExpr("doc_id", "1 AS quality", "int(null) AS toxic").distinct()
    tables = {"documents": docs.toArrow(), "labels": labels.toArrow()}
    assert _same_rows(filter_audit.audit_filters(docs, labels), filter_audit.FILTER_AUDIT_SQL, **tables) == 600
    _same_rows(source_audit.audit_sources(docs), source_audit.SOURCE_AUDIT_SQL, **tables)
    none = no_docs.selectExpr("doc_id", "text", "label AS lang", "key AS source")
    assert filter_audit.audit_filters(none, labels).count() == 0
    assert source_audit.audit_sources(none).count() == 0


def test_large_groups_of_copies(spark):
    """Copies of one text in several shares, and another text between them."""
    docs = spark.range(1000).selectExpr("id AS doc_id", "if(id % 10 = 3, 'b', 'a') AS text", "'en' AS lang")
    texts = docs.selectExpr("*", "1L AS digest")  # as if both texts had one digest
    assert filter_audit.later_copies(texts).count() == 998


def test_sorted_terms():
    long = "x" * 70
    texts = ["Ab ab, aB|abc", "", f"{long}b {long}a {long}a eightabc eightabcd", "ab" + long, "été 1 ÉTÉ eightabc", "ab"]
    terms, group, docs, uses = source_audit.count_terms(pa.array(texts, pa.large_string()), np.array([0, 0, 0, 1, 1, 1]))
    found = dict(zip(zip(terms.to_pylist(), group.tolist()), zip(docs.tolist(), uses.tolist())))
    want = {}
    for number, names in ((0, texts[:3]), (1, texts[3:])):
        words = [["ab", "ab", "ab", "abc"], [], [long + "b", long + "a", long + "a", "eightabc", "eightabcd"]]
        words = words if number == 0 else [["ab" + long], ["été", "ÉtÉ", "eightabc"], ["ab"]]
        uses, docs = Counter(w for t in words for w in t), Counter(w for t in words for w in set(t))
        want |= {(w, number): (docs[w], uses[w]) for w in uses}
    assert found == want and terms.to_pylist() == sorted(terms.to_pylist(), key=str.encode)
