"""Redirects, changed documents and indexing those anew. Fetches and documents are made up for the tests."""

import datetime as dt

import oracle
import pytest
from pyspark.sql import functions as F

from weft.operators import redirects
from weft.plans import freshness, indexing
from weft.sources import tables as t

MARCH, JULY = dt.datetime(2026, 3, 1), dt.datetime(2026, 7, 1)
FETCH = "fetch_id long, url string, fetched_at timestamp_ntz, status int, html string"
REFETCH = "refetch_id long, url string, fetched_at timestamp_ntz, status int, location string, html string"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_redirects_equal_reference_sql(spark, folder, request):
    tables = request.getfixturevalue(folder)
    oracle.assert_same(freshness.resolve_redirects(spark, tables), oracle.duck(tables), freshness.RESOLVE_REDIRECTS_SQL)


def _log(spark):
    chain = [(i, f"c{i}", JULY, 301, f"c{i + 1}", None) for i in range(12)]
    first = spark.createDataFrame([(1, "old", MARCH, 301, None), (2, "a", MARCH, 200, "<p>cat"), (3, "b", MARCH, 200, "<p>dog")], FETCH)
    again = spark.createDataFrame(chain + [
        (20, "c12", JULY, 404, None, "<p>gone"), (21, "loop", JULY, 302, "loop", None), (22, "b", JULY, 307, "a", None),
        (23, "blank", JULY, 308, "", None), (24, "lost", JULY, 303, "nowhere", None), (25, "to old", JULY, 301, "old", None),
        (26, "a", MARCH, 200, None, "<p>cat bird"),
    ], REFETCH)
    return redirects.all_fetches(first, again)


def test_where_redirects_end(spark):
    rows = redirects.resolve(redirects.newest_fetches(_log(spark))).collect()
    found = {r.url: (r.outcome, r.final_url, r.hops, r.status) for r in rows}
    assert found["c12"] == ("page", "c12", 0, 404)
    assert found["c3"] == ("page", "c12", 9, 404)
    assert found["c2"] == ("failed", "c11", 9, None)
    assert found["loop"] == ("failed", "loop", 9, None)
    assert found["b"] == ("page", "a", 1, 200)
    assert found["blank"] == ("page", "blank", 0, 308)
    assert found["lost"] == ("unknown", "nowhere", 1, None)
    assert found["old"] == ("unknown", "old", 0, None)
    assert found["to old"] == ("unknown", "old", 1, None)


def test_changed_documents(spark):
    docs = spark.createDataFrame([("a", "cat bird "), ("b", "dog "), ("loop", "x "), ("blank", None), ("lost", "y "), ("new", "z")],
                                 "url string, content string")
    rows = freshness.changed_documents(docs, _log(spark)).collect()
    assert {r.url: (r.final_url, r.text) for r in rows} == {"b": ("a", "cat bird "), "loop": ("loop", "")}


def test_reindexing_twice_changes_nothing(spark, sf001, scratch):
    docs, postings = t.doc_store(spark, sf001), t.postings(spark, sf001)
    fetches = redirects.all_fetches(t.fetch_log(spark, sf001), t.refetch_log(spark, sf001))
    weights = freshness.reindex(docs, fetches, postings, f"{scratch}/1")
    changed = spark.read.parquet(f"{scratch}/1/documents")
    assert changed.count() == freshness.index_freshness(spark, sf001).count() > 0
    assert changed.columns == docs.columns and spark.read.parquet(f"{scratch}/1/vectors").count() == changed.count()
    updated = docs.join(changed.select("id"), "id", "left_anti").unionByName(changed)
    again = freshness.reindex(updated, fetches, spark.read.parquet(f"{scratch}/1/postings"), f"{scratch}/2")
    assert spark.read.parquet(f"{scratch}/2/documents").count() == 0
    assert weights.exceptAll(again).count() == again.exceptAll(weights).count() == 0
    # postings of changed documents are those of their new text, all others are the merged stored ones
    new = indexing.analysis.term_frequency(changed)
    old = indexing.index_merge(spark, sf001).join(changed.select(F.col("url").alias("document_url")), "document_url", "left_anti")
    want = new.unionByName(old)
    got = spark.read.parquet(f"{scratch}/1/postings").select(*want.columns)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
