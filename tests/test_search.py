import pytest
from pyspark.sql import functions as F

from test_index import GOLDEN_DOCS, golden_postings
from weft.operators import fulltext, index
from weft.plans import search


def test_fulltext_stems(spark):
    texts = spark.createDataFrame([("Running dying day generously the x2y",)], "text string")
    got = {r.word: r.lexeme for r in fulltext.fulltext_stems(texts).collect()}
    assert got == {"running": "run", "dying": "die", "day": "day", "generously": "generous", "x2y": "x2y"}


def test_search_routes_requests(spark):
    docs = spark.createDataFrame([(i, u, c) for i, (u, c) in enumerate(GOLDEN_DOCS)], "id long, url string, content string")
    postings = golden_postings(spark)
    log = spark.createDataFrame(
        [(1, None, "true"), (2, "", "false"), (3, "cats", "TRUE"), (4, "cat", "false "), (5, "cat", None),
         (6, "  ", "true"), (7, "cat dog", "yes")],
        "query_id long, q string, ts string")
    idx = search.SearchIndex.build(postings, docs)
    rows = search.answer_log(log, idx).collect()
    by = {}
    for r in rows:
        by.setdefault(r.query_id, []).append(r)
    assert [r.error for r in by[1]] == ["Missing query"] and by[1][0].rank is None
    assert [r.error for r in by[2]] == ["Missing query"]
    assert [(r.doc_url, r.snippet) for r in by[3]] == [("d1", "The cat and the cat, dog.")]
    assert by[3][0].score == pytest.approx(0.075991, abs=1e-6)
    assert [(r.doc_url, r.snippet) for r in by[4]] == [("d1", None)]
    assert by[4][0].score == pytest.approx(0.401373, abs=1e-6)
    assert [r.doc_url for r in by[5]] == ["d1"]
    assert 6 not in by
    assert [r.doc_url for r in sorted(by[7], key=lambda r: r.rank)] == ["d1", "d2", "d4"]


def test_extract_fetched_pages_is_latest_fetch_entries(spark, sf001):
    from weft.operators import extract
    from weft.plans import extraction

    got = extraction.extract_fetched_pages(spark, sf001)
    latest = extraction.latest_page_versions(spark, sf001).select("url", "html")
    want = extract.page_entries(latest, key=None)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
    assert got.where(F.col("outLinks").isNull() | F.col("imageLinks").isNull()).count() == 0
