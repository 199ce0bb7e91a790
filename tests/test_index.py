import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oracle import assert_same, duck
from weft.operators import analysis, index, integrity
from weft.plans import crawl, extraction, indexing, loading

GOLDEN_DOCS = [("d1", "The cat and the cat, dog."), ("d2", "A dog is in fog"), ("d3", "Cot!"),
               ("d4", "bird bird bird dog"), ("d5", "The and a")]
GOLDEN_WEIGHTS = {
    ("d1", "cat"): (0.666667, 0.602060, 0.401373), ("d1", "dog"): (0.333333, 0.124939, 0.041646),
    ("d2", "dog"): (0.5, 0.124939, 0.062469), ("d2", "fog"): (0.5, 0.602060, 0.301030),
    ("d3", "cot"): (1.0, 0.602060, 0.602060), ("d4", "bird"): (0.75, 0.602060, 0.451545),
    ("d4", "dog"): (0.25, 0.124939, 0.031235),
}


def golden_postings(spark, extra=()):
    docs = spark.createDataFrame(GOLDEN_DOCS + list(extra), "url string, content string")
    return analysis.term_frequency(docs)


def test_golden_weights(spark):
    rows = index.tf_idf(golden_postings(spark)).collect()
    got = {(r.document_url, r.term): (r.tf, r.idf, r.tf_idf) for r in rows}
    assert set(got) == set(GOLDEN_WEIGHTS)
    for key, want in GOLDEN_WEIGHTS.items():
        assert got[key] == pytest.approx(want, abs=1e-6)


def test_tf_sums_to_one(spark, sf001):
    from weft.sources import tables as t

    w = index.tf_idf(index.index_merge(t.postings(spark, sf001)))
    sums = w.groupBy("document_url").agg(F.sum("tf").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-4 for r in sums)


def test_merge_adds_counts(spark):
    a = spark.createDataFrame([("cat", "d1", 2)], "term string, document_url string, tf int")
    b = spark.createDataFrame([("cat", "d1", 3), ("dog", "d1", 1)], "term string, document_url string, tf int")
    got = {(r.term, r.document_url): r.tf for r in index.index_merge(a, b).collect()}
    assert got == {("cat", "d1"): 5, ("dog", "d1"): 1}


def test_merge_in_any_grouping(spark, sf001):
    from weft.sources import tables as t

    p = t.postings(spark, sf001)
    parts = [p.where(F.col("tf") % 3 == i) for i in range(3)]
    whole = index.index_merge(p)
    pieces = index.index_merge(index.index_merge(parts[0], parts[1]), parts[2])
    assert whole.exceptAll(pieces).count() == 0 and pieces.exceptAll(whole).count() == 0


def test_upsert_changes_every_idf(spark):
    old = index.tf_idf(golden_postings(spark))
    new = index.tf_idf(golden_postings(spark, [("d6", "cat")]))
    up = {(r.document_url, r.term): r for r in index.tf_idf_upsert(new, old).collect()}
    assert up[("d6", "cat")].change == "inserted"
    assert sum(1 for r in up.values() if r.change == "inserted") == 1
    assert all(r.change == "updated" for k, r in up.items() if k != ("d6", "cat"))
    assert up[("d1", "cat")].idf == pytest.approx(0.397940, abs=1e-6)  # log10(5/2)


def test_upsert_is_idempotent(spark, sf001):
    from weft.sources import tables as t

    new = index.tf_idf(index.index_merge(t.postings(spark, sf001)))
    once = index.tf_idf_upsert(new, t.weight_rows(spark, sf001)).drop("change")
    twice = index.tf_idf_upsert(new, once)
    assert twice.where(F.col("change") == "inserted").count() == 0
    assert twice.drop("change").exceptAll(once).count() == 0


def test_integrity_finds_planted_violations(spark):
    docs = spark.createDataFrame([(1, "d1"), (2, "d2")], "id long, url string")
    postings = spark.createDataFrame(
        [(1, "cat", "d1", 2), (1, "cat", "d1", 2), (2, "cat", "d9", 1)],
        "batch_id long, term string, document_url string, tf int")
    weights = spark.createDataFrame([("d1", "cat", 0.1, 0.2, 0.02)] * 2,
                                    "document_url string, term string, tf float, idf float, tf_idf float")
    images = spark.createDataFrame([("i", "h", "", "")], "image_url string, document_url string, alt_text string, nearby_text string")
    report = integrity.violations(docs, postings, weights, images)
    got = {(r.table_name, r.rule): r.violations for r in integrity.summary(spark, report).collect()}
    assert got[("index_postings", "orphan_document")] == 1
    assert got[("weight_rows", "duplicate_key")] == 1
    assert got[("index_postings", "null_field")] == 0
    assert len(got) == 9


ORACLES = [
    (indexing.corpus_clean, indexing.CORPUS_CLEAN_SQL),
    (indexing.corpus_tokens, indexing.CORPUS_TOKENS_SQL),
    (indexing.stopword_filter, indexing.STOPWORD_FILTER_SQL),
    (indexing.index_merge, indexing.INDEX_MERGE_SQL),
    (indexing.document_lengths, indexing.DOCUMENT_LENGTHS_SQL),
    (indexing.document_frequency, indexing.DOCUMENT_FREQUENCY_SQL),
    (indexing.corpus_size, indexing.CORPUS_SIZE_SQL),
    (indexing.tf_idf, indexing.TF_IDF_SQL),
    (indexing.tf_idf_upsert, indexing.TF_IDF_UPSERT_SQL),
    (indexing.refresh_weights, indexing.REFRESH_WEIGHTS_SQL),
    (indexing.index_integrity, indexing.INDEX_INTEGRITY_SQL),
    (extraction.latest_page_versions, extraction.LATEST_PAGE_VERSIONS_SQL),
    (extraction.page_lookup, extraction.PAGE_LOOKUP_SQL),
    (crawl.frontier_admit, crawl.FRONTIER_ADMIT_SQL),
    (crawl.frontier_take, crawl.FRONTIER_TAKE_SQL),
    (crawl.link_graph_merge, crawl.LINK_GRAPH_MERGE_SQL),
    (loading.entries_read, loading.ENTRIES_READ_SQL),
    (loading.links_load, loading.LINKS_LOAD_SQL),
    (loading.images_load, loading.IMAGES_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_against_reference_sql(spark, data_root, job, sql, which):
    import os

    tables = os.path.join(data_root, which)
    assert_same(job(spark, tables), duck(tables), sql)


def test_postings_load_layout(spark, sf001):
    df = indexing.postings_load(spark, sf001)
    assert_same(df, duck(sf001), indexing.POSTINGS_LOAD_SQL)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_documents_load_against_reference_sql(spark, data_root, which):
    import os

    tables = os.path.join(data_root, which)
    df = loading.documents_load(spark, tables)
    assert_same(df, duck(tables), loading.DOCUMENTS_LOAD_WITHOUT_TIME_SQL, ["id", "url", "title", "content"])
    assert df.select("created_at").distinct().count() == 1


_words = st.sampled_from(["cats", "cat", "running", "runs", "the", "a", "is", "dog!", "Dog,", "e-mail", "fog", "x2", ""])
