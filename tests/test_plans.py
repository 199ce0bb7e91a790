"""Physical-plan properties the jobs rely on at scale (checked with explain, not by running)."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from weft.operators import analysis, fulltext, index, loads
from weft.sources import tables as t


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_latest_fetch_ids_do_not_read_html(spark, sf001):
    fetches = t.fetch_log(spark, sf001)
    ids = fetches.groupBy("url").agg(F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")))
    scan = [line for line in plan(ids).splitlines() if line.startswith("ReadSchema")]
    assert scan and all("html" not in line for line in scan)


def test_latest_pages_do_not_pass_an_aggregation(spark, sf001):
    from weft.plans import extraction

    text = plan(extraction.latest_page_versions(spark, sf001))
    assert "html" not in "".join(part for part in text.split("\n\n") if "Aggregate" in part.split("\n")[0])


def test_texts_are_split_once(spark, sf001):
    docs = t.documents(spark, sf001)
    for result in (analysis.term_frequency(docs), fulltext.text_vectors(docs, ["url"], "content", "v")):
        assert "regexp_extract_all" not in plan(result)  # what is left to do starts from stored words


@pytest.mark.parametrize("analyse", [
    lambda docs: fulltext.text_vectors(docs, ["url"], "content", "v"),
    lambda docs: analysis.term_frequency(docs),
])
def test_texts_are_moved_once_and_words_never(spark, sf001, monkeypatch, analyse):
    for module in (analysis, fulltext):
        monkeypatch.setattr(module, "stable", lambda df: df)
    text = plan(analyse(t.documents(spark, sf001)))
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1 and "Join" not in text


def test_streamed_pages_are_spread_over_tasks(spark, scratch):
    from weft.operators import extract

    pages = spark.readStream.schema("fetch_id long, url string, html string").parquet(scratch)
    assert "Repartition" in extract.page_entries(pages)._jdf.queryExecution().analyzed().toString()


def test_no_join_with_stored_keys_is_forced(spark):
    new = spark.createDataFrame([("a",), ("5",)], "url string")
    stored = spark.range(100000).selectExpr("cast(id as string) as url")
    fresh = loads.not_yet_stored(new, stored, ["url"])
    assert "strategy=broadcast" not in fresh._jdf.queryExecution().analyzed().toString()
    assert [r.url for r in fresh.collect()] == ["a"]


def test_weights_plan_has_no_cartesian_product(spark, sf001):
    text = plan(index.tf_idf(index.index_merge(t.postings(spark, sf001))))
    assert "CartesianProduct" not in text
    assert "ReadSchema: struct<term:string,document_url:string,tf:int>" in text


def test_page_extraction_runs_in_arrow_batches(spark, sf001):
    from weft.operators import extract

    text = plan(extract.page_entries(t.fetch_log(spark, sf001).select("fetch_id", "url", "html")))
    assert "MapInPandas" in text or "PythonMapInArrow" in text or "MapInArrow" in text


def test_a_batch_reads_only_the_buckets_of_its_keys(spark, sf001, scratch):
    from weft.plans.loading import IndexStore, index_batch
    from weft.sources.buckets import needed_buckets

    store = IndexStore(spark, scratch + "/store")
    docs, images = t.doc_store(spark, sf001), t.image_records(spark, sf001)
    store.file_known(docs, images)
    index_batch(store, t.entry_queue(spark, sf001), 0, docs, images)
    wanted = needed_buckets(docs.select("url").limit(2), store.buckets)
    for table, before in (("known_documents", None), ("documents", 1), ("links", 1), ("images", 1)):
        found = store.in_buckets(table, wanted, before)
        assert "bucket#" in plan(found).split("PartitionFilters")[1].split("\n")[0]
        assert 0 < found.count() < store.read(table).count()


def test_a_level_reads_only_the_buckets_of_its_urls(spark, sf001, scratch, monkeypatch):
    from weft.plans import crawl

    links = t.link_finds(spark, sf001)
    seeds = t.first_seeds(t.crawl_seeds(spark, sf001))
    crawl.reach_over_links(spark, seeds, links, 50, scratch)
    assert spark.read.parquet(scratch + "/links").count() == links.count()
    plans = []
    monkeypatch.setattr(crawl.frontier, "breadth_first", lambda spark, seeds, out_links, *rest: plans.append(plan(out_links(seeds))))
    crawl.reach_over_links(spark, seeds, links, 50, scratch)
    assert "bucket#" in plans[0].split("PartitionFilters")[1].split("\n")[0]
