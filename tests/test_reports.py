"""Reports on crawls and searches, the stored search index and link authority."""

from collections import Counter

import numpy as np
import oracle
import pytest
from pyspark.sql import functions as F

from weft.operators import authority
from weft.plans import crawl, indexing, search
from weft.sources import tables as t


def test_stored_index_answers_like_the_tables(spark, sf001, scratch):
    docs, images = t.doc_store(spark, sf001), t.image_records(spark, sf001)
    search.store_index(t.postings(spark, sf001), docs, images, f"{scratch}/index")
    stored = search.SearchIndex.load(spark, f"{scratch}/index")
    got, want = search.answer_log(t.search_log(spark, sf001), stored), search.search(spark, sf001)
    rounded = [F.round(c, 9).alias(c) if c == "score" else c for c in want.columns]
    assert got.select(rounded).exceptAll(want.select(rounded)).count() == 0 and got.count() == want.count() > 0
    lexemes = search.query_lexemes(spark, sf001)
    found, top = search.images_top(lexemes, stored.images, counts=stored.image_counts), search.search_images(spark, sf001)
    assert found.exceptAll(top).count() == 0 and found.count() == top.count() > 0

    dictionary = {(r.part, r.term): (r.entries, r.occurrences) for r in spark.read.parquet(f"{scratch}/index/dictionary").collect()}
    count = Counter()
    for part, vectors in (("documents", search.document_vectors(spark, sf001)), ("images", search.image_vectors(spark, sf001))):
        for row in vectors.collect():
            for term, positions in (row[-1] or {}).items():
                count[part, term, 0] += 1
                count[part, term, 1] += len(positions)
    for row in indexing.index_merge(spark, sf001).collect():
        count["weights", row.term, 0] += 1
        count["weights", row.term, 1] += row.tf
    assert dictionary == {(part, term): (n, count[part, term, 1]) for (part, term, i), n in count.items() if not i}


def _exact_authority(edges):
    urls = sorted({url for edge in edges for url in edge})
    place, n = {url: i for i, url in enumerate(urls)}, len(urls)
    moves = np.zeros((n, n))
    for src, dst in edges:
        moves[place[dst], place[src]] = 1
    links = moves.sum(0)
    moves = np.where(links, moves / np.maximum(links, 1), 1 / n)
    return dict(zip(urls, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))))


def test_authority_equals_linear_solution(spark, sf001, scratch):
    small = [("a", "b"), ("b", "a"), ("a", "a"), ("c", "a"), ("a", "d"), ("e", "e")]
    edges = spark.createDataFrame(small, "src string, dst string")
    rows = {r.url: r for r in authority.link_authority(edges, f"{scratch}/steps").collect()}
    assert (rows["a"].in_links, rows["a"].out_links) == (3, 3) and (rows["d"].in_links, rows["d"].out_links) == (1, 0)
    whole = {r.url: r.authority for r in crawl.link_authority(spark, sf001).collect()}
    links = {(r.src, r.dst) for r in crawl.link_graph_merge(spark, sf001).collect()}
    for got, want in (({u: r.authority for u, r in rows.items()}, _exact_authority(small)), (whole, _exact_authority(links))):
        assert got.keys() == want.keys() and sum(got.values()) == pytest.approx(1)
        assert all(got[url] == pytest.approx(want[url], rel=1e-3) for url in want)


def test_steps_of_authority_pass_numbers_not_urls(spark, scratch):
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c")], "src string, dst string")
    authority.link_authority(edges, f"{scratch}/steps")
    assert {kind for _, kind in spark.read.parquet(f"{scratch}/steps/step=0").dtypes} == {"bigint", "double"}
