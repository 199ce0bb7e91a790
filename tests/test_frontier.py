import collections

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from weft.operators import frontier
from weft.plans import crawl


def test_admit_and_take(spark):
    cands = spark.createDataFrame([("b", 1), ("a", 2), ("c", 3), ("b", 4), ("b#x", 5), ("c", 3)], "url string, seq long")
    visited = spark.createDataFrame([("a",)], "url string")
    admitted = frontier.frontier_admit(cands, visited)
    assert [(r.url, r.admit_order) for r in admitted.orderBy("admit_order").collect()] == [("b", 1), ("c", 2), ("b#x", 3)]
    taken = {r.url: r.taken for r in frontier.frontier_take(admitted, 2).collect()}
    assert taken == {"b": True, "c": True, "b#x": False}
    again = frontier.frontier_admit(cands, visited.unionByName(admitted.select("url")))
    assert again.count() == 0


def _edges(spark, pairs):
    return spark.createDataFrame([(i, f, t) for i, (f, t) in enumerate(pairs)], "seq long, from_url string, to_url string")


def test_reach_cyclic_graph(spark, scratch):
    edges = _edges(spark, [("a", "c"), ("a", "b"), ("c", "a"), ("c", "e"), ("b", "d"), ("b", "e")])
    seeds = spark.createDataFrame([("a", 1)], "url string, seed_pos long")
    full = crawl.reach_over_links(spark, seeds, edges, None, scratch + "/full")
    assert [r.url for r in full.orderBy("visit_rank").collect()] == ["a", "c", "b", "e", "d"]
    cut = crawl.reach_over_links(spark, seeds, edges, 4, scratch + "/cut")
    assert [r.url for r in cut.orderBy("visit_rank").collect()] == ["a", "c", "b", "e"]


def test_reach_resumes_from_written_levels(spark, scratch):
    edges = _edges(spark, [("a", "b"), ("b", "c"), ("c", "d"), ("d", "e")])
    seeds = spark.createDataFrame([("a", 1)], "url string, seed_pos long")
    first = crawl.reach_over_links(spark, seeds, edges, 3, scratch + "/s")
    assert first.count() == 3
    resumed = crawl.reach_over_links(spark, seeds, edges, 5, scratch + "/s")
    assert [(r.url, r.depth) for r in resumed.orderBy("visit_rank").collect()] == [
        ("a", 0), ("b", 1), ("c", 2), ("d", 3), ("e", 4)]


def test_reach_equals_sequential_crawl(spark, sf001):
    import duckdb

    con = duckdb.connect()
    seeds = con.execute(f"select url from '{sf001}/crawl_seeds.parquet' order by seed_id").fetchall()
    links = con.execute(f"select distinct seq, from_url, to_url from '{sf001}/link_finds.parquet' order by seq").fetchall()
    out = collections.defaultdict(list)
    for _, f, t in links:
        out[f].append(t)
    order, seen, queue = [], set(), collections.deque()
    for (u,) in seeds:
        if u not in seen:
            seen.add(u)
            order.append((u, 0))
            queue.append((u, 0))
    while queue:
        u, d = queue.popleft()
        for v in out[u]:
            if v not in seen:
                seen.add(v)
                order.append((v, d + 1))
                queue.append((v, d + 1))
    want = sorted((u, d, i + 1) for i, (u, d) in enumerate(order[:1010]))
    got = sorted((r.url, r.depth, r.visit_rank) for r in crawl.seed_reach(spark, sf001).collect())
    assert got == want


def test_graph_merge_is_idempotent(spark):
    links = spark.createDataFrame([("a", "b"), ("a", "b"), ("a", "a")], "src string, dst string")
    v, e = frontier.link_graph(links)
    assert sorted(r.url for r in v.collect()) == ["a", "b"]
    assert sorted((r.src, r.dst) for r in e.collect()) == [("a", "a"), ("a", "b")]
    v2, e2 = frontier.link_graph(links, v, e)
    assert v2.count() == 2 and e2.count() == 2


def test_crawl_over_fetches(spark, sf001):
    res = crawl.crawl_from_seeds(spark, sf001)
    rows = res.collect()
    assert rows and len({r.url for r in rows}) == len(rows)
    assert sorted(r.visit_rank for r in rows) == list(range(1, len(rows) + 1))
    assert res.where(F.col("depth") == 0).count() == 9  # ten seeds, one repeated


def test_crawl_equals_sequential_crawl_over_fetches(spark, sf001):
    import duckdb

    from weft.operators.extract import page_entries

    con = duckdb.connect()
    seeds = con.execute(f"select url from '{sf001}/crawl_seeds.parquet' order by seed_id").fetchall()
    rows = con.execute(f"select url, fetch_id, fetched_at, html from '{sf001}/fetch_log.parquet'").fetchall()
    latest = {}
    for url, fid, at, html in rows:
        if url not in latest or (at, fid) > latest[url][0]:
            latest[url] = ((at, fid), html)
    pages = spark.createDataFrame([(u, html) for u, (_, html) in latest.items()], "url string, html string")
    links = {r.url: r.outLinks for r in page_entries(pages, key=None).collect()}
    order, seen, queue = [], set(), collections.deque()
    for (u,) in seeds:
        if u not in seen:
            seen.add(u)
            order.append((u, 0))
            queue.append((u, 0))
    while queue and len(order) < 1010:
        u, d = queue.popleft()
        for v in links.get(u, []):
            if v not in seen:
                seen.add(v)
                order.append((v, d + 1))
                queue.append((v, d + 1))
    want = sorted((u, d, i + 1, u in latest) for i, (u, d) in enumerate(order[:1010]))
    got = sorted((r.url, r.depth, r.visit_rank, r.fetched) for r in crawl.crawl_from_seeds(spark, sf001).collect())
    assert got == want


def _fifo(seeds, edges, budget):
    out = collections.defaultdict(list)
    for seq, f, t in sorted(edges):
        out[f].append(t)
    order, seen, queue = [], set(), collections.deque()
    for u in seeds:
        if u not in seen:
            seen.add(u)
            order.append((u, 0))
            queue.append((u, 0))
    while queue:
        u, d = queue.popleft()
        for v in out[u]:
            if v not in seen:
                seen.add(v)
                order.append((v, d + 1))
                queue.append((v, d + 1))
    return [(u, d, i + 1) for i, (u, d) in enumerate(order[:budget])]


nodes = st.sampled_from(list("abcdefghij"))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(nodes, nodes), min_size=0, max_size=25),
       st.lists(nodes, min_size=1, max_size=4), st.integers(min_value=1, max_value=12))
def test_reach_equals_fifo_on_random_graphs(spark, pairs, seeds, budget):
    import tempfile

    edges = [(i, f, t) for i, (f, t) in enumerate(pairs)]
    edf = spark.createDataFrame(edges, "seq long, from_url string, to_url string") if edges else \
        spark.createDataFrame([], "seq long, from_url string, to_url string")
    sdf = spark.createDataFrame([(u, i + 1) for i, u in enumerate(seeds)], "url string, seed_pos long")
    got = sorted((r.url, r.depth, r.visit_rank)
                 for r in crawl.reach_over_links(spark, sdf, edf, budget, tempfile.mkdtemp(prefix="weft-bfs-")).collect())
    assert got == sorted(_fifo(seeds, edges, budget))


def test_resumed_crawl_publishes_each_url_once(spark, sf001, scratch):
    from weft.sources import entries as entry_io
    from weft.sources import tables as t

    seeds = t.first_seeds(t.crawl_seeds(spark, sf001))
    fetches = t.fetch_log(spark, sf001)
    state = scratch + "/crawl"
    crawl.crawl(spark, seeds, fetches, 1010, state, max_levels=2).count()  # stopped after two levels
    resumed = crawl.crawl(spark, seeds, fetches, 1010, state)
    fresh = crawl.crawl(spark, seeds, fetches, 1010, scratch + "/fresh")
    assert resumed.exceptAll(fresh).count() == 0 and fresh.exceptAll(resumed).count() == 0
    published = entry_io.read_entries(spark, state + "/entries")
    assert published.count() == published.select("url").distinct().count() == fresh.count()
