"""Crawl jobs: frontier admission, the next crawl batch, the link graph and breadth-first crawls
from the seed list over stored links or stored fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import authority, extract, frontier, loads
from weft.session import is_missing_path, run_dir, stable
from weft.sources import entries as entry_io
from weft.sources import tables as t
from weft.sources.buckets import BUCKETS, needed_buckets, with_bucket

CRAWL_BATCH = 10
CRAWL_BUDGET = 1010


def _admitted(spark: SparkSession, tables: str) -> DataFrame:
    candidates = t.link_finds(spark, tables).select(F.col("to_url").alias("url"), "seq")
    visited = t.crawl_seeds(spark, tables).select("url")
    return frontier.frontier_admit(candidates, visited)


def frontier_admit(spark: SparkSession, tables: str) -> DataFrame:
    """Admit every discovered URL not among the seeds once, in first-seen order; the visited
    set (seeds plus admitted URLs) is written next to the result."""
    out = run_dir(spark, "frontier_admit")
    admitted = _admitted(spark, tables)
    admitted.write.parquet(out + "/admitted")
    result = spark.read.parquet(out + "/admitted")
    visited = t.crawl_seeds(spark, tables).select("url").unionByName(result.select("url")).distinct()
    visited.write.parquet(out + "/visited")
    return result


def frontier_take(spark: SparkSession, tables: str) -> DataFrame:
    """Take the ten oldest frontier URLs; the rest is written as the new frontier."""
    out = run_dir(spark, "frontier_take")
    taken = frontier.frontier_take(_admitted(spark, tables), CRAWL_BATCH)
    taken.write.parquet(out + "/frontier")
    result = spark.read.parquet(out + "/frontier")
    result.where(~F.col("taken")).select("url", "admit_order").write.parquet(out + "/backlog")
    return result


def link_graph_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Merge every discovered link into a graph; vertices and edges are written, edges
    returned."""
    out = run_dir(spark, "link_graph_merge")
    links = t.link_finds(spark, tables).select(F.col("from_url").alias("src"), F.col("to_url").alias("dst"))
    vertices, edges = frontier.link_graph(links)
    vertices.write.parquet(out + "/vertices")
    edges.write.parquet(out + "/edges")
    return spark.read.parquet(out + "/edges")


def link_authority(spark: SparkSession, tables: str) -> DataFrame:
    """Every linking or linked page ranked by the links that point to it: ``url, in_links, out_links, authority``."""
    edges = t.link_finds(spark, tables).select(F.col("from_url").alias("src"), F.col("to_url").alias("dst")).distinct()
    return authority.link_authority(stable(edges), run_dir(spark, "link_authority"))


def _seeds(spark: SparkSession, tables: str) -> DataFrame:
    return t.first_seeds(t.crawl_seeds(spark, tables))


def reach_over_links(spark: SparkSession, seeds: DataFrame, links: DataFrame, budget: int | None,
                     state_dir: str, max_levels: int | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Breadth-first reach over a link table ``from_url, to_url, seq``; a page's links are
    ordered by ``seq``.

    The links are filed once by their source in ``state_dir``, and a level reads only the buckets
    that its URLs fall in.
    """
    path = state_dir + "/links"
    if not frontier.has_levels(spark, state_dir):
        edges = links.select("from_url", "to_url", F.col("seq").alias("lorder"))
        with_bucket(edges, "from_url", buckets).write.mode("overwrite").option(
            "partitionOverwriteMode", "static").partitionBy("bucket").parquet(path)
    filed = spark.read.schema("from_url string, to_url string, lorder long, bucket int").parquet(path)

    def out_links(level: DataFrame) -> DataFrame:
        return filed.where(F.col("bucket").isin(needed_buckets(level.select("url"), buckets))).drop("bucket")

    return frontier.breadth_first(spark, seeds, out_links, budget, state_dir, max_levels)


def seed_reach(spark: SparkSession, tables: str) -> DataFrame:
    """The first 1010 URLs reachable from the seeds over ``link_finds``, in crawl order."""
    state = run_dir(spark, "seed_reach")
    return reach_over_links(spark, _seeds(spark, tables), t.link_finds(spark, tables), CRAWL_BUDGET, state)


def crawl(spark: SparkSession, seeds: DataFrame, fetches: DataFrame, budget: int | None,
          state_dir: str, max_levels: int | None = None) -> DataFrame:
    """Crawl from ``seeds`` over stored fetches: a URL's links are those of its latest fetch.

    The latest fetch id of every URL is computed once from the narrow columns (no HTML is read
    for it) and materialised; each level then joins the fetches of its own URLs. Levels are kept in ``state_dir``: ``max_levels`` stops
    this run early, and calling again with the same folder resumes without revisiting or skipping
    URLs. Every visited URL gets one entry (an empty one when it was never fetched), appended
    once to ``state_dir/entries`` as JSON records. Returns ``url, depth, visit_rank, fetched``.
    """
    latest_ids = stable(extract.latest_fetches(fetches))

    def pages_of(urls: DataFrame) -> DataFrame:
        wanted = latest_ids.join(urls, "url").select("fetch_id")
        html = fetches.select("fetch_id", "url", "html").join(wanted, "fetch_id")
        return urls.join(html.select("url", "html"), "url", "left")

    def out_links(level: DataFrame) -> DataFrame:
        entries = extract.page_entries(pages_of(level.select("url")), key=None)
        return extract.page_links(entries.withColumn("k", F.lit(0)), "k").select(
            F.col("url").alias("from_url"), F.col("link").alias("to_url"), F.col("ordinal").cast("long").alias("lorder")
        )

    visits = frontier.breadth_first(spark, seeds, out_links, budget, state_dir, max_levels)
    # A resumed crawl publishes only the URLs no earlier run of it has published.
    entries_dir = state_dir + "/entries"
    try:
        published = entry_io.read_entries(spark, entries_dir).select("url")
    except Exception as err:
        if not is_missing_path(err):
            raise
        published = spark.createDataFrame([], "url string")
    unpublished = loads.not_yet_stored(visits.select("url"), published, ["url"])
    entry_io.append_entries(extract.page_entries(pages_of(unpublished), key=None), entries_dir)
    flags = latest_ids.select("url", F.lit(True).alias("fetched"))
    return visits.join(flags, "url", "left").select(
        "url", "depth", "visit_rank", F.coalesce("fetched", F.lit(False)).alias("fetched")
    )


def crawl_from_seeds(spark: SparkSession, tables: str) -> DataFrame:
    """Crawl breadth-first from the seed list over stored fetches within a budget of 1010 URLs
    and publish an entry for every visited URL."""
    state = run_dir(spark, "crawl_from_seeds")
    return crawl(spark, _seeds(spark, tables), t.fetch_log(spark, tables), CRAWL_BUDGET, state)


# Reference SQL over the stored tables (registered as views under their own names).
FRONTIER_ADMIT_SQL = """
WITH first AS (SELECT to_url AS url, min(seq) AS seq FROM link_finds GROUP BY to_url)
SELECT url, seq, row_number() OVER (ORDER BY seq, url) AS admit_order
FROM first WHERE url NOT IN (SELECT url FROM crawl_seeds)
"""

FRONTIER_TAKE_SQL = """
SELECT url, admit_order, admit_order <= 10 AS taken FROM (""" + FRONTIER_ADMIT_SQL + """)
"""

LINK_GRAPH_MERGE_SQL = """
SELECT DISTINCT from_url AS src, to_url AS dst FROM link_finds
"""
