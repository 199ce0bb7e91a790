"""Crawl frontier, link graph and breadth-first reach.

URLs are compared as exact strings. The frontier admits a URL once, in first-seen order; the
breadth-first crawl visits URLs level by level in the order a sequential FIFO crawler would:
by depth, then by the smallest path of (seed position, link ordinal, ...) that reaches them.
Since every URL of one level has a rank, a child's path order is simply (parent rank, link
ordinal) minimised over its parents, so no path arrays are carried.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.functions.ordering import number_rows
from weft.session import is_missing_path


def frontier_admit(candidates: DataFrame, visited: DataFrame) -> DataFrame:
    """``url, seq, admit_order``: each candidate URL (``url, seq``) not yet visited, once, with
    its smallest ``seq``, numbered from 1 in ``seq`` order."""
    first = candidates.groupBy("url").agg(F.min("seq").alias("seq"))
    fresh = first.join(visited.select("url"), "url", "left_anti")
    return number_rows(fresh, ["seq", "url"], "admit_order")


def frontier_take(frontier: DataFrame, n: int = 10) -> DataFrame:
    """Mark the ``n`` oldest frontier URLs (smallest ``admit_order``) as taken."""
    return frontier.select("url", "admit_order", (F.col("admit_order") <= n).alias("taken"))


def link_graph(links: DataFrame, vertices: DataFrame | None = None,
               edges: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Merge ``src, dst`` links into a graph; returns ``(vertices(url), edges(src, dst))``,
    both duplicate-free, so merging the same links again changes nothing."""
    e = links.select("src", "dst")
    if edges is not None:
        e = e.unionByName(edges.select("src", "dst"))
    e = e.distinct()
    v = links.select(F.col("src").alias("url")).unionByName(links.select(F.col("dst").alias("url")))
    if vertices is not None:
        v = v.unionByName(vertices.select("url"))
    return v.distinct(), e


def _rank_level(best: DataFrame, remaining: int | None) -> DataFrame:
    """Rank a level's URLs by (parent rank, link order); keep at most ``remaining``."""
    order = [F.col("prank"), F.col("lorder"), F.col("url")]
    if remaining is None:
        return number_rows(best, order, "rank")
    top = best.orderBy(*order).limit(remaining)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def has_levels(spark: SparkSession, state_dir: str) -> bool:
    """Whether a breadth-first run has written a level to ``state_dir``."""
    try:
        return bool(spark.read.schema("url string").parquet(os.path.join(state_dir, "levels")).head(1))
    except Exception as err:
        if not is_missing_path(err):
            raise
        return False


def breadth_first(spark: SparkSession, seeds: DataFrame,
                  out_links: Callable[[DataFrame], DataFrame],
                  budget: int | None, state_dir: str, max_levels: int | None = None) -> DataFrame:
    """Visit URLs breadth-first from ``seeds`` (``url, seed_pos``).

    ``out_links(level)`` maps a level (``url``) to its links ``from_url, to_url, lorder``, where
    ``lorder`` orders a page's links. Each level is written to ``state_dir/level=<d>`` before the
    next is computed; a run that finds levels already written resumes after the last one, and
    ``max_levels`` stops a run after that many new levels (to be resumed later). The result is
    ``url, depth, visit_rank`` for at most ``budget`` URLs, over the levels written so far.
    """
    levels_path = os.path.join(state_dir, "levels")
    schema = "url string, rank long, prank long, lorder long, depth int"

    def read_levels() -> DataFrame:
        try:
            return spark.read.schema(schema).parquet(levels_path)
        except Exception as err:
            if not is_missing_path(err):
                raise
            return spark.createDataFrame([], schema)

    def write_level(df: DataFrame, depth: int) -> None:
        (df.select("url", "rank", "prank", "lorder", F.lit(depth).cast("int").alias("depth"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("depth").parquet(levels_path))

    done = read_levels()
    stats = done.groupBy("depth").count().orderBy("depth").collect()  # one row per level
    if not stats:
        first = seeds.groupBy("url").agg(F.min("seed_pos").alias("seed_pos"))
        level0 = _rank_level(
            first.select("url", F.lit(0).cast("long").alias("prank"), F.col("seed_pos").cast("long").alias("lorder")),
            budget,
        )
        write_level(level0, 0)
        stats = read_levels().groupBy("depth").count().orderBy("depth").collect()
    visited_count = sum(r["count"] for r in stats)
    depth = stats[-1]["depth"]
    last_count = stats[-1]["count"]

    computed = 0
    while last_count > 0 and (budget is None or visited_count < budget):
        if max_levels is not None and computed >= max_levels:
            break
        computed += 1
        remaining = None if budget is None else budget - visited_count
        visited = read_levels().select("url")
        frontier = read_levels().where(F.col("depth") == depth).select("url", "rank")
        links = out_links(frontier.select("url"))
        parents = frontier.select(F.col("url").alias("from_url"), F.col("rank").alias("prank"))
        cand = links.join(parents, "from_url")
        cand = cand.join(visited,
                         cand["to_url"] == visited["url"], "left_anti")
        best = cand.groupBy(F.col("to_url").alias("url")).agg(
            F.min(F.struct("prank", "lorder")).alias("k")
        ).select("url", "k.prank", "k.lorder")
        level = _rank_level(best, remaining)
        depth += 1
        write_level(level, depth)
        last_count = read_levels().where(F.col("depth") == depth).count()
        visited_count += last_count

    result = read_levels()
    order = Window.orderBy("depth", "rank") if budget is not None else None
    if order is not None:
        return result.select("url", "depth", F.row_number().over(order).cast("int").alias("visit_rank"))
    return number_rows(result, ["depth", "rank"], "visit_rank").select(
        "url", "depth", F.col("visit_rank").cast("int").alias("visit_rank"))
