"""The newest fetch of every URL, and the page its redirects lead to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.session import stable

REDIRECT_STATUSES = (301, 302, 303, 307, 308)
MAX_REQUESTS = 10


def all_fetches(fetches: DataFrame, refetches: DataFrame) -> DataFrame:
    """``url, fetch, fetched_at, status, location, html`` of both logs; ``fetch`` is a row's key.

    First fetches were logged without the target of a redirect, so their ``location`` is null.
    """
    def rows(log: DataFrame, again: int, key: str, location):
        fetch = F.struct(F.lit(again).alias("again"), F.col(key).alias("id"))
        return log.select("url", fetch.alias("fetch"), "fetched_at", "status", location.alias("location"), "html")

    return rows(fetches, 0, "fetch_id", F.lit(None).cast("string")).unionByName(
        rows(refetches, 1, "refetch_id", F.col("location")))


def newest_fetches(fetches: DataFrame) -> DataFrame:
    """``url, fetch, fetched_at, status, location, redirects`` of each URL's newest fetch; a refetch wins ties.

    A refetched redirect without a target is a page. No HTML is read.
    """
    row = F.struct("fetch", "fetched_at", "status", "location")
    newest = fetches.groupBy("url").agg(F.max_by(row, F.struct("fetched_at", "fetch")).alias("row")).select("url", "row.*")
    has_target = (F.col("fetch.again") == 0) | (F.coalesce("location", F.lit("")) != "")
    return newest.withColumn("redirects", F.coalesce(F.col("status").isin(*REDIRECT_STATUSES), F.lit(False)) & has_target)


def _continued(moves: DataFrame, further: DataFrame) -> DataFrame:
    """``url, target, hops``: ``moves``, carried on by those of ``further`` that start at their targets."""
    further = further.select(F.col("url").alias("target"), F.col("target").alias("end"), F.col("hops").alias("more"))
    return moves.join(further, "target", "left").select(
        "url", F.coalesce("end", "target").alias("target"), (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"))


def follow(moves: DataFrame, most: int) -> DataFrame:
    """Where up to ``most`` moves (``url, target, hops``) in a row lead, by doubling their length."""
    reached, doubled = None, stable(moves)
    while most:
        if most & 1:
            reached = _continued(reached, doubled) if reached else doubled
        most >>= 1
        if most:
            doubled = stable(_continued(doubled, doubled))
    return reached


def resolve(newest: DataFrame, max_requests: int = MAX_REQUESTS) -> DataFrame:
    """``url, outcome, final_url, hops, fetch, status, fetched_at`` of every fetched URL.

    ``outcome`` is ``page`` when the last URL requested does not redirect, ``failed`` when it is the
    last of ``max_requests`` and does, and ``unknown`` when it, or its target, was never logged.
    ``fetch, status, fetched_at`` are null but for pages. ``newest`` is read several times.
    """
    moves = newest.where(F.col("redirects") & F.col("location").isNotNull()).select(
        "url", F.col("location").alias("target"), F.lit(1).alias("hops"))
    ends = newest.select("url").join(follow(moves, max_requests - 1), "url", "left").select(
        "url", F.coalesce("target", "url").alias("final_url"), F.coalesce("hops", F.lit(0)).alias("hops"))
    last = newest.select(F.col("url").alias("final_url"), "redirects", "fetch", "status", "fetched_at")
    outcome = (F.when(F.col("redirects").isNull(), "unknown").when(~F.col("redirects"), "page")
               .when(F.col("hops") == max_requests - 1, "failed").otherwise("unknown"))
    found = ends.join(last, "final_url", "left").withColumn("outcome", outcome)
    of_page = (F.when(F.col("outcome") == "page", F.col(c)).alias(c) for c in ("fetch", "status", "fetched_at"))
    return found.select("url", "outcome", "final_url", "hops", *of_page)
