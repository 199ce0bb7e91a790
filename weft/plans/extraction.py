"""Extraction jobs over ``fetch_log``: visible text, links, images and index entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import extract
from weft.session import run_dir
from weft.sources import entries as entry_io
from weft.sources import tables as t


def _entries(spark: SparkSession, tables: str) -> DataFrame:
    return extract.page_entries(t.fetch_log(spark, tables).select("fetch_id", "url", "html"))


def page_entries(spark: SparkSession, tables: str) -> DataFrame:
    """One extracted entry per fetch: ``fetch_id, url, text, outLinks, imageLinks``."""
    return _entries(spark, tables)


def page_text(spark: SparkSession, tables: str) -> DataFrame:
    """``fetch_id, url, text``: visible text of every fetched page."""
    return extract.page_text(_entries(spark, tables))


def page_links(spark: SparkSession, tables: str) -> DataFrame:
    """``fetch_id, url, ordinal, link``: absolute http(s) links in document order."""
    return extract.page_links(_entries(spark, tables))


def page_images(spark: SparkSession, tables: str) -> DataFrame:
    """``fetch_id, url, ordinal, image_url, document_url, alt_text, nearby_text``."""
    return extract.page_images(_entries(spark, tables))


def latest_page_versions(spark: SparkSession, tables: str) -> DataFrame:
    """``url, fetch_id, fetched_at, status, html`` of the latest fetch of every URL."""
    fetches = t.fetch_log(spark, tables).select("url", "fetch_id", "fetched_at", "status", "html")
    return extract.latest_versions(fetches)


def page_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Every frontier URL (distinct ``link_finds`` targets with their first ``seq``) with its
    latest stored page, or nulls when it was never fetched."""
    frontier = t.link_finds(spark, tables).groupBy(F.col("to_url").alias("url")).agg(F.min("seq").alias("seq"))
    fetches = t.fetch_log(spark, tables)
    found = frontier.join(extract.latest_fetches(fetches), "url", "left")  # ids first: only their pages are moved
    return found.join(fetches.select("fetch_id", "status", "html"), "fetch_id", "left").select(
        "url", "seq", "fetch_id", "status", "html")


def extract_fetched_pages(spark: SparkSession, tables: str) -> DataFrame:
    """One index entry per fetched URL from its latest fetch, appended to a folder as JSON
    records; returns the entries read back from the folder."""
    latest = latest_page_versions(spark, tables).select("url", "html")
    entries = extract.page_entries(latest, key=None)
    folder = run_dir(spark, "extract_fetched_pages") + "/entries"
    entry_io.append_entries(entries, folder)
    return entry_io.read_entries(spark, folder)


def entries_write(spark: SparkSession, tables: str) -> DataFrame:
    """Append every fetch's entry to a folder as JSON records and read the folder back."""
    folder = run_dir(spark, "entries_write") + "/entries"
    entry_io.append_entries(_entries(spark, tables).drop("fetch_id"), folder)
    return entry_io.read_entries(spark, folder)


# Reference SQL over the stored tables (registered as views under their own names).
LATEST_PAGE_VERSIONS_SQL = """
SELECT url, r.fetch_id, r.fetched_at, r.status, r.html FROM (
  SELECT url, arg_max(struct_pack(fetch_id, fetched_at, status, html),
                      struct_pack(fetched_at, fetch_id)) AS r
  FROM fetch_log GROUP BY url)
"""

PAGE_LOOKUP_SQL = """
WITH frontier AS (SELECT to_url AS url, min(seq) AS seq FROM link_finds GROUP BY to_url),
latest AS (""" + LATEST_PAGE_VERSIONS_SQL + """)
SELECT f.url, f.seq, l.fetch_id, l.status, l.html FROM frontier f LEFT JOIN latest l USING (url)
"""
