"""Jobs that keep the index up to date with pages fetched again: follow redirects, find documents
whose page changed, and index those anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import analysis, extract, fulltext, index, redirects
from weft.session import run_dir, stable
from weft.sources import tables as t


def resolve_redirects(spark: SparkSession, tables: str) -> DataFrame:
    """The page every fetched URL leads to: ``url, outcome, final_url, hops, status, fetched_at, html``."""
    fetches = redirects.all_fetches(t.fetch_log(spark, tables), t.refetch_log(spark, tables))
    resolved = redirects.resolve(stable(redirects.newest_fetches(fetches)))
    return resolved.join(fetches.select("fetch", "html"), "fetch", "left").select(
        "url", "outcome", "final_url", "hops", "status", "fetched_at", "html")


def changed_documents(docs: DataFrame, fetches: DataFrame) -> DataFrame:
    """``url, final_url, text`` of documents (``url, content``) whose newest page shows another text.

    ``fetches`` are rows of ``redirects.all_fetches``. Documents that were never fetched, or whose
    redirects lead to an unknown page, are left out; endless redirects count as an empty page. Only
    the pages that documents lead to are read, each parsed once.
    """
    resolved = redirects.resolve(stable(redirects.newest_fetches(fetches)))
    found = stable(docs.select("url").join(resolved, "url").where(F.col("outcome") != "unknown")
                   .select("url", "final_url", "fetch"))
    pages = found.where(F.col("fetch").isNotNull()).select("fetch", "final_url").distinct()
    html = fetches.select("fetch", "html").join(pages, "fetch").select(F.col("final_url").alias("url"), "html")
    texts = extract.page_entries(html, key=None).select(F.col("url").alias("final_url"), "text")
    shown = found.join(texts, "final_url", "left").select("url", "final_url", F.coalesce("text", F.lit("")).alias("text"))
    return docs.select("url", "content").join(shown, "url").where(
        F.coalesce("content", F.lit("")) != F.col("text")).select("url", "final_url", "text")


def index_freshness(spark: SparkSession, tables: str) -> DataFrame:
    """Documents whose newest fetch shows other text than the store holds: ``url, final_url, text``."""
    fetches = redirects.all_fetches(t.fetch_log(spark, tables), t.refetch_log(spark, tables))
    return changed_documents(t.documents(spark, tables), fetches)


def reindex(docs: DataFrame, fetches: DataFrame, postings: DataFrame, folder: str) -> DataFrame:
    """Index changed documents anew and weigh all postings again; returns the weights.

    Writes to the new ``folder``: ``documents`` (rows of ``docs`` that changed, with their new
    content), ``vectors`` (theirs), ``postings`` (all: those of changed documents replaced, the rest
    merged) and ``weights`` (a whole new snapshot, as every weight depends on all documents).
    """
    spark = docs.sparkSession
    changed = stable(changed_documents(docs, fetches).select("url", F.col("text").alias("new")))
    docs.join(changed, "url").withColumn("content", F.col("new")).select(*docs.columns).write.parquet(f"{folder}/documents")
    stored = spark.read.parquet(f"{folder}/documents").select("url", "content")
    fulltext.text_vectors(stored, ["url"], "content", "content_vector").write.parquet(f"{folder}/vectors")
    kept = postings.join(changed.select(F.col("url").alias("document_url")), "document_url", "left_anti")
    merged = index.index_merge(kept, analysis.term_frequency(stored))
    index.postings_layout(merged).write.parquet(f"{folder}/postings")
    index.tf_idf(spark.read.parquet(f"{folder}/postings")).write.parquet(f"{folder}/weights")
    return spark.read.parquet(f"{folder}/weights")


def reindex_changed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Weights of the whole index after changed documents were indexed anew: ``document_url, term, tf, idf, tf_idf``."""
    fetches = redirects.all_fetches(t.fetch_log(spark, tables), t.refetch_log(spark, tables))
    return reindex(t.doc_store(spark, tables), fetches, t.postings(spark, tables),
                   run_dir(spark, "reindex_changed_documents"))


# Reference SQL over the stored tables (registered as views under their own names).
RESOLVE_REDIRECTS_SQL = """
WITH RECURSIVE fetches AS (
  SELECT url, fetched_at, 0 AS again, fetch_id AS id, status, CAST(NULL AS VARCHAR) AS location, html FROM fetch_log
  UNION ALL SELECT url, fetched_at, 1, refetch_id, status, location, html FROM refetch_log
), newest AS (
  SELECT *, status IN (301, 302, 303, 307, 308) AND (again = 0 OR coalesce(location, '') <> '') AS redirects
  FROM fetches
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, again DESC, id DESC) = 1
), walk AS (
  SELECT url, url AS final_url, 0 AS hops FROM newest
  UNION ALL
  SELECT w.url, n.location, w.hops + 1 FROM walk w JOIN newest n ON n.url = w.final_url
  WHERE n.redirects AND n.location IS NOT NULL AND w.hops < 9
), ends AS (
  SELECT url, max(hops) AS hops, arg_max(final_url, hops) AS final_url FROM walk GROUP BY url
)
SELECT e.url,
       CASE WHEN n.url IS NULL THEN 'unknown' WHEN NOT n.redirects THEN 'page'
            WHEN e.hops = 9 THEN 'failed' ELSE 'unknown' END AS outcome,
       e.final_url, e.hops,
       CASE WHEN NOT n.redirects THEN n.status END AS status,
       CASE WHEN NOT n.redirects THEN n.fetched_at END AS fetched_at,
       CASE WHEN NOT n.redirects THEN n.html END AS html
FROM ends e LEFT JOIN newest n ON n.url = e.final_url
"""
