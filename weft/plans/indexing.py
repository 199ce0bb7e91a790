"""Indexing jobs over a folder of stored tables (``doc_store``, ``index_postings``,
``weight_rows``, ``image_records``).

Each function takes the session and the folder and returns the job's result. Jobs that must
persist a table write it under a new folder of the shared checkpoint location and return the
table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import analysis, index
from weft.session import run_dir, stable
from weft.sources import tables as t


def corpus_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Document text normalised for indexing: ``url, clean``."""
    return analysis.corpus_clean(t.documents(spark, tables))


def corpus_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """One row per word occurrence of cleaned text: ``url, position, word``."""
    return analysis.corpus_tokens(t.documents(spark, tables)).select(
        "url", F.col("position").cast("int").alias("position"), "word"
    )


def stopword_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Word occurrences without the six indexing stop words."""
    return analysis.stopword_filter(corpus_tokens(spark, tables))


def vocabulary_stems(spark: SparkSession, tables: str) -> DataFrame:
    """``word, term``: Porter stem of each distinct indexed word."""
    return analysis.vocabulary_stems(stopword_filter(spark, tables))


def term_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """The inverted index of the stored documents: ``term, document_url, tf``."""
    return analysis.term_frequency(t.documents(spark, tables))


def index_merge(spark: SparkSession, tables: str) -> DataFrame:
    """All partial indexes merged, counts added on equal ``(term, document_url)``."""
    return index.index_merge(t.postings(spark, tables))


def document_lengths(spark: SparkSession, tables: str) -> DataFrame:
    """``document_url, total_terms`` over the merged index."""
    return index.document_lengths(index.index_merge(t.postings(spark, tables)))


def document_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """``term, df``: distinct documents per term."""
    return index.document_frequency(t.postings(spark, tables))


def corpus_size(spark: SparkSession, tables: str) -> DataFrame:
    """``total_documents``: distinct documents with a posting."""
    return index.corpus_size(t.postings(spark, tables))


def tf_idf(spark: SparkSession, tables: str) -> DataFrame:
    """TF-IDF weights of the merged index."""
    return index.tf_idf(stable(index.index_merge(t.postings(spark, tables))))


def tf_idf_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Fresh weights upserted into the stored weights, with the kind of change per key; the
    result is written as a new snapshot, never over ``weight_rows``."""
    new = index.tf_idf(stable(index.index_merge(t.postings(spark, tables))))
    result = index.tf_idf_upsert(new, t.weight_rows(spark, tables))
    path = run_dir(spark, "tf_idf_upsert") + "/weights"
    result.write.parquet(path)
    return spark.read.parquet(path)


def refresh_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Merge partial indexes, recompute every weight and upsert into the stored weights; the
    refreshed weights are written as a new snapshot."""
    new = index.tf_idf(stable(index.index_merge(t.postings(spark, tables))))
    result = index.tf_idf_upsert(new, t.weight_rows(spark, tables)).drop("change")
    path = run_dir(spark, "refresh_weights") + "/weights"
    result.write.parquet(path)
    return spark.read.parquet(path)


def rebuild_index(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild postings and weights from the stored document texts; both tables are written
    and the weights are returned."""
    out = run_dir(spark, "rebuild_index")
    postings = analysis.term_frequency(t.documents(spark, tables))
    index.postings_layout(postings).write.parquet(out + "/postings")
    stored = spark.read.parquet(out + "/postings")
    index.tf_idf(stored.select("term", "document_url", "tf")).write.parquet(out + "/weights")
    return spark.read.parquet(out + "/weights")


def postings_load(spark: SparkSession, tables: str) -> DataFrame:
    """Store the merged index clustered by term, with empty positions, and read it back."""
    path = run_dir(spark, "postings_load") + "/postings"
    index.postings_layout(index.index_merge(t.postings(spark, tables))).write.parquet(path)
    return spark.read.parquet(path)


def index_integrity(spark: SparkSession, tables: str) -> DataFrame:
    """Check the stored tables' key, not-null and reference rules; offending entries are
    written to a report table and the violations counted per rule."""
    from weft.operators import integrity

    report = integrity.violations(t.doc_store(spark, tables), t.index_postings(spark, tables),
                                  t.weight_rows(spark, tables), t.image_records(spark, tables))
    path = run_dir(spark, "index_integrity") + "/report"
    report.write.parquet(path)
    return integrity.summary(spark, spark.read.parquet(path))


# Reference SQL over the stored tables (registered as views under their own names); each
# states what the job of the same name returns.
INDEX_MERGE_SQL = """
SELECT term, document_url, CAST(sum(tf) AS BIGINT) AS tf
FROM index_postings GROUP BY term, document_url
"""

DOCUMENT_LENGTHS_SQL = """
SELECT document_url, CAST(sum(tf) AS BIGINT) AS total_terms
FROM index_postings GROUP BY document_url
"""

DOCUMENT_FREQUENCY_SQL = """
SELECT term, count(DISTINCT document_url) AS df FROM index_postings GROUP BY term
"""

CORPUS_SIZE_SQL = """
SELECT count(DISTINCT document_url) AS total_documents FROM index_postings
"""

TF_IDF_SQL = """
WITH merged AS (
  SELECT term, document_url, sum(tf) AS tf FROM index_postings GROUP BY term, document_url
), lengths AS (
  SELECT document_url, sum(tf) AS total FROM merged GROUP BY document_url
), dfs AS (
  SELECT term, count(*) AS df FROM merged GROUP BY term
), n AS (
  SELECT count(*) AS n_docs FROM lengths
)
SELECT m.document_url, m.term,
       CAST(m.tf / l.total AS FLOAT) AS tf,
       CAST(log10(n.n_docs / d.df) AS FLOAT) AS idf,
       CAST(m.tf / l.total * log10(n.n_docs / d.df) AS FLOAT) AS tf_idf
FROM merged m JOIN lengths l USING (document_url) JOIN dfs d USING (term) CROSS JOIN n
"""

TF_IDF_UPSERT_SQL = """
WITH fresh AS (""" + TF_IDF_SQL + """)
SELECT coalesce(f.document_url, w.document_url) AS document_url,
       coalesce(f.term, w.term) AS term,
       CASE WHEN f.term IS NOT NULL THEN f.tf ELSE w.tf END AS tf,
       CASE WHEN f.term IS NOT NULL THEN f.idf ELSE w.idf END AS idf,
       CASE WHEN f.term IS NOT NULL THEN f.tf_idf ELSE w.tf_idf END AS tf_idf,
       CASE WHEN f.term IS NOT NULL AND w.term IS NOT NULL THEN 'updated'
            WHEN f.term IS NOT NULL THEN 'inserted' ELSE 'kept' END AS change
FROM fresh f FULL OUTER JOIN weight_rows w
  ON f.document_url = w.document_url AND f.term = w.term
"""

REFRESH_WEIGHTS_SQL = """
SELECT document_url, term, tf, idf, tf_idf FROM (""" + TF_IDF_UPSERT_SQL + """)
"""

POSTINGS_LOAD_SQL = """
SELECT term, document_url, CAST(sum(tf) AS BIGINT) AS tf, CAST([] AS INTEGER[]) AS positions
FROM index_postings GROUP BY term, document_url
"""

INDEX_INTEGRITY_SQL = """
SELECT 'doc_store' AS table_name, 'duplicate_id' AS rule,
       (SELECT count(*) FROM (SELECT id FROM doc_store WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'doc_store', 'duplicate_url',
       (SELECT count(*) FROM (SELECT url FROM doc_store WHERE url IS NOT NULL GROUP BY url HAVING count(*) > 1))
UNION ALL SELECT 'doc_store', 'null_url', (SELECT count(*) FROM doc_store WHERE url IS NULL)
UNION ALL SELECT 'index_postings', 'null_field',
       (SELECT count(*) FROM index_postings WHERE term IS NULL OR document_url IS NULL OR tf IS NULL)
UNION ALL SELECT 'index_postings', 'orphan_document',
       (SELECT count(*) FROM index_postings p WHERE NOT EXISTS
          (SELECT 1 FROM doc_store d WHERE d.url = p.document_url))
UNION ALL SELECT 'weight_rows', 'duplicate_key',
       (SELECT count(*) FROM (SELECT document_url, term FROM weight_rows
          WHERE document_url IS NOT NULL AND term IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1))
UNION ALL SELECT 'weight_rows', 'orphan_key',
       (SELECT count(*) FROM weight_rows w WHERE NOT EXISTS
          (SELECT 1 FROM index_postings p WHERE p.document_url = w.document_url AND p.term = w.term))
UNION ALL SELECT 'image_records', 'duplicate_key',
       (SELECT count(*) FROM (SELECT image_url, document_url FROM image_records
          WHERE image_url IS NOT NULL AND document_url IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1))
UNION ALL SELECT 'image_records', 'null_key',
       (SELECT count(*) FROM image_records WHERE image_url IS NULL OR document_url IS NULL)
"""

CORPUS_CLEAN_SQL = r"""
SELECT url,
       regexp_replace(lower(translate(coalesce(content, ''), 'İΣ', 'iσ')),
                      '[^\p{L}\p{N}\p{Z}\t\n\x0B\f\r\x{85}]', '', 'g') AS clean
FROM doc_store
"""

CORPUS_TOKENS_SQL = r"""
SELECT url, CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS position, unnest(words) AS word
FROM (SELECT url, regexp_extract_all(clean, '[^\p{Z}\t\n\x0B\f\r\x{85}]+') AS words
      FROM (""" + CORPUS_CLEAN_SQL + """))
"""

STOPWORD_FILTER_SQL = """
SELECT url, position, word FROM (""" + CORPUS_TOKENS_SQL + """)
WHERE word NOT IN ('the', 'and', 'is', 'in', 'to', 'a')
"""
