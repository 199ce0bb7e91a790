"""Integrity checks of the stored index tables: keys, required fields and references.

Each rule yields its offending entries (a row, or a key value that occurs more than once) as
``table_name, rule, detail`` where ``detail`` is the entry as JSON; the summary counts them per
rule, zero included. Postings may repeat a key across batches, which is not a violation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = [
    ("doc_store", "duplicate_id"),
    ("doc_store", "duplicate_url"),
    ("doc_store", "null_url"),
    ("index_postings", "null_field"),
    ("index_postings", "orphan_document"),
    ("weight_rows", "duplicate_key"),
    ("weight_rows", "orphan_key"),
    ("image_records", "duplicate_key"),
    ("image_records", "null_key"),
]


def _tag(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     F.to_json(F.struct(*df.columns)).alias("detail"))


def _duplicates(df: DataFrame, key: list[str]) -> DataFrame:
    present = F.col(key[0]).isNotNull()
    for k in key[1:]:
        present = present & F.col(k).isNotNull()
    return df.where(present).groupBy(*key).agg(
        F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def violations(doc_store: DataFrame, postings: DataFrame, weights: DataFrame,
               images: DataFrame) -> DataFrame:
    """Offending entries of every rule: ``table_name, rule, detail``."""
    doc_urls = doc_store.select("url").where(F.col("url").isNotNull()).distinct()
    posting_keys = postings.select("document_url", "term").distinct()
    parts = [
        _tag(_duplicates(doc_store, ["id"]), "doc_store", "duplicate_id"),
        _tag(_duplicates(doc_store, ["url"]), "doc_store", "duplicate_url"),
        _tag(doc_store.where(F.col("url").isNull()).select("id", "url"), "doc_store", "null_url"),
        _tag(postings.where(F.col("term").isNull() | F.col("document_url").isNull() | F.col("tf").isNull())
             .select("batch_id", "term", "document_url", "tf"), "index_postings", "null_field"),
        _tag(postings.join(doc_urls, postings["document_url"] == doc_urls["url"], "left_anti")
             .select("batch_id", "term", "document_url", "tf"), "index_postings", "orphan_document"),
        _tag(_duplicates(weights, ["document_url", "term"]), "weight_rows", "duplicate_key"),
        _tag(weights.join(posting_keys, ["document_url", "term"], "left_anti")
             .select("document_url", "term"), "weight_rows", "orphan_key"),
        _tag(_duplicates(images, ["image_url", "document_url"]), "image_records", "duplicate_key"),
        _tag(images.where(F.col("image_url").isNull() | F.col("document_url").isNull())
             .select("image_url", "document_url"), "image_records", "null_key"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def summary(spark: SparkSession, report: DataFrame) -> DataFrame:
    """``table_name, rule, violations`` for every rule, zero included."""
    rules = spark.createDataFrame(RULES, "table_name string, rule string")
    counts = report.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))
    return rules.join(F.broadcast(counts), ["table_name", "rule"], "left").select(
        "table_name", "rule", F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))
