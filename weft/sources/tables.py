"""Readers of the stored tables kept in one folder as ``<name>.parquet``.

Each reader selects only the columns its jobs need, so Spark prunes the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.session import ship_package, table_path


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(tables, name))


def doc_store(spark: SparkSession, tables: str) -> DataFrame:
    """Documents already indexed: ``id, url, title, content, created_at``."""
    return read_table(spark, tables, "doc_store")


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """``url, content`` of every stored document, the input of both analyzers."""
    return doc_store(spark, tables).select("url", "content")


def index_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Partial inverted indexes: ``batch_id, term, document_url, tf, positions``."""
    return read_table(spark, tables, "index_postings")


def postings(spark: SparkSession, tables: str) -> DataFrame:
    return index_postings(spark, tables).select("term", "document_url", "tf")


def weight_rows(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "weight_rows")


def image_records(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "image_records")


def search_log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "search_log")


def fetch_log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "fetch_log")


def refetch_log(spark: SparkSession, tables: str) -> DataFrame:
    """A later round of fetches: ``refetch_id, url, fetched_at, status, location, html``."""
    return read_table(spark, tables, "refetch_log")


def entry_queue(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "entry_queue")


def link_finds(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "link_finds")


def crawl_seeds(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "crawl_seeds")


def first_seeds(seeds: DataFrame) -> DataFrame:
    """``url, seed_pos``: seeds in ``seed_id`` order, keeping the first occurrence of a URL.

    The seed list is a short, fixed configuration table, so ranking it in one window is safe.
    """
    first = seeds.groupBy("url").agg(F.min("seed_id").alias("seed_id"))
    return first.select("url", F.col("seed_id").alias("seed_pos"))
