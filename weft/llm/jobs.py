"""Jobs over stored tables of texts and pages, ``job(spark, tables_folder) -> DataFrame``.

Each applies one operator to its whole table and returns the operator's result in a form that is
small to store and easy to compare: ids, counts and digests in place of texts and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm import (best_fit, decontaminate, divergence, main_text, multiset_hash, packing, passages, quality, simhash,
                      token_store, toxicity, warc)
from weft.llm.labelled import is_held_out
from weft.session import run_dir
from weft.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page as a WARC record, repeated payloads once, and read all records back."""
    folder = run_dir(spark, "archive_pages")
    index = warc.write_archives(read_table(spark, tables, "pages"), folder, captured="2026-01-01T00:00:00Z")
    return warc.read_archives(index, folder).drop("payload")


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document lies in ten-word passages of the benchmark, and of which items."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark_passages(docs, read_table(spark, tables, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, tables, "documents"), words_per_shingle=3, max_bits=3)


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Store the token ids of every document, read them back, and say where each lies among all ids."""
    folder = run_dir(spark, "stored_tokens")
    index = token_store.write_tokens(read_table(spark, tables, "documents"), folder, _tokenizer("word_bpe_49k.json"),
                                     end_id=1)
    read = token_store.read_tokens(token_store.with_starts(index), folder)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most 1024; a row per piece."""
    pieces = packing.pack(read_table(spark, tables, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=0)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document for quality, learning from labels outside the test fold."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = quality.with_scores(docs, quality.fit(docs, read_table(spark, tables, "labels")))
    return _judged(scored, 0.3)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document for toxicity, learning from labels outside the test fold."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = toxicity.with_scores(docs, toxicity.fit(docs, read_table(spark, tables, "labels")))
    return _judged(scored, 0.5)


def _judged(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def text_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, with their likeness."""
    return multiset_hash.compare_edited(read_table(spark, tables, "documents"))


def page_articles(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page, without menus, notices and other surroundings."""
    pages = read_table(spark, tables, "pages")
    return main_text.extract(pages, main_text.fit(pages)).withColumn("n_chars", F.char_length("text").cast("long"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return passages.find_repeated_passages(read_table(spark, tables, "documents"))


def whole_document_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into as few sequences of at most 1024 token ids as possible; a row per piece."""
    pieces = best_fit.pack_whole(read_table(spark, tables, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=2)
    return pieces.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "sequence_id", F.col("offset").cast("long").alias("offset"))


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How much the words of each source differ from those of other sources and of its whole language."""
    return divergence.compare_sources(read_table(spark, tables, "documents"))
