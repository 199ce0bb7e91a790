"""Prepare a corpus for language-model training: filter, deduplicate, decontaminate and pack.

Each stage takes the documents that the one before it left, as a stored table, and returns what
it keeps. All but the last return documents with the same columns; the last returns packed token
sequences. ``run`` applies all stages to a folder's ``documents`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from weft.llm import decontaminate, packing, passages, quality, simhash
from weft.session import run_dir
from weft.sources.tables import read_table

LEAST_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier, trained on ``labels``, scores 0.3 or more."""
    weights = quality.fit(docs, read_table(spark, tables, "labels"))
    return quality.drop_low_quality(docs, weights, LEAST_QUALITY)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The first document of each group linked by SimHash fingerprints of three-word shingles, 3 bits apart at most."""
    return simhash.drop_near_duplicates(docs, words_per_shingle=3, max_bits=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier document has too."""
    return passages.remove_repeated_passages(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that share no ten words in a row with a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables, "benchmark"))


def pack_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of all documents in sequences of at most 1024, a row per piece."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply every stage to the ``documents`` of a folder of tables; return the packed sequences."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
