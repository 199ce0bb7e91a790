"""Inverted-index maintenance and TF-IDF weights.

Weights are ``tf = count / document length``,
``idf = log10(N / df)`` without smoothing, where document length, ``df`` and ``N`` all come
from the postings themselves; values are computed in double and stored as 32-bit floats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEIGHT_KEY = ["document_url", "term"]
POSTING_KEY = ["term", "document_url"]


def index_merge(*indexes: DataFrame) -> DataFrame:
    """Combine partial indexes ``(term, document_url, tf)``, adding counts on equal keys."""
    union = indexes[0].select(*POSTING_KEY, "tf")
    for other in indexes[1:]:
        union = union.unionByName(other.select(*POSTING_KEY, "tf"))
    return union.groupBy(*POSTING_KEY).agg(F.sum("tf").cast("long").alias("tf"))


def document_lengths(merged: DataFrame) -> DataFrame:
    """``document_url, total_terms``: indexed tokens per document."""
    return merged.groupBy("document_url").agg(F.sum("tf").cast("long").alias("total_terms"))


def document_frequency(postings: DataFrame) -> DataFrame:
    """``term, df``: distinct documents per term (exact)."""
    pairs = postings.select(*POSTING_KEY).distinct()
    return pairs.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def corpus_size(postings: DataFrame) -> DataFrame:
    """One row ``total_documents``: the distinct documents that have a posting."""
    return postings.agg(F.count_distinct("document_url").alias("total_documents"))


def tf_idf(merged: DataFrame) -> DataFrame:
    """Weight every merged posting: ``document_url, term, tf, idf, tf_idf`` as floats.

    Two equi-joins (on document and on term; adaptive execution splits hot terms) and one
    broadcast of the single-row corpus size.
    """
    lengths = document_lengths(merged)
    dfs = merged.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n_docs = lengths.agg(F.count(F.lit(1)).cast("double").alias("n_docs"))
    tf = F.col("tf").cast("double") / F.col("total_terms").cast("double")
    idf = F.log10(F.col("n_docs") / F.col("df").cast("double"))
    return (
        merged.join(lengths, "document_url")
        .join(dfs, "term")
        .crossJoin(F.broadcast(n_docs))
        .select(
            "document_url",
            "term",
            tf.cast("float").alias("tf"),
            idf.cast("float").alias("idf"),
            (tf * idf).cast("float").alias("tf_idf"),
        )
    )


def tf_idf_upsert(new: DataFrame, old: DataFrame) -> DataFrame:
    """Overwrite equal keys, insert new ones, keep the rest; ``change`` says which happened."""
    n = new.select(*WEIGHT_KEY, *(F.col(c).alias(f"new_{c}") for c in ("tf", "idf", "tf_idf")),
                   F.lit(True).alias("_new"))
    o = old.select(*WEIGHT_KEY, "tf", "idf", "tf_idf", F.lit(True).alias("_old"))
    joined = n.join(o, WEIGHT_KEY, "full_outer")
    has_new = F.col("_new").isNotNull()
    return joined.select(
        *WEIGHT_KEY,
        *(F.when(has_new, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in ("tf", "idf", "tf_idf")),
        F.when(has_new & F.col("_old").isNotNull(), "updated")
        .when(has_new, "inserted")
        .otherwise("kept")
        .alias("change"),
    )


def refresh_weights(postings: DataFrame, old_weights: DataFrame) -> DataFrame:
    """Merge all partial indexes, recompute every weight and upsert into the stored weights."""
    return tf_idf_upsert(tf_idf(index_merge(postings)), old_weights).drop("change")


def postings_layout(merged: DataFrame, partitions: int | None = None) -> DataFrame:
    """Postings with empty ``positions``, range-partitioned and sorted by term and document, so a
    lookup reads few files and row groups, and a very common term spreads over several tasks."""
    rows = merged.select(*POSTING_KEY, "tf", F.array().cast("array<int>").alias("positions"))
    ranged = rows.repartitionByRange(partitions, *POSTING_KEY) if partitions else rows.repartitionByRange(*POSTING_KEY)
    return ranged.sortWithinPartitions(*POSTING_KEY)
