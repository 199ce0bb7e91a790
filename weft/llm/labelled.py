"""Labelled documents to learn from, as a sample of bounded size."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Of every five documents, told apart by a checksum of their id, one is never learned from.
FOLDS = 5


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing; a null id counts as held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> pa.Table:
    """``text, label`` of at most ``per_class`` documents of each class, 0 and 1, outside the test fold.

    Labels are picked in the order of a hash of their id, so the sample is spread over the table
    and the same on every run. Null texts are empty; null and other labels are ignored.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(~is_held_out())
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = [known.where(F.col("label") == y).orderBy(*order).limit(per_class) for y in (0, 1)]
    ids = F.broadcast(picked[0].unionAll(picked[1]))  # bounded by 2 * per_class rows
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(ids, "doc_id")
    return rows.toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
