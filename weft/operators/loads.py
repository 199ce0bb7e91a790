"""Loading queued entries into the document, link, image and posting tables.

Every function works on decoded entries (``weft.sources.entries.entries_read``) and on the URLs
or keys already stored, so the same code serves a one-off load and each micro-batch of a stream.
The store is insert-only: the first arrival (lowest ``msg_id``) of a URL or image key wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.operators import analysis

IMAGE_KEY = ["image_url", "document_url"]


def not_yet_stored(new: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` whose key is not among ``stored``'s keys; Spark picks the join by real sizes."""
    return new.join(stored.select(*keys), keys, "left_anti")


def first_entries(entries: DataFrame) -> DataFrame:
    """``url, msg_id, text``: per URL the valid entry with the lowest ``msg_id``."""
    valid = entries.where(F.col("valid"))
    first = valid.groupBy("url").agg(F.min_by(F.struct("msg_id", "text"), F.col("msg_id")).alias("e"))
    return first.select("url", "e.msg_id", "e.text")


def new_documents(entries: DataFrame, known_urls: DataFrame) -> DataFrame:
    """``url, msg_id, content``: first entries whose URL is not stored yet."""
    first = first_entries(entries)
    return not_yet_stored(first, known_urls, ["url"]).select(
        "url", "msg_id", F.col("text").alias("content"))


def document_rows(new_docs: DataFrame, max_known_id: DataFrame, load_time) -> DataFrame:
    """``id, url, title, content, created_at`` for new documents.

    A new document's id is the largest stored id plus the ``msg_id`` of the message that
    brought it. Each new URL comes from exactly one first-arrival message, so ids are unique,
    follow arrival order, stay the same when a batch is replayed, and need no global sort.
    ``max_known_id`` is a one-row ``max_id`` table.
    """
    return new_docs.crossJoin(F.broadcast(max_known_id)).select(
        (F.coalesce(F.col("max_id"), F.lit(0)) + F.col("msg_id")).cast("long").alias("id"),
        "url",
        F.lit("").alias("title"),
        "content",
        load_time.cast("timestamp_ntz").alias("created_at"),
    )


def link_pairs(entries: DataFrame) -> DataFrame:
    """``from_doc, to_doc``: distinct out-links of every valid entry."""
    return (
        entries.where(F.col("valid"))
        .select(F.col("url").alias("from_doc"), F.explode("outLinks").alias("to_doc"))
        .distinct()
    )


def image_candidates(entries: DataFrame) -> DataFrame:
    """``image_url, document_url, alt_text, nearby_text, msg_id``: per image key the first
    arrival (lowest ``msg_id``, then position in the entry)."""
    flat = entries.where(F.col("valid")).select(
        "msg_id", F.posexplode("imageLinks").alias("ordinal", "img")
    )
    firsts = flat.groupBy(F.col("img.image_url").alias("image_url"), F.col("img.document_url").alias("document_url")).agg(
        F.min_by(F.struct(F.col("img.alt_text").alias("alt_text"), F.col("img.nearby_text").alias("nearby_text"),
                          F.col("msg_id")), F.struct("msg_id", "ordinal")).alias("f")
    )
    return firsts.select(*IMAGE_KEY, "f.alt_text", "f.nearby_text", "f.msg_id")


def new_images(entries: DataFrame, known_keys: DataFrame) -> DataFrame:
    """First-arrival image candidates whose key is not stored yet."""
    return not_yet_stored(image_candidates(entries), known_keys, IMAGE_KEY)


def entry_postings(new_docs: DataFrame) -> DataFrame:
    """``term, document_url, tf`` of the new documents' text, analysed like stored content."""
    return analysis.term_frequency(new_docs.select("url", "content"))
