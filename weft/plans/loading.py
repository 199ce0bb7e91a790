"""Loading the entry queue into the index store.

The store is a folder of tables, each partitioned by ``batch_id``: ``documents``, ``links``,
``images``, ``postings``, ``quarantine``, ``document_vectors`` and ``image_vectors``. It extends
the stored ``doc_store`` and ``image_records``, which are only read. ``index_batch`` loads one
batch of queued messages; it overwrites exactly its own ``batch_id`` partitions and compares
only with earlier batches, so running a batch again (a replayed micro-batch) leaves the store
as it was. The one-off jobs below load the whole queue as batch 0 of a fresh store.

Tables in which a batch looks up its keys are also partitioned by a ``bucket`` of the key, and so
are the keys of ``doc_store`` and ``image_records`` once ``file_known`` has filed them. A batch then
reads only the buckets that its URLs and images fall in, however much is stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import fulltext, index, loads
from weft.plans.search import image_search_text
from weft.session import is_missing_path, run_dir
from weft.sources import entries as entry_io
from weft.sources import tables as t
from weft.sources.buckets import BUCKETS, needed_buckets, with_bucket

STORE_SCHEMAS = {
    "documents": "id long, url string, title string, content string, created_at timestamp_ntz, batch_id long",
    "links": "from_doc string, to_doc string, batch_id long",
    "images": "image_url string, document_url string, alt_text string, nearby_text string, batch_id long",
    "known_documents": "url string",
    "known_images": "image_url string, document_url string",
    "last_id": "max_id long",
    "postings": "term string, document_url string, tf long, positions array<int>, batch_id long",
    "quarantine": "msg_id long, payload string, batch_id long",
    "document_vectors": "url string, content_vector map<string,array<int>>, batch_id long",
    "image_vectors": "image_url string, document_url string, image_vector map<string,array<int>>, batch_id long",
}
#: Tables whose rows are looked up by a key, and the column that decides the bucket.
BUCKETED = {"documents": "url", "links": "from_doc", "images": "image_url", "known_documents": "url", "known_images": "image_url"}
GAIN_TABLES = ["documents", "links", "images", "postings", "quarantine"]


class IndexStore:
    """A folder of batch-partitioned tables that grow by one ``batch_id`` at a time."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        """``buckets`` stays the same for as long as the store exists."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def is_filed(self) -> bool:
        """Whether ``file_known`` has finished; its last table is the smallest."""
        return bool(self.read("last_id").head(1))

    def _stored(self, table: str) -> DataFrame:
        schema = STORE_SCHEMAS[table] + (", bucket int" if table in BUCKETED else "")
        try:
            return self.spark.read.schema(schema).parquet(self.path(table))
        except Exception as err:  # a table no batch has written yet
            if not is_missing_path(err):
                raise
            return self.spark.createDataFrame([], schema)

    def read(self, table: str) -> DataFrame:
        return self._stored(table).drop("bucket")

    def before(self, table: str, batch_id: int) -> DataFrame:
        return self.read(table).where(F.col("batch_id") < batch_id)

    def in_buckets(self, table: str, buckets: list[int], before: int | None = None) -> DataFrame:
        """Rows in the given buckets of a table, of batches before ``before`` if the table has batches."""
        found = self._stored(table).where(F.col("bucket").isin(buckets))
        return (found if before is None else found.where(F.col("batch_id") < before)).drop("bucket")

    def write(self, df: DataFrame, table: str, batch_id: int) -> None:
        df, parts = df.withColumn("batch_id", F.lit(batch_id).cast("long")), ["batch_id"]
        if table in BUCKETED:
            df, parts = with_bucket(df, BUCKETED[table], self.buckets), ["batch_id", "bucket"]
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(self.path(table)))

    def file_known(self, doc_store: DataFrame, image_records: DataFrame) -> None:
        """File the keys of the tables that this store extends, once in its lifetime."""
        if self.is_filed():
            return
        for table, keys in (("known_documents", doc_store.select("url")), ("known_images", image_records.select(*loads.IMAGE_KEY))):
            with_bucket(keys, BUCKETED[table], self.buckets).write.mode("overwrite").option(
                "partitionOverwriteMode", "static").partitionBy("bucket").parquet(self.path(table))
        doc_store.agg(F.max("id").alias("max_id")).write.mode("overwrite").parquet(self.path("last_id"))

    def gains(self) -> DataFrame:
        """``table_name, rows_added`` for every table a load reports."""
        counts = [self.read(name).agg(F.count(F.lit(1)).alias("rows_added")).select(
            F.lit(name).alias("table_name"), "rows_added") for name in GAIN_TABLES]
        out = counts[0]
        for c in counts[1:]:
            out = out.unionByName(c)
        return out


def index_batch(store: IndexStore, queue: DataFrame, batch_id: int, doc_store: DataFrame,
                image_records: DataFrame, load_time: dt.datetime | None = None) -> None:
    """Load one batch of queued messages ``(msg_id, enqueued_at, payload)`` into the store.

    ``doc_store`` and ``image_records`` are read only where the store has not filed their keys.
    """
    load_time = load_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    decoded = entry_io.entries_read(queue, keep_payload=True).persist()
    try:
        bad = loads.not_yet_stored(decoded.where(~F.col("valid")).select("msg_id", "payload"),
                                   store.before("quarantine", batch_id), ["msg_id"])
        store.write(bad, "quarantine", batch_id)

        filed = store.is_filed()
        urls = needed_buckets(decoded.where("valid").select("url"), store.buckets)
        shown = needed_buckets(decoded.where("valid").select(F.explode("imageLinks.image_url")), store.buckets)
        stored_urls = store.in_buckets("known_documents", urls) if filed else doc_store.select("url")
        known_urls = stored_urls.unionByName(store.in_buckets("documents", urls, batch_id).select("url"))
        max_id = store.read("last_id") if filed else doc_store.agg(F.max("id").alias("max_id"))
        new_docs = loads.new_documents(decoded, known_urls)
        store.write(loads.document_rows(new_docs, max_id, F.lit(load_time)), "documents", batch_id)
        added_docs = store.read("documents").where(F.col("batch_id") == batch_id)
        store.write(
            index.postings_layout(loads.entry_postings(added_docs.select("url", "content"))),
            "postings", batch_id)

        links = loads.not_yet_stored(loads.link_pairs(decoded), store.in_buckets("links", urls, batch_id),
                                     ["from_doc", "to_doc"])
        store.write(links, "links", batch_id)

        stored_images = store.in_buckets("known_images", shown) if filed else image_records.select(*loads.IMAGE_KEY)
        known_images = stored_images.unionByName(store.in_buckets("images", shown, batch_id).select(*loads.IMAGE_KEY))
        images = loads.new_images(decoded, known_images).drop("msg_id")
        store.write(images, "images", batch_id)
        added_images = store.read("images").where(F.col("batch_id") == batch_id)

        # Vectors of the batch's new documents and images in one pass: one shared word
        # dictionary and one stemming pass, then split into the two tables.
        texts = added_docs.select(
            F.lit("d").alias("kind"), F.col("url").alias("k1"), F.lit(None).cast("string").alias("k2"),
            F.col("content").alias("text"),
        ).unionByName(added_images.select(
            F.lit("i").alias("kind"), F.col("image_url").alias("k1"), F.col("document_url").alias("k2"),
            image_search_text().alias("text"),
        ))
        vectors = fulltext.text_vectors(texts, ["kind", "k1", "k2"], "text", "vector").persist()
        try:
            store.write(vectors.where(F.col("kind") == "d").select(
                F.col("k1").alias("url"), F.col("vector").alias("content_vector")), "document_vectors", batch_id)
            store.write(vectors.where(F.col("kind") == "i").select(
                F.col("k1").alias("image_url"), F.col("k2").alias("document_url"),
                F.col("vector").alias("image_vector")), "image_vectors", batch_id)
        finally:
            vectors.unpersist()
    finally:
        decoded.unpersist()


def _fresh_store(spark: SparkSession, job: str) -> IndexStore:
    return IndexStore(spark, run_dir(spark, job) + "/store")


def _load_all(spark: SparkSession, tables: str, job: str) -> IndexStore:
    store = _fresh_store(spark, job)
    index_batch(store, t.entry_queue(spark, tables), 0, t.doc_store(spark, tables), t.image_records(spark, tables))
    return store


def entries_read(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded queue messages, one per ``msg_id``; undecodable ones are written to a quarantine
    table and returned with ``valid`` false."""
    return entry_io.store_decoded(t.entry_queue(spark, tables), run_dir(spark, "entries_read"))


def documents_load(spark: SparkSession, tables: str) -> DataFrame:
    """New documents appended to the store: ``id, url, title, content, created_at``."""
    queue, docs = t.entry_queue(spark, tables), t.doc_store(spark, tables)
    store = _fresh_store(spark, "documents_load")
    new_docs = loads.new_documents(entry_io.entries_read(queue), docs.select("url"))
    max_id = docs.agg(F.max("id").alias("max_id"))
    load_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    store.write(loads.document_rows(new_docs, max_id, F.lit(load_time)), "documents", 0)
    return store.read("documents").drop("batch_id")


def links_load(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct ``from_doc, to_doc`` out-links of all valid queued entries, appended."""
    store = _fresh_store(spark, "links_load")
    store.write(loads.link_pairs(entry_io.entries_read(t.entry_queue(spark, tables))), "links", 0)
    return store.read("links").drop("batch_id")


def images_load(spark: SparkSession, tables: str) -> DataFrame:
    """New image keys of the queued entries (first arrival wins), appended to the store."""
    store = _fresh_store(spark, "images_load")
    decoded = entry_io.entries_read(t.entry_queue(spark, tables))
    store.write(loads.new_images(decoded, t.image_records(spark, tables)).drop("msg_id"), "images", 0)
    return store.read("images").drop("batch_id")


def entry_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Stem counts of the newly indexed entries, appended with empty positions and a batch id."""
    decoded = entry_io.entries_read(t.entry_queue(spark, tables))
    new_docs = loads.new_documents(decoded, t.doc_store(spark, tables).select("url"))
    store = _fresh_store(spark, "entry_postings")
    store.write(index.postings_layout(loads.entry_postings(new_docs)), "postings", 0)
    return store.read("postings").select("term", "document_url", "tf")


def index_entry_queue(spark: SparkSession, tables: str) -> DataFrame:
    """Load the whole queue into a fresh store and report what each table gained."""
    return _load_all(spark, tables, "index_entry_queue").gains()


# Reference SQL over the stored tables (registered as views under their own names). It decodes
# the queue with the SQL engine's own JSON functions, independently of the job's decoder.
_QUEUE_CHECKED_SQL = """
msgs AS (SELECT DISTINCT ON (msg_id) msg_id, enqueued_at, payload FROM entry_queue),
typed AS (
  SELECT msg_id, enqueued_at, j, json_type(j) AS kind
  FROM (SELECT msg_id, enqueued_at, CASE WHEN json_valid(payload) THEN payload END AS j FROM msgs)
),
checked AS (
  SELECT *,
    coalesce(kind = 'OBJECT'
    AND json_type(j, '$.url') = 'VARCHAR' AND json_extract_string(j, '$.url') <> ''
    AND coalesce(json_type(j, '$.text'), 'NULL') IN ('VARCHAR', 'NULL')
    AND (coalesce(json_type(j, '$.outLinks'), 'NULL') = 'NULL'
         OR (json_type(j, '$.outLinks') = 'ARRAY'
             AND coalesce(list_bool_and(list_transform(json_extract(j, '$.outLinks[*]'),
                   lambda x: json_type(x) = 'VARCHAR')), true)))
    AND (coalesce(json_type(j, '$.imageLinks'), 'NULL') = 'NULL'
         OR (json_type(j, '$.imageLinks') = 'ARRAY'
             AND coalesce(list_bool_and(list_transform(json_extract(j, '$.imageLinks[*]'),
                   lambda x: json_type(x) = 'OBJECT'
                   AND coalesce(json_type(x, '$.document_url'), 'VARCHAR') = 'VARCHAR'
                   AND coalesce(json_type(x, '$.alt_text'), 'VARCHAR') = 'VARCHAR'
                   AND coalesce(json_type(x, '$.image_url'), 'VARCHAR') = 'VARCHAR'
                   AND coalesce(json_type(x, '$.nearby_text'), 'VARCHAR') = 'VARCHAR')), true))),
    false) AS ok
  FROM typed
)"""

ENTRIES_READ_SQL = "WITH " + _QUEUE_CHECKED_SQL + """
SELECT msg_id, enqueued_at, ok AS valid,
       CASE WHEN ok THEN json_extract_string(j, '$.url') END AS url,
       CASE WHEN ok THEN coalesce(json_extract_string(j, '$.text'), '') END AS text,
       CASE WHEN ok THEN coalesce(json_extract_string(j, '$.outLinks[*]'), []) END AS "outLinks",
       CASE WHEN ok THEN coalesce(list_transform(json_extract(j, '$.imageLinks[*]'), lambda x: {
           'document_url': coalesce(json_extract_string(x, '$.document_url'), ''),
           'alt_text': coalesce(json_extract_string(x, '$.alt_text'), ''),
           'image_url': coalesce(json_extract_string(x, '$.image_url'), ''),
           'nearby_text': coalesce(json_extract_string(x, '$.nearby_text'), '')}), []) END AS "imageLinks"
FROM checked
"""

LINKS_LOAD_SQL = """
SELECT DISTINCT from_doc, to_doc FROM (
  SELECT url AS from_doc, unnest("outLinks") AS to_doc FROM (""" + ENTRIES_READ_SQL + """) WHERE valid)
"""

IMAGES_LOAD_SQL = """
WITH flat AS (
  SELECT msg_id, generate_subscripts("imageLinks", 1) AS ordinal, unnest("imageLinks") AS img
  FROM (""" + ENTRIES_READ_SQL + """) WHERE valid
)
SELECT img.image_url AS image_url, img.document_url AS document_url,
       arg_min(img.alt_text, (msg_id, ordinal)) AS alt_text,
       arg_min(img.nearby_text, (msg_id, ordinal)) AS nearby_text
FROM flat
WHERE NOT EXISTS (SELECT 1 FROM image_records r
                  WHERE r.image_url = img.image_url AND r.document_url = img.document_url)
GROUP BY img.image_url, img.document_url
"""

# Without the load time, which is the clock of the run.
DOCUMENTS_LOAD_WITHOUT_TIME_SQL = """
WITH first AS (
  SELECT url, min(msg_id) AS msg_id, arg_min(text, msg_id) AS content
  FROM (""" + ENTRIES_READ_SQL + """) WHERE valid GROUP BY url
)
SELECT (SELECT max(id) FROM doc_store) + msg_id AS id, url, '' AS title, content
FROM first WHERE url NOT IN (SELECT url FROM doc_store)
"""
