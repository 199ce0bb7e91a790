"""Structured Streaming versions of the frontier, indexing, extraction and search jobs.

Sources are folders of Parquet files that arrive over time (a crawler or a message relay
drops them); files are taken oldest first, ``max_files`` per micro-batch. Every job keeps its
progress in a checkpoint folder, so a restart resumes after the last committed batch:

* frontier admission keeps every URL seen as keyed state in the checkpoint and appends those that
  are new;
* indexing, search and image search run a batch job per micro-batch (``foreachBatch``);
* what a micro-batch writes overwrites only its own ``batch_id`` partitions, so a replayed one
  writes nothing twice;
* extraction parses pages inside the stream and appends JSON entries through the file sink.

``available_now`` runs until the files present at start are consumed, then stops; otherwise the
query keeps running and the caller manages it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import extract, fulltext
from weft.operators.blocks import number_texts
from weft.plans import search as search_plans
from weft.plans.loading import IndexStore, index_batch
from weft.session import ship_package, stable

LINK_FINDS_SCHEMA = "seq long, from_url string, to_url string, found_at timestamp_ntz"
ENTRY_QUEUE_SCHEMA = "msg_id long, enqueued_at timestamp_ntz, payload string"
FETCH_LOG_SCHEMA = ("fetch_id long, url string, fetched_at timestamp_ntz, status int, "
                    "content_type string, html string")
SEARCH_LOG_SCHEMA = "query_id long, q string, ts string, asked_at timestamp_ntz"

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _source(spark: SparkSession, folder: str, schema: str, max_files: int) -> DataFrame:
    ship_package(spark)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(folder)


def _run(writer, available_now: bool, stateful: SparkSession | None = None):
    """Start a query; ``stateful`` is its session if it keeps state, which then lies in RocksDB."""
    writer = writer.trigger(availableNow=True) if available_now else writer
    before = {key: stateful.conf.get(key, None) for key in STATE_STORE} if stateful else {}
    for key in before:
        stateful.conf.set(key, STATE_STORE[key])
    try:
        query = writer.start()  # takes a copy of the settings
    finally:
        for key, value in before.items():
            stateful.conf.unset(key) if value is None else stateful.conf.set(key, value)
    if available_now:
        query.awaitTermination()
    return query


def run_frontier_stream(spark: SparkSession, source: str, frontier_dir: str, checkpoint: str,
                        max_files: int = 1, available_now: bool = True):
    """Admit discovered links (``link_finds`` rows, arriving in ``seq`` order) into a frontier
    table ``url, first_seq, first_found_at, batch_id``; each URL is admitted once.

    Every URL ever seen is a key of the stream's state, which RocksDB keeps on the executors' disks
    and the checkpoint folder holds durably, so a micro-batch costs as much as its own links
    however many URLs are known. A hub's links are aggregated before the shuffle. The state says in
    which micro-batch a URL was first seen, and only those of the present one are appended; a
    micro-batch that is run again finds the state as it was before and writes the same rows.
    """
    now = F.current_timestamp()  # one value in a micro-batch, kept in the checkpoint
    links = _source(spark, source, LINK_FINDS_SCHEMA, max_files).withColumn("batch", now)
    seen = links.groupBy(F.col("to_url").alias("url")).agg(
        F.min_by(F.struct("seq", "found_at", "batch"), F.col("seq")).alias("first"), F.min("batch").alias("batch"))
    admitted = seen.where((F.col("batch") == now) & (F.col("first.batch") == now)).select(
        "url", F.col("first.seq").alias("first_seq"), F.col("first.found_at").alias("first_found_at"))
    writer = admitted.writeStream.outputMode("update").foreachBatch(_batch_writer(frontier_dir, lambda batch: batch))
    return _run(writer.option("checkpointLocation", checkpoint), available_now, spark)


def run_index_stream(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                     doc_store: DataFrame, image_records: DataFrame, max_files: int = 1,
                     available_now: bool = True):
    """Index queued messages micro-batch by micro-batch into an ``IndexStore``.

    The keys of ``doc_store`` and ``image_records`` are filed in the store when it is first used.
    """
    store = IndexStore(spark, store_root)
    store.file_known(doc_store, image_records)

    def each(batch: DataFrame, batch_id: int) -> None:
        index_batch(store, batch, batch_id, doc_store, image_records)

    writer = _source(spark, source, ENTRY_QUEUE_SCHEMA, max_files).writeStream.foreachBatch(each).option(
        "checkpointLocation", checkpoint)
    return _run(writer, available_now)


def run_extract_stream(spark: SparkSession, source: str, entries_dir: str, checkpoint: str,
                       max_files: int = 1, available_now: bool = True):
    """Extract an entry from every arriving fetch and append it as a JSON record with its
    ``fetch_id``."""
    fetches = _source(spark, source, FETCH_LOG_SCHEMA, max_files).select("fetch_id", "url", "html")
    entries = extract.page_entries(fetches, key="fetch_id")
    writer = entries.writeStream.format("json").option("path", entries_dir).option(
        "checkpointLocation", checkpoint).option("ignoreNullFields", "false").outputMode("append")
    return _run(writer, available_now)


def _batch_writer(results_dir: str, answer):
    def each(batch: DataFrame, batch_id: int) -> None:
        (answer(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(results_dir))
    return each


def run_search_stream(spark: SparkSession, source: str, idx: "search_plans.SearchIndex",
                      results_dir: str, checkpoint: str, max_files: int = 1,
                      available_now: bool = True):
    """Answer arriving search requests against a fixed index; answers are appended per batch."""
    each = _batch_writer(results_dir, lambda b: search_plans.answer_log(b, idx))
    writer = _source(spark, source, SEARCH_LOG_SCHEMA, max_files).writeStream.foreachBatch(each).option(
        "checkpointLocation", checkpoint)
    return _run(writer, available_now)


def run_image_search_stream(spark: SparkSession, source: str, image_postings: DataFrame,
                            results_dir: str, checkpoint: str, max_files: int = 1,
                            available_now: bool = True):
    """Answer arriving image-search requests against a fixed image index (posting rows
    ``image_url, document_url, lexeme, positions``)."""
    numbers = stable(number_texts(image_postings, search_plans.IMAGE_ORDER))  # once for all micro-batches
    each = _batch_writer(results_dir, lambda b: search_plans.images_top(
        fulltext.query_lexemes(b), image_postings, numbers=numbers))
    writer = _source(spark, source, SEARCH_LOG_SCHEMA, max_files).writeStream.foreachBatch(each).option(
        "checkpointLocation", checkpoint)
    return _run(writer, available_now)
