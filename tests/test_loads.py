from pyspark.sql import functions as F

from weft.operators import loads
from weft.session import run_dir
from weft.sources import entries as entry_io

# Queue messages made up for the test, including deliberately broken ones.
MESSAGES = [
    (1, '{"url": "https://a.test/1", "text": "cat dog", "outLinks": ["https://a.test/2", "https://a.test/2"], '
        '"imageLinks": [{"document_url": "a.test", "image_url": "https://a.test/i.png", "alt_text": "first"}]}'),
    (2, '{"url": "https://a.test/1", "text": "newer text", "outLinks": null, "imageLinks": []}'),
    (3, '{"url": "https://a.test/2", "outLinks": [], "imageLinks": [{"document_url": "a.test", '
        '"image_url": "https://a.test/i.png", "alt_text": "second"}], "extra": 1}'),
    (4, '{"url": "https://a.test/3", "text": "x", "outLinks": "none"}'),
    (5, '{"url": "https://a.test/4", "te'),
    (6, "null"), (7, "{}"), (8, "[]"), (9, ""),
    (10, '{"url": "", "text": "x"}'),
    (11, '{"url": "https://a.test/5", "text": "caf\\u00e9"}'),
    (11, '{"url": "https://a.test/5", "text": "caf\\u00e9"}'),
    (12, '{"url": "https://a.test/6", "imageLinks": [{"image_url": 5}]}'),
    (13, '{"url": "https://a.test/7"} trailing'),
    (14, '{"url": "https://a.test/7"}{"url": "https://a.test/8"}'),
    (15, '{"url": "https://a.test/7", "text": "x", "outLinks": [null]}'),
    (16, '{"url": "https://a.test/7", "extra": NaN}'),
    (17, None),
]


def _queue(spark):
    return spark.createDataFrame([(m, p) for m, p in MESSAGES], "msg_id long, payload string").withColumn(
        "enqueued_at", F.lit("2026-03-01 00:00:00").cast("timestamp_ntz"))


def test_decode(spark):
    rows = {r.msg_id: r for r in entry_io.entries_read(_queue(spark)).collect()}
    assert len(rows) == 17
    assert {m for m, r in rows.items() if r.valid} == {1, 2, 3, 11}
    assert rows[3].text == "" and rows[3].outLinks == []
    assert rows[1].imageLinks[0].nearby_text == ""
    assert rows[11].text == "café"
    assert rows[2].outLinks == [] and rows[2].imageLinks == []
    assert rows[5].url is None and rows[5].text is None


def test_stored_messages_and_quarantine(spark):
    folder = run_dir(spark, "test_messages")
    stored = entry_io.store_decoded(_queue(spark), folder)
    plain = entry_io.entries_read(_queue(spark))
    assert stored.columns == plain.columns
    assert sorted(map(str, stored.collect())) == sorted(map(str, plain.collect()))
    bad = {r.msg_id: r.payload for r in spark.read.parquet(f"{folder}/quarantine").collect()}
    assert bad == {m: p for m, p in MESSAGES if m not in (1, 2, 3, 11)}


def test_extra_keys_may_hold_anything(spark):
    digits = "1" * 5000
    queue = spark.createDataFrame([
        (1, '{"url": "u", "extra": 1, "extra": [2], "more": %s}' % digits, None),
        (2, '{"url": "u", "text": "half a pair \\ud800 left"}', None),
    ], "msg_id long, payload string, enqueued_at timestamp_ntz")
    rows = {r.msg_id: r for r in entry_io.entries_read(queue).collect()}
    assert rows[1].valid and rows[1].text == ""
    assert rows[2].valid and rows[2].text == "half a pair ? left"


def test_very_long_message_decodes(spark):
    queue = spark.range(1).select(
        F.col("id").alias("msg_id"), F.lit(None).cast("timestamp_ntz").alias("enqueued_at"),
        F.concat(F.lit('{"url": "u", "text": "'), F.repeat(F.lit("long text "), (F.col("id") + (13 << 20)).cast("int")), F.lit('"}')).alias("payload"))
    row = entry_io.entries_read(queue).select("valid", F.length("text").alias("n")).first()
    assert row.valid and row.n == 130 << 20


def test_first_arrival_wins(spark):
    decoded = entry_io.entries_read(_queue(spark))
    known = spark.createDataFrame([("https://a.test/2",)], "url string")
    docs = {r.url: r.content for r in loads.new_documents(decoded, known).collect()}
    assert docs == {"https://a.test/1": "cat dog", "https://a.test/5": "café"}
    images = loads.new_images(decoded, spark.createDataFrame([], "image_url string, document_url string")).collect()
    assert [(r.image_url, r.alt_text) for r in images] == [("https://a.test/i.png", "first")]
    links = {(r.from_doc, r.to_doc) for r in loads.link_pairs(decoded).collect()}
    assert links == {("https://a.test/1", "https://a.test/2")}


def test_new_ids_are_unique_and_continue(spark):
    decoded = entry_io.entries_read(_queue(spark))
    new_docs = loads.new_documents(decoded, spark.createDataFrame([], "url string"))
    max_id = spark.createDataFrame([(41,)], "max_id long")
    rows = loads.document_rows(new_docs, max_id, F.lit("2026-03-01 00:00:00")).orderBy("id").collect()
    assert [(r.id, r.url) for r in rows] == [(42, "https://a.test/1"), (44, "https://a.test/2"), (52, "https://a.test/5")]
    assert {r.title for r in rows} == {""}


def test_batches_equal_one_load(spark, sf001, scratch):
    from weft.plans.loading import IndexStore, index_batch
    from weft.sources import tables as t

    queue = t.entry_queue(spark, sf001)
    docs, images = t.doc_store(spark, sf001), t.image_records(spark, sf001)
    whole = IndexStore(spark, scratch + "/whole")
    index_batch(whole, queue, 0, docs, images)
    split = IndexStore(spark, scratch + "/split")
    index_batch(split, queue.where("msg_id <= 60"), 0, docs, images)
    index_batch(split, queue.where("msg_id > 60"), 1, docs, images)
    index_batch(split, queue.where("msg_id > 60"), 1, docs, images)  # replayed batch
    a = {r.table_name: r.rows_added for r in whole.gains().collect()}
    b = {r.table_name: r.rows_added for r in split.gains().collect()}
    assert a == b and a["documents"] > 0 and a["postings"] > 0
    pa = whole.read("postings").drop("batch_id")
    pb = split.read("postings").drop("batch_id")
    assert pa.exceptAll(pb).count() == 0 and pb.exceptAll(pa).count() == 0


def test_store_keeps_vectors_of_new_documents_and_images(spark, sf001, scratch):
    from weft.operators import fulltext
    from weft.plans.loading import IndexStore, index_batch
    from weft.plans.search import image_index
    from weft.sources import tables as t

    store = IndexStore(spark, scratch + "/store")
    index_batch(store, t.entry_queue(spark, sf001), 0, t.doc_store(spark, sf001), t.image_records(spark, sf001))
    docs = store.read("documents")
    want_docs = fulltext.text_vectors(docs.select("url", F.col("content").alias("text")), ["url"], "text",
                                      "content_vector")
    got_docs = store.read("document_vectors").drop("batch_id")

    def entries(df, col):
        return df.withColumn(col, F.array_sort(F.map_entries(col)))

    assert got_docs.count() == docs.count() > 0
    assert entries(got_docs, "content_vector").exceptAll(entries(want_docs, "content_vector")).count() == 0
    images = store.read("images").drop("batch_id")
    got_images = store.read("image_vectors").drop("batch_id")
    assert got_images.count() == images.count() > 0
    want_images = image_index(images)
    assert entries(got_images, "image_vector").exceptAll(entries(want_images, "image_vector")).count() == 0


def test_only_one_json_value_is_a_message(spark):
    from weft.sources.entries import decode_payload

    # made up for the test: text after the object, two objects, a closing bracket too many
    rows = ['{"url":"u"}', ' {"url":"u"} ', '{"url":"u"} trailing', '{"url":"u"}{"url":"v"}', '{"url":"u"},{"url":"v"}',
            '{"url":"u"}],[1', '', None]
    got = spark.createDataFrame([(r,) for r in rows], "payload string").select(
        decode_payload(F.col("payload"))["valid"].alias("valid")).collect()
    assert [r.valid for r in got] == [True, True, False, False, False, False, False, False]


def test_long_messages_are_not_decoded_together():
    import pandas as pd

    from weft.sources.entries import decode_payload

    long = '{"url":"u","text":"' + "x" * 3_000_000 + '"}'  # made up for the test
    frames = list(decode_payload.func(iter([pd.Series([long, None, long, "{}", long])])))
    assert len(frames) > 1 and [v for f in frames for v in f["valid"]] == [True, False, True, False, True]
