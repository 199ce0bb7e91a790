import datetime as dt
import os

from weft.streaming import jobs


def _append(spark, rows, folder):
    spark.createDataFrame(rows, jobs.LINK_FINDS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_frontier_stream_admits_once_across_restarts(spark, scratch):
    t0 = dt.datetime(2026, 3, 1)
    src, out, ckpt = scratch + "/src", scratch + "/frontier", scratch + "/ckpt"
    _append(spark, [(1, "p", "a", t0), (2, "p", "b", t0), (3, "q", "a", t0)], src)
    jobs.run_frontier_stream(spark, src, out, ckpt)
    _append(spark, [(4, "p", "b", t0), (5, "q", "c", t0 - dt.timedelta(days=1))], src)
    jobs.run_frontier_stream(spark, src, out, ckpt)  # restarted from the checkpoint
    jobs.run_frontier_stream(spark, src, out, ckpt)  # nothing new arrives
    rows = sorted((r.url, r.first_seq) for r in spark.read.parquet(out).collect())
    assert rows == [("a", 1), ("b", 2), ("c", 5)]


def test_frontier_batch_replay_admits_nothing_twice(spark, scratch):
    t0 = dt.datetime(2026, 3, 1)
    src, out, ckpt = scratch + "/src", scratch + "/frontier", scratch + "/ckpt"
    _append(spark, [(1, "p", "a", t0), (2, "p", "a", t0)], src)
    jobs.run_frontier_stream(spark, src, out, ckpt)
    _append(spark, [(3, "p", "a", t0), (4, "q", "b", t0)], src)
    jobs.run_frontier_stream(spark, src, out, ckpt)
    for name in ("1", ".1.crc"):  # as if the job had been lost after writing its rows
        os.remove(f"{ckpt}/commits/{name}")
    _append(spark, [(5, "p", "b", t0), (6, "q", "c", t0)], src)
    jobs.run_frontier_stream(spark, src, out, ckpt)
    rows = sorted((r.url, r.first_seq, r.batch_id) for r in spark.read.parquet(out).collect())
    assert rows == [("a", 1, 0), ("b", 4, 1), ("c", 6, 2)]


def test_frontier_state_lies_in_the_checkpoint(spark, scratch):
    t0 = dt.datetime(2026, 3, 1)
    src, ckpt = scratch + "/src", scratch + "/ckpt"
    _append(spark, [(1, "p", "a", t0)], src)
    jobs.run_frontier_stream(spark, src, scratch + "/first", ckpt)
    _append(spark, [(2, "p", "a", t0), (3, "p", "b", t0)], src)
    jobs.run_frontier_stream(spark, src, scratch + "/second", ckpt)  # what was written before is not there to be read
    assert [r.url for r in spark.read.parquet(scratch + "/second").collect()] == ["b"]
    assert os.listdir(ckpt + "/state")


def test_search_stream_equals_batch(spark, sf001, scratch):
    from weft.plans import search
    from weft.sources import tables as t

    log = t.search_log(spark, sf001)
    idx = search.SearchIndex.build(t.postings(spark, sf001), t.doc_store(spark, sf001))
    src = scratch + "/src"
    log.where("query_id <= 1000").write.parquet(src + "/a")
    log.where("query_id > 1000").write.parquet(src + "/b")
    jobs.run_search_stream(spark, src + "/*", idx, scratch + "/res", scratch + "/ckpt")
    streamed = spark.read.parquet(scratch + "/res").drop("batch_id")
    batch = search.answer_log(log, idx)
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0


def test_image_stream_numbers_its_images_once(spark, sf001, scratch, monkeypatch):
    from weft.operators import fulltext
    from weft.plans import search
    from weft.sources import tables as t

    want = search.search_images(spark, sf001)
    postings = search.image_postings(t.image_records(spark, sf001))
    log = t.search_log(spark, sf001)
    for half in (0, 1):
        log.where(f"query_id % 2 = {half}").coalesce(1).write.mode("append").parquet(f"{scratch}/log")
    monkeypatch.setattr(fulltext, "number_texts", None, raising=False)  # no micro-batch may call it
    jobs.run_image_search_stream(spark, f"{scratch}/log", postings, f"{scratch}/found", f"{scratch}/checkpoint")
    got = spark.read.parquet(f"{scratch}/found")
    assert got.select("batch_id").distinct().count() == 2
    got = got.drop("batch_id")
    assert got.exceptAll(want).count() == 0 and got.count() == want.count() > 0
