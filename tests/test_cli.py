import os

from weft.__main__ import jobs, main


def test_every_plan_job_is_listed():
    names = set(jobs())
    assert {"search", "tf_idf", "page_entries", "crawl_from_seeds", "index_entry_queue"} <= names
    assert len(names) == 56


def test_run_writes_parquet(spark, data_root, scratch):
    out = os.path.join(scratch, "weights")
    assert main(["tf_idf", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0
