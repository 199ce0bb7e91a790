"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb

TABLES = ["crawl_seeds", "fetch_log", "entry_queue", "doc_store", "index_postings", "weight_rows",
          "image_records", "link_finds", "search_log", "refetch_log"]


def duck(tables_dir):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 5)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=repr)


def rows_of_sql(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(row[i]) for i in idx) for row in res.fetchall()), key=repr)


def assert_same(df, con, sql, columns=None):
    columns = columns or df.columns
    got = rows_of_spark(df.select(*columns), columns)
    want = rows_of_sql(con, sql, columns)
    assert len(got) == len(want), (len(got), len(want))
    assert len(got) > 0
    assert got == want
