import re

import pytest
from test_plans import plan

from weft.operators import fulltext
from weft.plans import search


def _vectors(spark, texts):
    docs = spark.createDataFrame([(f"d{i}", t) for i, t in enumerate(texts)], "url string, text string")
    return fulltext.text_vectors(docs, ["url"], "text", "content_vector")


RANKS = [
    ("cats", "cat", 0.060793),
    ("cat cat", "cat cats", 0.075991),
    ("cat dog", "dog cat", 0.099103),
    ("cat and the dog", "cat dog", 0.097358),
    ("cat", "cat dog", None),
    ("the cat", "the", None),
]


@pytest.mark.parametrize("text,query,rank", RANKS)
def test_rank_examples(spark, text, query, rank):
    docs = spark.createDataFrame([("d0", text)], "url string, text string")
    postings = fulltext.lexeme_postings(docs, ["url"], "text")
    queries = spark.createDataFrame([(1, query)], "query_id long, q string")
    rows = fulltext.fulltext_matches(fulltext.query_lexemes(queries), postings, ["url"], ranked=True).collect()
    if rank is None:
        assert rows == []
    else:
        assert len(rows) == 1 and rows[0].score == pytest.approx(rank, abs=1e-6)


def test_vector_positions(spark):
    got = {r.url: r.content_vector for r in _vectors(spark, ["cat and the dog cats", "", None, "the a"]).collect()}
    assert got["d0"] == {"cat": [1, 5], "dog": [4]}
    assert got["d1"] == {}
    assert got["d2"] is None
    assert got["d3"] == {}


def test_vectors_list_lexemes_in_ascending_order(spark):
    vector = _vectors(spark, ["zebra dog årsta cat zoo dogs"]).selectExpr("map_keys(content_vector) AS k").first().k
    assert vector == sorted(vector) and len(vector) == 5


def test_positions_capped_and_limited(spark):
    text = " ".join(["x"] * 16390 + ["cat"] * 300)
    vec = _vectors(spark, [text]).first().content_vector
    assert vec["cat"] == [16383]
    assert vec["x"] == list(range(1, 256))


def test_query_lexemes(spark):
    q = spark.createDataFrame([(1, "Running dogs, the RUNNING dog!"), (2, "the and"), (3, None), (4, "x2y day")],
                              "query_id long, q string")
    got = {r.query_id: r.lexemes for r in fulltext.query_lexemes(q).collect()}
    assert got == {1: ["dog", "run"], 2: [], 4: ["day", "x2y"]}


def test_image_text_fallback(spark):
    images = spark.createDataFrame(
        [("i1", "h", "", "red cat"), ("i2", "h", None, "green cat"), ("i3", "h", " ", "blue cat"),
         ("i4", "h", "Black Cat", "dogs")],
        "image_url string, document_url string, alt_text string, nearby_text string")
    got = {r.image_url: r.image_vector for r in search.image_index(images).collect()}
    assert got["i1"] == {"red": [1], "cat": [2]}
    assert got["i2"] is None
    assert got["i3"] == {}
    assert got["i4"] == {"black": [1], "cat": [2]}


def test_rarest_lexeme_plan_equals_full_intersection(spark, sf001):
    from pyspark.sql import functions as F

    from weft.sources import tables as t

    lex = search.query_lexemes(spark, sf001)
    vec = search.document_vectors(spark, sf001)
    postings = fulltext.vector_postings(vec, ["url"], "content_vector")
    got = fulltext.fulltext_matches(lex, postings, ["url"], ranked=False)
    flat = vec.select("url", F.explode(F.map_keys("content_vector")).alias("lexeme"))
    q = lex.where(F.size("lexemes") > 0).select("query_id", F.size("lexemes").alias("n"),
                                               F.explode("lexemes").alias("lexeme"))
    naive = q.join(flat, "lexeme").groupBy("query_id", "url", "n").count().where("count = n").select("query_id", "url")
    assert got.count() > 0
    assert got.exceptAll(naive).count() == 0 and naive.exceptAll(got).count() == 0


def test_only_the_best_matches_leave_a_block_of_texts(spark):
    texts = [(f"i{n:03}", f"h{n % 3}", "cat " + "on " * (n % 7) + "dog" + " cat" * (n % 5)) for n in range(400)]
    images = spark.createDataFrame(texts, "image_url string, document_url string, text string")
    names = ["document_url", "image_url"]
    postings = fulltext.lexeme_postings(images, names, "text")
    lexemes = spark.createDataFrame([(1, ["cat", "dog"]), (2, ["cat", "dog"]), (3, ["cat", "fox"])],
                                    "query_id long, lexemes array<string>")
    keys = spark.createDataFrame([("cat dog", ["cat", "dog"])], "qkey string, lexemes array<string>")
    left = fulltext.best_of_blocks(keys, postings, names, 5).count()
    assert 5 <= left <= 5 * fulltext.LEAST_BLOCKS  # of 400 matches

    every = fulltext.fulltext_matches(lexemes, postings, names, ranked=True).collect()
    assert len(every) == 800
    best = sorted((-r.score, r.document_url, r.image_url) for r in every if r.query_id == 1)[:5]
    top = fulltext.ranked_top(lexemes, postings, names, 5, names).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"]) for r in top] == [(q, k) for q in (1, 2) for k in range(1, 6)]
    assert [(-r.score, r.document_url, r.image_url) for r in top] == best * 2


def test_blocks_together_return_only_the_best_texts_of_a_key(spark):
    texts = [(f"d{n:03}", "cat dog" if n % 2 else "cat") for n in range(200)]
    postings = fulltext.lexeme_postings(spark.createDataFrame(texts, "url string, text string"), ["url"], "text")
    keys = spark.createDataFrame([("cat dog", ["cat", "dog"]), ("dog", ["dog"]), ("fox", ["fox"])], "qkey string, lexemes array<string>")
    rows = fulltext.best_of_blocks(keys, postings, ["url"], 3).orderBy("qkey", "rank").collect()
    assert [(r.qkey, r["rank"], r.url) for r in rows] == [
        (key, place, url) for key in ("cat dog", "dog") for place, url in ((1, "d001"), (2, "d003"), (3, "d005"))]


def test_matches_are_not_moved_once_found(spark):
    texts = [(f"d{n:03}", "cat dog" if n % 2 else "cat") for n in range(200)] + [(None, "cat dog")]
    postings = fulltext.lexeme_postings(spark.createDataFrame(texts, "url string, text string"), ["url"], "text")
    lexemes = spark.createDataFrame([(n, ["cat", "dog"] if n % 3 else ["dog"]) for n in range(30)] + [(30, ["fox"]), (31, [])],
                                    "query_id long, lexemes array<string>")
    for ranked in (False, True):
        matches = fulltext.fulltext_matches(lexemes, postings, ["url"], ranked)
        steps = re.findall(r"^\(\d+\) (\w+)", plan(matches), re.M)
        assert "Exchange" not in steps[steps.index("FlatMapGroupsInArrow"):]
        assert sorted((r.query_id, r.url) for r in matches.collect()) == [(q, f"d{n:03}") for q in range(30) for n in range(1, 200, 2)]
