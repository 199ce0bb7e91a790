from pyspark.sql import functions as F

from weft.operators import analysis

TOKEN_CASES = [
    ("Don't e-mail U.S.A. 3.14!", ["dont", "email", "usa", "314"]),
    ("Caf\u00e9\u00a0x\u00b2 \u00bd", ["caf\u00e9", "x\u00b2", "\u00bd"]),
    ("cafe\u0301 a\u200bb", ["cafe", "ab"]),
    ("İ ΟΔΟΣ", ["i", "οδοσ"]),
    ("The cat AND a dog of it", ["cat", "dog", "of", "it"]),
    ("!!!", []),
    (None, []),
]


def _docs(spark, texts):
    return spark.createDataFrame([(f"d{i}", t) for i, t in enumerate(texts)], "url string, content string")


def test_tokens_after_stop_words(spark):
    docs = _docs(spark, [t for t, _ in TOKEN_CASES])
    rows = analysis.stopword_filter(analysis.corpus_tokens(docs)).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.url, r.position)):
        got.setdefault(r.url, []).append(r.word)
    for i, (_, expected) in enumerate(TOKEN_CASES):
        assert got.get(f"d{i}", []) == expected, TOKEN_CASES[i]


def test_no_break_space_separates_words(spark):
    docs = _docs(spark, ["alpha\u00a0beta\tgamma"])
    words = [r.word for r in analysis.corpus_tokens(docs).orderBy("position").collect()]
    assert words == ["alpha", "beta", "gamma"]


def test_clean_null_is_empty(spark):
    docs = _docs(spark, [None, "A-B"])
    got = {r.url: r.clean for r in analysis.corpus_clean(docs).collect()}
    assert got == {"d0": "", "d1": "ab"}


def test_stop_words_keep_position_gaps(spark):
    docs = _docs(spark, ["the cat is here"])
    rows = analysis.stopword_filter(analysis.corpus_tokens(docs)).orderBy("position").collect()
    assert [(r.position, r.word) for r in rows] == [(1, "cat"), (3, "here")]


def test_term_frequency_adds_words_with_one_stem(spark):
    docs = _docs(spark, ["cats cat running runs the", "", None])
    got = {(r.term, r.document_url): r.tf for r in analysis.term_frequency(docs).collect()}
    assert got == {("cat", "d0"): 2, ("run", "d0"): 2}


def test_query_terms_keep_stop_words_and_repeats(spark):
    q = spark.createDataFrame([(1, "The Foo-Bar the"), (2, None), (3, "   ")], "query_id long, q string")
    rows = analysis.query_terms(q).orderBy("query_id", "ordinal").collect()
    assert [(r.query_id, r.ordinal, r.query_term) for r in rows] == [(1, 0, "the"), (1, 1, "foobar"), (1, 2, "the")]


def test_token_counts_sum(spark, sf001):
    from weft.sources import tables as t

    docs = t.documents(spark, sf001)
    tf = analysis.term_frequency(docs).agg(F.sum("tf")).first()[0]
    tokens = analysis.stopword_filter(analysis.corpus_tokens(docs)).count()
    assert tf == tokens
