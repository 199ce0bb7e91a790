"""Full-text vectors, matching and ranking.

A vector maps each lexeme of a text to its word positions. A query matches a text when the
vector holds every one of the query's lexemes. Ranking follows the default ranking of a
full-text engine without length normalisation: term frequency for one lexeme, proximity of
position pairs for several.

Search works on posting rows ``(id, lexeme, positions)``, never on whole vectors. Matching
starts from each query's rarest lexeme (fewest texts), the way an inverted-index engine
intersects posting lists from the shortest, then checks the remaining lexemes, all within blocks of
texts. Queries with the same lexeme set are answered once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.functions.matching import best_matches
from weft.functions.stemming import snowball_udf
from weft.functions.terms import lexeme_positions
from weft.functions.text import FULLTEXT_STOP_WORDS, fulltext_tokens, has_digit
from weft.operators.blocks import LEAST_BLOCKS, best_texts, every_text, number_texts
from weft.session import stable


def _not_stop(word):
    return ~word.isin(*FULLTEXT_STOP_WORDS)


def lexeme_dictionary(words: DataFrame) -> DataFrame:
    """``word, lexeme`` for the distinct non-stop words of a ``word`` column; words with a
    digit are their own lexeme, others take their Snowball English stem."""
    distinct = words.select("word").where(F.col("word").isNotNull() & _not_stop(F.col("word"))).distinct()
    return distinct.withColumn(
        "lexeme", F.when(has_digit(F.col("word")), F.col("word")).otherwise(snowball_udf("word"))
    )


def fulltext_stems(*texts: DataFrame) -> DataFrame:
    """The shared dictionary from each distinct token of the given ``text`` columns to its
    lexeme."""
    words = texts[0].select(F.explode(fulltext_tokens(F.col("text"))).alias("word"))
    for other in texts[1:]:
        words = words.unionByName(other.select(F.explode(fulltext_tokens(F.col("text"))).alias("word")))
    return lexeme_dictionary(words)


def text_vectors(df: DataFrame, keys: Sequence[str], text_col: str, vector_col: str) -> DataFrame:
    """One row per key: ``keys..., vector_col`` mapping lexeme to ascending positions.

    Null text gives a null vector and text without lexemes an empty map. Positions count every token
    from 1 (stop words use one up), are capped at 16383, and a lexeme keeps its first 255 distinct
    positions. Texts are moved once, to bring those of one key together, and analysed where they then
    are; the vectors are stored, as searches read them more than once.
    """
    texts = df.groupBy(*keys).agg(F.collect_set(text_col).alias("texts"), F.max(F.col(text_col).isNull()).alias("_null"))
    found = texts.select(*keys, "_null", lexeme_positions(F.transform("texts", fulltext_tokens)).alias("found"))
    return stable(found.select(*keys, F.when(~F.col("_null"), F.map_from_entries("found")).alias(vector_col)))


def lexeme_postings(df: DataFrame, keys: Sequence[str], text_col: str) -> DataFrame:
    """``keys..., lexeme, positions`` of every lexeme of every text: the full-text index."""
    return vector_postings(text_vectors(df, keys, text_col, "vector"), keys, "vector")


def vector_postings(vectors: DataFrame, keys: Sequence[str], vector_col: str) -> DataFrame:
    """The posting rows ``keys..., lexeme, positions`` of stored vectors."""
    return vectors.select(*keys, F.explode(vector_col).alias("lexeme", "positions"))


def query_lexemes(queries: DataFrame, dictionary: DataFrame | None = None) -> DataFrame:
    """``query_id, lexemes``: the sorted distinct lexemes of every non-null ``q``; an empty
    array when ``q`` has none."""
    tokens = queries.where(F.col("q").isNotNull()).select(
        "query_id", F.explode_outer(fulltext_tokens(F.col("q"))).alias("word")
    )
    if dictionary is None:
        dictionary = lexeme_dictionary(tokens)
    return (
        tokens.join(dictionary, "word", "left")
        .groupBy("query_id")
        .agg(F.array_sort(F.collect_set("lexeme")).alias("lexemes"))
    )


def _query_keys(lexemes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(query_id -> qkey) for queries with lexemes, and the distinct ``qkey, lexemes``.

    The keyed log feeds several branches, so it is materialised once (it grows with the log
    only)."""
    keyed = stable(lexemes.where(F.size("lexemes") > 0).select(
        "query_id", F.array_join("lexemes", " ").alias("qkey"), "lexemes"
    ))
    return keyed.select("query_id", "qkey"), keyed.select("qkey", "lexemes").distinct()


def fulltext_matches(lexemes: DataFrame, postings: DataFrame, id_cols: Sequence[str],
                     ranked: bool) -> DataFrame:
    """``query_id, id_cols...[, score]`` for every query and every text holding all its
    lexemes; ``postings`` are the full-text index rows ``id_cols..., lexeme, positions``."""
    return every_text(_query_keys(lexemes)[0], postings, id_cols, ranked)


def best_of_blocks(keys: DataFrame, postings: DataFrame, id_cols: Sequence[str], limit: int,
                   counts: DataFrame | None = None, texts: DataFrame | None = None) -> DataFrame:
    """``qkey, rank, id_cols..., score``: the ``limit`` best texts of each key; ties by ``id_cols`` ascending.

    ``counts`` (``lexeme, df``) are the texts of each lexeme where they are stored, ``texts``
    the result of ``number_texts`` where many searches share it.
    """
    texts = number_texts(postings, id_cols) if texts is None else texts
    rows = postings.join(texts, list(id_cols)).select("text", "lexeme", "positions")
    total = counts.agg(F.coalesce(F.sum("df"), F.lit(0))).first()[0] if counts else postings.count()
    return best_texts(keys, rows, total, "lexeme", limit, texts, lambda q, r: best_matches(q, r, ["text"], limit))


def ranked_top(lexemes: DataFrame, postings: DataFrame, id_cols: Sequence[str],
               limit: int, tie_breakers: Sequence[str], counts: DataFrame | None = None,
               texts: DataFrame | None = None) -> DataFrame:
    """``query_id, rank, id_cols..., score``: the ``limit`` best texts per query; ranking is
    done once per distinct lexeme set, before joining back to the query ids."""
    by_query, keys = _query_keys(lexemes)
    best = best_of_blocks(keys, postings, tie_breakers, limit, counts, texts)
    return by_query.join(best, "qkey").select("query_id", *id_cols, "score", "rank")
