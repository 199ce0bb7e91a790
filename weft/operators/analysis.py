"""TF-IDF text analysis: clean, split, drop stop words, stem and count.

Documents arrive as ``(url, content)`` rows. Every stage is a native Spark expression except
stemming and counting: a document's words are stemmed and counted in the task that holds its text.
The words of requests are stemmed once per distinct word and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.functions.stemming import porter_udf
from weft.functions.terms import term_counts
from weft.functions.text import INDEX_STOP_WORDS, clean_text, split_words
from weft.session import stable


def corpus_clean(docs: DataFrame, text_col: str = "content") -> DataFrame:
    """One row per document: ``url, clean``."""
    return docs.select("url", clean_text(F.col(text_col)).alias("clean"))


def corpus_tokens(docs: DataFrame, text_col: str = "content") -> DataFrame:
    """One row per word occurrence: ``url, position, word`` with 0-based positions."""
    return corpus_clean(docs, text_col).select(
        "url", F.posexplode(split_words(F.col("clean"))).alias("position", "word")
    )


def without_index_stop_words(word: Column) -> Column:
    return ~word.isin(*INDEX_STOP_WORDS)


def stopword_filter(tokens: DataFrame) -> DataFrame:
    """Tokens whose word is not one of the six indexing stop words; positions keep gaps."""
    return tokens.where(without_index_stop_words(F.col("word")))


def vocabulary_stems(words: DataFrame) -> DataFrame:
    """``word, term``: the Porter stem of each distinct word of a ``word`` column."""
    return words.select("word").distinct().withColumn("term", porter_udf("word"))


def term_frequency(docs: DataFrame, text_col: str = "content") -> DataFrame:
    """The inverted index ``term, document_url, tf``: raw count of each stem per document.

    Texts are moved once, to bring those of one URL together, and counted where they then are. The
    counts are stored, as sorting and weighing them reads them more than once.
    """
    texts = docs.groupBy(F.col("url").alias("document_url")).agg(F.collect_list(text_col).alias("texts"))
    words = F.transform("texts", lambda text: split_words(clean_text(text)))
    counts = stable(texts.select("document_url", term_counts(words).alias("counts")))
    return counts.select("document_url", F.inline("counts")).select("term", "document_url", F.col("n").alias("tf"))


def query_terms(queries: DataFrame) -> DataFrame:
    """``query_id, ordinal, query_term``: each query cleaned, split and Porter-stemmed like
    documents, keeping stop words and repeats."""
    words = queries.where(F.col("q").isNotNull()).select(
        "query_id", F.posexplode(split_words(clean_text(F.col("q")))).alias("ordinal", "word")
    )
    stems = vocabulary_stems(words)
    return words.join(stems, "word").select(
        "query_id", F.col("ordinal").cast("int").alias("ordinal"), F.col("term").alias("query_term")
    )
