"""Search jobs over a folder of stored tables: the whole ``search_log`` is answered at once.

Typo-tolerant search scores documents by TF-IDF weights of the merged ``index_postings``;
full-text and image search match the lexemes of ``doc_store`` content and ``image_records``
text. ``search`` answers every logged request, routing it by its full-text flag.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import analysis, fulltext, fuzzy, index
from weft.session import run_dir, stable
from weft.sources import tables as t

# Penalty per edit of the typo-tolerant search: the default, and the one used when answering
# the request log (which lets almost only exact matches score).
DEFAULT_PENALTY = 0.1
REQUEST_PENALTY = 0.8
MAX_DISTANCE = 2
RESULTS_PER_QUERY = 10


def weights_of(postings: DataFrame) -> DataFrame:
    """Materialised TF-IDF weights of partial indexes (merged first); several branches of a
    search read them."""
    return stable(index.tf_idf(stable(index.index_merge(postings))))


def _weights(spark: SparkSession, tables: str) -> DataFrame:
    return weights_of(t.postings(spark, tables))


def query_terms(spark: SparkSession, tables: str) -> DataFrame:
    """``query_id, ordinal, query_term`` of every logged query."""
    return analysis.query_terms(t.search_log(spark, tables))


def fuzzy_match(spark: SparkSession, tables: str) -> DataFrame:
    """Every query term occurrence joined to every weighted posting within two edits."""
    return fuzzy.fuzzy_match(query_terms(spark, tables), _weights(spark, tables), MAX_DISTANCE)


def fuzzy_scores(spark: SparkSession, tables: str) -> DataFrame:
    """``query_id, document_url, score`` with the default penalty of 0.1 per edit."""
    return fuzzy.fuzzy_scores(fuzzy_match(spark, tables), DEFAULT_PENALTY)


def search_fuzzy(spark: SparkSession, tables: str) -> DataFrame:
    """Top ten documents per logged query by typo-tolerant TF-IDF (penalty 0.1)."""
    return fuzzy.search_fuzzy(query_terms(spark, tables), _weights(spark, tables),
                              MAX_DISTANCE, DEFAULT_PENALTY, RESULTS_PER_QUERY)


def _lexemes(spark: SparkSession, tables: str) -> DataFrame:
    return fulltext.query_lexemes(t.search_log(spark, tables))


def _document_vectors(spark: SparkSession, tables: str) -> DataFrame:
    docs = t.doc_store(spark, tables).select("url", F.col("content").alias("text"))
    return fulltext.text_vectors(docs, ["url"], "text", "content_vector")


def _image_vectors(spark: SparkSession, tables: str) -> DataFrame:
    return image_index(t.image_records(spark, tables))


def image_search_text():
    """An image is searched by its alt text, or by its nearby text only when the alt text is
    exactly ''; a null alt text stays null."""
    return F.when(F.col("alt_text") == "", F.col("nearby_text")).otherwise(F.col("alt_text"))


def fulltext_stems(spark: SparkSession, tables: str) -> DataFrame:
    """``word, lexeme`` for every distinct token of document contents and image texts."""
    docs = t.doc_store(spark, tables).select(F.col("content").alias("text"))
    images = t.image_records(spark, tables)
    return fulltext.fulltext_stems(
        docs, images.select(F.col("alt_text").alias("text")), images.select(F.col("nearby_text").alias("text"))
    )


def document_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """``url, content_vector`` of every stored document."""
    return _document_vectors(spark, tables)


def image_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """``image_url, document_url, image_vector`` of every stored image."""
    return _image_vectors(spark, tables)


def query_lexemes(spark: SparkSession, tables: str) -> DataFrame:
    """``query_id, lexemes`` a full-text match of each logged query must contain."""
    return _lexemes(spark, tables)


def document_postings(docs: DataFrame) -> DataFrame:
    """The full-text index of documents: ``url, lexeme, positions``."""
    return fulltext.lexeme_postings(docs.select("url", F.col("content").alias("text")), ["url"], "text")


def fulltext_match(spark: SparkSession, tables: str) -> DataFrame:
    """``query_id, url`` for every logged query and document holding all its lexemes."""
    return fulltext.fulltext_matches(_lexemes(spark, tables), document_postings(t.doc_store(spark, tables)),
                                     ["url"], ranked=False)


def fulltext_rank(spark: SparkSession, tables: str) -> DataFrame:
    """``query_id, url, score`` of every full-text match."""
    return fulltext.fulltext_matches(_lexemes(spark, tables), document_postings(t.doc_store(spark, tables)),
                                     ["url"], ranked=True)


def _snippets(docs: DataFrame) -> DataFrame:
    """``doc_url, snippet``: the first 50 characters of each content, cut before the shuffle."""
    return docs.select(F.col("url").alias("doc_url"), F.substring("content", 1, 50).alias("snippet"))


@dataclass
class SearchIndex:
    """What answering searches reads: TF-IDF weights, the full-text index and snippets."""

    weights: DataFrame  # document_url, term, tf_idf
    postings: DataFrame  # url, lexeme, positions
    snippets: DataFrame  # doc_url, snippet
    counts: DataFrame | None = None  # lexeme, df: the documents of each lexeme
    images: DataFrame | None = None  # image_url, document_url, lexeme, positions
    image_counts: DataFrame | None = None  # lexeme, df

    @staticmethod
    def build(postings: DataFrame, docs: DataFrame) -> "SearchIndex":
        return SearchIndex(
            weights=weights_of(postings).select("document_url", "term", "tf_idf"),
            postings=document_postings(docs),
            snippets=_snippets(docs),
        )

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "SearchIndex":
        """The index that ``store_index`` wrote to ``folder``."""
        def table(name: str) -> DataFrame:
            return spark.read.parquet(f"{folder}/{name}")

        def counts(part: str) -> DataFrame:
            return table("dictionary").where(F.col("part") == part).select(
                F.col("term").alias("lexeme"), F.col("entries").alias("df"))

        return SearchIndex(table("weights").select("document_url", "term", "tf_idf"), table("document_postings"),
                           table("snippets"), counts("documents"), table("image_postings"), counts("images"))


def store_index(postings: DataFrame, docs: DataFrame, images: DataFrame, folder: str) -> None:
    """Compute all that searches read and write it to the new ``folder``, for ``SearchIndex.load``.

    Tables: ``weights``; ``documents`` and ``images``, their full-text vectors; the same as rows per
    lexeme in ``document_postings`` and ``image_postings``; ``snippets``; and the ``dictionary`` of
    ``part, term, entries, occurrences``. Rows are clustered by term, so looking up a term reads few
    row groups, and a very common term spreads over several files.
    """
    spark = docs.sparkSession

    def clustered(df: DataFrame, *by: str) -> DataFrame:
        return df.repartitionByRange(*by).sortWithinPartitions(*by)

    def store_texts(texts: DataFrame, keys: list[str], part: str, vector: str, rows: str) -> DataFrame:
        vectors = fulltext.text_vectors(texts, keys, "text", vector)
        vectors.write.parquet(f"{folder}/{part}")
        clustered(fulltext.vector_postings(vectors, keys, vector), "lexeme", *keys).write.parquet(f"{folder}/{rows}")
        return spark.read.parquet(f"{folder}/{rows}").select(
            F.lit(part).alias("part"), F.col("lexeme").alias("term"), F.size("positions").cast("long").alias("n"))

    merged = stable(index.index_merge(postings))
    clustered(index.tf_idf(merged), "term", "document_url").write.parquet(f"{folder}/weights")
    _snippets(docs).write.parquet(f"{folder}/snippets")
    held = merged.select(F.lit("weights").alias("part"), "term", F.col("tf").alias("n")).unionByName(
        store_texts(docs.select("url", F.col("content").alias("text")), ["url"], "documents", "content_vector",
                    "document_postings")).unionByName(
        store_texts(images.select("image_url", "document_url", image_search_text().alias("text")),
                    ["image_url", "document_url"], "images", "image_vector", "image_postings"))
    held.groupBy("part", "term").agg(F.count(F.lit(1)).alias("entries"), F.sum("n").alias("occurrences")).write.parquet(
        f"{folder}/dictionary")


def build_search_index(spark: SparkSession, tables: str) -> DataFrame:
    """Store the search index of all documents and images; returns its dictionary: ``part, term, entries, occurrences``."""
    folder = run_dir(spark, "search_index")
    store_index(t.postings(spark, tables), t.doc_store(spark, tables), t.image_records(spark, tables), folder)
    return spark.read.parquet(f"{folder}/dictionary")


def fulltext_top(lexemes: DataFrame, postings: DataFrame, snippets: DataFrame,
                 limit: int = RESULTS_PER_QUERY, counts: DataFrame | None = None) -> DataFrame:
    """``query_id, rank, doc_url, score, snippet``: the best all-words matches per query."""
    best = fulltext.ranked_top(lexemes, postings, ["url"], limit, ["url"], counts)
    best = best.select("query_id", "rank", F.col("url").alias("doc_url"), "score")
    return best.join(snippets, "doc_url").select("query_id", "rank", "doc_url", "score", "snippet")


def search_fulltext(spark: SparkSession, tables: str) -> DataFrame:
    """Top ten all-words matches per logged query, with a 50-character snippet."""
    docs = t.doc_store(spark, tables)
    return fulltext_top(_lexemes(spark, tables), document_postings(docs), _snippets(docs))


def image_index(images: DataFrame) -> DataFrame:
    """``image_url, document_url, image_vector`` of stored images."""
    return fulltext.text_vectors(
        images.select("image_url", "document_url", image_search_text().alias("text")),
        ["image_url", "document_url"], "text", "image_vector",
    )


def image_postings(images: DataFrame) -> DataFrame:
    """The full-text index of stored images: ``image_url, document_url, lexeme, positions``."""
    return fulltext.lexeme_postings(
        images.select("image_url", "document_url", image_search_text().alias("text")),
        ["image_url", "document_url"], "text",
    )


IMAGE_ORDER = ["document_url", "image_url"]


def images_top(lexemes: DataFrame, postings: DataFrame, limit: int = RESULTS_PER_QUERY,
               counts: DataFrame | None = None, numbers: DataFrame | None = None) -> DataFrame:
    """``query_id, rank, doc_url, image_url, score``: the best image matches per query."""
    best = fulltext.ranked_top(lexemes, postings, ["image_url", "document_url"],
                               limit, IMAGE_ORDER, counts, numbers)
    return best.select("query_id", "rank", F.col("document_url").alias("doc_url"), "image_url", "score")


def search_images(spark: SparkSession, tables: str) -> DataFrame:
    """Top ten stored images per logged query: ``query_id, rank, doc_url, image_url, score``."""
    return images_top(_lexemes(spark, tables), image_postings(t.image_records(spark, tables)))


def asks_fulltext(flag):
    """Whether a request's flag selects full-text search: its lower case is exactly ``true``."""
    return F.coalesce(F.lower(flag) == "true", F.lit(False))


def answer_log(log: DataFrame, idx: SearchIndex) -> DataFrame:
    """Answer search requests.

    Missing ``q`` (null or '') gives one ``Missing query`` error row. A ``ts`` flag whose lower
    case is exactly ``true`` selects full-text search; anything else selects typo-tolerant
    search with a penalty of 0.8 per edit.
    """
    missing = F.col("q").isNull() | (F.col("q") == "")
    full = asks_fulltext(F.col("ts"))
    errors = log.where(missing).select(
        "query_id", F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("doc_url"),
        F.lit(None).cast("double").alias("score"), F.lit(None).cast("string").alias("snippet"),
        F.lit("Missing query").alias("error"),
    )
    ft = fulltext_top(fulltext.query_lexemes(log.where(~missing & full)), idx.postings, idx.snippets,
                      counts=idx.counts)
    ft = ft.withColumn("error", F.lit(None).cast("string"))
    fz = fuzzy.search_fuzzy(analysis.query_terms(log.where(~missing & ~full)), idx.weights,
                            MAX_DISTANCE, REQUEST_PENALTY, RESULTS_PER_QUERY)
    fz = fz.select("query_id", "rank", "doc_url", F.col("total_score").alias("score"),
                   F.lit(None).cast("string").alias("snippet"), F.lit(None).cast("string").alias("error"))
    return errors.unionByName(ft).unionByName(fz)


def search(spark: SparkSession, tables: str) -> DataFrame:
    """The whole search log answered: ``query_id, rank, doc_url, score, snippet, error``."""
    idx = SearchIndex.build(t.postings(spark, tables), t.doc_store(spark, tables))
    return answer_log(t.search_log(spark, tables), idx)
