"""weft: crawl, index and search web pages with Spark DataFrames.

The package turns stored fetches into extracted entries, entries into an inverted index with
TF-IDF weights and full-text vectors, and answers whole tables of search requests with
typo-tolerant, full-text and image search, in batch and as Structured Streaming jobs.

Layout:

* ``functions``  column expressions and small per-value helpers (stemmers, HTML and URL helpers)
* ``sources``    readers and writers of the stored tables and queued messages
* ``operators``  DataFrame-to-DataFrame building blocks (analysis, index, search, frontier)
* ``plans``      end-to-end jobs over a folder of tables, one per published query
* ``streaming``  Structured Streaming versions of the indexing, frontier and search jobs
"""

__all__ = ["session"]
