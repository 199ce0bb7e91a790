"""How the words of each source differ from those of its language and of its other sources.

Tasks count terms by sorting pointers. For a shard of texts, every place where a word starts is a
pointer into the Arrow buffer that holds them; pointers are sorted by multikey quicksort on eight
bytes at a time, where only pointers that are equal so far are compared further. Equal terms then
lie in a row, and a row's length and its changes of document give counts and document frequencies
without a string or a table entry per word. Spark adds up the shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.llm.batches import find_words, map_arrow, text_slices
from weft.session import run_dir

#: Bytes of text whose pointers are sorted together.
SHARD_BYTES = 8 << 20
#: Probabilities are whole numbers of this part.
UNIT = 1_000_000_000

_KINDS = np.array([0 if c < 65 or 91 <= c < 97 or 123 <= c < 128 else 1 for c in range(256)], np.uint8)
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)

_COUNTS = "lang string, source string, term string, n long, docs long"
_PAIRS = "lang string, source string, item string, value long"


def sort_pointers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(order, term)``: word numbers sorted by their bytes, and from 0 the number of each one's term in that order."""
    eight = np.ndarray(len(data) + 1, ">u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))

    def key(words: np.ndarray, depth: int) -> np.ndarray:
        at = starts[words] + 8 * depth
        blank = (8 * (8 - np.clip(ends[words] - at, 0, 8))).astype(np.uint64)
        found = eight[np.minimum(at, len(data))].astype(np.uint64)
        return np.where(blank < 64, found >> blank % 64 << blank % 64, 0)

    first = key(np.arange(len(starts)), 0)
    order = np.argsort(first)
    first = first[order]
    new = np.concatenate([[True], first[1:] != first[:-1]])[:len(order)]
    depth, open_ = 1, np.arange(len(order))
    while len(open_):
        # places in the order that still have an equal neighbour, in stretches where some word goes on
        run = np.cumsum(new)[open_]
        longer = np.unique(run[ends[order[open_]] - starts[order[open_]] > 8 * depth])
        counted = np.bincount(run)
        open_ = open_[np.isin(run, longer[counted[longer] > 1])]
        if not len(open_):
            break
        run, words = np.cumsum(new)[open_], order[open_]
        values = key(words, depth)
        moved = np.lexsort((values, run))
        order[open_], values = words[moved], values[moved]
        new[open_[1:]] |= values[1:] != values[:-1]
        depth += 1
    return order, np.cumsum(new) - 1


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, sources = (batch.column(i).dictionary_encode() for i in (0, 1))
        group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        for first, last, data, offsets in text_slices(batch.column(2), SHARD_BYTES):
            data = _LOWER[data]
            starts, ends = find_words(data, offsets, _KINDS)
            if not len(starts):
                continue
            docs = last - first
            by_group = np.argsort(group[first:last], kind="stable")
            place = np.empty(docs, np.int64)
            place[by_group] = np.arange(docs)
            order, term = sort_pointers(data, starts, ends)
            owner = place[np.searchsorted(offsets, starts, "right") - 1][order]
            both = term * docs + owner
            moved = np.argsort(both)
            order, term, owner = order[moved], term[moved], owner[moved]
            of = group[first:last][by_group][owner]
            changes = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (of[1:] != of[:-1])]))
            new_doc = np.concatenate([[True], np.diff(both[moved]) != 0])
            rows = by_group[owner[changes]] + first
            word = order[changes]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)),
                 _strings(data, starts[word], ends[word]), pa.array(np.diff(np.append(changes, len(term)))),
                 pa.array(np.add.reduceat(new_doc.astype(np.int64), changes))], names=["lang", "source", "term", "n", "docs"])


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    sizes = ends - starts
    at = np.cumsum(sizes)
    out = data[np.repeat(starts - at + sizes, sizes) + np.arange(at[-1])]
    return pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(np.append(0, at)), pa.py_buffer(out)]).cast(pa.string())


def shares(counts: np.ndarray, total: int | np.ndarray) -> np.ndarray:
    """``1 + floor(UNIT * (count + 1) / total)``, exact for counts up to 10**13."""
    high, rest = np.divmod((counts + 1) * 100_000, total)
    return 1 + high * (UNIT // 100_000) + rest * (UNIT // 100_000) // total


def _share(count: Column, total: Column) -> Column:
    """The same as a column; integers of 38 digits keep it exact."""
    return F.call_function("div", (count + 1).cast("decimal(19,0)") * F.lit(UNIT).cast("decimal(10,0)"), total) + 1


def _excess(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def count_terms(docs: DataFrame, min_docs: int = 3) -> DataFrame:
    """``lang, term, n`` and ``counts`` (``source, n``) of terms in ``min_docs`` documents of a language or more."""
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = map_arrow(docs, _count_terms, _COUNTS).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"),
                                                F.collect_list(F.struct("source", "n")).alias("counts"))
    return terms.where(F.col("docs") >= min_docs).drop("docs")


def compare_sources(docs: DataFrame, min_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """How each source of ``docs`` (``lang, source, text``) differs in words from its language and its neighbours.

    Terms are runs of letters and characters beyond ASCII, A-Z counting as a-z; a language keeps
    those in ``min_docs`` of its documents. A source gives each a smoothed probability ``p``, in
    billionths, and so does the whole language. The difference of ``p`` from ``q`` is ``(p - q)^2 / q``.
    Rows have ``lang, source, part, item, value, rank``:

    * part ``pair``: ``item`` is another source of the language, ``value`` the sum over all kept terms;
    * part ``term``: ``item`` is a term that the source uses more than its language, ``value`` its
      difference; the ``most_terms`` greatest.

    Ranks start at 1, greatest first, equal ones in the order of their UTF-8 bytes. Null texts,
    languages and sources are empty; an empty table gives no rows; other columns are ignored. The
    driver holds one number per language and source, of which the result has all pairs.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "compare_sources")
    count_terms(docs, min_docs).write.parquet(folder)
    terms = spark.read.parquet(folder)
    used = terms.select("lang", "term", "n", F.explode("counts").alias("own")).select("lang", "term", "n", "own.source", F.col("own.n").alias("own"))
    whole = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("n").alias("total"))
    groups = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    groups = groups.join(used.groupBy("lang", "source").agg(F.sum("own").alias("words")), ["lang", "source"], "left").join(whole, "lang", "left")
    groups = groups.fillna(0).collect()

    totals = spark.createDataFrame([(g["lang"], g["source"], g["words"] + g["kept"], g["total"] + g["kept"]) for g in groups],
                                   "lang string, source string, own_total long, lang_total long")
    rows = used.join(totals, ["lang", "source"])
    rows = rows.select("lang", "source", "term", _share(F.col("own"), F.col("own_total")).alias("p"), _share(F.col("n"), F.col("lang_total")).alias("q"))
    rows = rows.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                      _excess(F.col("p").cast("long"), F.col("q").cast("long")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    top = rows.withColumn("rank", rank).where(F.col("rank") <= most_terms)

    pairs = map_arrow(terms.select("lang", "counts"), _compare_pairs({(g["lang"], g["source"]): g["words"] + g["kept"] for g in groups}), _PAIRS)
    none = spark.createDataFrame([(g["lang"], g["source"]) for g in groups], "lang string, source string")
    none = none.join(none.withColumnRenamed("source", "item"), "lang").where("source <> item").withColumn("value", F.lit(0).cast("long"))
    pairs = pairs.unionByName(none).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.withColumn("part", F.lit("pair")).withColumn("rank", rank)
    return pairs.unionByName(top).select("lang", "source", "part", "item", "value", "rank")


def _compare_pairs(totals: dict[tuple[str, str], int]):
    """Sums of the differences between all sources of a language over the terms of a task."""
    sources: dict[str, list[str]] = {}
    for lang, source in totals:
        sources.setdefault(lang, []).append(source)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            counts = batch.column(1)
            row = np.repeat(np.arange(len(counts)), counts.value_lengths().to_numpy())
            own = counts.flatten()
            used, n = own.field("source").to_pylist(), own.field("n").to_numpy()
            for lang in set(langs):
                names = sources[lang]
                number = {name: i for i, name in enumerate(names)}
                rows = np.flatnonzero(langs == lang)
                here = np.flatnonzero(np.isin(row, rows))
                table = np.zeros((len(names), len(rows)), np.int64)
                table[[number[used[i]] for i in here], np.searchsorted(rows, row[here])] = n[here]
                p = shares(table, np.array([totals[lang, name] for name in names])[:, None])
                held = sums.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                for i in range(len(names)):
                    held[i] += ((p[i] - p) ** 2 // p).sum(axis=1)
        found = [(lang, a, b, int(held[i, j])) for lang, held in sums.items()
                 for i, a in enumerate(sources[lang]) for j, b in enumerate(sources[lang]) if i != j]
        kinds = (pa.string(), pa.string(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*found) if found else [[]] * 4, kinds)],
                                         names=["lang", "source", "item", "value"])

    return work
