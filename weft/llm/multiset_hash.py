"""Fingerprints of documents as sums of vectors, which tell equality and likeness.

Each paragraph (line) of a text is hashed to vectors of small numbers, and a document's
fingerprint is their sum, every entry modulo a power of two. So the order of paragraphs does not
matter, and a paragraph is put in or taken out by adding or subtracting its vectors, without
reading the rest.

* ``IDENTITY`` entries of 32 bits are hashed from the whole paragraph: equal multisets of
  paragraphs have equal entries, and others practically never.
* ``LIKENESS`` entries of 16 bits add up +1 or -1 for each pair of neighbouring words in the
  paragraph, and for its last word. The angle between two such sums estimates the share of word
  pairs that both texts have.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IDENTITY = 4
LIKENESS = 128

#: Documents that lie together in the order of their ids, so that each meets its successor.
STRETCH_ROWS = 500
MOST_STRETCHES = 50_000

# Matches each word; the group also holds the next word of the line, if there is one.
_PAIRS = r"(?=(\S+(?:[^\S\n]+\S+)?))\S+"
_FIRST_ID = -(1 << 63)


def _identity(text: Column) -> Column:
    """The entries hashed from whole paragraphs, in hexadecimal."""
    def entry(seed: int) -> Column:
        add = lambda total, line: (total + F.xxhash64(line, F.lit(seed)).bitwiseAND(0xFFFFFFFF)).bitwiseAND(0xFFFFFFFF)
        return F.lpad(F.hex(F.aggregate(F.split(text, "\n"), F.lit(0).cast("long"), add)), 8, "0")

    return F.concat(*[entry(seed) for seed in range(IDENTITY)])


def _bit_counts(pair: Column) -> list[Column]:
    """How often each bit of the word pairs' hashes is set; two counts of 32 bits in each column."""
    both = (1 << 32) | 1
    return [F.coalesce(F.sum(F.shiftrightunsigned(F.xxhash64(pair, F.lit(seed)), bit).bitwiseAND(both)), F.lit(0))
            .alias(f"bits_{seed}_{bit}") for seed in range(LIKENESS // 64) for bit in range(32)]


def _signed_sums(pairs: Column) -> Column:
    """The LIKENESS entries as numbers from -32768 to 32767: bits set less bits not set."""
    names = [f"bits_{seed}_{bit}" for seed in range(LIKENESS // 64) for bit in range(32)]
    halves = [half for name in names for half in
              (F.col(name).bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(F.col(name), 32))]
    return F.transform(F.array(*halves), lambda n: F.pmod(2 * n - pairs + 32768, F.lit(65536)) - 32768)


def _hex(sums: Column) -> Column:
    return F.array_join(F.transform(sums, lambda n: F.lpad(F.hex(F.pmod(n, F.lit(65536))), 4, "0")), "")


def _likeness(a: Column, b: Column, a_sums: Column, b_sums: Column) -> Column:
    """1 for equal fingerprints, else the cosine between their sums, at least 0."""
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda i, j: (i * j).cast("double")), F.lit(0.0), lambda s, v: s + v)
    size = F.sqrt(dot(a_sums, a_sums) * dot(b_sums, b_sums))
    return F.when(a == b, 1.0).when(size == 0, 0.0).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), dot(a_sums, b_sums) / size)))


def _numbers(values: list[int]) -> Column:
    """A constant array, as one expression however long it is."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def _stretch(bounds: list[int], value: Column) -> Column:
    """Number of the last of the sorted ``bounds`` not above ``value``, by a search in two steps."""
    step = max(1, math.isqrt(len(bounds)))
    up_to = lambda numbers: F.greatest(F.lit(1), F.size(F.filter(numbers, lambda b: b <= value)))
    first = (up_to(_numbers(bounds[::step])) - 1) * step
    return first + up_to(F.slice(_numbers(bounds), first + 1, F.lit(step))) - 1


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text, stretch, order, copy`` and ``next``: the text that follows in ``doc_id`` order.

    The first document follows the last. Documents are dealt into stretches of neighbouring ids,
    and the first of each stretch is also copied to the end of the one before (``copy``), so no
    text is sent to more than two places and no task sees all rows. Bounds of the stretches are
    quantiles of the ids.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(_FIRST_ID)).alias("key"))
    count, least = docs.agg(F.count(F.lit(1)), F.min("key")).first()
    parts = min(MOST_STRETCHES, max(1, count // STRETCH_ROWS))
    inner = docs.agg(F.percentile_approx("key", [i / parts for i in range(1, parts)], 10 * parts)).first()[0] if parts > 1 else []
    bounds = sorted({least or 0, *inner})
    docs = docs.withColumn("stretch", _stretch(bounds, F.col("key")))
    own = F.struct("stretch", F.lit(0).alias("wrap"), F.lit(False).alias("copy"))
    before = F.struct(F.pmod(F.col("stretch") - 1, F.lit(len(bounds))).alias("stretch"),
                      (F.col("stretch") == 0).cast("int").alias("wrap"), F.lit(True).alias("copy"))
    is_first = F.col("key") == F.element_at(_numbers(bounds), F.col("stretch") + 1)
    placed = docs.select("doc_id", "text", "key", F.explode(F.when(is_first, F.array(own, before)).otherwise(F.array(own))).alias("at"))
    placed = placed.select("doc_id", "text", F.col("at.stretch").alias("stretch"), F.col("at.copy").alias("copy"),
                           F.struct("at.wrap", "key", "text").alias("order"))
    following = Window.partitionBy("stretch").orderBy("order")
    return placed.withColumn("next", F.lead("text").over(following)).withColumn("place", F.row_number().over(following))


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` (``doc_id, text``), and the same text with its end replaced.

    The last half of a text's code points (rounded down) is replaced by as many from the start of
    the next document in ``doc_id`` order, or by all it has. Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``; the last two are the
    likeness, from 0 to 1, of the text's fingerprint to those of the edited text and of the next
    document. A null text is empty. Documents with null ids come first, those with equal ids in
    text order. Other columns are ignored.
    """
    rows = with_next_text(docs)
    length = F.char_length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring(F.coalesce("next", F.lit("")), F.lit(1), half))
    rows = rows.select("doc_id", "stretch", "copy", "place", length.cast("long").alias("n_chars"), "text", edited.alias("edited"))
    # what is computed once a text is selected before its rows are multiplied
    rows = rows.withColumn("edited_sha256", F.sha2(F.encode("edited", "UTF-8"), 256))
    rows = rows.select("stretch", "place", "doc_id", "copy", "n_chars", "edited_sha256",
                       F.explode(F.array(F.struct(F.lit(False).alias("is_edited"), F.col("text").alias("body")),
                                         F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("body")))).alias("version"))
    rows = rows.where("not (copy and version.is_edited)")
    keys = ["stretch", "place", "doc_id", "copy", "n_chars", "edited_sha256", "is_edited", "identity"]
    rows = rows.select(*keys[:6], "version.is_edited", _identity(F.col("version.body")).alias("identity"), "version.body")
    pairs = rows.select(*keys, F.explode_outer(F.regexp_extract_all("body", F.lit(_PAIRS), F.lit(1))).alias("pair"))
    summed = pairs.groupBy(*keys).agg(F.count("pair").alias("pairs"), *_bit_counts(F.col("pair")))
    prints = summed.select(*keys, _signed_sums(F.col("pairs")).alias("sums"))
    prints = prints.select(*keys[:-1], "sums", F.lower(F.concat("identity", _hex(F.col("sums")))).alias("fingerprint"))

    in_order = Window.partitionBy("stretch").orderBy("place", "is_edited")
    ahead = lambda column, n: F.lead(column, n).over(in_order)
    both = prints.select("*", *[ahead(c, n).alias(f"{c}_{n}") for c in ("sums", "fingerprint") for n in (1, 2)])
    near = lambda n: _likeness(F.col("fingerprint"), F.col(f"fingerprint_{n}"), F.col("sums"), F.col(f"sums_{n}"))
    return both.where("not copy and not is_edited").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", F.col("fingerprint_1").alias("edited_fingerprint"),
        near(1).alias("near_edited"), near(2).alias("near_next"))
