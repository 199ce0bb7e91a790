"""Near-duplicate documents by SimHash fingerprints, found through keys from the Golay code.

A fingerprint has 64 bits; two documents are linked when theirs differ in few of them. Each
fingerprint is cut into three segments, and each segment is read as a word of the binary Golay
code of length 23, in which every word lies within three bits of exactly one codeword. With at
most three differing bits, some two of the three segments differ in one bit each at most. If two
words differ in one bit, the codeword nearest to either is within four bits of the other, so a
fingerprint that is filed under (nearest, any within four) and (any within four, nearest) for
each pair of segments shares a key with every partner. Fingerprints under one key are compared
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.llm.batches import map_arrow, whole_runs
from weft.llm.components import connected_components
from weft.session import stable

_GENERATOR = 0b110001110101  # of the Golay code
_SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit, bits
_HASH_SEED = 42


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """SimHash of one text: bit i is set when over half of its shingles' hashes have it set.

    Words are separated by ASCII white space, A-Z count as a-z. A text with fewer words than a
    shingle is one shingle; a text without words, or null, has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = words_per_shingle
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n)))) if len(words) >= n else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, _HASH_SEED) for s in shingles], "<u8")
    if len(hashes) < 256:
        counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    else:
        octets = hashes.view(np.uint8).reshape(-1, 8)
        counts = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _bits_of_bytes() for i in range(8)])
    bits = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


@cache
def _bits_of_bytes() -> np.ndarray:
    return np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def with_fingerprints(docs: DataFrame, text: str = "text", words_per_shingle: int = 3,
                      name: str = "fingerprint") -> DataFrame:
    """``docs`` with a long column ``name`` (the 64 bits as a signed number), replacing one of that name."""
    docs = docs.drop(name)
    place = docs.columns.index(text)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, words_per_shingle) for t in batch.column(place).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prints.view(np.int64))],
                                             names=[*batch.schema.names, name])

    return map_arrow(docs, work, T.StructType([*docs.schema, T.StructField(name, T.LongType())]))


@cache
def _decoder() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the low 12 and high 11 bits, and for each remainder the bits to flip.

    The first flip leads to the nearest codeword, the others to those four bits away (or -1).
    """
    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= _GENERATOR << (bit - 11)
        return word

    single = [remainder(1 << i) for i in range(23)]

    def table(bits: list[int]) -> np.ndarray:
        out = np.zeros(1, np.int32)
        for r in bits:
            out = np.concatenate([out, out ^ r])
        return out

    flips = np.full((2048, 6), -1, np.int32)
    filled = np.zeros(2048, int)
    for weight in range(5):
        for places in combinations(range(23), weight):
            r = 0
            for p in places:
                r ^= single[p]
            flips[r, filled[r]] = sum(1 << p for p in places)
            filled[r] += 1
    return table(single[:12]), table(single[12:]), flips


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)`` pairs such that unsigned fingerprints within three bits share a key."""
    low, high, flips = _decoder()
    indices = []
    for start, bits in _SEGMENTS:
        word = ((prints >> np.uint64(start)) & np.uint64((1 << bits) - 1)).astype(np.int32)
        flip = flips[low[word & 0xFFF] ^ high[word >> 12]]
        indices.append(np.where(flip < 0, -1, (word[:, None] ^ flip) >> 11).astype(np.int64))
    rows, keys = [], []
    for number, (a, b) in enumerate(combinations(range(3), 2)):
        for i, j in [(0, k) for k in range(6)] + [(k, 0) for k in range(1, 6)]:
            first, second = indices[a][:, i], indices[b][:, j]
            there = np.flatnonzero((first >= 0) & (second >= 0))
            rows.append(there)
            keys.append(number << 24 | first[there] << 12 | second[there])
    return np.concatenate(rows), np.concatenate(keys)


def _file_under_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        for start in range(0, len(prints), 20_000):
            part = prints[start:start + 20_000]
            rows, keys = golay_keys(part.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[rows])], names=["key", "print"])


def spanning_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints under one key that chains of close pairs connect.

    Every pair under a key is compared, but only as many links are returned as it takes.
    """
    group = np.arange(len(keys))
    left, right = [], []
    active, lag = np.arange(len(keys)), 1
    while True:
        active = active[active + lag < len(keys)]
        active = active[keys[active] == keys[active + lag]]
        if not len(active):
            break
        other = active + lag
        apart = group[active] != group[other]
        a, b = active[apart], other[apart]
        close = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        for i, j in zip(a[close], b[close]):
            if group[i] != group[j]:
                left.append(i)
                right.append(j)
                lo, hi = np.searchsorted(keys, keys[i]), np.searchsorted(keys, keys[i], "right")
                run = group[lo:hi]
                run[run == group[j]] = group[i]
        lag += 1
    return np.array(left, int), np.array(right, int)


def similar_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """``a, b``: links between distinct fingerprints, enough to connect all within ``max_bits`` (0 to 3).

    ``prints`` has one long column of distinct values. Documents with equal fingerprints count
    once here, so a group of copies of any size is one row.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the keys find fingerprints that differ in 3 bits at most")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "key"):
            values = table.column("print").to_numpy()
            i, j = spanning_links(table.column("key").to_numpy(), values.view(np.uint64), max_bits)
            if len(i):
                yield pa.RecordBatch.from_arrays([pa.array(values[i]), pa.array(values[j])], names=["a", "b"])

    filed = map_arrow(prints, _file_under_keys, "key long, print long")
    filed = filed.repartition("key").sortWithinPartitions("key")
    return map_arrow(filed, compare, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words_per_shingle: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is 16 hexadecimal digits, ``component_id`` the smallest id among all
    documents reachable over fingerprints that differ in ``max_bits`` bits at most. Null texts
    have no words and fingerprint 0; rows with a null id take part and can only name a component
    when it has no other id. Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = stable(with_fingerprints(rows, words_per_shingle=words_per_shingle).select("doc_id", "fingerprint"))
    roots = component_roots(prints.select("fingerprint").distinct(), max_bits)
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    named = firsts.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    component = named.groupBy("root").agg(F.min("first").alias("component_id"))
    names = stable(named.join(component, "root").select("fingerprint", "component_id"))
    return prints.join(names, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def component_roots(distinct_prints: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint, root`` for every fingerprint that is linked to another."""
    return connected_components(similar_fingerprints(distinct_prints, max_bits)).toDF("fingerprint", "root")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words_per_shingle: int = 3,
                         max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that with the smallest id.

    Equal ids are ordered by text; of rows equal in both, one stays. Nulls come last. All
    columns of ``docs`` are kept.
    """
    columns = docs.columns
    own = docs.toDF(*[f"c{i}" for i in range(len(columns))])
    key, body = f"c{columns.index(doc_id)}", f"c{columns.index(text)}"
    prints = stable(with_fingerprints(own.select(body), body, words_per_shingle).select("fingerprint").distinct())
    roots = stable(component_roots(prints, max_bits))
    rows = with_fingerprints(own, body, words_per_shingle).join(roots, "fingerprint", "left")
    rows = rows.withColumn("root", F.coalesce("root", "fingerprint"))
    order = Window.partitionBy("root").orderBy(F.col(key).asc_nulls_last(), F.col(body).asc_nulls_last())
    first = rows.withColumn("place", F.row_number().over(order)).where("place = 1")
    return first.select(*own.columns).toDF(*columns)
