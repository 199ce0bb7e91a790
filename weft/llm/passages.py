"""Passages that repeat, exactly or nearly, in several documents.

A passage of ``min_words`` words is a run of shingles (five words each). Under one hash function,
the least hash in a run is its signature, and the Cartesian tree over a document's hashes groups
the runs: a node is the least hash of all runs inside its range that contain it. A node whose
range holds a whole passage is a compact window, and all passage-long runs it stands for are one
interval of starts. Only those nodes are needed, and sliding minima find them without building
the rest of the tree. Two functions together cut the starts where either's window changes; each
piece is filed under both signatures, and this is done with ``BANDS`` such pairs of functions.

Passages that share a key are joined to the first document under it, so a passage in thousands of
documents gives one link for each. That first document may resemble a passage too little, so
there are also keys of one function and the shingles around its least one: these lead to a document
in which those words are the same. Then the words themselves are compared: where the aligned
passages share enough shingles (Jaccard similarity), the stretch is reported. For that, only the
stretch around linked places is sent to the first document, not the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.batches import (SLICE_BYTES, find_words, hash_words, map_arrow, mixed, shingle_hashes, text_slices,
                              whole_runs)

SHINGLE_WORDS = 5
#: Pairs of hash functions that give keys of their own. Passages of similarity 0.8 share one with probability 0.64.
BANDS = 1
#: Functions that also have keys of the shingles around their least one, so many to each side.
AROUND, NEAR = 8, 6
#: Links of one pair of documents lie on one passage if their shift differs by so many words at most.
DRIFT = 10

_KINDS = np.array([0 if c < 48 or 58 <= c < 65 or 91 <= c < 97 or 123 <= c < 128 else 1 for c in range(256)], np.uint8)
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)

_PLACE = np.uint64((1 << 20) - 1)

SCHEMA = ("doc_id long, row long, start long, end long, n_words long, first_doc_id long, first_start long, "
          "first_end long, similarity double")


def compact_windows(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(first start, centre, value)`` of each interval of starts whose run has its least hash at ``centre``.

    Runs are ``length`` long and start at 0, 1, ...; an interval ends where the next begins. Of
    equal hashes the first counts: the low bits of each hash are replaced by its place.
    """
    place = np.arange(len(hashes), dtype=np.uint64) & _PLACE
    least, width = hashes & ~_PLACE | place, 1
    while width < length:
        step = min(width, length - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    centre = starts + ((least[starts] - starts.astype(np.uint64)) & _PLACE).astype(np.int64)
    return starts, centre, least[starts] & ~_PLACE


_Pieces = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]  # key, first start, last start, centre


def _pieces(shingles: np.ndarray, length: int) -> Iterator[_Pieces]:
    """All pieces of a document, by pairs of hash functions and then by the surroundings of single ones."""
    windows = [compact_windows(mixed(shingles + np.uint64((i + 1) * 0x9E3779B97F4A7C15 % (1 << 64))), length)
               for i in range(max(2 * BANDS, AROUND))]
    end = len(shingles) - length + 1
    for band in range(BANDS):
        one, two = windows[2 * band:2 * band + 2]
        starts = np.union1d(one[0], two[0])
        at, other = (np.searchsorted(f[0], starts, "right") - 1 for f in (one, two))
        key = mixed(one[2][at] * np.uint64(3) + two[2][other] + np.uint64(band))
        yield key, starts, np.append(starts[1:], end) - 1, one[1][at]
    around = shingle_hashes(np.pad(shingles, NEAR), 2 * NEAR + 1)
    for i, (starts, centre, _) in enumerate(windows[:AROUND]):
        yield mixed(around[centre] + np.uint64(i)), starts, np.append(starts[1:], end) - 1, centre


def shared_shingles(length: int, similarity: float) -> float:
    """How many shingles two passages of ``length`` must share to be so similar."""
    return 2 * length * similarity / (1 + similarity) - 1e-9


def _linked(key: np.ndarray, doc: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by key and document: which are of another document than the first under their key, and that first."""
    leads = np.concatenate([[True], key[1:] != key[:-1]])
    leader = np.flatnonzero(leads)[np.cumsum(leads) - 1]
    return (doc != doc[leader]) | (row != row[leader]), leader


# what neighbouring rows have in common comes first, and only then what differs, which compresses best
_FILED = "first long, first_row long, first_place long, doc long, row long, key long, place long"
_LINKS = "first long, first_row long, first_place long, doc long, row long, place long"
_names = lambda schema: [field.split()[0] for field in schema.split(", ")]


def _file_passages(length: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, own = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for first, last, data, offsets in text_slices(batch.column(2)):
                starts, ends = find_words(data, offsets, _KINDS)
                words = hash_words(_LOWER[data], starts, ends)
                cuts = np.searchsorted(starts, offsets)
                found = []
                for at in range(last - first):
                    shingles = shingle_hashes(words[cuts[at]:cuts[at + 1]], SHINGLE_WORDS)
                    if len(shingles) >= length:
                        for key, lo, hi, centre in _pieces(shingles, length):
                            found.append((key.view(np.int64), np.full(len(key), ids[first + at]), np.full(len(key), own[first + at]),
                                          centre << 16 | (centre - lo) << 8 | (hi - lo)))
                if not found:
                    continue
                key, doc, row, place = map(np.concatenate, zip(*found))
                order = np.lexsort((place, row, doc, key))
                key, doc, row, place = key[order], doc[order], row[order], place[order]
                # links within the slice are known; all places of the first document meet those of other slices
                known, leader = _linked(key, doc, row)
                scattered = np.where(known, mixed((doc * 31 + place).view(np.uint64)).view(np.int64), key)
                firsts = [pa.array(x[leader], mask=~known) for x in (doc, row, place)]
                whole = pa.RecordBatch.from_arrays([*firsts, *map(pa.array, (doc, row, scattered, place))], names=_names(_FILED))
                yield whole.take(pa.array(np.argsort(order)))  # document by document again

    return work


def _link_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_runs(batches, "key"):
        yield from table.filter(pa.compute.is_valid(table.column("first"))).select(_names(_LINKS)).combine_chunks().to_batches()
        rest = table.filter(pa.compute.is_null(table.column("first")))
        if rest.num_rows:
            key, doc, row, place = (rest.column(c).to_numpy() for c in ("key", "doc", "row", "place"))
            linked, leader = _linked(key, doc, row)
            leader = leader[linked]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[leader], row[leader], place[leader], doc[linked],
                                                                    row[linked], place[linked])], names=_names(_LINKS))


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes of a text, and where each word starts and ends in code points."""
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends = find_words(data, np.array([0, len(data)]), _KINDS)
    place = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return shingle_hashes(hash_words(_LOWER[data], starts, ends), SHINGLE_WORDS), place[starts], place[ends]


_Region = tuple[int, int, int, int]  # least and greatest shift against the first document, start, end


def _regions(spans: list[_Region]) -> list[_Region]:
    """Spans whose shifts are nearly the same as one."""
    regions: list[_Region] = []
    for low, high, start, end in sorted(spans):
        if regions and low - regions[-1][1] <= DRIFT:
            before = regions[-1]
            regions[-1] = before[0], max(high, before[1]), min(start, before[2]), max(end, before[3])
        else:
            regions.append((low, high, start, end))
    return regions


def common_passages(a: np.ndarray, b: np.ndarray, region: _Region, length: int,
                    similarity: float) -> Iterator[tuple[int, int, int, int, float]]:
    """Stretches of shingles (start, end in ``a``; start, end in ``b``; similarity) that repeat.

    ``a`` are the shingles of the region, ``b`` those of the whole first document. Runs of
    ``length`` shingles of ``a`` count as repeated when they are at least ``similarity`` alike to as
    many shingles of the facing part of ``b``.
    """
    low, high, start, end = region
    b_start, b_end = max(0, start - high - DRIFT), min(len(b), end - low + DRIFT)
    shared = np.isin(a, b[b_start:b_end])
    if len(shared) < length:
        return
    total = np.concatenate([[0], np.cumsum(shared)])
    alike = total[length:] - total[:-length]
    good = np.flatnonzero(alike >= shared_shingles(length, similarity))
    if not len(good):
        return
    breaks = np.flatnonzero(np.diff(good) > length)
    for i, j in zip(np.append(0, breaks + 1), np.append(breaks, len(good) - 1)):
        first, last, both = int(good[i]), int(good[j]) + length, int(alike[good[i:j + 1]].min())
        while not shared[first]:
            first += 1
        while not shared[last - 1]:
            last -= 1
        facing = np.flatnonzero(np.isin(b[b_start:b_end], a[first:last]))
        yield first, last, b_start + int(facing[0]), b_start + int(facing[-1]) + 1, both / (2 * length - both)


def find_repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of ``min_words`` words or more in ``docs`` (``doc_id, text``) that an earlier document has too.

    Each row names the passage (``start, end`` in code points, ``n_words``) and its counterpart in
    a document with a smaller id (``first_...``); ``similarity`` is that of its least alike
    ``min_words`` words that still count. Words are runs of letters, digits and characters
    beyond ASCII, A-Z counting as a-z. Documents with equal ids are one here; null ids and
    documents without so many words have no rows. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(0).cast("long").alias("row"), "text")
    return _find(docs.where("doc_id is not null"), min_words, similarity).drop("row")


def _find(docs: DataFrame, min_words: int, similarity: float) -> DataFrame:
    """The same for ``doc_id, row, text``, where ``row`` tells documents with equal ids apart; it is in the result too."""
    if not SHINGLE_WORDS < min_words <= 250:
        raise ValueError("a passage has 6 to 250 words at least")
    length = min_words - SHINGLE_WORDS + 1
    filed = map_arrow(docs, _file_passages(length), _FILED)
    filed = filed.repartition("key").sortWithinPartitions("key", "doc", "row", "place")
    links = map_arrow(filed, _link_leaders, _LINKS)
    # places are filed as centre, distance of the first start before it, and starts after that
    pair, centre = ["doc", "row", "first", "first_row"], F.shiftright("place", 16)
    shift, start = centre - F.shiftright("first_place", 16), centre - F.shiftright("place", 8).bitwiseAND(255)
    spans = links.select(*pair, shift.alias("shift"), start.alias("start"), (start + F.col("place").bitwiseAND(255) + length).alias("end"))
    spans = spans.groupBy(*pair, F.floor(F.col("shift") / DRIFT).alias("near")).agg(
        F.min("shift").alias("low"), F.max("shift").alias("high"), F.min("start").alias("start"), F.max("end").alias("end"))
    pairs = spans.groupBy(*pair).agg(F.collect_list(F.array("low", "high", "start", "end")).alias("spans"))
    texts = docs.where(F.char_length("text") >= 2 * min_words - 1)
    both = pairs.withColumnRenamed("doc", "doc_id").join(texts, ["doc_id", "row"])
    stretches = map_arrow(both.select("doc_id", "row", "first", "first_row", "spans", "text"), _cut_stretches, _STRETCHES)
    stretches = stretches.withColumnsRenamed({"doc_id": "doc", "row": "doc_row", "first": "doc_id", "first_row": "row"})
    found = stretches.join(texts, ["doc_id", "row"]).select(
        "doc", "doc_row", F.col("doc_id").alias("first"), "region", "at", "stretch", "text")
    return map_arrow(found, _compare(length, similarity), SCHEMA)


_STRETCHES = "doc_id long, row long, first long, first_row long, region array<long>, at long, stretch string"


def _rows(rows: list[tuple], kinds: list[pa.DataType], schema: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*rows) if rows else [[]] * len(kinds), kinds)],
                                      names=_names(schema))


def _cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words around linked places of each pair of documents, and at which code point they begin."""
    kinds = [pa.int64()] * 4 + [pa.list_(pa.int64()), pa.int64(), pa.string()]
    held = None, None
    for batch in batches:
        rows, size = [], 0
        for i in range(batch.num_rows):
            *ids, spans, text = (c[i].as_py() for c in batch.columns)
            if held[0] != text:
                held = text, _words(text)
            _, starts, ends = held[1]
            for low, high, start, end in _regions([tuple(span) for span in spans]):
                at = int(starts[start])
                rows.append((*ids, [low, high, start, end], at, text[at:int(ends[end + SHINGLE_WORDS - 2])]))
                size += len(rows[-1][-1])
            if size > SLICE_BYTES:
                yield _rows(rows, kinds, _STRETCHES)
                rows, size = [], 0
        yield _rows(rows, kinds, _STRETCHES)


def _compare(length: int, similarity: float):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None, None
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                doc, row, first, region, at, stretch, text = (c[i].as_py() for c in batch.columns)
                if held[0] != text:
                    held = text, _words(text)
                (a, starts, ends), (b, b_starts, b_ends) = _words(stretch), held[1]
                for s, e, bs, be, alike in common_passages(a, b, tuple(region), length, similarity):
                    rows.append((doc, row, at + int(starts[s]), at + int(ends[e + SHINGLE_WORDS - 2]), e - s + SHINGLE_WORDS - 1,
                                 first, int(b_starts[bs]), int(b_ends[be + SHINGLE_WORDS - 2]), alike))
            yield _rows(rows, [pa.int64()] * 8 + [pa.float64()], SCHEMA)

    return work


def remove_repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """``docs`` with each repeated passage left only in the document with the smallest id that has it.

    A document of which no word is left goes; one that had no words to begin with stays. Rows with
    one id but different texts are documents of their own, and those without an id come last;
    rows equal in id and text are one document. All columns are kept; ``n_chars``, if there is
    one, is the new length.
    """
    columns = docs.columns
    own = docs.toDF(*[f"c{i}" for i in range(len(columns))])  # names that nothing below uses
    key, text = f"c{columns.index('doc_id')}", f"c{columns.index('text')}"
    order = F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1))
    row = F.xxhash64(F.col(key).cast("long"), text)
    found = _find(own.select(order.alias("doc_id"), row.alias("row"), F.col(text).alias("text")), min_words, similarity)
    cuts = found.groupBy("doc_id", "row").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("cuts"))
    rows = own.join(cuts, (order == F.col("doc_id")) & (row == F.col("row")), "left")
    stretch = lambda start, n: F.substring(F.col(text), (start + 1).cast("int"), n.cast("int"))
    rest = F.aggregate(
        "cuts", F.struct(F.lit("").alias("kept"), F.lit(0).cast("long").alias("at")),
        lambda done, cut: F.struct(
            F.concat(done["kept"], stretch(done["at"], F.greatest(F.lit(0), cut["start"] - done["at"]))).alias("kept"),
            F.greatest(done["at"], cut["end"]).alias("at")),
        lambda done: F.trim(F.concat(done["kept"], stretch(done["at"], F.char_length(text)))))
    rows = rows.withColumn("rest", F.when(F.col("cuts").isNotNull(), rest))
    rows = rows.where(F.col("cuts").isNull() | F.col("rest").rlike(r"[^\x00-/:-@\[-`{-\x7F]"))
    rows = rows.withColumn(text, F.coalesce("rest", text))
    if "n_chars" in columns:
        size = f"c{columns.index('n_chars')}"
        rows = rows.withColumn(size, F.when(F.col("cuts").isNull(), F.col(size)).otherwise(
            F.char_length(text).cast(own.schema[size].dataType)))
    return rows.select(*own.columns).toDF(*columns)
