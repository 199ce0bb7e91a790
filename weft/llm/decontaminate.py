"""Find passages of benchmark questions and answers in documents.

Both sides are normalised to the same words: A-Z in lower case; words are runs of letters, digits
and characters beyond ASCII. An item's windows are its runs of ten words. One Aho-Corasick
automaton holds the windows of all items and reads every document once. It works on words, not
letters: each word that occurs in the benchmark stands as one character, every other word as NUL,
so a match cannot start or end inside a word, and a match's place counts words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.llm.batches import find_words, map_arrow
from weft.session import stable

#: Benchmark text in one automaton; a larger benchmark is searched for block by block.
BLOCK_BYTES = 1 << 20

_LOWER = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32
               for c in range(256))
_IS_WORD = np.array([c != 32 for c in _LOWER], np.uint8)


def words(text: str | None) -> list[bytes]:
    """Normalised words of a text, in UTF-8; none for null."""
    return (text or "").encode().translate(_LOWER).split()


class Windows:
    """The automaton over all windows of some items."""

    def __init__(self, items: list[tuple[int | None, str | None]], width: int):
        split = [(item, words(text)) for item, text in items]
        self.letters = {w: chr(i + 1 if i < 0xD000 else i + 0x1001)  # no surrogates
                        for i, w in enumerate(sorted({w for _, ws in split for w in ws}))}
        owners: dict[str, list[int | None]] = {}
        for item, ws in split:
            text = "".join(map(self.letters.__getitem__, ws))
            for start in range(max(1, len(ws) - width + 1) if ws else 0):
                held = owners.setdefault(text[start:start + width], [])
                if item not in held:
                    held.append(item)
        self.automaton = ahocorasick.Automaton()
        for window, held in owners.items():
            self.automaton.add_word(window, (len(window), held))
        if owners:
            self.automaton.make_automaton()

    def search(self, text: str | None) -> tuple[int, list[tuple[int, int]], list]:
        """Words in the text, stretches of words inside windows (start, end), items found."""
        found = words(text)
        if not len(self.automaton):
            return len(found), [], []
        letters = self.letters
        spans, items = [], set()
        for last, (length, held) in self.automaton.iter("".join([letters.get(w, "\0") for w in found])):
            start = last + 1 - length
            items.update(held)
            while spans and start <= spans[-1][1]:
                start = min(start, spans.pop()[0])
            spans.append((start, last + 1))
        return len(found), spans, sorted(i for i in items if i is not None)


def character_spans(text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Stretches of words as stretches of characters (code points) of the original text."""
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends = find_words(data, np.array([0, len(data)]), _IS_WORD)
    place = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return [(int(place[starts[a]]), int(place[ends[b - 1]])) for a, b in spans]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` and ``passages``, replacing columns of those names.

    ``n_hit`` counts the words inside any occurrence of a window of ``benchmark`` (``item_id,
    text``); ``items`` are the ids, sorted, of items with an occurring window; ``passages`` are
    the hit stretches of ``text`` as ``start, end`` in code points. An item of fewer than ``width``
    words is one window, and one without words has none. Equal items are each reported; items
    with a null id hit words but are not listed. A document without words, or null, hits nothing.

    The benchmark is dealt into blocks of ``BLOCK_BYTES`` of text, known by its summed length;
    each block's automaton then passes over the documents in turn.
    """
    out = ("n_words", "n_hit", "items", "passages")
    docs = docs.drop(*out)
    benchmark = benchmark.select(F.col("item_id").cast("long"), "text")
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    place = docs.columns.index("text")
    pair = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    schema = docs.schema
    stretch = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    state = T.StructType([*schema, T.StructField("n_words", T.LongType()), T.StructField("items", T.ArrayType(T.LongType())),
                          T.StructField("spans", stretch), T.StructField("passages", stretch)])
    for block in range(blocks):
        part = benchmark if blocks == 1 else benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = [tuple(r) for r in part.collect()]

        def work(batches: Iterator[pa.RecordBatch], items=items, later=block > 0) -> Iterator[pa.RecordBatch]:
            windows = Windows(items, width)
            for batch in batches:
                texts, counts, ids, hits, passages = batch.column(place).to_pylist(), [], [], [], []
                before = zip(*(batch.column(c).to_pylist() for c in ("items", "spans"))) if later else None
                for text in texts:
                    count, spans, found = windows.search(text)
                    if later:
                        old_items, old_spans = next(before)
                        found = sorted({*found, *old_items})
                        spans = _joined(spans + [(s["start"], s["end"]) for s in old_spans])
                    counts.append(count)
                    ids.append(found)
                    hits.append([{"start": a, "end": b} for a, b in spans])
                    passages.append([{"start": a, "end": b} for a, b in character_spans(text, spans)] if spans else [])
                kept = [batch.column(i) for i in range(len(schema))]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(counts, pa.int64()), pa.array(ids, pa.list_(pa.int64())), pa.array(hits, pair),
                     pa.array(passages, pair)], names=state.names)

        docs = map_arrow(docs, work, state)
        if block + 1 < blocks:
            docs = stable(docs)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return docs.withColumn("n_hit", hit).select(*schema.names, *out)


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """``docs`` without the rows that hold a window of ``benchmark``; all columns are kept."""
    columns = docs.columns
    own = docs.toDF(*[f"c{i}" if name != "text" else name for i, name in enumerate(columns)])
    found = find_benchmark_passages(own, benchmark, width)
    return found.where("n_hit = 0").select(*own.columns).toDF(*columns)
