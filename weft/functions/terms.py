"""The stems of whole texts, found by array operations over the words of an Arrow batch.

A row is a list of texts, each a list of its words. Texts are analysed where they are, so no word is
ever a row of its own; each distinct word of a batch is stemmed once, and common words once per worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.functions.matching import slices
from weft.functions.porter import porter_stem
from weft.functions.snowball import snowball_stem
from weft.functions.text import (
    FULLTEXT_MAX_POSITION,
    FULLTEXT_MAX_POSITIONS_PER_LEXEME,
    FULLTEXT_STOP_WORDS,
    INDEX_STOP_WORDS,
)

#: Words looked at together; a row with more is looked at alone.
_WORDS = 1 << 19
_INDEX_STOPS, _FULLTEXT_STOPS = frozenset(INDEX_STOP_WORDS), frozenset(FULLTEXT_STOP_WORDS)


@lru_cache(1 << 17)
def _term(word: str) -> str | None:
    return None if word in _INDEX_STOPS else porter_stem(word)


@lru_cache(1 << 17)
def _lexeme(word: str) -> str | None:
    """Words hold letters and numbers only; those with a number are their own lexeme."""
    return None if word in _FULLTEXT_STOPS else snowball_stem(word) if word.isalpha() else word


def _stemmed(rows: pa.ListArray, stem: Callable[[str], str | None]) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """``(rows, stems, row, number of the stem, place in its text from 0)`` of the words that have a stem, by slices of rows; stems are numbered in ascending order."""
    texts = np.append(0, np.cumsum(rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
    lists = rows.flatten()
    ends = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
    words = lists.flatten()
    for part in slices(np.diff(ends[texts]), _WORDS):
        bounds = ends[texts[part.start]:texts[part.stop] + 1]
        coded = words.slice(bounds[0], bounds[-1] - bounds[0]).dictionary_encode()
        stems = [stem(word) for word in coded.dictionary.to_pylist()]
        numbers = {name: i for i, name in enumerate(sorted({s for s in stems if s is not None}))}
        number = np.array([-1 if s is None else numbers[s] for s in stems], np.int64)
        number = number[coded.indices.to_numpy()] if len(coded) else np.empty(0, np.int64)
        row = np.repeat(np.arange(part.stop - part.start), np.diff(ends[texts[part.start:part.stop + 1]]))
        place = np.arange(len(number)) - np.repeat(bounds[:-1] - bounds[0], np.diff(bounds))
        kept = number >= 0
        yield part.stop - part.start, pa.array(list(numbers), pa.string()), row[kept], number[kept], place[kept]


def _per_row(count: int, row: np.ndarray, fields: dict[str, pa.Array]) -> pa.ListArray:
    """Structs of ``fields`` gathered by their ascending ``row``."""
    return pa.ListArray.from_arrays(np.searchsorted(row, np.arange(count + 1)).astype(np.int32),
                                    pa.StructArray.from_arrays(list(fields.values()), list(fields)))


def _together(parts: list[pa.ListArray], kind: pa.DataType) -> pa.Array:
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


_COUNTS = pa.list_(pa.struct({"term": pa.string(), "n": pa.int64()}))
_POSITIONS = pa.list_(pa.struct({"lexeme": pa.string(), "positions": pa.list_(pa.int32())}))


def count_terms(rows: pa.ListArray) -> pa.Array:
    """Per row the Porter stems of its words without index stop words, and how often each occurs."""
    parts = []
    for count, stems, row, number, _ in _stemmed(rows, _term):
        key, n = np.unique(row * max(len(stems), 1) + number, return_counts=True)
        row, number = np.divmod(key, max(len(stems), 1))
        parts.append(_per_row(count, row, {"term": stems.take(pa.array(number)), "n": pa.array(n, pa.int64())}))
    return _together(parts, _COUNTS)


def place_lexemes(rows: pa.ListArray) -> pa.Array:
    """Per row its lexemes and the ascending positions of each, capped and limited as vectors are."""
    parts = []
    for count, stems, row, number, place in _stemmed(rows, _lexeme):
        width = FULLTEXT_MAX_POSITION + 1
        key = np.unique((row * max(len(stems), 1) + number) * width + np.minimum(place + 1, FULLTEXT_MAX_POSITION))
        lexeme, position = np.divmod(key, width)
        first = np.flatnonzero(np.diff(lexeme, prepend=-1))
        held = np.arange(len(key)) - np.repeat(first, np.diff(first, append=len(key))) < FULLTEXT_MAX_POSITIONS_PER_LEXEME
        lexeme, position = lexeme[held], position[held]
        first = np.flatnonzero(np.diff(lexeme, prepend=-1))
        row, number = np.divmod(lexeme[first], max(len(stems), 1))
        positions = pa.ListArray.from_arrays(np.append(first, len(lexeme)).astype(np.int32), pa.array(position, pa.int32()))
        parts.append(_per_row(count, row, {"lexeme": stems.take(pa.array(number)), "positions": positions}))
    return _together(parts, _POSITIONS)


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField("term", T.StringType()), T.StructField("n", T.LongType())])))
def term_counts(texts: pa.Array) -> pa.Array:
    return count_terms(texts)


@F.arrow_udf(T.ArrayType(T.StructType([
    T.StructField("lexeme", T.StringType()), T.StructField("positions", T.ArrayType(T.IntegerType()))])))
def lexeme_positions(texts: pa.Array) -> pa.Array:
    return place_lexemes(texts)
