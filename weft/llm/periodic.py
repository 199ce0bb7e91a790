"""Runs of words that repeat with a period, found from seeds on diagonals.

A run with period ``q`` is a stretch in which each word equals the one ``q`` places on, so the text
laid over itself at a lag of ``q`` words agrees there for the run's length less ``q``. Lags are taken
in classes, each twice as long as the one before. For a class the agreement that any run has at
least is known, and half of it is the length of the seeds: hashes of so many words, indexed at every
place. Seeds at places that far apart are compared with all places a lag of the class on. As each
agreement holds a whole seed, none is missed, and a class costs two comparisons a word.

For each lag it is known how far the seeds so far have covered the text, and a seed that continues
there is not extended again. So a text of one word repeated costs no more than others, except for
its many lags. All texts of a slice are searched at once, parted by words that occur nowhere else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.batches import find_words, hash_words, map_arrow, mixed, text_slices

#: A run has so many words at least, however short its period.
LEAST_WORDS = 12
#: Pairs of places compared at a time.
_BLOCK = 1 << 22

_KINDS = np.array([0 if c == 32 or 9 <= c <= 13 else 1 for c in range(256)], np.uint8)

SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _classes(longest: int) -> Iterator[tuple[int, int, int, int]]:
    """``(least lag, lag after the last, seed length, words between seeds)`` of each class of lags.

    Runs with a period under 8 agree for 6 words or more, others for as many as their period has;
    so long a stretch holds a whole seed wherever it starts.
    """
    low, high, seed, stride = 1, 8, 4, 3
    while 2 * low <= longest:
        yield low, high, seed, stride
        low, high = high, 2 * high
        seed = stride = low // 2


def _agreements(a: np.ndarray, b: np.ndarray, hashes: list[np.ndarray], seed: int, forward: bool) -> np.ndarray:
    """How many words in a row, fewer than ``2 * seed``, are equal from places ``a`` and ``b`` on, or before them."""
    done = np.zeros(len(a), np.int64)
    for level in range(seed.bit_length() - 1, -1, -1):
        width, values = 1 << level, hashes[level]
        x, y = (a + done, b + done) if forward else (a - done - width, b - done - width)
        inside = (x >= 0) & (np.maximum(x, y) < len(values))
        same = np.zeros(len(a), bool)
        same[inside] = values[x[inside]] == values[y[inside]]
        done[same] += width
    return done


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """``start, length, period`` of every run in ``words`` (hashes), by start and then period.

    ``longest`` is the length of the longest text among them. Runs have at least LEAST_WORDS words
    and two periods, cannot be longer, and their period is the shortest one they have.
    """
    hashes, found = [words], []
    for low, high, seed, stride in _classes(longest):
        while 1 << len(hashes) <= seed:  # hashes of twice as many words, at each place where so many follow
            half = hashes[-1]
            step = 1 << len(hashes) - 1
            hashes.append(mixed(half[:-step] * np.uint64(3) + half[step:]) if len(half) > step else half[:0])
        values = hashes[seed.bit_length() - 1]
        if len(values) <= low:
            continue
        # beyond the end stand values that equal no seed
        beyond = np.arange(high, dtype=np.uint64) + np.uint64(1 << 63)
        facing = np.lib.stride_tricks.sliding_window_view(np.concatenate([values, beyond]), high - low)
        places, lags = [], []
        seeds = np.arange(0, len(values), stride)
        for first in range(0, len(seeds), max(1, _BLOCK // (high - low))):
            at = seeds[first:first + max(1, _BLOCK // (high - low))]
            row, lag = np.nonzero(facing[at[0] + low:at[-1] + low + 1:stride] == values[at, None])
            places.append(at[row])
            lags.append(lag + low)
        place, lag = np.concatenate(places), np.concatenate(lags)
        order = np.lexsort((place, lag))
        place, lag = place[order], lag[order]
        if not len(place):
            continue
        # a seed that follows a covered one at the same lag belongs to its stretch
        fresh = np.concatenate([[True], (lag[1:] != lag[:-1]) | (place[1:] - place[:-1] != stride)])
        last = np.append(np.flatnonzero(fresh)[1:] - 1, len(place) - 1)
        first, end, lag = place[fresh], place[last] + seed, lag[fresh]
        start = first - _agreements(first, first + lag, hashes, seed, forward=False)
        end = end + _agreements(end, end + lag, hashes, seed, forward=True)
        length = end - start + lag
        run = length >= np.maximum(LEAST_WORDS, 2 * lag)
        found.append(np.stack([start[run], length[run], lag[run]], axis=1))
    if not found:
        return np.zeros((0, 3), np.int64)
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # the same stretch under a multiple of its period is the same run
    runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])] if len(runs) else runs
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column(1)):
            starts, ends = find_words(data, offsets, _KINDS)
            cuts = np.searchsorted(starts, offsets)
            texts = len(offsets) - 1
            # text i begins i places further on, behind a word of its own
            part = np.repeat(np.arange(texts), np.diff(cuts))
            place = np.arange(len(starts)) + part
            words = mixed(np.arange(len(starts) + texts, dtype=np.uint64) + np.uint64(0xA0761D6478BD642F))
            words[place] = hash_words(data, starts, ends)
            runs = find_runs(words, int(np.diff(cuts).max()))
            begins = cuts[:-1] + np.arange(texts)
            owner = np.searchsorted(begins, runs[:, 0], "right") - 1
            # a word goes if it lies in a run behind the run's first period
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
            np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(edges)[:-1][place] == 0
            sizes = np.searchsorted(owner, np.arange(texts + 1))
            runs[:, 0] -= begins[owner]
            structs = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=list(run))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first), pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), structs),
                 _joined(data, starts, ends, kept, part, texts)], names=["doc_id", "runs", "collapsed"])


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, kept: np.ndarray, part: np.ndarray, texts: int) -> pa.Array:
    """The kept words of each text with one space between them."""
    starts, ends, part = starts[kept], ends[kept], part[kept]
    sizes = ends - starts + np.append(part[1:] == part[:-1], False)[:len(starts)]  # with the space behind it
    at = np.cumsum(sizes)
    out = np.append(data, np.uint8(32))[np.minimum(np.repeat(starts - at + sizes, sizes) + np.arange(at[-1] if len(at) else 0),
                                                   len(data))]
    spaces = at[sizes > ends - starts] - 1
    out[spaces] = 32
    offsets = np.append(0, at)[np.searchsorted(part, np.arange(texts + 1))]
    return pa.Array.from_buffers(pa.string(), texts, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(out)])


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """All periodic runs in each text of ``docs`` (``doc_id, text``), and the text without their repeats.

    Words are stretches without ASCII white space, numbered from 0. ``runs`` holds ``start, length,
    period`` in words, by start and then period: stretches of 12 words or more in which words
    ``period`` apart are equal, at least two periods long, that no neighbouring word continues;
    ``period`` is the shortest there is. ``collapsed`` joins by one space the words that lie in no
    run beyond its first period. Null and blank texts have no runs and an empty ``collapsed``.
    There is a row per input row, null and repeated ids included; other columns are ignored.
    """
    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), _search, SCHEMA)


def describe_runs(found: DataFrame) -> DataFrame:
    """What ``find_periodic_runs`` found as one small row per document.

    ``n_runs`` counts the runs; ``start, length, period, exponent_milli`` (thousandths of periods)
    are those of the longest, the first of equally long ones, and null where there is none.
    ``runs_sha256`` and ``collapsed_sha256`` are digests of the list of runs and of the text.
    """
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
                        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return rows.select("doc_id", "n_runs", "best.start", (-F.col("best.shorter")).alias("length"), "best.period",
                       F.floor(-1000 * F.col("best.shorter") / F.col("best.period")).alias("exponent_milli"),
                       "runs_sha256", "collapsed_sha256")
