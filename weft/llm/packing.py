"""Pack token ids of documents into training sequences of one length, with little padding.

A document's ids fill whole windows first. What is left of it, less than a window, is cut into
short pieces, and the pieces of many documents are spread over shared windows by Karmarkar-Karp
differencing: partial partitions are merged so that the fullest windows of one meet the emptiest
of the other, which leaves all windows nearly equal. If one then exceeds the capacity, the
pieces are spread over one window more.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.batches import map_arrow
from weft.llm.tokenizing import load_tokenizer

#: Pieces spread over shared windows at a time.
GROUP_PIECES = 512

SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Spread items of the given sizes over so many windows by differencing; item numbers by window.

    A partial partition lists its windows that hold something, fullest first, as (load, items);
    items are nested pairs until the end.
    """
    heap = [(-size, number, [(size, number)]) for number, size in enumerate(sizes)]
    heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        a, b = heappop(heap)[2], heappop(heap)[2]
        free = windows - len(b)
        facing = b[::-1]
        shared = [(x[0] + y[0], (x[1], y[1])) for x, y in zip(a[free:], facing)]
        merged = sorted(a[:free] + shared + facing[len(shared):], key=lambda w: w[0], reverse=True)
        spread = merged[0][0] - (merged[-1][0] if len(merged) == windows else 0)
        heappush(heap, (-spread, made, merged))
        made += 1
    return [_items(held) for _, held in heap[0][2]] if heap else []


def _items(held) -> list[int]:
    out, todo = [], [held]
    while todo:
        x = todo.pop()
        if isinstance(x, tuple):
            todo += x
        else:
            out.append(x)
    return out


def spread(sizes: list[int], capacity: int) -> list[list[int]]:
    """The fewest windows, from the least that could do, in which differencing exceeds no capacity."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        found = difference(sizes, windows)
        if all(sum(sizes[i] for i in window) <= capacity for window in found):
            return found
        windows += 1


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024, piece: int = 256) -> DataFrame:
    """Encode every row of ``docs`` (``doc_id, text``), append ``end_id``, and pack; a row per piece.

    ``ids`` are the piece's ids as little-endian unsigned 32-bit integers, ``start`` the
    document's ids before it, ``doc_tokens`` all its ids; ``offset`` is its place in sequence
    ``sequence_id``, without gaps from 0. No sequence is longer than ``capacity``, and no cut-up
    rest has pieces longer than ``piece``. A null text is empty and still has its end id; null and
    repeated ids are kept as they are. Other columns are ignored.

    Each task packs its own rows, so nothing is shuffled, and at most one window a task is
    filled badly.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(tokenizer).encode_column
        number = TaskContext.get().partitionId() << 32
        rests: list[tuple] = []
        for batch in batches:
            whole = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                ids = np.append(ids, end_id).astype("<u4")
                rest = len(ids) - len(ids) % capacity
                for start in range(0, rest, capacity):
                    whole.append((doc_id, start, ids[start:start + capacity].tobytes(), len(ids), number, 0))
                    number += 1
                for start in range(rest, len(ids), piece):
                    rests.append((doc_id, start, ids[start:start + piece].tobytes(), len(ids)))
                if len(rests) >= GROUP_PIECES:
                    rows, number = _share(rests, capacity, number)
                    whole += rows
                    rests = []
                if len(whole) >= 2000:
                    yield _batch(whole)
                    whole = []
            yield _batch(whole)
        if rests:
            yield _batch(_share(rests, capacity, number)[0])

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), work, SCHEMA)


def _share(pieces: list[tuple], capacity: int, number: int) -> tuple[list[tuple], int]:
    rows = []
    for window in spread([len(p[2]) // 4 for p in pieces], capacity):
        offset = 0
        for i in sorted(window):
            rows.append((*pieces[i], number, offset))
            offset += len(pieces[i][2]) // 4
        number += 1
    return rows, number


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
    columns = zip(*rows) if rows else [[]] * 6
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)],
                                      names=[f.split()[0] for f in SCHEMA.split(", ")])
