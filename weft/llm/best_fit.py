"""Pack documents into as few training sequences as possible, cutting only those that fit in none.

How pieces are packed depends on their lengths alone, and there are no more lengths than a
sequence has places. So tasks count the pieces of each length, and the whole corpus is packed as one
instance of that small table: sets of pieces are planned with the number of sequences that hold
them, and pieces of one length are then dealt to their places by number.

The table is first shrunk by Martello and Toth's dominance rule: a sequence is settled where no
other filling of it could lead to fewer sequences. Best fit, longest pieces first, packs the rest.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weft.llm.batches import map_arrow
from weft.llm.tokenizing import load_tokenizer
from weft.session import run_dir

#: So many sequences, and what each holds: ``(length, copies)`` of its pieces, in order.
Filling = tuple[int, tuple[tuple[int, int], ...]]

_PIECES = "doc_id long, piece int, start long, ids binary, length int, task int, place long"
_SLOTS = "length int, first long, sequences long, copies int, sequence_id long, offset int"


def settle(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Take the pieces whose sequence is certain out of ``counts`` (pieces by length); return those sequences.

    For a piece, let ``mate`` be the longest other one that fits beside it. With it, the two are one
    of the best fillings that the piece can have if they fill the sequence, if no two others fit in
    the mate's place, or if no three do and no two are longer than the mate together: whatever is
    in its place elsewhere could change places with the mate. What is left is changed by each
    step, so lengths are gone through again until nothing more is certain.
    """
    out: list[Filling] = []

    def take(count: int, lengths: list[int]) -> None:
        for length in lengths:
            counts[length] -= count
            if not counts[length]:
                del counts[length]
        same = len(set(lengths)) == 1
        out.append((count, ((lengths[0], len(lengths)),) if same else tuple((length, 1) for length in lengths)))

    for length in sorted(counts, reverse=True):  # exact pairs first: they hold whatever else there is
        mate = capacity - length
        if length == capacity:
            take(counts[length], [length])
        elif length > mate and counts.get(mate):
            take(min(counts[length], counts[mate]), [length, mate])
        elif length == mate and counts[length] > 1:
            take(counts[length] // 2, [length, length])
    settled = None
    while settled != len(out):
        settled = len(out)
        for length in sorted(counts, reverse=True):
            while counts.get(length):
                room = capacity - length
                others = sorted(x for x, n in counts.items() if n > (x == length) and x <= room)
                if not others:
                    take(1 if 2 * length <= capacity else counts[length], [length])
                    continue
                mate = others[-1]
                smallest = [x for x in others[:3] for _ in range(min(3, counts[x] - (x == length)))][:3]
                if len(smallest) > 1 and sum(smallest[:2]) <= room:
                    if len(smallest) > 2 and sum(smallest) <= room or _longest_pair(others, counts, length, room) > mate:
                        break
                take(counts[length] // 2 if mate == length else min(counts[length], counts[mate]), [length, mate])
    return out


def _longest_pair(lengths: list[int], counts: dict[int, int], used: int, room: int) -> int:
    """The greatest sum within ``room`` of two pieces of the sorted ``lengths``, one piece of length ``used`` being taken."""
    best, low, high = 0, 0, len(lengths) - 1
    while low <= high:
        total = lengths[low] + lengths[high]
        if total > room or (low == high and counts[lengths[low]] - (lengths[low] == used) < 2):
            high -= 1
        else:
            best, low = max(best, total), low + 1
    return best


def best_fit(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Pack pieces, longest first, each into the sequence with the least room that is enough.

    Sequences filled alike are handled together, so the work does not grow with their number.
    """
    by_room: dict[int, list[Filling]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for room in [r for r in sorted(by_room) if r >= length]:
            while left and by_room[room]:
                left = _add(by_room, room, *by_room[room].pop(), length, left)
        if left:
            _add(by_room, capacity, -(-left // (capacity // length)), (), length, left)
    return [filling for fillings in by_room.values() for filling in fillings]


def _add(by_room: dict[int, list[Filling]], room: int, sequences: int, held: tuple, length: int, left: int) -> int:
    """Put up to ``left`` pieces into alike ``sequences``, as many in each as fit; return how many are left."""
    most = room // length
    full = min(sequences, left // most)
    part = left - full * most if full < sequences else 0
    last = int(part > 0)
    for count, copies in ((full, most), (last, part), (sequences - full - last, 0)):
        if count:
            filling = (count, (*held, (length, copies)) if copies else held)
            by_room[room - copies * length].append(filling)
    return left - full * most - part


def plan(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Fillings for all pieces of ``counts`` (pieces by length)."""
    counts = dict(counts)
    return settle(counts, capacity) + best_fit(counts, capacity)


def _slots(fillings: list[Filling]) -> list[tuple]:
    """Where the pieces of each length go, by their number among those of that length."""
    rows, numbered, sequence = [], defaultdict(int), 0
    for sequences, held in fillings:
        offset = 0
        for length, copies in held:
            rows.append((length, numbered[length], sequences, copies, sequence, offset))
            numbered[length] += sequences * copies
            offset += length * copies
        sequence += sequences
    return rows


def _encode_pieces(tokenizer: str, end_id: int, capacity: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = load_tokenizer(tokenizer).encode_column, TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                ids = np.append(ids, end_id).astype("<u4")
                first = len(ids) % capacity or capacity
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity)
                    length = end - start
                    rows.append((doc_id, piece, start, ids[start:end].tobytes(), length, task, int(seen[length])))
                    seen[length] += 1
            yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, row)) for row in rows], schema=kinds)

    kinds = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("ids", pa.binary()),
                       ("length", pa.int32()), ("task", pa.int32()), ("place", pa.int64())])
    return work


def pack_whole(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Encode every row of ``docs`` (``doc_id, text``), append ``end_id`` and pack; a row per piece.

    Returns ``doc_id, piece, start, ids, length, sequence_id, offset``. A document longer than
    ``capacity`` is cut into pieces of that length, of which the first may be shorter; others are
    one piece. ``ids`` are little-endian unsigned 32-bit integers, ``start`` counts the document's
    ids before the piece, and ``offset`` is its place in the sequence, without gaps from 0. A null
    text is empty and still has its end id; null and repeated document ids are kept as they are, an
    empty table gives no rows, and other columns are ignored.

    Pieces are encoded once and stored in the shared folder. The driver plans with at most
    ``capacity`` counts, and the plan that is sent to all tasks is bounded likewise.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "pack_whole")
    encoded = map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), _encode_pieces(tokenizer, end_id, capacity), _PIECES)
    encoded.write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.parquet(folder)
    per_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = F.broadcast(spark.createDataFrame(_slots(plan(counts, capacity)), _SLOTS).alias("slot"))
    numbered = pieces.join(earlier, ["task", "length"]).withColumn("number", F.col("earlier") + F.col("place"))
    among = F.col("number") - F.col("first")
    found = numbered.join(slots, (numbered["length"] == F.col("slot.length")) & (among >= 0)
                          & (among < F.col("sequences") * F.col("copies")))
    return found.select(
        "doc_id", "piece", "start", "ids", numbered["length"],
        (F.col("sequence_id") + F.floor(among / F.col("copies"))).alias("sequence_id"),
        (F.col("offset") + among % F.col("copies") * numbered["length"]).alias("offset"))
