"""Binary files that tasks write to a shared folder, and reads of selected byte ranges.

A task writes under a name no other attempt uses, and its rows say where each record lies. Those
rows, once Spark has stored them, are the list of what counts: a file left by an attempt that was
lost or repeated is named by no row and is removed at the end of the write.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.batches import map_arrow

#: Records nearer to each other than this are fetched in one read.
GAP_BYTES = 64 << 10
#: No read is longer than this, unless one record is.
READ_BYTES = 8 << 20
#: One task reads about so many neighbouring bytes of a file.
BLOCK_BYTES = 32 << 20


def file_system(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder given as a path or a URI, and the folder's path in it."""
    if "://" not in folder and folder.startswith("file:"):
        folder = "file://" + folder[5:]
    return pafs.FileSystem.from_uri(folder)


class NewFile:
    """A file in ``folder`` under a new name, and how far it has been written."""

    def __init__(self, folder: str, stem: str, suffix: str):
        self.name = f"{stem}-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}{suffix}"
        system, path = file_system(folder)
        system.create_dir(path, recursive=True)
        self.out = system.open_output_stream(f"{path}/{self.name}", compression=None)
        self.size = 0

    def append(self, data: bytes) -> int:
        """Write ``data``; return where it begins."""
        at = self.size
        self.out.write(data)
        self.size += len(data)
        return at

    def close(self) -> None:
        self.out.close()


def store_index(index: DataFrame, folder: str, suffix: str) -> DataFrame:
    """Run the write behind ``index``, keep its rows in ``folder``/index and drop files no row names.

    ``folder`` is one that this write made for itself.
    """
    index.write.parquet(f"{folder}/index")
    stored = index.sparkSession.read.parquet(f"{folder}/index")
    named = {r[0] for r in stored.select("file").distinct().collect()}
    system, path = file_system(folder)
    for found in system.get_file_info(pafs.FileSelector(path, allow_not_found=True)):
        if found.base_name.endswith(suffix) and found.base_name not in named:
            system.delete_file(found.path)
    return stored


def read_records(index: DataFrame, folder: str, decode: Callable[[pa.Table, list[bytes]], pa.RecordBatch],
                 schema: str) -> DataFrame:
    """``decode(rows, records)`` over the records that ``index`` (``file, offset, length, ...``) selects.

    Rows are dealt by file and stretch of the file and sorted by offset, so each task reads
    forward, and neighbouring records come in one read.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        for batch in batches:
            rows = pa.table(batch)
            files, offsets, lengths = (rows.column(c).to_pylist() for c in ("file", "offset", "length"))
            first = 0
            while first < len(files):
                last, end = first + 1, offsets[first] + lengths[first]
                while (last < len(files) and files[last] == files[first] and offsets[last] - end <= GAP_BYTES
                       and offsets[last] + lengths[last] - offsets[first] <= READ_BYTES):
                    end = max(end, offsets[last] + lengths[last])
                    last += 1
                with system.open_input_file(f"{path}/{files[first]}") as source:
                    data = source.read_at(end - offsets[first], offsets[first])
                base = offsets[first]
                yield decode(rows.slice(first, last - first),
                             [data[o - base:o - base + n] for o, n in zip(offsets[first:last], lengths[first:last])])
                first = last

    block = F.floor(F.col("offset") / BLOCK_BYTES)
    dealt = index.repartition("file", block).sortWithinPartitions("file", "offset")
    return map_arrow(dealt, work, schema)
