"""Token ids on disk: each document compressed by itself with a dictionary all documents share.

Short documents compress poorly alone. A zstandard dictionary trained on serialized id arrays
gives each the context it lacks, and any document can still be read without its neighbours: the
index says where it lies. Folder layout:

* ``tokens-*.zst``: zstandard frames one after the other; each holds one document's ids as
  little-endian unsigned integers of ``id_bytes`` bytes;
* ``dictionary-<hash>``: the dictionary, named by the first 16 digits of its SHA-256. Every
  index row repeats the hash, and reading fails when the dictionary does not match;
* ``index``: Parquet rows ``file, offset, length, part, doc_id, place, n_tokens, dictionary``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weft.llm.batches import map_arrow
from weft.llm.files import NewFile, file_system, read_records, store_index
from weft.llm.tokenizing import load_tokenizer

DICTIONARY_BYTES = 64 << 10
#: Documents the dictionary is trained on, at most.
TRAINING_DOCUMENTS = 1500

_INDEX = {"file": pa.string(), "offset": pa.int64(), "length": pa.int64(), "part": pa.int32(), "doc_id": pa.int64(),
          "place": pa.int64(), "n_tokens": pa.int64(), "dictionary": pa.string()}
_INDEX_SCHEMA = ("file string, offset long, length long, part int, doc_id long, place long, n_tokens long, "
                 "dictionary string")


def train_dictionary(arrays: list[bytes]) -> bytes:
    """A dictionary from serialized id arrays, or an empty one when they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays, level=3).as_bytes()
    except zstandard.ZstdError:
        return b""


def _with_dictionary(kind: type, dictionary: bytes, **options):
    return kind(dict_data=zstandard.ZstdCompressionDict(dictionary), **options) if dictionary else kind(**options)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every document of ``docs`` (``doc_id, text``), append ``end_id``, store; return the index.

    Documents are written in ascending ``doc_id`` order: file after file by ``part``, and in each
    by ``place``, the count of ids before the document in its file. Null ids come first, rows with
    equal ids lie in text order, a null text is empty. Other columns are ignored. ``folder`` must
    be new. ``tokenizer`` is the path of a tokenizer file that every worker can read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    encoder = load_tokenizer(tokenizer)
    id_type = "<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    sample = [r.text for r in docs.select("text").limit(TRAINING_DOCUMENTS).collect()]
    dictionary = train_dictionary([ids.astype(id_type).tobytes() for ids in encoder.encode(sample)])
    name = hashlib.sha256(dictionary).hexdigest()[:16]
    system, path = file_system(folder)
    system.create_dir(path, recursive=True)
    with system.open_output_stream(f"{path}/dictionary-{name}") as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(tokenizer).encode
        packer = _with_dictionary(zstandard.ZstdCompressor, dictionary, level=3)
        store, place = None, 0
        for batch in batches:
            store = store or NewFile(folder, "tokens", ".zst")
            part, rows = TaskContext.get().partitionId(), []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist())):
                data = packer.compress(np.append(ids, end_id).astype(id_type).tobytes())
                rows.append((store.name, store.append(data), len(data), part, doc_id, place, len(ids) + 1, name))
                place += len(ids) + 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _INDEX.values())],
                                                 names=list(_INDEX))
        if store:
            store.close()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return store_index(map_arrow(ordered, write, _INDEX_SCHEMA), folder, ".zst")


def with_starts(index: DataFrame) -> DataFrame:
    """``index`` with ``start``: the ids of all documents before each, over all files."""
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row for each file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return index.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("place")).drop("before")


def read_tokens(selected: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of the documents that index rows (with ``start``) select.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included.
    """
    def decode(rows: pa.Table, records: list[bytes]) -> pa.RecordBatch:
        names = set(rows.column("dictionary").to_pylist())
        if len(names) != 1:
            raise ValueError("one folder has one dictionary")
        unpack = _reader(folder, names.pop()).decompress
        ids = []
        for data, count in zip(records, rows.column("n_tokens").to_pylist()):
            plain = unpack(data)
            ids.append(np.frombuffer(plain, f"<u{len(plain) // count}").astype("<u4").tobytes())
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id").combine_chunks(), rows.column("start").combine_chunks(), pa.array(ids, pa.binary())],
            names=["doc_id", "start", "ids"])

    return read_records(selected, folder, decode, "doc_id long, start long, ids binary")


_READERS: dict[tuple[str, str], zstandard.ZstdDecompressor] = {}


def _reader(folder: str, name: str) -> zstandard.ZstdDecompressor:
    if (folder, name) not in _READERS:
        system, path = file_system(folder)
        with system.open_input_file(f"{path}/dictionary-{name}") as source:
            dictionary = source.read()
        if hashlib.sha256(dictionary).hexdigest()[:16] != name:
            raise ValueError(f"dictionary-{name} was changed")
        _READERS[folder, name] = _with_dictionary(zstandard.ZstdDecompressor, dictionary)
    return _READERS[folder, name]
