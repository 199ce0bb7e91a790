"""Web archives (WARC 1.1): written with repeated payloads stored once, indexed, read by byte range.

Every record is a gzip member of its own, so any reader of ``.warc.gz`` files can read the
archives, and one record can be fetched without what lies before it. The index names, for each
record, the file, offset and length, the URL and the payload's digest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.batches import map_arrow
from weft.llm.files import NewFile, read_records, store_index

INDEX_SCHEMA = "file string, offset long, length long, page_id long, url string, payload_digest string, record_type string"
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload binary")
_ID = "<urn:page:{}>"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC tools write it after ``sha1:``."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, captured: str, payload: bytes, size: int, digest: str,
           refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit that points to the same payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n").encode()
    body = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {_ID.format('' if page_id is None else page_id)}", f"WARC-Date: {captured}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.translate({13: "%0D", 10: "%0A"}))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_ID.format(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of ``RECORD_SCHEMA`` from one compressed record; raises when a payload is damaged."""
    data = gzip.decompress(data)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    number = lambda name: int(fields[name][10:-1]) if fields.get(name, "")[10:-1] else None
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": kind,
            "refers_to": number("WARC-Refers-To"), "payload_bytes": size, "payload_digest": digest,
            "payload": payload if kind == "response" else None}


def write_archives(pages: DataFrame, folder: str, captured: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id, url, html``); return the stored index.

    Of pages whose payloads are equal and have ``min_revisit_bytes`` bytes or more, the one with
    the smallest id is a response and the others revisit it. A null ``html`` is an empty payload.
    A page without an id is archived without one and always a response; so are all rows that share
    the smallest id. ``folder`` must be new; ``captured`` is the WARC-Date of the records. Other
    columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    large = F.octet_length("payload") >= min_revisit_bytes
    first = (rows.where(large).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("digest", "first"))
    rows = rows.join(first, "digest", "left").select(
        "page_id", "url", "digest", "payload", F.when(large & (F.col("page_id") > F.col("first")), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = None
        for batch in batches:
            archive = archive or NewFile(folder, "pages", ".warc.gz")
            out = []
            for page_id, url, digest, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                digest = base64.b32encode(digest).decode()
                packer = zlib.compressobj(3, zlib.DEFLATED, 31)
                data = packer.compress(record(page_id, url, captured, payload, len(payload), digest, refers_to))
                data += packer.flush()
                out.append((archive.name, archive.append(data), len(data), page_id, url, digest,
                            "response" if refers_to is None else "revisit"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.string(), pa.int64(), pa.int64(), pa.int64(),
                                                            pa.string(), pa.string(), pa.string()))],
                names=[f.split()[0] for f in INDEX_SCHEMA.split(", ")]) if out else pa.RecordBatch.from_pylist(
                [], schema=_arrow(INDEX_SCHEMA))
        if archive:
            archive.close()

    return store_index(map_arrow(rows, write, INDEX_SCHEMA), folder, ".warc.gz")


def read_archives(selected: DataFrame, folder: str) -> DataFrame:
    """The records that the index rows ``selected`` name, as ``RECORD_SCHEMA``.

    A revisit has no payload of its own; its size and digest are those of the payload it repeats.
    """
    def decode(rows: pa.Table, records: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([parse_record(r) for r in records], schema=_arrow(RECORD_SCHEMA))

    return read_records(selected, folder, decode, RECORD_SCHEMA)


def _arrow(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in schema.split(", "))])
