"""Folders of extracted entries stored as JSON records, and queued entry messages.

An entry is ``{"url", "text", "outLinks": [string], "imageLinks": [{"document_url",
"alt_text", "image_url", "nearby_text"}]}``. Readers use a fixed schema (never inference) and
treat null and empty lists alike.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.functions.matching import slices
from weft.operators.extract import ENTRY_TYPE


def append_entries(entries: DataFrame, folder: str) -> None:
    """Append entries as JSON records (one object per line); null fields are written too."""
    (entries.select("url", "text", "outLinks", "imageLinks")
     .write.mode("append").option("ignoreNullFields", "false").json(folder))


IMAGE_LIST = "array<struct<document_url:string,alt_text:string,image_url:string,nearby_text:string>>"


def normalise_lists(df: DataFrame) -> DataFrame:
    """Null ``outLinks`` and ``imageLinks`` become empty lists."""
    return df.withColumn("outLinks", F.coalesce("outLinks", F.array().cast("array<string>"))).withColumn(
        "imageLinks", F.coalesce("imageLinks", F.array().cast(IMAGE_LIST))
    )


def read_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Entries read back with the fixed schema; null lists become empty lists."""
    return normalise_lists(spark.read.schema(ENTRY_TYPE).json(folder))


MESSAGE_TYPE = T.StructType([T.StructField("valid", T.BooleanType()), *ENTRY_TYPE])
IMAGE_FIELDS = ENTRY_TYPE["imageLinks"].dataType.elementType.names
INVALID = (False, None, None, None, None)


def _sendable(text: str) -> str:
    """``text`` with halves of surrogate pairs, which JSON can escape but UTF-8 can't hold, as ``?``."""
    return text.encode("utf-8", "replace").decode()


def _reject(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _decode(payload: str | None) -> tuple:
    try:
        # Numbers are never used; as floats they may have any number of digits.
        message = json.loads(payload or "", parse_int=float, parse_constant=_reject)
    except (ValueError, RecursionError):
        return INVALID
    if not isinstance(message, dict) or not message.get("url"):
        return INVALID
    texts = [message["url"], "" if message.get("text") is None else message["text"]]
    links, images = ([] if message.get(name) is None else message[name] for name in ("outLinks", "imageLinks"))
    if not (isinstance(links, list) and isinstance(images, list) and all(isinstance(image, dict) for image in images)):
        return INVALID
    images = [["" if image.get(name) is None else image[name] for name in IMAGE_FIELDS] for image in images]
    if not all(isinstance(text, str) for text in chain(texts, links, *images)):
        return INVALID
    return (True, *map(_sendable, texts), list(map(_sendable, links)),
            [dict(zip(IMAGE_FIELDS, map(_sendable, image))) for image in images])


#: Messages of about so many characters are decoded together: decoded ones take many times their length.
_CHARACTERS = 4 << 20


@F.pandas_udf(MESSAGE_TYPE)
def decode_payload(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Decode queued JSON messages into a struct ``valid, url, text, outLinks, imageLinks``.

    Valid messages are JSON objects whose ``url`` is a non-empty string, ``text`` a string
    (absent or null reads as ''), ``outLinks`` a list of strings and ``imageLinks`` a list of
    objects with string fields (absent or null lists read as empty, absent image fields as '').
    Other keys may hold anything, also repeated. Anything else is invalid and decodes to nulls.
    Messages may be of any length.
    """
    for payloads in batches:
        for part in slices(payloads.str.len().fillna(0).to_numpy(), _CHARACTERS):
            yield pd.DataFrame(list(map(_decode, payloads[part])), columns=MESSAGE_TYPE.names)


def entries_read(queue: DataFrame, keep_payload: bool = False) -> DataFrame:
    """One row per distinct ``msg_id`` (replays count once): ``msg_id, enqueued_at, valid,
    url, text, outLinks, imageLinks`` (and ``payload`` when asked); invalid messages carry
    nulls."""
    distinct = queue.dropDuplicates(["msg_id"])
    extra = ["payload"] if keep_payload else []
    return distinct.select("msg_id", "enqueued_at", *extra, decode_payload(F.col("payload")).alias("e")).select(
        "msg_id", "enqueued_at", "e.valid", "e.url", "e.text", "e.outLinks", "e.imageLinks", *extra
    )


def store_decoded(queue: DataFrame, folder: str) -> DataFrame:
    """The rows of ``entries_read``, decoded once and stored in the new folder's table ``decoded``.

    Messages that do not decode are also written to its table ``quarantine`` as ``msg_id, payload``.
    """
    rows = entries_read(queue, keep_payload=True)
    rows.withColumn("payload", F.when(~F.col("valid"), F.col("payload"))).write.parquet(f"{folder}/decoded")
    decoded = queue.sparkSession.read.parquet(f"{folder}/decoded")
    decoded.where(~F.col("valid")).select("msg_id", "payload").write.parquet(f"{folder}/quarantine")
    return decoded.drop("payload")
