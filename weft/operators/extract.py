"""Page extraction as a partition-parallel Spark job.

Pages are parsed once each inside ``mapInPandas``, which returns texts and attributes as written;
trimming, joining and link resolution are column expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.functions.html import read_page
from weft.functions.text import UNICODE_SPACES
from weft.functions.urls import host, resolve_links, url_parts

IMAGE_TYPE = T.StructType([
    T.StructField("document_url", T.StringType()),
    T.StructField("alt_text", T.StringType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("nearby_text", T.StringType()),
])
ENTRY_TYPE = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("outLinks", T.ArrayType(T.StringType())),
    T.StructField("imageLinks", T.ArrayType(IMAGE_TYPE)),
])


# What parsing finds in a page, before texts are joined and links resolved.
FOUND_TYPE = T.StructType([
    T.StructField("texts", T.ArrayType(T.StringType())),
    T.StructField("hrefs", T.ArrayType(T.StringType())),
    T.StructField("images", T.ArrayType(T.StructType([
        T.StructField("src", T.StringType()), T.StructField("alt", T.StringType()), T.StructField("around", T.IntegerType()),
    ]))),
    T.StructField("surroundings", T.ArrayType(T.ArrayType(T.StringType()))),
])


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        found = pd.DataFrame([read_page(html) for html in pages["html"]], index=pages.index, columns=FOUND_TYPE.names)
        yield pages.drop(columns="html").join(found)


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(UNICODE_SPACES))


def _joined(texts: Column) -> Column:
    """Trimmed texts that are not empty, with a space between them."""
    return F.array_join(F.filter(F.transform(texts, _trimmed), lambda text: text != ""), " ")


def spread(df: DataFrame) -> DataFrame:
    """Deal pages evenly over tasks: parsing costs far more than moving them, and files differ in size."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def page_entries(pages: DataFrame, key: str | None = "fetch_id") -> DataFrame:
    """One entry per page row: ``[key,] url, text, outLinks, imageLinks``; null or empty HTML
    gives empty text and empty lists. ``pages`` holds ``url``, ``html`` and the key column."""
    keys = [key] if key else []
    rows = pages.select(*keys, "url", "html")
    row_fields = rows.schema.fields[:-1]
    found = spread(rows).mapInPandas(_parse_batches, T.StructType([*row_fields, *FOUND_TYPE])).select(
        *keys, "url", "hrefs", "images", url_parts(F.coalesce("url", F.lit(""))).alias("page"),
        _joined(F.col("texts")).alias("text"), F.transform("surroundings", _joined).alias("surroundings"))

    hrefs = F.filter(F.transform("hrefs", _trimmed), lambda href: ~href.isin("", "#"))
    sources = F.transform("images", lambda image: F.nullif(_trimmed(image["src"]), F.lit("")))
    images = F.zip_with("images", resolve_links(sources, F.col("page")), lambda image, link: F.struct(
        host(F.col("page")).alias("document_url"), _trimmed(image["alt"]).alias("alt_text"), link.alias("image_url"),
        F.get("surroundings", image["around"]).alias("nearby_text")))
    return found.select(
        *keys, "url", F.when(F.col("text") == "", "").otherwise(F.concat("text", F.lit(" "))).alias("text"),
        F.filter(resolve_links(hrefs, F.col("page")), lambda link: link.isNotNull()).alias("outLinks"),
        F.filter(images, lambda image: image["image_url"].isNotNull()).alias("imageLinks"))


def page_text(entries: DataFrame, key: str = "fetch_id") -> DataFrame:
    return entries.select(key, "url", "text")


def page_links(entries: DataFrame, key: str = "fetch_id") -> DataFrame:
    """``key, url, ordinal, link``: kept links in document order, 0-based."""
    return entries.select(key, "url", F.posexplode("outLinks").alias("ordinal", "link")).select(
        key, "url", F.col("ordinal").cast("int").alias("ordinal"), "link"
    )


def page_images(entries: DataFrame, key: str = "fetch_id") -> DataFrame:
    """``key, url, ordinal, image_url, document_url, alt_text, nearby_text``."""
    return entries.select(key, "url", F.posexplode("imageLinks").alias("ordinal", "img")).select(
        key, "url", F.col("ordinal").cast("int").alias("ordinal"),
        "img.image_url", "img.document_url", "img.alt_text", "img.nearby_text",
    )


def latest_fetches(fetches: DataFrame) -> DataFrame:
    """``url, fetch_id`` of the most recent fetch per URL (greatest ``fetched_at``, then greatest
    ``fetch_id``), from these columns alone."""
    return fetches.groupBy("url").agg(F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id"))


def latest_versions(fetches: DataFrame) -> DataFrame:
    """The rows of ``latest_fetches``; pages join their ids once and never pass an aggregation."""
    return fetches.join(latest_fetches(fetches).select("fetch_id"), "fetch_id", "left_semi").select(*fetches.columns)
