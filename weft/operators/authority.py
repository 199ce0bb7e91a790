"""Authority of pages by the links that point to them (PageRank)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.session import stable


def link_authority(edges: DataFrame, folder: str, damping: float = 0.85, precision: float = 5e-4) -> DataFrame:
    """``url, in_links, out_links, authority`` of every page of distinct edges ``src, dst``.

    A page passes ``damping`` of its authority on in equal shares over its links; the rest, and all
    that pages without links would pass on, is spread over all pages. What is spread is the same
    for every page, so authority is proportional to ``1 + damping * shares received``: each page starts with 1
    and passes on what it received in the step before. Once no page receives more than ``precision``
    in a step, all later steps together add less than that share to any page. Steps are
    written to the new ``folder`` and added up at the end.
    """
    spark = edges.sparkSession
    ends = edges.select(F.col("src").alias("url"), F.lit(0).alias("in"), F.lit(1).alias("out")).unionByName(
        edges.select(F.col("dst").alias("url"), F.lit(1).alias("in"), F.lit(0).alias("out")))
    pages = stable(ends.groupBy("url").agg(F.sum("in").alias("in_links"), F.sum("out").alias("out_links")).withColumn(
        "page", F.monotonically_increasing_id()))
    # Every step moves all links, so they are numbers, gathered by the page they are on.
    sources = pages.select(F.col("url").alias("src"), F.col("page").alias("from"), "out_links")
    targets = pages.select(F.col("url").alias("dst"), F.col("page").alias("to"))
    links = stable(edges.join(targets, "dst").join(sources, "src").groupBy("from").agg(
        F.collect_list("to").alias("to"), (F.lit(damping) / F.first("out_links")).alias("share")))
    received, steps, most = links.select(F.explode("to").alias("page"), F.col("share").alias("gain")), 0, 1.0
    while most > precision:
        received.groupBy("page").agg(F.sum("gain").alias("gain")).write.parquet(f"{folder}/step={steps}")
        last = spark.read.parquet(f"{folder}/step={steps}")
        most = last.agg(F.coalesce(F.max("gain"), F.lit(0.0))).first()[0]
        received = links.join(last.withColumnRenamed("page", "from"), "from").select(
            F.explode("to").alias("page"), (F.col("share") * F.col("gain")).alias("gain"))
        steps += 1
    gains = spark.read.parquet(folder).groupBy("page").agg(F.sum("gain").alias("gain"))
    weighed = stable(pages.join(gains, "page", "left").withColumn("weight", 1 + F.coalesce("gain", F.lit(0.0))))
    total = weighed.agg(F.sum("weight").alias("total"))  # one row
    return weighed.crossJoin(F.broadcast(total)).select(
        "url", "in_links", "out_links", (F.col("weight") / F.col("total")).alias("authority"))
