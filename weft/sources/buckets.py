"""Tables filed by a hash of a key, so that a lookup reads only the buckets its keys fall in.

Each bucket is a partition folder. Which buckets a set of keys needs is a list no longer than the
number of buckets, so the driver can hold it and Spark prunes all other folders before reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets of a store unless told otherwise. For large stores take about as many as files of 128 MB.
BUCKETS = 32


def bucket_of(key: str | Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def with_bucket(df: DataFrame, key: str | Column, buckets: int) -> DataFrame:
    """``df`` with its ``bucket``, and the rows of one bucket together so that each is written as one file."""
    return df.withColumn("bucket", bucket_of(key, buckets)).repartition("bucket")


def needed_buckets(keys: DataFrame, buckets: int) -> list[int]:
    """The buckets that the values of a one-column table fall in."""
    return sorted(r[0] for r in keys.select(bucket_of(F.col(keys.columns[0]), buckets)).distinct().collect())
