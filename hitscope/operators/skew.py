"""Skew detection: identify hot keys that have too many rows for a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitscope.operators.joins import get_shuffle_partitions

_BUCKETS_PER_REDUCER = 16


def is_hot_key(df: DataFrame, key: str) -> Column:
    """Return a predicate matching keys larger than half an average shuffle partition, with a few false positives.

    Scans the key column once. Rows are counted per hash bucket, so the shuffle is negligible and fewer than two bucket
    IDs per partition are collected. The predicate is never null and has the same value for all rows of a key.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    bucket = F.pmod(F.xxhash64(key), F.lit(num_partitions * _BUCKETS_PER_REDUCER))
    bucket_counts = df.groupBy(bucket.alias("bucket")).count()
    load_ratio = (
        F.col("count") / F.sum("count").over(Window.partitionBy()) * num_partitions
    )
    hot_buckets = bucket_counts.select("bucket", load_ratio.alias("shares")).filter(
        "shares > 0.5"
    )
    return bucket.isin([row.bucket for row in hot_buckets.collect()])
