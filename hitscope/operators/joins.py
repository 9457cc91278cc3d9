"""Joins for large tables with skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitscope.operators.materialize import (
    is_broadcastable,
    materialize_with_size,
    get_table_size,
)

NUM_SALTS = 64
BLOCK_ITEMS = 2048
SIEVE_WORDS = 2**20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add the columns of ``lookup`` to ``facts`` with a null-safe ``inner`` or ``left`` join.

    The lookup is materialized once, and broadcast if it fits the broadcast limits. Otherwise each join key is salted
    across ``NUM_SALTS`` reducers.
    """
    lookup = materialize_with_size(lookup)
    if is_broadcastable(lookup):
        lookup = F.broadcast(lookup)
    else:
        facts, lookup = _add_salt(facts, lookup, F.lit(NUM_SALTS))
        keys = [*keys, "_salt"]
    return null_safe_join(facts, lookup, keys, how).drop("_salt")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an ``inner`` or ``left`` join in which null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def skew_aware_join(
    facts: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    count: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``groups``, which has one row per key. ``count`` names the column with each group's size.

    Only hot keys, with more rows than the average shuffle partition, are salted, each in proportion to its size. There
    are fewer hot keys than partitions, which bounds the broadcast. Finding them takes two extra scans of the counts, so
    ``groups`` should be materialized, unless the counts come from a materialized ``sizes`` table.
    """
    sizes = groups if sizes is None else sizes
    skew_ratio = (
        F.col(count)
        / sizes.agg(F.sum(count)).scalar()
        * get_shuffle_partitions(facts.sparkSession)
    )
    hot_keys = sizes.select(
        F.xxhash64(*keys).alias("_code"), F.ceil(skew_ratio).alias("_salts")
    ).filter("_salts > 1")
    hot_keys = F.broadcast(
        hot_keys.repartition(1).groupBy("_code").agg(F.max("_salts").alias("_salts"))
    )
    sides = [
        side.join(hot_keys, F.xxhash64(*keys) == F.col("_code"), "left")
        for side in (facts, groups)
    ]
    facts, groups = (
        side.drop("_code", "_salts")
        for side in _add_salt(*sides, F.coalesce("_salts", F.lit(1)))
    )
    return facts.join(groups, [*keys, "_salt"], how).drop("_salt")


def bloom_prefilter(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose keys are not in the materialized ``keys_df``, without a shuffle or false negatives.

    Apply this before a join to avoid shuffling wide rows that cannot match. The Bloom filter sets three bits of one
    word per key. At most ``SIEVE_WORDS`` words are broadcast, so false positives are common above ten million keys.
    """
    return rows.join(*_build_bloom_filter(keys_df, keys), "semi")


def anti_join(
    rows: DataFrame, excluded_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a wide table whose keys are not in ``excluded_df``.

    The excluded keys are broadcast if they fit the broadcast limits. Otherwise the table is scanned twice, and only
    the rows that match a Bloom filter of those keys are shuffled.
    """
    excluded_df = materialize_with_size(excluded_df.select(*keys))
    if is_broadcastable(excluded_df):
        return rows.join(F.broadcast(excluded_df), list(keys), "anti")
    bloom = _build_bloom_filter(excluded_df, keys)
    return (
        rows.join(*bloom, "semi")
        .join(excluded_df, list(keys), "anti")
        .unionByName(rows.join(*bloom, "anti"))
    )


def bloom_bits(key_hash: Column, word_count: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and three-bit mask for a 64-bit hash. The low 18 bits determine the mask."""
    positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    first, second, third = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return F.pmod(F.shiftright(key_hash, 18), F.lit(word_count)), first.bitwiseOR(
        second
    ).bitwiseOR(third)


def attach_array_column(
    rows: DataFrame, items: DataFrame, name: str
) -> tuple[DataFrame, int]:
    """Attach a small table, such as the labels of a chart axis, to every row as an array of structs in column ``name``.

    The items are counted first. Up to ``BLOCK_ITEMS`` items form one array and no row is duplicated. Larger tables are
    split into blocks of about that size, with each row repeated per block. Returns the DataFrame and the block count.
    """
    items = materialize_with_size(items)
    items_array = F.collect_list(F.struct(*items.columns)).alias(name)
    block_count = math.ceil(get_table_size(items).rows / BLOCK_ITEMS)
    if block_count <= 1:
        return rows.withColumn(name, items.agg(items_array).scalar()), 1
    blocks = items.groupBy(
        F.pmod(F.hash(*items.columns), F.lit(block_count)).alias("_block")
    ).agg(items_array)
    rows = rows.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1)))
    )
    return lookup_join(rows, blocks, ["_block"]).drop("_block"), block_count


def _build_bloom_filter(
    keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    """Return the Bloom filter as a broadcast table of words, and the join condition that tests possible membership."""
    word_index, mask = bloom_bits(
        F.xxhash64(*keys), min(keys_df.count() // 4 + 1, SIEVE_WORDS)
    )
    words_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return F.broadcast(words_df), [
        word_index == F.col("_word"),
        F.col("_bits").bitwiseAND(mask) == mask,
    ]


def _add_salt(
    facts: DataFrame, lookup: DataFrame, num_salts: Column
) -> tuple[DataFrame, DataFrame]:
    """Salt ``facts`` by partition id and replicate ``lookup`` once per salt.

    Using the partition id spreads out even identical rows and keeps the salts stable across task retries.
    """
    return (
        facts.withColumn("_salt", F.pmod(F.spark_partition_id(), num_salts)),
        lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )
