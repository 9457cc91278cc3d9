"""Deduplicate by key using an aggregation instead of a window.

Partial aggregation runs before the shuffle, so a hot key with a third of the table (typically a null id) reaches its
reducer as one row per task. The same functions work on streams, where they keep one row of state per key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def min_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """Return the ``columns`` of the first row per key, ordered by those columns: ascending, nulls first, NaN last.

    Null keys are grouped like any other value. ``count_col`` names an extra column with the row count of each key.
    """
    return _select_row_per_key(F.min, df, keys, columns, count_col)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the ``columns`` of the last row per key, ordered by those columns."""
    return _select_row_per_key(F.max, df, keys, columns, None)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream in update mode, emitting each row only in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. Instead, rows are tagged with the batch
    timestamp, which is stable on replay, and a row is new as long as all of its timestamps are equal.
    """
    grouped = stream.withColumn("_stamp", F.current_timestamp()).groupBy(
        *stream.columns
    )
    return (
        grouped.agg((F.min("_stamp") == F.max("_stamp")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def _select_row_per_key(
    agg_func: Callable[[str], Column],
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    count_col: str | None,
) -> DataFrame:
    count_cols = [count_col] if count_col else []
    return (
        df.select(*keys, F.struct(*columns).alias("_row"))
        .groupBy(*keys)
        .agg(
            agg_func("_row").alias("_row"),
            *(F.count("*").alias(name) for name in count_cols)
        )
        .select(*keys, "_row.*", *count_cols)
    )
