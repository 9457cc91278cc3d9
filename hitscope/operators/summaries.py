"""Grouped statistics: single-pass aggregation of multiple measures, and exact percentiles from histograms.

Percentiles use the nearest-rank method: percentile k of n values has rank ceil(k * n / 100), with no interpolation.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitscope.operators.joins import lookup_join
from hitscope.operators.materialize import materialize, materialize_with_size

PERCENTILES = (50, 75, 90)

# Continuous values are first counted in log-scale buckets about 0.25% wide, starting at the smallest positive double.
_BUCKETS_PER_DOUBLING = 256
_MIN_EXPONENT = -1075
_BUCKETS_PER_RANGE = 4096


def aggregate_per_measure(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    **aggregations: Callable[[Column], Column],
) -> DataFrame:
    """Return one row per group and measure (named in ``feature``), with a column for each of the ``aggregations``.

    All measures are aggregated in wide format, and only the aggregated rows are unpivoted.
    """
    summaries = [
        F.struct(
            F.lit(measure).alias("feature"),
            *(
                agg_fn(F.col(measure)).alias(name)
                for name, agg_fn in aggregations.items()
            ),
        )
        for measure in measures
    ]
    return (
        df.groupBy(*keys)
        .agg(F.array(*summaries).alias("_summaries"))
        .select(*keys, F.inline("_summaries"))
    )


def histogram(df: DataFrame, keys: Sequence[str], score_col: str) -> DataFrame:
    """Return the ``row_count`` per group and non-null score."""
    return (
        df.filter(F.col(score_col).isNotNull())
        .groupBy(*keys, score_col)
        .agg(F.count("*").alias("row_count"))
    )


def with_percentiles(
    bins: DataFrame,
    keys: Sequence[str],
    score_col: str,
    percents: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Add the group's percentile columns (``p50`` etc.) to each histogram row.

    The window covers a group's distinct scores rather than its raw rows, which suits low-cardinality scores.
    """
    percentiles = {
        f"p{percent}": _percentile(score_col, percent).over(Window.partitionBy(*keys))
        for percent in percents
    }
    return (
        _with_cumulative_counts(bins, keys, score_col)
        .withColumns(percentiles)
        .drop("_so_far", "_total")
    )


def continuous_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int] = PERCENTILES,
    rank_error: float = 0.0,
) -> DataFrame:
    """Compute ``value_count`` and percentiles per group for a high-cardinality column, which must not contain NaN.

    Each percentile is an input value whose rank is within ``rank_error * value_count`` of the target rank. A histogram
    locates the bucket containing that rank. Only that bucket's rows are kept and re-bucketed, until its minimum or
    maximum is within tolerance. Only each group's bucket counts are sorted, never the values themselves.
    ``percentile_approx`` is avoided because a single task would have to merge a large sketch from every partition.
    """
    df = df.select(*keys, F.col(value_col).alias("_value")).dropna(subset="_value")
    df = df.withColumns(
        {"_below": F.lit(0).cast("long"), "_band": _log_bucket(F.col("_value"))}
    )
    buckets = _bucket_stats(df, keys).withColumn(
        "value_count", F.sum("_size").over(Window.partitionBy(*keys))
    )
    rank_offset = F.col("_start")
    max_rank = F.col("_start") + F.col("_size")
    low = F.col("_low")
    high = F.col("_high")
    rank = F.call_function(
        "div", F.col("value_count") * F.col("_percent") + 99, F.lit(100)
    )
    tolerance = F.floor(F.col("value_count") * rank_error)
    percentile_value = F.when(
        (low == high) | (rank - rank_offset - 1 <= tolerance), low
    ).when(max_rank - rank <= tolerance, high)

    iteration_results = []
    while True:
        target_buckets = buckets.withColumn(
            "_percent", F.explode(F.lit(list(percents)))
        ).filter((rank_offset < rank) & (rank <= max_rank))
        iteration_results.append(
            materialize_with_size(
                target_buckets.withColumn("_answer", percentile_value)
            )
        )
        unresolved = (
            iteration_results[-1]
            .filter("_answer is null")
            .drop("_percent", "_answer", "_size")
            .distinct()
        )
        if unresolved.isEmpty():
            break
        sub_bucket = F.floor(
            (F.col("_value") - low) / (high - low) * _BUCKETS_PER_RANGE
        ).cast("double")
        df = lookup_join(df.drop("value_count"), unresolved, [*keys, "_below", "_band"])
        df = materialize(
            df.select(
                *keys,
                "value_count",
                "_value",
                rank_offset.alias("_below"),
                sub_bucket.alias("_band"),
            )
        )
        buckets = _bucket_stats(df, [*keys, "value_count"])

    # Keep percentiles monotonic: if a higher percentile has a smaller estimate, it is also valid for the lower one.
    percentile_exprs = (
        F.min(F.when(F.col("_percent") >= percent, F.col("_answer"))).alias(
            f"p{percent}"
        )
        for percent in percents
    )
    return (
        reduce(DataFrame.unionByName, iteration_results)
        .groupBy(*keys, "value_count")
        .agg(*percentile_exprs)
    )


def _bucket_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each bucket's count, min and max, plus ``_start``, the number of preceding values in its group."""
    buckets = df.groupBy(*keys, "_below", "_band").agg(
        F.count("*").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*keys, "_below").orderBy("_band")
    )
    return buckets.withColumn(
        "_start", F.col("_below") + cumulative_count - F.col("_size")
    )


def _with_cumulative_counts(
    bins: DataFrame, keys: Sequence[str], score_col: str
) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    return bins.withColumns(
        {
            "_so_far": F.sum("row_count").over(group_window.orderBy(score_col)),
            "_total": F.sum("row_count").over(group_window),
        }
    )


def _percentile(score_col: str, percent: int) -> Column:
    return F.min(
        F.when(F.col("_so_far") * 100 >= F.col("_total") * percent, F.col(score_col))
    )


def _log_bucket(value: Column) -> Column:
    """Return a log-scale bucket index that is non-decreasing in ``value``, for any sign or scale."""
    log_magnitude = F.zeroifnull(F.log2(F.abs(value)) - _MIN_EXPONENT)
    return F.signum(value) * F.rint(log_magnitude * _BUCKETS_PER_DOUBLING)
