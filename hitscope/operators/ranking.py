"""Top-N selection and row numbering. Every ``order`` should end with a tie-breaker to keep results deterministic."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitscope.operators.joins import null_safe_join, get_shuffle_partitions
from hitscope.operators.materialize import (
    TableSize,
    collect_to_local_df,
    is_broadcastable,
    materialize,
    fits_broadcast_limits,
    materialize_with_size,
    get_table_size,
)
from hitscope.operators.slices import (
    RANGE_PARTITION_COLUMN,
    Order,
    with_range_partition_id,
)


def top_n_per_group(
    df: DataFrame, group_col: str, order: Order, limit: int | None, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows per group (all rows if ``None``), numbered from 1 in ``rank_col``.

    Spark pushes small limits below the shuffle, so even a skewed group sends its reducer only ``limit`` rows per task.
    Above Spark's window group limit threshold, rows are numbered without shuffling a large group to a single task.
    """
    if limit is not None and limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
        )
    else:
        ranked = number_summary_rows(df, order, rank_col, within=[group_col]).select(
            *df.columns, rank_col
        )
    return ranked if limit is None else ranked.filter(F.col(rank_col) <= limit)


def top_n_rows(
    df: DataFrame, order: Order, limit: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``limit`` rows with a leading 1-based row number. Each task keeps at most ``limit`` rows."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*")
    )


def number_summary_rows(
    summary: DataFrame, order: Order, rank_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Prepend a row number, computed in one task if the input is small enough to broadcast and distributed otherwise."""
    summary = materialize_with_size(summary)
    if is_broadcastable(summary):
        row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
        return collect_to_local_df(summary.select(row_number.alias(rank_col), "*"))
    return number_rows(summary, order, {rank_col: within}).select(
        F.col(rank_col).cast("int"), *summary.columns
    )


def number_rows(
    df: DataFrame,
    order: Order,
    groupings: Mapping[str, Sequence[str]],
    in_runs: bool = False,
) -> DataFrame:
    """Add a 1-based row number per grouping to a table of any size, with a single shuffle.

    ``groupings`` maps each output column to its grouping keys; an empty key list numbers the whole table. Rows are
    range-partitioned by ``order`` and numbered within each partition. A running sum of the partition sizes then gives
    each partition's offset, so no task has to hold an entire group.

    The offsets for all groupings form one narrow table, which is broadcast if it fits the broadcast limits, counting
    one row per partition. Otherwise a regular join is used; the join key includes the partition ID, so it needs no salt.

    Use ``in_runs`` for a materialized table whose ``order`` is two columns: a run ID, such as a file, and a consecutive
    position within that run. A run must not span groups. Runs then replace the range partitions, avoiding the sort.
    """
    if in_runs:
        run_id, position = (df[column] for column in order)
        partitioned = df.withColumns(
            {RANGE_PARTITION_COLUMN: run_id, **dict.fromkeys(groupings, position)}
        )
    else:
        partitioned = with_range_partition_id(df, order)
        for name, group_keys in groupings.items():
            partitioned = partitioned.sortWithinPartitions(
                *group_keys, *order
            ).withColumn(name, F.monotonically_increasing_id())
        partitioned = materialize(partitioned)

    join_keys = [
        *dict.fromkeys(
            column for group_keys in groupings.values() for column in group_keys
        ),
        RANGE_PARTITION_COLUMN,
    ]
    partition_stats = partitioned.groupBy(*join_keys).agg(
        F.count("*").alias("_size"), *(F.max(name).alias(name) for name in groupings)
    )
    offset_exprs = [
        (
            F.sum("_size").over(
                Window.partitionBy(*group_keys).orderBy(RANGE_PARTITION_COLUMN)
            )
            - F.max(name).over(Window.partitionBy(*group_keys, RANGE_PARTITION_COLUMN))
        ).alias(f"_shift_{name}")
        for name, group_keys in groupings.items()
    ]
    offsets = materialize_with_size(partition_stats.select(*join_keys, *offset_exprs))
    can_broadcast = fits_broadcast_limits(
        df.sparkSession,
        TableSize(
            get_shuffle_partitions(df.sparkSession), get_table_size(offsets).bytes
        ),
    )
    numbered = null_safe_join(
        partitioned, F.broadcast(offsets) if can_broadcast else offsets, join_keys
    )
    return numbered.select(
        *df.columns,
        *((F.col(name) + F.col(f"_shift_{name}")).alias(name) for name in groupings),
    )
