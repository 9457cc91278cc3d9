"""Distributed window functions over a global ordering, for keys that may be too large for a single task.

Rows are range-partitioned by the sort order. Each partition evaluates the window locally, then applies the carry-over
from earlier partitions, read from a table with one row per partition. To work per key, put the key first in the order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitscope.operators.materialize import materialize

Order = Sequence[Column | str]
RANGE_PARTITION_COLUMN = "_slice"


def with_range_partition_id(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition the rows and add the partition ID. Boundaries are sampled, so materialize before reuse."""
    return rows.repartitionByRange(*order).withColumn(
        RANGE_PARTITION_COLUMN, F.spark_partition_id()
    )


def with_previous_non_null(
    rows: DataFrame, order: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the last non-null ``value`` preceding each row in ascending ``order``."""
    partitioned = materialize(with_range_partition_id(rows, order))
    last_values = partitioned.groupBy(RANGE_PARTITION_COLUMN).agg(
        F.max_by(value, F.when(value.isNotNull(), F.struct(*order))).alias("_end")
    )
    carry_over = last_values.select(
        RANGE_PARTITION_COLUMN,
        F.last("_end", ignorenulls=True)
        .over(_preceding_rows_frame(Window.orderBy(RANGE_PARTITION_COLUMN)))
        .alias("_carry"),
    )
    local_previous = F.last(value, ignorenulls=True).over(
        _preceding_rows_frame(
            Window.partitionBy(RANGE_PARTITION_COLUMN).orderBy(*order)
        )
    )
    joined = partitioned.withColumn(output_col, local_previous).join(
        F.broadcast(carry_over), RANGE_PARTITION_COLUMN
    )
    return joined.select(
        *rows.columns, F.coalesce(output_col, "_carry").alias(output_col)
    )


def with_running_sums(
    rows: DataFrame, order: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add a running sum, including the current row, for each named amount. Amounts must be non-null."""
    partitioned = materialize(with_range_partition_id(rows, order))
    totals = partitioned.groupBy(RANGE_PARTITION_COLUMN).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = totals.select(
        RANGE_PARTITION_COLUMN,
        *(
            (
                F.sum(name).over(Window.orderBy(RANGE_PARTITION_COLUMN)) - F.col(name)
            ).alias(f"_carry_{name}")
            for name in amounts
        ),
    )
    running_window = (
        Window.partitionBy(RANGE_PARTITION_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = [
        (F.sum(amount).over(running_window) + F.col(f"_carry_{name}")).alias(name)
        for name, amount in amounts.items()
    ]
    return partitioned.join(F.broadcast(offsets), RANGE_PARTITION_COLUMN).select(
        *rows.columns, *sums
    )


def _preceding_rows_frame(window):
    return window.rowsBetween(Window.unboundedPreceding, -1)
