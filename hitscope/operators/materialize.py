"""Materialize DataFrames for reuse in ways that tolerate executor loss."""

import functools
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple
from weakref import WeakKeyDictionary, WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructField,
    StructType,
)

from hitscope.sources.files import (
    get_checkpoint_root,
    make_unique_path,
    create_scratch_dir,
    temporary_folder,
)

# Size limits for broadcasting a table or processing it in a single task. The row limit is configurable per session.
MAX_BROADCAST_ROWS_KEY = "spark.hitscope.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 100_000
SMALL_BYTES = 32 * 2**20


class TableSize(NamedTuple):
    """A table's row count and the size of its values in bytes."""

    rows: int
    bytes: int


_sizes: WeakKeyDictionary[DataFrame, TableSize] = WeakKeyDictionary()
_in_memory: WeakSet[DataFrame] = WeakSet()
_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new path for intermediate data, scoped to the current workspace or, without one, the application."""
    return make_unique_path(_workspace.get() or create_scratch_dir(spark, label), label)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared scratch space and read it back.

    Unlike a checkpoint, Parquet allows column pruning and row group skipping in later scans.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and compute the named aggregates in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


def materialize_with_size(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and record its size for ``get_table_size`` and ``is_broadcastable``.

    No rows are collected. A small table is coalesced to one partition to avoid downstream shuffles.
    """
    if rows in _sizes:
        return rows
    row_bytes = sum(map(_value_bytes, rows.schema), F.lit(0).cast("long"))
    materialized_df, metrics = materialize_with_metrics(
        rows, count=F.count("*"), bytes=F.sum(row_bytes)
    )
    size = TableSize(metrics["count"], metrics["bytes"] or 0)
    if fits_broadcast_limits(rows.sparkSession, size):
        materialized_df = materialized_df.coalesce(1)
    _sizes[materialized_df] = size
    return materialized_df


def get_table_size(materialized_df: DataFrame) -> TableSize:
    """Return the recorded size of a DataFrame from ``materialize_with_size`` or ``create_local_df``."""
    return _sizes[materialized_df]


def is_broadcastable(materialized_df: DataFrame) -> bool:
    """Return whether a DataFrame from ``materialize_with_size`` or ``create_local_df`` fits the broadcast limits."""
    return fits_broadcast_limits(
        materialized_df.sparkSession, get_table_size(materialized_df)
    )


def fits_broadcast_limits(spark: SparkSession, size: TableSize) -> bool:
    """Return whether ``size`` is within the row and byte limits for a broadcast."""
    return (
        size.rows
        <= int(spark.conf.get(MAX_BROADCAST_ROWS_KEY, str(DEFAULT_MAX_BROADCAST_ROWS)))
        and size.bytes <= SMALL_BYTES
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it fits the broadcast limits."""
    materialized_df = materialize_with_size(rows)
    return (
        F.broadcast(materialized_df)
        if is_broadcastable(materialized_df)
        else materialized_df
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage with a reliable checkpoint, which preserves partitioning."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a temporary workspace whose materialized tables are deleted on exit.

    Yields a function that materializes a result outside the workspace, so that it stays readable afterwards.
    """
    parent_workspace = _workspace.get()

    def persist_result(result: DataFrame) -> DataFrame:
        with _use_workspace(parent_workspace):
            return result if result in _in_memory else materialize(result)

    with temporary_folder(spark, "work") as folder, _use_workspace(folder):
        yield persist_result


def in_workspace(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to materialize its result and clean up its intermediate tables."""

    @functools.wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        with workspace(rows.sparkSession) as persist_result:
            return persist_result(operator(rows, *args, **kwargs))

    return wrapper


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small JVM-local DataFrame from Python rows. Reading it requires no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return _build_local_df(spark, table, struct_type)


def collect_to_local_df(rows: DataFrame) -> DataFrame:
    """Collect the rows into a JVM-local DataFrame. The caller must check their size first."""
    return _build_local_df(rows.sparkSession, rows.toArrow(), rows.schema)


def _build_local_df(
    spark: SparkSession, table: pa.Table, schema: StructType
) -> DataFrame:
    local_df = spark.createDataFrame(table, schema).coalesce(1)
    _sizes[local_df] = TableSize(table.num_rows, table.nbytes)
    _in_memory.add(local_df)
    return local_df


@contextmanager
def _use_workspace(folder: str | None) -> Iterator[None]:
    token = _workspace.set(folder)
    try:
        yield
    finally:
        _workspace.reset(token)


def _value_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, (StringType, BinaryType)
    ):
        return 8
    value = F.col("`" + field.name.replace("`", "``") + "`")
    return F.coalesce(F.octet_length(value.cast("string")), F.lit(0))
