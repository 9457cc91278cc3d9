"""Dashboard panels, each holding the stored result or the error of one query."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField

from hitscope.dashboard.feeds import PREVIEW_ROWS, numeric_columns
from hitscope.operators.materialize import create_local_df

# Column that preserves the query's row order in a stored result.
POSITION_COLUMN = "_position"


@dataclass(frozen=True)
class StoredResult:
    """A query result stored in full at ``path``. Only ``head``, its first rows as doubles and strings, is in memory."""

    path: str
    row_count: int
    columns: list[str]
    numbers: list[str]
    head: list[Row]
    head_table: DataFrame

    @property
    def categories(self) -> list[str]:
        return [name for name in self.columns if name not in self.numbers]


@dataclass(frozen=True)
class Panel:
    title: str
    result: StoredResult | None = None
    error: str | None = None

    @property
    def status(self) -> str:
        return "error" if self.result is None else "ok"


def run_panel_query(title: str, query: Callable[[], DataFrame], path: str) -> Panel:
    """Run a query and write its result to a new ``path``. Exceptions are caught and recorded as the panel's error."""
    try:
        return Panel(title, result=_write_result(query(), path))
    except Exception as exc:
        return Panel(title, error=describe_failure(exc))


def describe_failure(exc: Exception) -> str:
    """Return the exception type and first message line, without the plan or stack trace that Spark appends."""
    first_line = str(exc).strip().partition("\n")[0]
    return f"{type(exc).__name__}: {first_line}"


def _write_result(df: DataFrame, path: str) -> StoredResult:
    """Write the result to Parquet, forcing full evaluation. A count would prune columns and miss their errors."""
    spark = df.sparkSession
    df = df.toDF(*_sanitize_column_names(df.columns))
    indexed_df = df.select(
        *map(_to_storable_column, df.schema),
        F.monotonically_increasing_id().alias(POSITION_COLUMN),
    )
    indexed_df.write.parquet(path)
    stored_df = spark.read.schema(indexed_df.schema).parquet(path)

    numeric_cols = numeric_columns(df)
    display_cols = [
        F.col(name).cast("double" if name in numeric_cols else "string")
        for name in df.columns
    ]
    head_df = (
        stored_df.orderBy(POSITION_COLUMN)
        .limit(PREVIEW_ROWS)
        .select(*display_cols, POSITION_COLUMN)
    )
    head = head_df.collect()
    row_count = len(head) if len(head) < PREVIEW_ROWS else stored_df.count()
    return StoredResult(
        path,
        row_count,
        df.columns,
        numeric_cols,
        head,
        create_local_df(spark, head, head_df.schema),
    )


def _sanitize_column_names(names: Sequence[str]) -> list[str]:
    """Convert duplicate or expression column names to unique identifiers: ``count(1)`` becomes ``count_1``."""
    sanitized: dict[str, str] = {}
    for name in names:
        name = re.sub(r"\W+", "_", name).strip("_") or "column"
        while name.lower() in sanitized:
            name += "_"
        sanitized[name.lower()] = name
    return list(sanitized.values())


def _to_storable_column(field: StructField) -> Column:
    return (
        F.col(field.name)
        if isinstance(field.dataType, AtomicType)
        else F.col(field.name).cast("string")
    )
