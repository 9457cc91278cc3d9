"""Prepare the data for each chart type from a DataFrame of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from hitscope.functions.numbers import nan_to_null
from hitscope.functions.text import truncate_label
from hitscope.operators.joins import attach_array_column, lookup_join
from hitscope.operators.materialize import materialize_with_size
from hitscope.operators.ranking import Order, top_n_rows
from hitscope.operators.summaries import aggregate_per_measure

# Panel display limits: bars per chart, characters per bar label, and rows and decimal places in a preview table.
MAX_BARS = 12
LABEL_WIDTH = 22
PREVIEW_ROWS = 20
PREVIEW_DECIMALS = 4


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric and boolean columns. Charts treat all other columns as categorical."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (NumericType, BooleanType))
    ]


def heatmap_cells(
    df: DataFrame,
    y_col: str,
    x_col: str,
    value_col: str,
    keep_empty_cells: bool = False,
) -> DataFrame:
    """Return the ``row_count`` and mean ``value`` of every ``row_label`` and ``column_label`` pair, 0 if empty.

    Axis labels come from rows with non-null labels and value. With ``keep_empty_cells``, all non-null labels are used.
    """
    labels = ["row_label", "column_label"]
    non_null_df = df.filter(
        F.col(y_col).isNotNull()
        & F.col(x_col).isNotNull()
        & F.col(value_col).isNotNull()
    )
    cells = materialize_with_size(
        non_null_df.select(y_col, x_col, F.col(value_col).cast("double"))
        .toDF(*labels, "value")
        .groupBy(*labels)
        .agg(F.count("*").alias("row_count"), F.avg("value").alias("value"))
    )
    labels_df = df.select(y_col, x_col).toDF(*labels) if keep_empty_cells else cells
    grid, _ = attach_array_column(
        *(labels_df.select(label).dropna().distinct() for label in labels), "axis"
    )
    joined = lookup_join(
        grid.select("row_label", F.inline("axis")), cells, labels, "left"
    )
    return joined.withColumns(
        {name: F.zeroifnull(name) for name in ("row_count", "value")}
    )


def grouped_bars(
    df: DataFrame,
    label_col: str,
    series: Sequence[str],
    order_by: Order,
    limit: int = MAX_BARS,
) -> DataFrame:
    """Unpivot the first rows to one bar per ``series`` column: ``place``, ``label``, ``series`` and ``value``."""
    bars = (
        F.struct(F.lit(name).alias("series"), F.col(name).cast("double").alias("value"))
        for name in series
    )
    groups = top_n_rows(df, order_by, limit, "_place")
    return groups.select(
        F.col("_place").alias("place"),
        F.col(label_col).alias("label"),
        F.inline(F.array(*bars)),
    )


def ranked_bars(
    df: DataFrame, name_col: str, value_col: str, limit: int = MAX_BARS
) -> DataFrame:
    """Return the top rows by value, with ``place``, the full ``name``, a truncated ``label`` and ``value``."""
    top_rows = top_n_rows(
        df.select(name_col, value_col).toDF("name", "value"),
        [F.desc("value"), "name"],
        limit,
    )
    return top_rows.select(
        "place",
        "name",
        truncate_label(F.col("name"), LABEL_WIDTH).alias("label"),
        "value",
    )


def column_means(df: DataFrame) -> DataFrame:
    """Return the mean of each numeric column, ranked in ascending order. Nulls and NaNs are ignored."""
    numeric_cols = numeric_columns(df)
    means = aggregate_per_measure(
        df,
        [],
        numeric_cols,
        value_count=lambda value: F.count(nan_to_null(value)),
        mean_value=lambda value: F.avg(nan_to_null(value)),
    )
    ranked = top_n_rows(
        means, [F.asc_nulls_last("mean_value"), "feature"], len(numeric_cols)
    )
    return ranked.select(
        F.col("feature").alias("column_name"), "place", "value_count", "mean_value"
    )


def preview(df: DataFrame, order_by: Order, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first rows with their ``place``, casting numeric columns to double and rounding them for display."""
    rounded_cols = {
        name: F.round(F.col(name).cast("double"), PREVIEW_DECIMALS)
        for name in numeric_columns(df)
    }
    return top_n_rows(df, order_by, limit).withColumns(rounded_cols)
