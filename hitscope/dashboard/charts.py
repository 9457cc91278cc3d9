"""Select a chart type for a query result based on its column types and first rows."""

from pyspark.sql import DataFrame

from hitscope.dashboard import feeds
from hitscope.dashboard.panels import POSITION_COLUMN, StoredResult

# Size limits that keep a chart readable: 2-12 by 2-8 heatmap cells, and 2-6 bars per group.
_HEATMAP_ROWS = range(2, 13)
_HEATMAP_COLUMNS = range(2, 9)
_BAR_SERIES = range(2, 7)


def choose_chart(result: StoredResult, keep_empty_cells: bool = False) -> str:
    """Return the most detailed chart type that fits, falling back to ``table``, or ``none`` for an empty result.

    Heatmap dimensions come from rows with non-null labels and value. With ``keep_empty_cells``, every non-null label
    counts towards its axis, which keeps a fixed report's layout stable when a value is missing.
    """
    if not result.head:
        return "none"
    if not result.numbers:
        return "table"
    if not result.categories:
        return "column_means"
    if _fits_heatmap(result, keep_empty_cells):
        return "heatmap"
    fits_grouped_bars = (
        len(result.numbers) in _BAR_SERIES and len(result.head) <= feeds.MAX_BARS
    )
    return "grouped_bars" if fits_grouped_bars else "ranked_bars"


def chart_data(
    result: StoredResult, chart_type: str, keep_empty_cells: bool = False
) -> DataFrame:
    """Build chart data from the result's first rows, using the last numeric column as the primary metric."""
    head_df = result.head_table
    match chart_type:
        case "heatmap":
            return feeds.heatmap_cells(
                head_df, *result.categories[:2], result.numbers[-1], keep_empty_cells
            )
        case "grouped_bars":
            return feeds.grouped_bars(
                head_df, result.categories[0], result.numbers, [POSITION_COLUMN]
            )
        case "ranked_bars":
            return feeds.ranked_bars(head_df, result.categories[0], result.numbers[-1])
        case "column_means":
            return feeds.column_means(head_df.drop(POSITION_COLUMN))
    return head_df.drop(POSITION_COLUMN)


def _fits_heatmap(result: StoredResult, keep_empty_cells: bool) -> bool:
    axes = result.categories[:2]
    if len(axes) < 2:
        return False
    required_cols = [] if keep_empty_cells else [*axes, result.numbers[-1]]
    rows = [
        row
        for row in result.head
        if all(row[name] is not None for name in required_cols)
    ]
    row_count, column_count = (
        len({row[axis] for row in rows} - {None}) for axis in axes
    )
    return row_count in _HEATMAP_ROWS and column_count in _HEATMAP_COLUMNS
