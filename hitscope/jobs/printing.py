"""Print DataFrames of any size. Unless a limit is given, all rows are streamed one partition at a time."""

from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows per page. Column widths are computed and the header is repeated for each page.
PAGE_ROWS = 1000


def print_table(
    rows: DataFrame, title: str | None = None, limit: int | None = None
) -> None:
    """Print all rows in order, or the first ``limit`` rows with a notice if the output is truncated."""
    if title is not None:
        print(f"\n== {title} ==")
    string_df = rows.select(
        *(F.coalesce(rows[name].cast("string"), F.lit("NULL")) for name in rows.columns)
    )
    row_iter = (
        string_df.toLocalIterator()
        if limit is None
        else iter(string_df.take(limit + 1))
    )
    limited_rows = islice(row_iter, limit)
    _print_page(rows.columns, list(islice(limited_rows, PAGE_ROWS)))
    while page := list(islice(limited_rows, PAGE_ROWS)):
        _print_page(rows.columns, page)
    if next(row_iter, None) is not None:
        print(f"These are the first {limit} rows.")


def _print_page(header: list[str], rows: list[tuple[str, ...]]) -> None:
    widths = [max(map(len, column)) for column in zip(header, *rows)]
    separator = f"+{'+'.join('-' * width for width in widths)}+"
    header_line, *row_lines = (
        f"|{'|'.join(map(str.ljust, row, widths))}|" for row in (header, *rows)
    )
    print(separator, header_line, separator, *row_lines, separator, sep="\n")
