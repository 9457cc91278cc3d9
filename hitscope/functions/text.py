"""String predicates and label formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_text(column: Column | str) -> Column:
    """Return whether a value is non-empty after trimming spaces. Tabs and non-breaking spaces count as text."""
    return F.trim(column) != ""


def matches_fully(column: Column | str, pattern: str) -> Column:
    """Return whether the entire value matches a regular expression."""
    return F.rlike(column, F.lit(rf"\A(?:{pattern})\z"))


def truncate_label(column: Column, max_length: int) -> Column:
    """Limit a label to ``max_length`` characters, ending it with ``...`` if it is truncated."""
    return F.when(
        F.length(column) > max_length,
        F.concat(F.substring(column, 1, max_length - 3), F.lit("...")),
    ).otherwise(column)
