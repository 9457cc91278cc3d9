"""Strict number parsing and exact rounding, with the same results whether or not ANSI mode is on."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitscope.functions.text import matches_fully

# Patterns for an integer, and for a number in decimal or scientific notation.
INTEGER_PATTERN = r"[+-]?\d++"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Guard digits kept beyond the requested precision. Anything smaller is treated as floating-point noise.
_GUARD_DECIMALS = 7


def parse_number(text: Column, dtype: str) -> Column:
    """Parse a string as ``int``, ``bigint`` or ``double``, returning null if it is malformed or does not fit the type.

    A plain cast would accept ``7d`` and ``0x1p3`` as doubles, and would raise and catch an exception per invalid value.
    """
    return F.when(
        matches_fully(text, DECIMAL_PATTERN if dtype == "double" else INTEGER_PATTERN),
        text.try_cast(dtype),
    )


def is_finite(column: Column) -> Column:
    """Return whether a number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(column.cast("double")) < math.inf


def all_finite(column_names: Iterable[str]) -> Column:
    """Return whether all of the given columns hold finite numbers."""
    return reduce(and_, (is_finite(F.col(name)) for name in column_names))


def nan_to_null(column: Column) -> Column:
    """Cast to double and replace NaN with null so that aggregates ignore it."""
    return F.nanvl(column.cast("double"), F.lit(None))


def stable_round(mean: Column, decimals: int) -> Column:
    """Round a mean of doubles half away from zero, regardless of summation order."""
    return F.round(F.round(mean, decimals + _GUARD_DECIMALS), decimals)


def widen_integer(integer: Column) -> Column:
    """Cast an integer to decimal so that products of row counts and sums neither overflow nor lose precision."""
    return integer.cast("decimal(38, 0)")


def rounded_ratio(numerator: Column, denominator: Column, decimals: int = 2) -> Column:
    """Divide an integer by a positive integer and round half away from zero.

    Rounding uses integer arithmetic, because floating-point error can put an exact tie just below the midpoint.
    """
    scale = 10**decimals
    quotient = F.call_function(
        "div",
        F.abs(widen_integer(numerator)) * (2 * scale) + denominator,
        widen_integer(denominator) * 2,
    )
    return F.when(numerator < 0, -quotient).otherwise(quotient) / scale
