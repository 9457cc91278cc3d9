"""Tests for the column expression helpers."""

import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from hitscope.functions.audio import mood_name, mood_order, profile_distance
from hitscope.functions.numbers import (
    is_finite,
    parse_number,
    rounded_ratio,
    stable_round,
)
from hitscope.functions.text import has_text, truncate_label
from hitscope.operators.materialize import create_local_df


def evaluate_column(spark, column, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0] for row in create_local_df(spark, rows, schema).select(column).collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "int",
            {"57": 57, "+5": 5, "007": 7, "-2147483648": -(2**31)},
            ["57.5", "5.", "1e3", "2147483648", "٣"],
        ),
        ("bigint", {"2147483648": 2**31}, ["9223372036854775808"]),
        (
            "double",
            {"4.38e-05": 4.38e-05, ".5": 0.5, "5.": 5.0, "-3": -3.0},
            ["7d", "1f", "0x1p3", "1e", ".", "9,5"],
        ),
    ],
)
def test_parse_number_accepts_only_plain_numeric_literals(
    spark, settings, ansi, kind, readable, unreadable
):
    settings("spark.sql.ansi.enabled", ansi)
    cases = {
        **readable,
        **dict.fromkeys([*unreadable, "n/a", "120 bpm", "-", "", None]),
    }
    assert evaluate_column(
        spark, parse_number(F.col("text"), kind), "text string", cases
    ) == list(cases.values())


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    cases = [
        (201, 200),
        (-201, 200),
        (1, 3),
        (0, 7),
        (-1, 1000),
        (1005 * 10**15, 10**18),
        (2**63 - 1, 2**62),
    ]
    cases += [(numerator, 8) for numerator in range(-20, 20)]
    expected = [
        math.copysign(math.floor(abs(Fraction(a, b)) * 100 + Fraction(1, 2)), a) / 100
        for a, b in cases
    ]
    assert (
        evaluate_column(
            spark, rounded_ratio(F.col("a"), F.col("b")), "a bigint, b bigint", cases
        )
        == expected
    )


def test_stable_round_ignores_floating_point_error(spark):
    cases = {
        0.6851499999999999: 0.6852,
        0.6851500000000001: 0.6852,
        -0.6851499999999999: -0.6852,
        0.68514999: 0.6851,
    }
    assert evaluate_column(
        spark, stable_round(F.col("x"), 4), "x double", cases
    ) == list(cases.values())


def test_nan_and_infinities_are_not_finite(spark):
    values = [0.0, -1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate_column(spark, is_finite(F.col("x")), "x double", values) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_has_text_treats_only_spaces_as_blank(spark):
    cases = {
        "": False,
        "  ": False,
        "\t": True,
        "\N{NO-BREAK SPACE}": True,
        " a ": True,
        None: None,
    }
    assert evaluate_column(spark, has_text("text"), "text string", cases) == list(
        cases.values()
    )


def test_labels_are_truncated_by_code_point(spark):
    cases = {"🎶" * 6: "🎶" * 6, "🎶" * 7: "🎶🎶🎶...", "": "", None: None}
    assert evaluate_column(
        spark, truncate_label(F.col("text"), 6), "text string", cases
    ) == list(cases.values())


def test_mood_threshold_is_inclusive_at_one_half(spark):
    cases = {
        (0.5, 0.5): "HAPPY-ENERGETIC",
        (0.5, 0.499): "DARK-ENERGETIC",
        (0.499, math.nan): "CHILL-HAPPY",
        (0.0, 0.0): "SAD-CHILL",
        (None, 0.9): None,
    }
    assert evaluate_column(
        spark, mood_name(mood_order()), "energy double, valence double", cases
    ) == list(cases.values())


def test_profile_distance_is_relative_and_null_for_zero_or_null_mean(spark):
    profile = F.struct(F.col("mean").alias("tempo"), F.lit(-10.0).alias("loudness"))
    cases = [
        (130.0, -14.0, 100.0),
        (130.0, -14.0, 0.0),
        (130.0, -14.0, None),
        (None, -14.0, 100.0),
    ]
    schema = "tempo double, loudness double, mean double"
    distances = evaluate_column(
        spark, profile_distance(profile, ["tempo", "loudness"]), schema, cases
    )
    assert distances == [pytest.approx(0.5), None, None, None]
