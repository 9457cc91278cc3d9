"""Select and prepare the rows used to train and test the popularity models."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitscope.functions.numbers import all_finite
from hitscope.functions.text import has_text
from hitscope.operators.materialize import create_local_df
from hitscope.policy import FOCUS_GENRES
from hitscope.schema import CATEGORICAL_COLUMNS

# The numeric features in the order of the model's input vector.
MEASURES = (
    "danceability",
    "energy",
    "loudness",
    "tempo",
    "speechiness",
    "valence",
    "duration_s",
    "acousticness",
    "liveness",
    "instrumentalness",
)

# Reasons for rejecting a listing of a modelled genre, in the order they are checked.
REJECTION_REASONS = ("no_label", "bad_measure", "blank_category")


def with_duration_seconds(df: DataFrame) -> DataFrame:
    """Add ``duration_s`` if the column is not already present."""
    return (
        df
        if "duration_s" in df.columns
        else df.withColumn("duration_s", F.col("duration_ms") / 1000)
    )


def model_rows(listings: DataFrame, genres: Sequence[str] = FOCUS_GENRES) -> DataFrame:
    """Select listings in ``genres`` with a label, finite numeric features and no blank category, keeping duplicates."""
    valid_df = with_duration_seconds(listings).filter(
        reduce(and_, _validity_conditions(), F.col("genre").isin(list(genres)))
    )
    return valid_df.select(
        "genre", "track_id", "track_name", "popularity", *MEASURES, *CATEGORICAL_COLUMNS
    )


def first_rejection_reason() -> Column:
    """Return the first of the ``REJECTION_REASONS`` that applies to a listing, or null. Requires ``duration_s``."""
    return F.coalesce(
        *(
            F.when(~is_valid.eqNullSafe(True), reason)
            for reason, is_valid in zip(REJECTION_REASONS, _validity_conditions())
        )
    )


def label_summary(df: DataFrame) -> DataFrame:
    """Return the count, mean, standard deviation and range of popularity per genre and overall (``scope`` "all")."""
    summary_df = df.rollup("genre").agg(
        F.when(F.grouping("genre") == 1, "all")
        .otherwise(F.col("genre"))
        .alias("scope"),
        F.count("*").alias("row_count"),
        F.avg("popularity").alias("mean_popularity"),
        F.stddev_samp("popularity").alias("stddev_popularity"),
        F.min("popularity").alias("min_popularity"),
        F.max("popularity").alias("max_popularity"),
    )
    # A rollup of an empty DataFrame has no grand total row.
    total_df = create_local_df(df.sparkSession, [("all",)], "scope string")
    return (
        summary_df.drop("genre")
        .join(total_df, "scope", "full")
        .fillna({"row_count": 0})
    )


def with_z_scores(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Add ``z_`` columns with z-scores based on the sample standard deviation; 0 for constant columns."""

    def column_stats(name: str) -> Column:
        stddev = F.when(F.max(name) > F.min(name), F.stddev_samp(name))
        return F.struct(F.avg(name).alias("mean"), stddev.alias("deviation")).alias(
            name
        )

    def z_score(name: str) -> Column:
        stats = F.col("_scales")[name]
        return F.zeroifnull(
            F.try_divide(F.col(name) - stats["mean"], stats["deviation"])
        )

    with_stats_df = df.withColumn(
        "_scales", df.agg(F.struct(*map(column_stats, columns))).scalar()
    )
    return with_stats_df.select(
        *df.columns, *(z_score(name).alias(f"z_{name}") for name in columns)
    )


def _validity_conditions() -> list[Column]:
    return [
        F.col("popularity").isNotNull(),
        all_finite(MEASURES),
        reduce(and_, map(has_text, CATEGORICAL_COLUMNS)),
    ]
