"""Profile CSV exports before modelling: raw rows, rejected rows by reason, and the train/test split."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitscope.functions.text import truncate_label
from hitscope.jobs.printing import print_table
from hitscope.models.rows import (
    REJECTION_REASONS,
    first_rejection_reason,
    model_rows,
    with_duration_seconds,
)
from hitscope.models.splits import random_split
from hitscope.operators.materialize import (
    collect_to_local_df,
    materialize_with_metrics,
    create_local_df,
    workspace,
)
from hitscope.policy import FOCUS_GENRES
from hitscope.sources.csv_exports import DOUBLED_QUOTE, Load, load_exports

_RAW_PREVIEW_ROWS = 5
_TITLE_WIDTH = 30
_SIDES = ("train", "test")


@dataclass(frozen=True)
class Split:
    """The materialized model ``rows``, the training row count, and ``sizes`` as (genre, side, row count) tuples."""

    rows: DataFrame
    train_rows: int
    sizes: list[tuple[str, str, int]]


def run(
    spark: SparkSession,
    csv_path: str,
    escape: str = DOUBLED_QUOTE,
    genres: Sequence[str] = FOCUS_GENRES,
) -> DataFrame:
    """Print a profile of the exports at ``csv_path`` and return the row counts."""
    with workspace(spark):
        exports = load_exports(spark, csv_path, escape, genres)
        return report_intake_counts(exports, clean_and_split(exports, genres), genres)


def clean_and_split(exports: Load, genres: Sequence[str]) -> Split:
    """Materialize the model rows for ``genres`` with a random train/test ``side``, counting them in the same pass."""
    # Titles are only used for display, so truncate them to reduce the data shuffled by the split.
    model_df = model_rows(exports.listings, genres).withColumn(
        "track_name", truncate_label(F.col("track_name"), _TITLE_WIDTH)
    )
    metric_groups = {
        f"size_{index}": group
        for index, group in enumerate(product(dict.fromkeys(genres), _SIDES))
    }
    split_df, metrics = materialize_with_metrics(
        random_split(model_df),
        train_rows=F.count_if(F.col("side") == "train"),
        **{
            name: F.count_if((F.col("genre") == genre) & (F.col("side") == side))
            for name, (genre, side) in metric_groups.items()
        },
    )
    return Split(
        split_df,
        metrics["train_rows"],
        [(*group, metrics[name]) for name, group in metric_groups.items()],
    )


def report_intake_counts(
    exports: Load, split: Split, genres: Sequence[str]
) -> DataFrame:
    """Print the intake report and return the row counts per genre, followed by a total with scope ``all``."""
    listings = with_duration_seconds(
        exports.listings.filter(F.col("genre").isin(list(genres)))
    )
    counts_df = collect_to_local_df(
        _count_row_outcomes(listings, split, genres, exports.raw_rows)
    )
    print_table(exports.types, "Inferred schema")
    print_table(
        exports.fields.limit(_RAW_PREVIEW_ROWS),
        f"The first of {exports.raw_rows:,} raw rows",
    )
    rejection_columns = (f"{reason}_rows" for reason in REJECTION_REASONS)
    print_table(
        counts_df.select("scope", "genre_rows", *rejection_columns, "clean_rows"),
        "Rows per genre, and those dropped",
    )
    print_table(
        counts_df.select("scope", *counts_df.columns[-4:]), "Training and test rows"
    )
    return counts_df


def _count_row_outcomes(
    listings: DataFrame, split: Split, genres: Sequence[str], raw_row_count: int
) -> DataFrame:
    outcomes = [*REJECTION_REASONS, *_SIDES]
    rejected_df = listings.select(
        "genre", first_rejection_reason().alias("fate")
    ).dropna()
    outcome_counts = [
        *rejected_df.groupBy("genre", "fate").count().collect(),
        *split.sizes,
    ]
    scopes = [*((genre, [genre]) for genre in genres), ("all", genres)]
    rows = [
        (
            scope,
            *(
                sum(
                    count
                    for genre, row_outcome, count in outcome_counts
                    if row_outcome == outcome and genre in scope_genres
                )
                for outcome in outcomes
            ),
        )
        for scope, scope_genres in scopes
    ]

    def sum_columns(names: Sequence[str]) -> Column:
        return sum(map(F.col, names))

    schema = "scope string, " + ", ".join(f"{outcome} bigint" for outcome in outcomes)
    return create_local_df(listings.sparkSession, rows, schema).select(
        "scope",
        F.lit(raw_row_count).cast("bigint").alias("raw_rows"),
        sum_columns(outcomes).alias("genre_rows"),
        *(F.col(reason).alias(f"{reason}_rows") for reason in REJECTION_REASONS),
        sum_columns(_SIDES).alias("clean_rows"),
        *(F.col(side).alias(f"{side}_rows") for side in _SIDES),
        *(
            F.round(F.try_divide(100 * F.col(side), sum_columns(_SIDES)), 1).alias(
                f"{side}_percent"
            )
            for side in _SIDES
        ),
    )
