"""Modelling job that trains two popularity models on CSV exports and evaluates them on held-out rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hitscope.jobs.intake import clean_and_split, report_intake_counts
from hitscope.jobs.printing import print_table
from hitscope.models import evaluation
from hitscope.models.regressors import (
    TOP_FEATURES,
    PopularityModel,
    both_regressors,
    train_all,
)
from hitscope.models.rows import label_summary
from hitscope.models.splits import get_train_test
from hitscope.operators.concurrency import run_concurrently
from hitscope.operators.materialize import materialize, workspace
from hitscope.policy import FOCUS_GENRES
from hitscope.sources.csv_exports import DOUBLED_QUOTE, Load, load_exports
from hitscope.sources.files import make_unique_path

_SAMPLE_PREDICTIONS = 10
_COUNT_COLUMNS = ("raw_rows", "genre_rows", "clean_rows", "train_rows")


@dataclass(frozen=True)
class ModelReport:
    """The trained models, a ``summary`` with one row per model, and their chart data."""

    models: dict[str, PopularityModel]
    summary: DataFrame
    actual_vs_predicted: DataFrame
    top_features: DataFrame


def run(
    spark: SparkSession,
    csv_path: str,
    output: str,
    escape: str = DOUBLED_QUOTE,
    genres: Sequence[str] = FOCUS_GENRES,
) -> ModelReport:
    """Train and evaluate on the exports at ``csv_path``, print the results and save chart data under ``output``.

    If the training or test set is empty, the summary contains row counts and null metrics.
    """
    with workspace(spark):
        return run_on_loaded_exports(
            load_exports(spark, csv_path, escape, genres), output, genres
        )


def run_on_loaded_exports(
    load: Load, output: str, genres: Sequence[str] = FOCUS_GENRES
) -> ModelReport:
    """Run the job on already loaded exports. The report's DataFrames read from the saved chart data."""
    spark = load.listings.sparkSession
    split = clean_and_split(load, genres)
    train_df, test_df = get_train_test(split.rows)

    def profile_input() -> Row:
        counts_df = report_intake_counts(load, split, genres)
        print_table(
            label_summary(split.rows).orderBy("scope"), "Popularity of the clean rows"
        )
        return counts_df.collect()[-1]

    fit_models = partial(
        train_all, train_df, both_regressors(), row_count=split.train_rows
    )
    total_counts, models = run_concurrently(spark, [profile_input, fit_models])
    predictions_df = materialize(
        evaluation.predict_all(test_df, models).select(
            "genre", "track_name", "popularity", *models
        )
    )
    count_columns = [
        F.lit(total_counts[name]).cast("bigint").alias(name) for name in _COUNT_COLUMNS
    ]
    chart_dfs = {
        "metrics": evaluation.compute_metrics(predictions_df, models).select(
            "model", *count_columns, "test_rows", *evaluation.METRICS
        ),
        "actual_vs_predicted": evaluation.actual_vs_predicted(predictions_df, models),
        "top_features": models["boosted"]
        .importances(spark)
        .filter(F.col("place") <= TOP_FEATURES),
    }
    folder = make_unique_path(output, "model-charts")
    saved_dfs = run_concurrently(
        spark,
        (
            partial(_write_and_reload, df, f"{folder}/{name}")
            for name, df in chart_dfs.items()
        ),
    )
    report = ModelReport(models, *saved_dfs)
    print_table(report.summary, "Errors on the test rows")
    print_table(
        predictions_df.drop("linear").limit(_SAMPLE_PREDICTIONS),
        "Sample predictions of the boosted model",
    )
    print(f"Chart data: {folder}")
    return report


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.json(path)
    return rows.sparkSession.read.json(path, rows.schema)
