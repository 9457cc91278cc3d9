"""Model evaluation. Metrics for all models are computed in a single pass over the test set."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitscope.models.regressors import PopularityModel, both_regressors, train_all
from hitscope.models.splits import get_train_test
from hitscope.operators.joins import lookup_join
from hitscope.operators.materialize import materialize_with_size, create_local_df
from hitscope.operators.summaries import aggregate_per_measure

METRICS = ("rmse", "mae", "r2")


def predict_all(df: DataFrame, models: Mapping[str, PopularityModel]) -> DataFrame:
    """Add one prediction column per model, named after the model."""
    for name, model in models.items():
        df = model.predict(df, name)
    return df


def compute_metrics(
    predictions_df: DataFrame, prediction_cols: Iterable[str]
) -> DataFrame:
    """Compute RMSE, MAE and R-squared for each prediction column. R-squared is null if popularity is constant."""
    actual = F.col("popularity")
    variance = F.when(F.max(actual) > F.min(actual), F.var_pop(actual))
    return aggregate_per_measure(
        predictions_df,
        [],
        list(prediction_cols),
        test_rows=lambda _: F.count("*"),
        rmse=_rmse,
        mae=lambda prediction: F.avg(F.abs(prediction - actual)),
        r2=lambda prediction: 1 - F.avg((prediction - actual) ** 2) / variance,
    ).withColumnRenamed("feature", "model")


def actual_vs_predicted(
    predictions_df: DataFrame, prediction_cols: Iterable[str]
) -> DataFrame:
    """Aggregate each model's predictions by actual popularity, for a compact scatter plot covering all rows."""
    summary_df = aggregate_per_measure(
        predictions_df,
        ["popularity"],
        list(prediction_cols),
        row_count=lambda _: F.count("*"),
        min_prediction=F.min,
        # Clamp the mean: floating-point error can put the mean of identical predictions just outside their range.
        mean_prediction=lambda values: F.least(
            F.greatest(F.avg(values), F.min(values)), F.max(values)
        ),
        max_prediction=F.max,
        rmse=_rmse,
    )
    return summary_df.select(
        F.col("feature").alias("model"), *summary_df.drop("feature").columns
    )


def downsample_predictions(summary_df: DataFrame, max_points: int) -> DataFrame:
    """Bin ``actual_vs_predicted`` output into at most ``max_points`` rows per model, covering every test row."""
    actual = F.col("popularity").cast("long")
    weight = F.col("row_count")
    min_actual, actual_range = (
        summary_df.agg(expr).scalar()
        for expr in (F.min(actual), F.max(actual) - F.min(actual) + 1)
    )
    binned = summary_df.withColumn(
        "point", F.floor((actual - min_actual) * max_points / actual_range)
    ).groupBy("model", "point")
    return binned.agg(
        F.min("popularity").alias("popularity"),
        F.sum(weight).alias("row_count"),
        F.min("min_prediction").alias("min_prediction"),
        (F.sum(weight * F.col("mean_prediction")) / F.sum(weight)).alias(
            "mean_prediction"
        ),
        F.max("max_prediction").alias("max_prediction"),
    ).drop("point")


def baseline_metrics(split_df: DataFrame) -> DataFrame:
    """Run ``compute_metrics`` on two baselines: the overall training mean and the per-genre training mean."""
    train_df, test_df = get_train_test(split_df)
    totals = materialize_with_size(
        train_df.groupBy("genre").agg(
            F.sum("popularity").alias("total"), F.count("*").alias("n")
        )
    )
    genre_means = totals.select(
        "genre", (F.col("total") / F.col("n")).alias("genre_mean")
    )
    predictions_df = (
        lookup_join(test_df, genre_means, ["genre"], "left")
        .withColumn("overall_mean", totals.agg(F.sum("total") / F.sum("n")).scalar())
        .withColumn("genre_mean", F.coalesce("genre_mean", "overall_mean"))
    )
    return compute_metrics(predictions_df, ["overall_mean", "genre_mean"])


def compare_models(split_df: DataFrame) -> DataFrame:
    """Fit both regressors on the training set and evaluate on the test set. Return one row per model and metric."""
    train_df, test_df = get_train_test(split_df)
    models = train_all(train_df, both_regressors())
    scores = compute_metrics(predict_all(test_df, models), models).unpivot(
        ["model", "test_rows"], METRICS, "metric", "score"
    )
    train_rows = train_df.agg(F.count("*")).scalar()
    return scores.select(
        "model", "metric", "score", train_rows.alias("train_rows"), "test_rows"
    )


def error_curve(model: PopularityModel, split_df: DataFrame) -> DataFrame:
    """Compute training and test RMSE after each boosting iteration, with one evaluation pass over each set."""
    num_trees = model.regressor.getNumTrees if model.is_trained else 0
    row_counts, curves = [], []
    for subset_df in get_train_test(split_df):
        row_counts.append(subset_df.count())
        encoded_df = model.encoder.transform(subset_df).withColumnRenamed(
            "popularity", "label"
        )
        errors = (
            model.regressor.evaluateEachIteration(encoded_df, "squared")
            if num_trees and row_counts[-1]
            else []
        )
        curves.append([math.sqrt(error) for error in errors] or [None] * num_trees)
    return create_local_df(
        split_df.sparkSession,
        [
            (tree_count, *row_counts, *errors)
            for tree_count, errors in enumerate(zip(*curves), 1)
        ],
        "tree_count int, train_rows bigint, test_rows bigint, train_rmse double, test_rmse double",
    )


def _rmse(prediction: Column) -> Column:
    return F.sqrt(F.avg((prediction - F.col("popularity")) ** 2))
