"""Queries for the Pop and Rap popularity models: data preparation, features, splits, training and evaluation."""

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitscope.models import drift, evaluation, features, splits
from hitscope.models import rows as preparation
from hitscope.models.regressors import (
    PopularityModel,
    boosted,
    both_regressors,
    linear,
    train,
    train_all,
)
from hitscope.operators.materialize import materialize
from hitscope.plans.inputs import load_tracks
from hitscope.policy import FOCUS_GENRES
from hitscope.schema import LISTING_COLUMNS
from hitscope.sources.tables import read_table

_ID_COLUMNS = ("genre", "track_id", "popularity")


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modelling dataset: the complete Pop and Rap listings used for training and testing."""
    return _rows(spark, data_dir).withColumn(
        "popularity", F.col("popularity").cast("double")
    )


def model_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize popularity in the modelling dataset, per genre and overall."""
    return preparation.label_summary(_rows(spark, data_dir))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category index assigned to each value of key, mode and time signature."""
    return features.category_index(_rows(spark, data_dir))


def candidate_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode unreleased tracks using the categories fitted on the modelling dataset."""
    return features.one_hot_encode(
        _load_candidates(spark, data_dir), _rows(spark, data_dir)
    )


def candidate_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unscaled feature vectors for unreleased tracks with no missing measures."""
    return features.build_feature_vectors(
        _load_candidates(spark, data_dir), _rows(spark, data_dir)
    )


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation used to standardize each feature."""
    return features.compute_scaling_stats(_rows(spark, data_dir))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the modelling dataset's audio measures to zero mean and unit variance."""
    df = _rows(spark, data_dir).select(*_ID_COLUMNS, *preparation.MEASURES)
    return preparation.with_z_scores(df).drop(*preparation.MEASURES)


def random_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the modelling dataset 80/20."""
    return splits.random_split(_rows(spark, data_dir).select(*_ID_COLUMNS))


def random_split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test rows in the random split whose track also appears in the training set."""
    return splits.compute_leakage(random_train_test_split(spark, data_dir))


def split_by_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the modelling dataset roughly 80/20 by a hash of the track ID."""
    return _split(spark, data_dir).select(*_ID_COLUMNS, "split_bucket", "side")


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for a baseline that predicts the mean."""
    return evaluation.baseline_metrics(_split(spark, data_dir))


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elastic net coefficient for each standardized feature."""
    return _train_model(spark, data_dir, linear()).coefficients(spark)


def linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return elastic net predictions for the held-out tracks."""
    return _held_out_predictions(spark, data_dir, linear())


def boosted_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gradient-boosted tree (GBT) predictions for the held-out tracks."""
    return _held_out_predictions(spark, data_dir, boosted())


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their importance in the GBT model."""
    return _train_model(spark, data_dir, boosted()).importances(spark)


def boosting_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test error by boosting iteration."""
    return evaluation.error_curve(
        _train_model(spark, data_dir, boosted()), _split(spark, data_dir)
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both models' held-out predictions by actual popularity."""
    train_df, test_df = splits.get_train_test(_split(spark, data_dir))
    models = train_all(train_df, both_regressors())
    return evaluation.actual_vs_predicted(
        evaluation.predict_all(test_df, models), models
    )


def deduplicated_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both models' error metrics after deduplicating to one row per track."""
    df = preparation.model_rows(
        load_tracks(spark, data_dir, *LISTING_COLUMNS, genres=FOCUS_GENRES)
    )
    return evaluation.compare_models(
        materialize(splits.split_by_track(df).drop("track_id", "track_name"))
    )


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the popularity of unreleased tracks with a GBT model trained on the full modelling dataset."""
    return train(_rows(spark, data_dir), boosted()).score(
        _load_candidates(spark, data_dir)
    )


def candidate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the Pop and Rap candidate tracks and the modelling dataset."""
    candidates = _load_candidates(spark, data_dir).filter(
        F.col("genre").isin(*FOCUS_GENRES)
    )
    return drift.feature_drift(_rows(spark, data_dir), candidates)


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return preparation.model_rows(read_table(spark, data_dir, "tracks"))


def _load_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidate_tracks")


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.split_by_track(_rows(spark, data_dir))


def _train_model(
    spark: SparkSession, data_dir: str, regressor: Estimator
) -> PopularityModel:
    train_df, _ = splits.get_train_test(_split(spark, data_dir))
    return train(train_df, regressor)


def _held_out_predictions(
    spark: SparkSession, data_dir: str, regressor: Estimator
) -> DataFrame:
    train_df, test_df = splits.get_train_test(_split(spark, data_dir))
    predictions = train(train_df, regressor).predict(test_df)
    return predictions.select(
        "genre", "track_id", "track_name", "popularity", "prediction"
    )
