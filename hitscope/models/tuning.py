"""Cross-validated grid search over the elastic net's penalty and mixing. MLlib fits every combination on every fold."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitscope.models.evaluation import compute_metrics
from hitscope.models.features import fit_encoder, get_feature_indices, with_scaling
from hitscope.models.regressors import PopularityModel, linear, train
from hitscope.models.splits import get_train_test
from hitscope.operators.concurrency import run_concurrently
from hitscope.operators.materialize import materialize, create_local_df, workspace

REG_PARAMS = (0.01, 0.1, 1.0)
ELASTIC_NET_PARAMS = (0.1, 0.5, 0.9)
NUM_FOLDS = 5

_MAX_ITERATIONS = 200
# A fit's memory use can be quadratic in the number of features, so above this limit the folds run sequentially.
_MAX_PARALLEL_FIT_FEATURES = 1000
_SCHEMA = (
    "setting_no int, penalty double, mixing double, train_rows bigint, test_rows bigint, "
    "cv_rmse double, best boolean, test_rmse double"
)


@dataclass(frozen=True)
class TuningResult:
    """A ``summary`` row per parameter combination, and the best model (``winner``), if any, refit on all folds."""

    summary: DataFrame
    winner: PopularityModel | None


def tune_elastic_net(
    split_df: DataFrame,
    reg_params: Sequence[float] = REG_PARAMS,
    elastic_net_params: Sequence[float] = ELASTIC_NET_PARAMS,
    num_folds: int = NUM_FOLDS,
    max_category_values: int | None = None,
) -> TuningResult:
    """Cross-validate the parameter grid on the training set from ``split_by_track``, then test the best model.

    All rows of a track share a fold. If any fold is empty, no RMSE is computed and no model is selected.
    ``max_category_values`` is the cardinality limit for ``fit_encoder``.
    """
    train_df, test_df = get_train_test(
        split_df.withColumn("fold", F.zeroifnull("split_bucket") % num_folds)
    )
    fold_sizes = dict(train_df.groupBy("fold").count().collect())
    settings = list(product(reg_params, elastic_net_params))
    cv_rmses, best_index, best_model, test_rmse = (
        [None] * len(settings),
        None,
        None,
        None,
    )
    if len(fold_sizes) == num_folds:
        cv_rmses = _cross_validate(train_df, num_folds, settings, max_category_values)
        best_index = cv_rmses.index(min(cv_rmses))
        best_model = train(
            train_df,
            linear(*settings[best_index], _MAX_ITERATIONS),
            max_category_values,
        )
        test_rmse = (
            compute_metrics(best_model.predict(test_df), ["prediction"]).first().rmse
        )
    split_sizes = sum(fold_sizes.values()), test_df.count()
    rows = [
        (
            i + 1,
            *params,
            *split_sizes,
            cv_rmses[i],
            i == best_index,
            test_rmse if i == best_index else None,
        )
        for i, params in enumerate(settings)
    ]
    return TuningResult(
        create_local_df(split_df.sparkSession, rows, _SCHEMA), best_model
    )


def _cross_validate(
    train_df: DataFrame,
    num_folds: int,
    settings: Sequence[tuple[float, float]],
    max_category_values: int | None,
) -> list[float]:
    """Return the mean RMSE across folds for each parameter combination."""
    spark = train_df.sparkSession
    encoder = fit_encoder(train_df, max_category_values=max_category_values)
    encoded_df = encoder.transform(train_df).select(
        "fold", "popularity", "raw_features"
    )
    with workspace(spark):
        vectors = materialize(encoded_df.withMetadata("raw_features", {}))
        steps = [
            partial(_held_out_rmse, vectors, fold, settings)
            for fold in range(num_folds)
        ]
        can_parallelize = (
            len(get_feature_indices(encoder)) <= _MAX_PARALLEL_FIT_FEATURES
        )
        return np.mean(
            (
                run_concurrently(spark, steps)
                if can_parallelize
                else [step() for step in steps]
            ),
            axis=0,
        ).tolist()


def _held_out_rmse(
    vectors: DataFrame, fold: int, settings: Sequence[tuple[float, float]]
) -> list[float]:
    """Fit each parameter combination on the other folds and return its RMSE on ``fold``.

    The scaler is fitted on the training folds only, and any category missing from them is a constant feature there, so
    nothing leaks from the held-out fold.
    """
    is_held_out = F.col("fold") == fold
    scaled_df = with_scaling(PipelineModel([]), vectors.filter(~is_held_out)).transform(
        vectors
    )
    train_df = scaled_df.filter(~is_held_out).select(
        F.col("popularity").alias("label"), "features"
    )
    predictions = scaled_df.filter(is_held_out)
    prediction_cols = [f"setting_{i}" for i in range(len(settings))]
    for name, params in zip(prediction_cols, settings):
        predictions = (
            linear(*params, _MAX_ITERATIONS)
            .setPredictionCol(name)
            .fit(train_df)
            .transform(predictions)
        )
    rmse_by_model = dict(
        compute_metrics(predictions, prediction_cols).select("model", "rmse").collect()
    )
    return [rmse_by_model[name] for name in prediction_cols]
