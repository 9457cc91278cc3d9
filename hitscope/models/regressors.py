"""Popularity regressors: an interpretable elastic net, and gradient-boosted trees for nonlinear effects."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitscope.functions.numbers import all_finite
from hitscope.models.features import (
    fit_encoder,
    get_category_labels,
    get_feature_indices,
    with_scaling,
)
from hitscope.models.rows import MEASURES, with_duration_seconds
from hitscope.models.splits import SEED
from hitscope.operators.concurrency import run_concurrently
from hitscope.operators.materialize import checkpoint, create_local_df
from hitscope.schema import CATEGORICAL_COLUMNS

TOP_FEATURES = 15

# Boosting runs a Spark job per tree level. Partitions in this range amortize scheduling overhead and fit in memory.
_MIN_PARTITION_ROWS = 10_000
_MAX_PARTITION_ROWS = 1_000_000


def linear(
    penalty: float = 0.1, mixing: float = 0.5, iterations: int = 50
) -> LinearRegression:
    """Build an elastic net regressor. MLlib's standardization is disabled because the features are already scaled."""
    return LinearRegression(
        regParam=penalty,
        elasticNetParam=mixing,
        maxIter=iterations,
        standardization=False,
        tol=1e-9,
    )


def boosted(
    trees: int = 50, max_depth: int = 5, step_size: float = 0.1, seed: int = SEED
) -> GBTRegressor:
    """Build a gradient-boosted tree regressor with squared error loss."""
    return GBTRegressor(
        maxIter=trees, maxDepth=max_depth, stepSize=step_size, seed=seed
    )


def both_regressors() -> dict[str, Estimator]:
    """Return both regressors with default hyperparameters, keyed by name."""
    return {"linear": linear(), "boosted": boosted()}


@dataclass(frozen=True)
class PopularityModel:
    """A fitted regressor and its encoding and scaling stages, stored as one MLlib ``PipelineModel``.

    With an empty training set the pipeline has no stages, predicts null, and has no coefficients or importances.
    """

    pipeline: PipelineModel

    @property
    def is_trained(self) -> bool:
        return bool(self.pipeline.stages)

    @property
    def encoder(self) -> PipelineModel:
        return PipelineModel(self.pipeline.stages[:-1])

    @property
    def regressor(self) -> Model:
        return self.pipeline.stages[-1]

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.pipeline.save(path)

    @classmethod
    def load(cls, path: str) -> "PopularityModel":
        return cls(PipelineModel.load(path))

    def predict(self, rows: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add unclipped predicted popularity; null if a numeric feature is null or non-finite. Supports streaming."""
        if not self.is_trained:
            return rows.withColumn(output_col, F.lit(None).cast("double"))
        predictions = self.pipeline.transform(with_duration_seconds(rows))
        return predictions.select(
            *rows.columns,
            F.when(all_finite(MEASURES), F.col("prediction")).alias(output_col),
        )

    def score(self, candidates: DataFrame) -> DataFrame:
        """Return one row per candidate with a ``scored`` flag, the number of unseen categories and the prediction."""
        labels = get_category_labels(self.encoder)
        unseen_count = sum(
            F.when(F.col(name).isin(labels.get(name, [])), 0).otherwise(1)
            for name in CATEGORICAL_COLUMNS
        )
        return self.predict(candidates).select(
            "candidate_id",
            F.col("prediction").isNotNull().alias("scored"),
            unseen_count.alias("unseen_categories"),
            "prediction",
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return a linear model's coefficient for each standardized feature, plus its ``intercept``."""
        rows = []
        if self.is_trained:
            weights = self.regressor.coefficients.toArray()
            rows = [
                (name, weights[index])
                for name, index in get_feature_indices(self.encoder).items()
            ]
            rows.append(("intercept", self.regressor.intercept))
        return create_local_df(spark, rows, "feature string, coefficient double")

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return a boosted model's features ranked by importance (share of the total impurity reduction)."""
        scores = {}
        if self.is_trained:
            importance_values = self.regressor.featureImportances.toArray()
            scores = {
                name: importance_values[index]
                for name, index in get_feature_indices(self.encoder).items()
            }
        ranked_features = sorted(scores, key=lambda name: (-scores[name], name))
        rows = [
            (name, scores[name], rank, rank <= TOP_FEATURES)
            for rank, name in enumerate(ranked_features, 1)
        ]
        return create_local_df(
            spark,
            rows,
            f"feature string, importance double, place int, in_top_{TOP_FEATURES} boolean",
        )


def train(
    rows: DataFrame, regressor: Estimator, max_category_values: int | None = None
) -> PopularityModel:
    """Fit a single regressor on the training rows."""
    return train_all(rows, {"only": regressor}, max_category_values)["only"]


def train_all(
    rows: DataFrame,
    regressors: Mapping[str, Estimator],
    max_category_values: int | None = None,
    row_count: int | None = None,
) -> dict[str, PopularityModel]:
    """Fit several regressors concurrently. Category encoding and scaling are fitted on ``rows`` only.

    The input is scanned several times, so it should be materialized. An empty input yields untrained models.
    ``max_category_values`` is the cardinality limit for ``fit_encoder``. Passing a known ``row_count`` saves a scan.
    """
    spark = rows.sparkSession
    if row_count is None:
        row_count = rows.count()
    if row_count == 0:
        return dict.fromkeys(regressors, PopularityModel(PipelineModel([])))
    rows = rows.select(
        F.col("popularity").alias("label"), *MEASURES, *CATEGORICAL_COLUMNS
    )
    encoder = fit_encoder(rows, max_category_values=max_category_values)

    def fit(regressor: Estimator) -> PopularityModel:
        if isinstance(regressor, GBTRegressor):
            # Trees need no scaling. The checkpoint avoids serializing the full plan for each of their hundreds of jobs.
            encoded_df = encoder.transform(
                rows.repartition(_boosting_partitions(spark, row_count))
            )
            # Clear the metadata so that one-hot features are treated as continuous, which works for any row count.
            vectors = checkpoint(
                encoded_df.select("label", "raw_features").withMetadata(
                    "raw_features", {}
                )
            )
            stages = [
                *encoder.stages,
                regressor.fit(vectors, {regressor.featuresCol: "raw_features"}),
            ]
        else:
            preprocessor = with_scaling(encoder, rows)
            stages = [
                *preprocessor.stages,
                regressor.fit(preprocessor.transform(rows).select("label", "features")),
            ]
        return PopularityModel(PipelineModel(stages))

    return dict(
        zip(
            regressors,
            run_concurrently(
                spark, (partial(fit, regressor) for regressor in regressors.values())
            ),
        )
    )


def _boosting_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the partition count for boosting: one per core, clamped to respect the partition size limits."""
    min_partitions = math.ceil(row_count / _MAX_PARTITION_ROWS)
    max_partitions = math.ceil(row_count / _MIN_PARTITION_ROWS)
    return min(
        max(spark.sparkContext.defaultParallelism, min_partitions), max_partitions
    )
