"""Predict the probability that a track is a hit in its genre, using only audio features."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitscope.models.features import fit_encoder
from hitscope.models.rows import with_duration_seconds
from hitscope.operators.slices import with_running_sums

# Lower bound on probabilities in the log loss, so that one confidently wrong prediction cannot make it infinite.
_MIN_PROBABILITY = 1e-15


def train_hit_classifier(df: DataFrame, penalty: float = 0.01) -> PipelineModel | None:
    """Fit an encoding, scaling and logistic regression pipeline for ``is_hit``; return ``None`` if a class is missing.

    The objective is the mean log loss plus ``penalty / 2`` times the squared weights of the standardized features.
    """
    if df.select("is_hit").distinct().count() < 2:
        return None
    encoder = fit_encoder(df, standardize=True)
    vectors = encoder.transform(df).select(
        F.col("is_hit").cast("double").alias("label"), "features"
    )
    return PipelineModel(
        [
            *encoder.stages,
            LogisticRegression(regParam=penalty, standardization=False).fit(vectors),
        ]
    )


def with_hit_probability(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``hit_probability``, which is null if ``model`` is ``None``. Rows must have all numeric features."""
    if model is None:
        return df.withColumn("hit_probability", F.lit(None).cast("double"))
    # A newly fitted classifier references the session through its training summary, so it is not always serializable.
    *encoder_stages, classifier = model.stages
    terms = F.zip_with(
        vector_to_array(F.col("features")),
        F.lit(classifier.coefficients.toArray()),
        lambda x, w: x * w,
    )
    logit = F.aggregate(
        terms, F.lit(classifier.intercept), lambda acc, term: acc + term
    )
    encoded_df = PipelineModel(encoder_stages).transform(with_duration_seconds(df))
    return encoded_df.select(
        *df.columns, (1 / (1 + F.exp(-logit))).alias("hit_probability")
    )


def classifier_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with the row count, hit rate, log loss and exact ROC AUC (tied pairs count as 0.5)."""
    probability = F.col("hit_probability")
    positives = F.col("hits")
    negatives = F.col("others")
    counts_by_score = predictions.groupBy(probability).agg(
        F.count_if("is_hit").alias("hits"), F.count_if(~F.col("is_hit")).alias("others")
    )
    bounded_prob = probability * (1 - 2 * _MIN_PROBABILITY) + _MIN_PROBABILITY
    negatives_below = F.when(
        probability.isNotNull(), F.col("others_so_far") - negatives / 2
    )
    row_count = F.sum(positives + negatives)
    return with_running_sums(
        counts_by_score, ["hit_probability"], others_so_far=negatives
    ).agg(
        F.zeroifnull(row_count).alias("test_rows"),
        (F.sum(positives) / row_count).alias("hit_share"),
        (
            -F.sum(positives * F.log(bounded_prob) + negatives * F.log1p(-bounded_prob))
            / row_count
        ).alias("log_loss"),
        F.try_divide(
            F.sum(positives * negatives_below),
            F.sum(positives).cast("double") * F.sum(negatives),
        ).alias("roc_area"),
    )
