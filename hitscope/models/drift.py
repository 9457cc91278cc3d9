"""Feature drift between a model's training data and new recordings. High drift makes predictions less reliable."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitscope.functions.numbers import is_finite
from hitscope.functions.text import has_text
from hitscope.models.rows import MEASURES, with_duration_seconds
from hitscope.operators.materialize import in_workspace, materialize, create_local_df
from hitscope.operators.slices import with_running_sums
from hitscope.schema import CATEGORICAL_COLUMNS

_SIDES = ("model", "candidate")


@in_workspace
def feature_drift(model_rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute per-feature valid value counts, the count of candidates outside the training range, and a ``distance``.

    The distance is the exact Kolmogorov-Smirnov statistic for numeric features and the total variation distance for
    categorical features. Both range from 0 to 1 and are null if either dataset has no valid values. Null, non-finite
    and blank values are skipped.
    """
    combined_df = (
        with_duration_seconds(candidates)
        .withColumn("side", F.lit("candidate"))
        .select("side", *MEASURES, *CATEGORICAL_COLUMNS)
    )
    combined_df = combined_df.union(
        model_rows.select(F.lit("model"), *MEASURES, *CATEGORICAL_COLUMNS)
    )
    numeric_drift = _compare_numeric_features(
        _value_counts(combined_df, MEASURES, is_finite)
    )
    categorical_drift = _compare_categorical_features(
        _value_counts(combined_df, CATEGORICAL_COLUMNS, has_text)
    )
    features = create_local_df(
        combined_df.sparkSession,
        [[name] for name in (*MEASURES, *CATEGORICAL_COLUMNS)],
        "feature string",
    )
    model_count, candidate_count = (F.zeroifnull(f"{side}_count") for side in _SIDES)
    return features.join(
        numeric_drift.unionByName(categorical_drift), "feature", "left"
    ).select(
        "feature",
        model_count.alias("model_count"),
        candidate_count.alias("candidate_count"),
        (candidates.agg(F.count("*")).scalar() - candidate_count).alias(
            "skipped_count"
        ),
        F.zeroifnull("outside_count").alias("outside_count"),
        "distance",
    )


def _value_counts(
    combined_df: DataFrame,
    features: Sequence[str],
    is_valid: Callable[[Column], Column],
) -> DataFrame:
    values = combined_df.unpivot("side", list(features), "feature", "value").filter(
        is_valid(F.col("value"))
    )
    counts = (F.count_if(F.col("side") == side).alias(side) for side in _SIDES)
    return materialize(values.groupBy("feature", "value").agg(*counts))


def _count_totals_by_feature(counts: DataFrame) -> DataFrame:
    return counts.groupBy("feature").agg(
        *(F.sum(side).alias(f"{side}_count") for side in _SIDES)
    )


def _compare_numeric_features(counts: DataFrame) -> DataFrame:
    """Compute Kolmogorov-Smirnov drift for each numeric feature.

    The running sums span all features in evenly sized partitions, so each feature subtracts the preceding totals.
    """
    offsets = {
        side: F.sum(f"{side}_count").over(Window.orderBy("feature"))
        - F.col(f"{side}_count")
        for side in _SIDES
    }
    totals = _count_totals_by_feature(counts).withColumns(
        {f"{side}_before": offset for side, offset in offsets.items()}
    )
    running_sums = with_running_sums(
        counts, ["feature", "value"], **{f"{side}_sum": F.col(side) for side in _SIDES}
    )
    model_cumsum, candidate_cumsum = (
        F.col(f"{side}_sum") - F.col(f"{side}_before") for side in _SIDES
    )
    is_outside = (model_cumsum == 0) | (
        model_cumsum - F.col("model") == F.col("model_count")
    )
    return _summarise_drift(
        running_sums.join(F.broadcast(totals), "feature"),
        is_outside,
        F.max(_proportion_difference(model_cumsum, candidate_cumsum)),
    )


def _compare_categorical_features(counts: DataFrame) -> DataFrame:
    distance = F.sum(_proportion_difference(F.col("model"), F.col("candidate"))) / 2
    capped = F.when(distance > 1, 1.0).otherwise(distance)
    return _summarise_drift(
        counts.join(F.broadcast(_count_totals_by_feature(counts)), "feature"),
        F.col("model") == 0,
        capped,
    )


def _proportion_difference(
    model_frequency: Column, candidate_frequency: Column
) -> Column:
    return F.abs(
        F.try_divide(model_frequency, "model_count")
        - F.try_divide(candidate_frequency, "candidate_count")
    )


def _summarise_drift(
    counts: DataFrame, is_outside: Column, distance: Column
) -> DataFrame:
    outside_count = F.sum(F.when(is_outside, F.col("candidate"))).alias("outside_count")
    return counts.groupBy("feature", "model_count", "candidate_count").agg(
        outside_count, distance.alias("distance")
    )
