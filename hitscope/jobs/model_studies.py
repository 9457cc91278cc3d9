"""Jobs that fit a model on the catalogue, evaluate it on held-out tracks, and save it to a new folder."""

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from hitscope.analytics.thresholds import is_hit, with_cutoffs
from hitscope.jobs.printing import print_table
from hitscope.models.hit_classifier import (
    classifier_metrics,
    train_hit_classifier,
    with_hit_probability,
)
from hitscope.models.regressors import PopularityModel
from hitscope.models.rows import model_rows
from hitscope.models.splits import get_train_test, split_by_track
from hitscope.models.tuning import tune_elastic_net
from hitscope.operators.materialize import materialize, workspace
from hitscope.policy import CUTOFFS, Cutoff
from hitscope.sources.files import make_unique_path


def tune(
    listings: DataFrame, output: str, cutoffs: Mapping[str, Cutoff] = CUTOFFS
) -> DataFrame:
    """Cross-validate elastic net hyperparameters, save the refitted best model under ``output``, and return all results."""
    with workspace(listings.sparkSession):
        split_df = split_by_track(model_rows(listings, list(cutoffs))).drop(
            "track_id", "track_name"
        )
        tuning_result = tune_elastic_net(materialize(split_df))
    _save_model(tuning_result.winner, output, "tuned-model")
    return tuning_result.summary


def classify_hits(
    listings: DataFrame, output: str, cutoffs: Mapping[str, Cutoff] = CUTOFFS
) -> DataFrame:
    """Train a hit classifier, print its metrics, save it under ``output``, and return test set hit probabilities."""
    labelled_df = with_cutoffs(model_rows(listings, list(cutoffs)), cutoffs).withColumn(
        "is_hit", is_hit()
    )
    with workspace(listings.sparkSession) as keep:
        train_df, test_df = get_train_test(materialize(split_by_track(labelled_df)))
        model = train_hit_classifier(train_df)
        output_columns = (
            "genre",
            "track_id",
            "track_name",
            "popularity",
            "is_hit",
            "hit_probability",
        )
        predictions_df = keep(
            with_hit_probability(test_df, model).select(*output_columns)
        )
        print_table(
            classifier_metrics(predictions_df), "The hit classifier on the test rows"
        )
    _save_model(model, output, "hit-classifier")
    return predictions_df


def _save_model(
    model: PopularityModel | PipelineModel | None, output: str, model_name: str
) -> None:
    if model is None:
        print("The rows do not suffice for a model.")
        return
    path = make_unique_path(output, model_name)
    model.save(path)
    print(f"Model: {path}")
