"""Test the modelling jobs against exact solvers and on catalogues with no training data."""

import math
import re

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from hitscope.jobs import intake, popularity_model
from hitscope.models.features import get_category_labels
from hitscope.models.hit_classifier import classifier_metrics, with_hit_probability
from hitscope.models.regressors import PopularityModel, boosted, linear
from hitscope.models.rows import model_rows
from hitscope.models.splits import get_train_test, split_by_track
from hitscope.operators.materialize import create_local_df
from hitscope.plans import jobs, models, registry, sql
from hitscope.sources.tables import read_table
from tests.catalogues import (
    csv_line,
    make_csv_lines,
    make_listing,
    write_export,
    write_data_dir,
)
from tests.helpers import assert_same_rows, get_physical_plan, collect_sorted_tuples
from tests.solvers import Design, rms


def load_train_test(spark, data_dir):
    return get_train_test(
        split_by_track(model_rows(read_table(spark, data_dir, "tracks")))
    )


def test_intake_counts_rejected_rows_by_first_failed_check(spark, tmp_path, capsys):
    invalid_fields = [
        {"popularity": None, "tempo": None},
        {"tempo": "fast", "key": " "},
        {"mode": " "},
        {"genre": "Folk"},
    ]
    export = write_export(
        tmp_path,
        [make_listing(**fields) for fields in invalid_fields] + [make_listing()] * 400,
    )
    pop, rap, total = collect_sorted_tuples(intake.run(spark, export))
    assert pop[:7] == ("Pop", 404, 403, 1, 1, 1, 400) and total == ("all", *pop[1:])
    assert rap == ("Rap", 404, 0, 0, 0, 0, 0, 0, 0, None, None)
    assert (
        pop[7] + pop[8] == 400
        and pop[9] == pytest.approx(pop[7] / 4, abs=0.051)
        and 70 <= pop[9] <= 90
    )
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in (
            "404 raw rows",
            "|fast",
            "|tempo           |string",
            "train_percent",
        )
    )


def test_model_job_avoids_count_only_scan_of_split(spark, tmp_path, monkeypatch):
    df_class = type(spark.range(0))
    captured_plans = []

    def capture_plan(method):
        return lambda df, *args: captured_plans.append(get_physical_plan(df)) or method(
            df, *args
        )

    monkeypatch.setattr(
        popularity_model,
        "both_regressors",
        lambda: {"linear": linear(), "boosted": boosted(trees=1)},
    )
    for name in ("count", "collect"):
        monkeypatch.setattr(df_class, name, capture_plan(getattr(df_class, name)))
    rows = [
        make_listing(track_id=str(score), popularity=score, tempo=score / 10)
        for score in range(100)
    ]
    popularity_model.run(spark, write_export(tmp_path, rows), str(tmp_path))
    assert captured_plans and not re.search(
        r"ReadSchema: struct<(genre:string,)?side:string>", "".join(captured_plans)
    )


def test_intake_returns_three_summary_rows_for_empty_input(spark, data_dirs):
    expected = [(scope, *[0] * 8, None, None) for scope in ("Pop", "Rap", "all")]
    assert (
        collect_sorted_tuples(jobs.model_intake_job(spark, data_dirs["empty"]))
        == expected
    )


def test_cross_validation_matches_independent_fold_fits(spark, data_dirs, tmp_path):
    train_pdf, test_pdf = (
        df.toPandas() for df in load_train_test(spark, data_dirs["sf0.001"])
    )
    folds = train_pdf.split_bucket.fillna(0) % 5

    def compute_rmse(fit_pdf, holdout_pdf, params):
        design = Design(fit_pdf)
        return rms(
            design.predict(
                holdout_pdf, design.elastic_net(params.penalty, params.mixing)
            )
            - holdout_pdf.popularity
        )

    rows = sorted(
        jobs.model_tuning_job(spark, data_dirs["sf0.001"], str(tmp_path)).collect()
    )
    assert [row[1:3] for row in rows] == [
        (penalty, l1_ratio)
        for penalty in (0.01, 0.1, 1)
        for l1_ratio in (0.1, 0.5, 0.9)
    ]
    assert {row[3:5] for row in rows} == {(len(train_pdf), len(test_pdf))}
    for row in rows[::4]:
        expected = np.mean(
            [
                compute_rmse(train_pdf[folds != fold], train_pdf[folds == fold], row)
                for fold in range(5)
            ]
        )
        assert row.cv_rmse == pytest.approx(expected, rel=5e-4)
    (best,) = [row for row in rows if row.best or row.test_rmse is not None]
    assert best.cv_rmse == min(row.cv_rmse for row in rows)
    assert best.test_rmse == pytest.approx(
        compute_rmse(train_pdf, test_pdf, best), rel=5e-4
    )
    (model_path,) = tmp_path.iterdir()
    assert (
        PopularityModel.load(str(model_path)).regressor.getElasticNetParam()
        == best.mixing
    )


def test_tuning_handles_high_cardinality_categories(spark, tmp_path):
    tracks = [
        make_listing(track_id=f"t{i}", key=f"k{i % 520}", popularity=30 + 40 * (i % 2))
        for i in range(4160)
    ]
    data_dir = str(write_data_dir(tmp_path, {"tracks": tracks}))
    output_dir = tmp_path / "models"
    rows = jobs.model_tuning_job(spark, data_dir, str(output_dir)).collect()
    # The `key` column is the only predictor of popularity, which has a standard deviation of 20.
    (best,) = [row for row in rows if row.best]
    assert (
        len(rows) == 9
        and all(row.cv_rmse > 0 for row in rows)
        and best.cv_rmse < 5
        and best.test_rmse < 5
    )
    (model_path,) = output_dir.iterdir()
    assert (
        len(get_category_labels(PopularityModel.load(str(model_path)).encoder)["key"])
        == 520
    )


@pytest.mark.parametrize("data", ["sf0.01", "awkward"])
def test_hit_probabilities_match_exact_solver(spark, data_dirs, tmp_path, capsys, data):
    train_df, test_df = load_train_test(spark, data_dirs[data])
    train_pdf = train_df.toPandas()
    design = Design(train_pdf)
    *weights, intercept = design.logistic(
        train_pdf.popularity >= train_pdf.genre.map({"Pop": 77, "Rap": 73})
    )
    predictions_df = jobs.hit_classifier_job(spark, data_dirs[data], str(tmp_path))
    (model_path,) = tmp_path.iterdir()
    rescored_pdf = with_hit_probability(
        test_df, PipelineModel.load(str(model_path))
    ).toPandas()
    assert (
        rms(
            rescored_pdf.hit_probability
            - 1 / (1 + np.exp(-design.matrix(rescored_pdf) @ weights - intercept))
        )
        < 1e-3
    )
    assert collect_sorted_tuples(
        predictions_df, "track_id", "hit_probability"
    ) == sorted(zip(rescored_pdf.track_id, rescored_pdf.hit_probability))
    assert "roc_area" in capsys.readouterr().out


def test_classifier_metrics_give_ties_half_credit_in_auc(spark):
    predictions = [(True, 0.8), (True, 0.5), (False, 0.5), (False, 0.1)]
    df = create_local_df(spark, predictions, "is_hit boolean, hit_probability double")
    assert_same_rows(
        collect_sorted_tuples(classifier_metrics(df)),
        [(4, 0.5, -math.log(0.8 * 0.5 * 0.5 * 0.9) / 4, 3.5 / 4)],
    )


def test_catalogue_without_model_rows_returns_empty_results_and_null_metrics(
    spark, tmp_path
):
    folk_row = make_listing(genre="Folk", candidate_id=7)
    lines = make_csv_lines("a.csv", [csv_line(make_listing(genre="Folk"))])
    data_dir = str(
        write_data_dir(
            tmp_path,
            {
                "tracks": [folk_row],
                "candidate_tracks": [folk_row],
                "track_csv_lines": lines,
            },
        )
    )
    model_names = ("boosted", "linear")
    empty_queries = """linear_predictions boosted_predictions actual_vs_predicted linear_coefficients feature_importance
        boosting_error_curve hit_classifier_job"""
    expected = dict.fromkeys(empty_queries.split(), []) | {
        "popularity_model_job": [
            (name, 1, 0, 0, 0, 0, None, None, None) for name in model_names
        ],
        "deduplicated_model_comparison": [
            (name, metric, None, 0, 0)
            for name in model_names
            for metric in ("mae", "r2", "rmse")
        ],
        "score_candidates": [(7, False, 3, None)],
        "stream_score_candidates": [(7, False, None)],
    }
    assert {
        name: collect_sorted_tuples(registry.get_queries()[name](spark, data_dir))
        for name in expected
    } == expected
    assert models.linear_predictions(spark, data_dir).dtypes[-2:] == [
        ("popularity", "int"),
        ("prediction", "double"),
    ]
    assert {
        row[3:] for row in collect_sorted_tuples(jobs.model_tuning_job(spark, data_dir))
    } == {(0, 0, None, False, None)}
