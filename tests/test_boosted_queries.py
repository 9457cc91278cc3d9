"""Tests for the gradient-boosted tree queries, on a synthetic catalogue whose popularity follows a known rule."""

import math
import random
from functools import partial

import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor

from hitscope.operators.concurrency import run_concurrently
from hitscope.plans import models as plans
from tests.catalogues import make_listing, write_data_dir
from tests.helpers import run_reference_sql
from tests.solvers import Design, rms

NOISE = 2.0
QUERIES = (
    plans.actual_vs_predicted,
    plans.boosted_predictions,
    plans.boosting_error_curve,
    plans.deduplicated_model_comparison,
    plans.feature_importance,
    plans.score_candidates,
)


def rule(tempo: float, key: str | None) -> float:
    """Return the ground-truth popularity: a tempo peak that a linear model cannot fit, plus a bonus for F#."""
    return 30.0 + 30 * (tempo == 120) + 15 * (key == "F#")


@pytest.fixture(scope="module")
def unique_rows():
    rng = random.Random(11)
    rows = []
    for i in range(1500):
        tempo, key = rng.choice([90.0, 120.0, 150.0]), rng.choice(
            ["C", "C", "D", "F#", " c", "__unknown"]
        )
        popularity = round(rng.gauss(rule(tempo, key), NOISE))
        rows.append(
            make_listing(
                track_id=f"t{i}",
                tempo=tempo,
                key=key,
                energy=rng.random(),
                popularity=popularity,
            )
        )
    return [*rows, make_listing(track_id=None, track_name=None, popularity=60)]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, unique_rows):
    duplicate_rows = [
        {**row, "genre": "Rap"} for row in unique_rows[:300]
    ] + unique_rows[:50]
    invalid_overrides = [
        {"popularity": None},
        {"tempo": math.nan},
        {"energy": math.inf},
        {"mode": " "},
        {"genre": "pop"},
    ]
    invalid_rows = [
        make_listing(track_id=f"x{i}", **overrides)
        for i, overrides in enumerate(invalid_overrides * 10)
    ]
    candidate_overrides = [
        {},
        {"tempo": 90.0, "key": "F#", "genre": None},
        {"key": "Db", "mode": None},
        {"tempo": math.nan},
    ]
    tables = {
        "tracks": unique_rows + duplicate_rows + invalid_rows,
        "candidate_tracks": [
            make_listing(candidate_id=i, **overrides)
            for i, overrides in enumerate(candidate_overrides)
        ],
    }
    return str(write_data_dir(tmp_path_factory.mktemp("rule"), tables))


@pytest.fixture(scope="module")
def results(spark, data_dir) -> dict[str, pd.DataFrame]:
    result_dfs = run_concurrently(
        spark, (partial(query, spark, data_dir) for query in QUERIES)
    )
    return {
        query.__name__: df.toPandas()
        for query, df in zip(QUERIES, result_dfs, strict=True)
    }


@pytest.fixture(scope="module")
def held_out(data_dir):
    return run_reference_sql("split_by_track", data_dir).query("side == 'test'")


def test_held_out_predictions_match_gbt_trained_on_reference_features(
    spark, results, data_dir, held_out
):
    rows = run_reference_sql("model_rows", data_dir).sort_values("track_id")
    test_mask = rows.track_id.isin(held_out.track_id)
    design = Design(rows[~test_mask])
    test_rows = rows[test_mask]
    train_df = spark.createDataFrame(
        zip(design.y.tolist(), map(Vectors.dense, design.x)), ["label", "features"]
    )
    reference_model = GBTRegressor(maxIter=50, maxDepth=5, stepSize=0.1, seed=42).fit(
        train_df.coalesce(1)
    )

    predictions = results["boosted_predictions"].sort_values("track_id")
    assert list(predictions.track_id) == list(test_rows.track_id)
    assert list(predictions.prediction) == pytest.approx(
        [reference_model.predict(Vectors.dense(x)) for x in design.matrix(test_rows)]
    )
    linear_predictions = design.predict(test_rows, design.least_squares())
    assert (
        rms(predictions.prediction - predictions.popularity)
        < rms(linear_predictions - test_rows.popularity) / 4
    )


def test_feature_importance_identifies_informative_features_by_name(results):
    importances = results["feature_importance"].set_index("feature").importance
    assert importances.idxmax() == "tempo"
    assert importances.filter(like="key_").idxmax() == "key_F#"
    assert importances["loudness"] == importances["mode_Major"] == 0


def test_error_curve_final_rmse_matches_predictions(results):
    predictions = results["boosted_predictions"]
    final_iteration = results["boosting_error_curve"].set_index("tree_count").loc[50]
    assert final_iteration.test_rows == len(predictions)
    assert final_iteration.test_rmse == pytest.approx(
        rms(predictions.prediction - predictions.popularity)
    )


def test_actual_vs_predicted_counts_all_held_out_rows_for_both_models(
    results, held_out
):
    points = results["actual_vs_predicted"]
    assert points.eval("min_prediction <= mean_prediction <= max_prediction").all()
    for model in ("linear", "boosted"):
        counts = points[points.model == model].set_index("popularity").row_count
        assert counts.to_dict() == held_out.popularity.value_counts().to_dict()


def test_model_comparison_deduplicates_tracks(results, unique_rows, held_out):
    rows = pd.DataFrame(unique_rows).eval("duration_s = duration_ms / 1000")
    test_mask = rows.track_id.isin(held_out.track_id)
    design = Design(rows[~test_mask])
    test_rows = rows[test_mask]
    comparison = results["deduplicated_model_comparison"]
    scores = comparison.set_index(["model", "metric"]).score
    assert set(zip(comparison.train_rows, comparison.test_rows, strict=True)) == {
        (len(design.y), len(test_rows))
    }
    expected_rmse = rms(
        design.predict(test_rows, design.elastic_net()) - test_rows.popularity
    )
    assert scores["linear", "rmse"] == pytest.approx(expected_rmse, rel=1e-4)
    assert scores["boosted", "mae"] <= scores["boosted", "rmse"] < 1.2 * NOISE


def test_candidate_predictions_match_ground_truth(results):
    scores = results["score_candidates"].sort_values("candidate_id")
    assert list(scores.scored) == [True, True, True, False]
    assert list(scores.unseen_categories) == [0, 0, 2, 0]
    expected = [rule(120, "C"), rule(90, "F#"), rule(120, "Db"), math.nan]
    assert list(scores.prediction) == pytest.approx(expected, abs=NOISE, nan_ok=True)
