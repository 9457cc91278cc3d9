"""Tests for train/test splits and models. Fits are compared with exact solvers and evaluated on held-out data."""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitscope.models import evaluation, features, splits
from hitscope.models.regressors import PopularityModel, boosted, linear, train
from hitscope.models.rows import MEASURES, model_rows
from hitscope.plans import models as plans
from hitscope.sources.tables import read_table
from tests.catalogues import make_listing, write_data_dir
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    collect_sorted_tuples,
)
from tests.solvers import Design, rms


@dataclass
class Sample:
    """A catalogue's model rows split by track, in Spark and in pandas."""

    split: DataFrame
    design: Design
    test: pd.DataFrame

    @classmethod
    def of(cls, spark, data_dir):
        split_df = splits.split_by_track(
            model_rows(read_table(spark, data_dir, "tracks"))
        )
        train_pdf, test_pdf = (df.toPandas() for df in splits.get_train_test(split_df))
        return cls(split_df, Design(train_pdf), test_pdf)

    def least_squares_rmse(self):
        return rms(
            self.design.predict(self.test, self.design.least_squares())
            - self.test.popularity
        )


@pytest.fixture(scope="module")
def large(spark, data_dirs):
    return Sample.of(spark, data_dirs["sf0.1"])


@pytest.fixture(scope="module")
def trees(large):
    return train(splits.get_train_test(large.split)[0], boosted())


def test_random_split_is_proportional_and_independent_of_partitioning(
    spark, data_dirs, monkeypatch
):
    monkeypatch.setattr(splits, "_COPIES_PER_RUN", 700)
    df = model_rows(read_table(spark, data_dirs["awkward"], "tracks"))
    split_df = splits.random_split(df)
    assert collect_sorted_tuples(split_df.drop("side")) == collect_sorted_tuples(df)
    assert collect_sorted_tuples(split_df) == collect_sorted_tuples(
        splits.random_split(df.repartition(7))
    )
    assert collect_sorted_tuples(split_df) != collect_sorted_tuples(
        splits.random_split(df, seed=1)
    )
    split_pdf = split_df.toPandas()
    for subset in (
        split_pdf,
        split_pdf[split_pdf.genre == "Rap"],
        split_pdf[split_pdf.track_id == "hot"],
    ):
        assert (subset.side == "train").mean() == pytest.approx(
            0.8, abs=2 / math.sqrt(len(subset))
        )


def test_leakage_counts_test_rows_with_track_in_training_set(spark, data_dirs):
    split_pdf = plans.random_train_test_split(spark, data_dirs["awkward"]).toPandas()
    test_pdf = split_pdf[split_pdf.side == "test"]
    leaks_by_genre = test_pdf.track_id.isin(
        split_pdf.track_id[split_pdf.side == "train"].dropna()
    ).groupby(test_pdf.genre)
    expected = [
        (genre, len(leaked), int(leaked.sum()), leaked.mean())
        for genre, leaked in leaks_by_genre
    ]
    assert_same_rows(
        collect_sorted_tuples(plans.random_split_leakage(spark, data_dirs["awkward"])),
        expected,
    )
    assert collect_sorted_tuples(
        splits.compute_leakage(plans.split_by_track(spark, data_dirs["awkward"])),
        "leaked_rows",
    ) == [(0,), (0,)]


def test_category_index_breaks_frequency_ties_by_code_point(spark):
    df = model_rows(
        make_df(
            spark, [make_listing(key=key) for key in ("🎶", "～", "c", "D", "z", "z")]
        )
    )
    assert features.get_category_labels(features.fit_encoder(df))["key"] == [
        "z",
        "D",
        "c",
        "～",
        "🎶",
    ]


def test_fit_encoder_raises_above_cardinality_limit(spark, monkeypatch):
    monkeypatch.setattr(features, "MAX_CATEGORY_VALUES", 4)
    with pytest.raises(ValueError, match="over 4 values"):
        features.fit_encoder(
            model_rows(make_df(spark, [make_listing(key=key) for key in "CDE"]))
        )


@pytest.mark.parametrize("data", ["sf0.001", "sf0.1", "awkward"])
def test_linear_coefficients_minimize_elastic_net_objective(spark, data_dirs, data):
    design = Sample.of(spark, data_dirs[data]).design
    weights = dict(
        collect_sorted_tuples(plans.linear_coefficients(spark, data_dirs[data]))
    )
    assert set(weights) == {*design.names, "intercept"}
    objective = design.objective(
        np.array([weights[name] for name in design.names]), weights["intercept"]
    )
    assert objective == pytest.approx(
        design.objective(design.elastic_net(), design.y.mean()), rel=1e-5
    )


@pytest.mark.parametrize("data", ["sf0.001", "awkward"])
def test_linear_predictions_match_exact_solver(spark, data_dirs, data):
    sample = Sample.of(spark, data_dirs[data])
    sort_cols = ["track_id", "genre", "popularity", "prediction"]
    expected_pdf = sample.test.assign(
        prediction=sample.design.predict(sample.test, sample.design.elastic_net())
    )
    actual_pdf = plans.linear_predictions(spark, data_dirs[data]).toPandas()
    diffs = (
        actual_pdf.sort_values(sort_cols).prediction.to_numpy()
        - expected_pdf.sort_values(sort_cols).prediction.to_numpy()
    )
    assert rms(diffs) < 0.002 * sample.design.y.std()


def test_held_out_rows_do_not_affect_training(spark, data_dirs, tmp_path):
    tracks = splits.split_by_track(
        read_table(spark, data_dirs["sf0.001"], "tracks")
    ).collect()
    corrupt_fields = {"popularity": 0, "tempo": 1e6, "key": "H"}
    write_data_dir(
        tmp_path,
        {
            "tracks": [
                row.asDict() | (corrupt_fields if row.side == "test" else {})
                for row in tracks
            ]
        },
    )
    before, after = (
        collect_sorted_tuples(plans.linear_coefficients(spark, path))
        for path in (data_dirs["sf0.001"], str(tmp_path))
    )
    assert_same_rows(after, before, tolerance=1e-3)


def test_gbt_rmse_is_competitive_with_least_squares(large, trees):
    predictions_pdf = trees.predict(splits.get_train_test(large.split)[1]).toPandas()
    assert len(predictions_pdf) == len(large.test)
    assert (
        rms(predictions_pdf.prediction - predictions_pdf.popularity)
        <= 1.03 * large.least_squares_rmse()
    )


def test_feature_importances_are_named_ranked_and_normalized(spark, large, trees):
    ranked_pdf = trees.importances(spark).toPandas().sort_values("place")
    assert sorted(ranked_pdf.feature) == sorted(large.design.names)
    assert (
        ranked_pdf.importance.is_monotonic_decreasing
        and ranked_pdf.importance.sum() == pytest.approx(1)
    )
    assert list(ranked_pdf.in_top_15) == [
        rank <= 15 for rank in range(1, len(ranked_pdf) + 1)
    ]
    ranks = ranked_pdf.set_index("feature").place
    most_correlated = MEASURES[
        np.abs(large.design.x.T @ large.design.y)[: len(MEASURES)].argmax()
    ]
    assert ranks[most_correlated] < ranks.drop(list(MEASURES)).min()


def test_error_curve_decreases_to_full_model_rmse(large, trees):
    curve_pdf = (
        evaluation.error_curve(trees, large.split).toPandas().sort_values("tree_count")
    )
    assert list(curve_pdf.tree_count) == list(range(1, 51))
    assert (
        curve_pdf.train_rmse.is_monotonic_decreasing
        and curve_pdf.train_rmse.max() <= large.design.y.std()
    )
    for split_name, group in trees.predict(large.split).toPandas().groupby("side"):
        assert set(curve_pdf[f"{split_name}_rows"]) == {len(group)}
        assert curve_pdf[f"{split_name}_rmse"].iloc[-1] == pytest.approx(
            rms(group.prediction - group.popularity)
        )


def test_metrics_and_chart_data_cover_every_prediction(large):
    predictions_df = large.split.withColumn("guess", F.col("danceability") * 100)
    pdf = predictions_df.toPandas().eval("miss = guess - popularity")
    r2 = 1 - rms(pdf.miss) ** 2 / pdf.popularity.var(ddof=0)
    expected_metrics = [("guess", len(pdf), rms(pdf.miss), pdf.miss.abs().mean(), r2)]
    assert_same_rows(
        collect_sorted_tuples(evaluation.compute_metrics(predictions_df, ["guess"])),
        expected_metrics,
    )
    expected_chart_rows = [
        (
            "guess",
            int(score),
            len(group),
            group.guess.min(),
            group.guess.mean(),
            group.guess.max(),
            rms(group.miss),
        )
        for score, group in pdf.groupby("popularity")
    ]
    assert_same_rows(
        collect_sorted_tuples(
            evaluation.actual_vs_predicted(predictions_df, ["guess"])
        ),
        expected_chart_rows,
    )


def test_saved_model_scores_unseen_categories_but_not_invalid_numeric_features(
    spark, trees, tmp_path
):
    overrides = [
        {},
        {"key": "Db", "mode": None},
        {"tempo": math.nan},
        {"loudness": -math.inf},
        {"duration_ms": None},
    ]
    rows = [
        make_listing(candidate_id=i, **fields) for i, fields in enumerate(overrides)
    ]
    candidates_df = make_df(spark, rows, "candidate_tracks")
    trees.save(str(tmp_path / "model"))
    scores = collect_sorted_tuples(
        PopularityModel.load(str(tmp_path / "model")).score(candidates_df)
    )
    assert scores == collect_sorted_tuples(trees.score(candidates_df))
    assert [row[1:3] for row in scores] == [
        (True, 0),
        (True, 2),
        (False, 0),
        (False, 0),
        (False, 0),
    ]
    assert all(
        0 < prediction < 100 if is_scored else prediction is None
        for _, is_scored, _, prediction in scores
    )


@pytest.mark.parametrize(
    "regressor", [linear, lambda: boosted(trees=2)], ids=["linear", "boosted"]
)
def test_model_trains_on_single_row(spark, regressor):
    model = train(
        model_rows(make_df(spark, [make_listing(popularity=61)])), regressor()
    )
    assert collect_sorted_tuples(
        model.predict(make_df(spark, [make_listing(tempo=90.0, key="D")])), "prediction"
    ) == [(61.0,)]


def test_model_without_training_rows_predicts_null(spark):
    folk_df = make_df(spark, [make_listing(genre="Folk")])
    model = train(model_rows(folk_df), linear())
    assert not model.is_trained and collect_sorted_tuples(
        model.predict(folk_df), "prediction"
    ) == [(None,)]


@pytest.mark.parametrize(
    "query",
    [plans.candidate_one_hot, plans.candidate_feature_vectors, plans.scaler_statistics],
)
def test_join_based_encoding_has_no_cardinality_limit(
    spark, data_dirs, nothing_is_small, monkeypatch, query
):
    monkeypatch.setattr(features, "MAX_CATEGORY_VALUES", 1)
    assert_matches_sql(
        query(spark, data_dirs["awkward"]), query.__name__, data_dirs["awkward"]
    )
