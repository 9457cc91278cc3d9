"""Tests that check queries against hand-computed results on a small catalogue. All test data is synthetic."""

import math
from datetime import datetime

import pytest

from hitscope.plans import registry
from tests.catalogues import make_listing, make_reading, write_data_dir
from tests.helpers import assert_same_rows, collect_sorted_tuples

TRACKS = [
    make_listing(track_id="a", artist_name="Ann", popularity=90, energy=0.8),
    make_listing(
        track_id="a", artist_name="Ann", popularity=70, energy=0.8, genre="Rap"
    ),
    make_listing(track_id="b", artist_name=" Ann", popularity=60, energy=0.4),
    make_listing(track_id="c", artist_name="Bob", popularity=30, energy=0.3),
    make_listing(
        track_id="d", artist_name="Ann", popularity=50, energy=0.2, genre="Rap"
    ),
    make_listing(
        track_id="e", artist_name="Ann", popularity=40, energy=0.6, genre="Rap"
    ),
]
TABLES = {
    "tracks": TRACKS,
    "hit_thresholds": [
        {"genre": "Pop", "near_hit_min": 55, "hit_min": 80},
        {"genre": "Rap", "near_hit_min": 30, "hit_min": 45},
    ],
    "candidate_tracks": [make_listing(candidate_id=1, energy=0.24)],
    "track_refreshes": [
        make_reading(4, 0, popularity=50),
        make_reading(3, 1, popularity=85),
        make_reading(3, 1, popularity=85),
        make_reading(2, 2, popularity=70),
        make_reading(1, 3, popularity=80),
        make_reading(5, 0, track_id="always", popularity=80),
    ],
}

EXPECTED = {
    "artist_scorecard": [
        ("Ann", 4, 2, 60.0, 90, 2, True),
        ("Bob", 1, 1, 30.0, 30, 0, False),
    ],
    "artist_top_tracks": [
        ("Ann", 1, "a", "Song", 90, 60.0, 30.0),
        ("Ann", 2, "b", "Song", 60, 60.0, 0.0),
        ("Ann", 3, "d", "Song", 50, 60.0, -10.0),
        ("Bob", 1, "c", "Song", 30, 30.0, 0.0),
    ],
    "best_mood": [("Pop", "HAPPY-ENERGETIC", 90.0, 1), ("Rap", "CHILL-HAPPY", 50.0, 1)],
    "breakout_tracks": [("t", "Pop", 4, 50, 80, datetime(2025, 1, 2))],
    "candidate_hit_fit": [(1, "Pop", (0.8 - 0.24) / 0.8, "Rap", (0.24 - 0.2) / 0.2)],
    "conflicting_listings": [("a", 2, 2, 70, 90, "popularity")],
    "dedup_genre_loss": [
        ("Pop", 3, 3, 3, 0, 60.0, 60.0),
        ("Rap", 3, 3, 2, 1, 160 / 3, 45.0),
    ],
    "genre_overlap": [("Pop", "Rap", 1, 3, 3, 1 / 5)],
    "hit_threshold_review": [
        ("Pop", 3, 60, 90, 90, 55, 80, 1 / 3, -10),
        ("Rap", 2, 40, 50, 50, 30, 45, 1 / 2, -5),
    ],
    "track_hit_tiers": [
        ("a", "Pop", 90, "Real Hit", 30.0),
        ("b", "Pop", 60, "Middle", 0.0),
        ("c", "Pop", 30, "Low", -30.0),
        ("d", "Rap", 50, "Real Hit", 5.0),
        ("e", "Rap", 40, "Middle", -5.0),
    ],
}


def run(spark, query_name: str, data_dir):
    return registry.get_queries()[query_name](spark, str(data_dir))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, folder, name):
    assert_same_rows(collect_sorted_tuples(run(spark, name, folder)), EXPECTED[name])


def test_only_varying_feature_is_top_hit_driver(spark, folder):
    assert_same_rows(
        collect_sorted_tuples(
            run(spark, "hit_drivers_all_genres", folder).filter("rank_in_genre = 1")
        ),
        [
            ("Pop", "energy", 0.8, 0.35, 0.45 / math.sqrt(0.07), 1),
            ("Rap", "energy", 0.2, 0.6, -0.4 / math.sqrt(0.08), 1),
        ],
    )


def test_baselines_predict_training_set_means(spark, tmp_path):
    train_rows = [
        make_listing(track_id=None, popularity=80),
        make_listing(track_id=None, genre="Rap", popularity=40),
    ]
    test_rows = [
        make_listing(track_id="held out 7", popularity=70),
        make_listing(track_id="held out 7", genre="Rap", popularity=30),
    ]
    assert_same_rows(
        collect_sorted_tuples(
            run(
                spark,
                "baseline_metrics",
                write_data_dir(tmp_path, {"tracks": train_rows + test_rows}),
            )
        ),
        [
            ("genre_mean", 2, 10.0, 10.0, 1 - 100 / 400),
            ("overall_mean", 2, math.sqrt(500), 20.0, 1 - 500 / 400),
        ],
    )


def test_shortlist_ranks_top_emerging_artists_in_smaller_genre(spark, tmp_path):
    artist_scores = [
        ("Ann", 90),
        ("Ann", 70),
        ("Bob", 80),
        ("Cy", 60),
        *[("House Band", 50)] * 96,
    ]
    rows = [
        make_listing(genre="Folk", artist_name=artist, popularity=score)
        for artist, score in artist_scores
    ] + [make_listing()] * 300
    tracks = [{**row, "track_id": str(index)} for index, row in enumerate(rows)]
    assert collect_sorted_tuples(
        run(spark, "investment_shortlist", write_data_dir(tmp_path, {"tracks": tracks}))
    ) == [
        ("Folk", 51 * (1 - 100 / 400), 1, "Bob", 1, 80.0),
        ("Folk", 51 * (1 - 100 / 400), 2, "Ann", 2, 80.0),
    ]
