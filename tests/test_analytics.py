"""Brute-force checks for analytics that cannot be expressed in SQL, and tests for error-prone report rules."""

import numpy as np
import pytest

from hitscope.analytics import artists, audit, hits, market, moods, similarity
from hitscope.functions.audio import MOOD_CENTROIDS
from hitscope.plans import catalog as catalog_plans
from hitscope.plans import market as market_plans
from hitscope.plans import talent as talent_plans
from hitscope.policy import SOUND_MEASURES, Cutoff
from hitscope.schema import LISTING_COLUMNS
from tests.catalogues import make_listing
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    make_df,
    run_reference_sql,
    collect_sorted_tuples,
)
from tests.solvers import pairwise_distances

parametrize_catalogues = pytest.mark.parametrize("data", ["sf0.01", "awkward", "empty"])


@parametrize_catalogues
def test_mood_clusters_match_reference_k_means(spark, data_dirs, data):
    tracks = run_reference_sql("scored_tracks", data_dirs[data])
    tracks = tracks[
        tracks.genre.isin(["Pop", "Rap"])
        & np.isfinite(tracks.energy)
        & np.isfinite(tracks.valence)
    ]
    expected = []
    for genre, genre_tracks in tracks.groupby("genre"):
        points = genre_tracks[["energy", "valence"]].to_numpy()
        centroids = np.array(list(MOOD_CENTROIDS.values()))
        for _ in range(10):
            assignments = pairwise_distances(points, centroids).argmin(axis=1)
            for cluster_id in set(assignments):
                centroids[cluster_id] = points[assignments == cluster_id].mean(axis=0)
        for cluster_id, mood in enumerate(MOOD_CENTROIDS):
            scores = genre_tracks.popularity[assignments == cluster_id]
            expected.append(
                (
                    genre,
                    mood,
                    *centroids[cluster_id],
                    len(scores),
                    scores.mean() if len(scores) else None,
                )
            )
    assert_same_rows(
        collect_sorted_tuples(market_plans.mood_clusters(spark, data_dirs[data])),
        expected,
    )


def test_empty_mood_cluster_keeps_initial_centroid(spark):
    assert collect_sorted_tuples(
        moods.mood_clusters(
            make_df(spark, [make_listing(energy=0.5, valence=0.5)]), iterations=2
        )
    ) == [
        ("Pop", "CHILL-HAPPY", 0.25, 0.75, 0, None),
        ("Pop", "DARK-ENERGETIC", 0.75, 0.25, 0, None),
        ("Pop", "HAPPY-ENERGETIC", 0.5, 0.5, 1, 50.0),
        ("Pop", "SAD-CHILL", 0.25, 0.25, 0, None),
    ]


def test_audio_percentiles_are_exact_for_large_genres(spark, data_dirs):
    percentiles_df = market_plans.audio_percentiles_by_genre(spark, data_dirs["sf0.1"])
    assert_matches_sql(percentiles_df, "audio_percentiles_by_genre", data_dirs["sf0.1"])


@pytest.mark.parametrize("data", ["sf0.1", "awkward", "empty"])
def test_size_estimates_are_close_to_exact_counts(spark, data_dirs, data):
    exact_counts = connect_duckdb(data_dirs[data]).execute(
        """SELECT genre, count(*), count(DISTINCT track_id), count(DISTINCT nullif(trim(artist_name, ' '), ''))
           FROM tracks WHERE trim(genre, ' ') <> '' GROUP BY ROLLUP (genre)"""
    )
    expected = {
        genre: (row_count, pytest.approx(distinct_counts, rel=0.03))
        for genre, row_count, *distinct_counts in exact_counts.fetchall()
    }
    estimates = collect_sorted_tuples(
        catalog_plans.genre_size_estimates(spark, data_dirs[data])
    )
    assert {
        genre: (row_count, distinct_counts)
        for genre, row_count, *distinct_counts in estimates
    } == expected


@parametrize_catalogues
def test_sleeper_nearest_hit_matches_brute_force(spark, data_dirs, data):
    tracks = run_reference_sql("scored_tracks", data_dirs[data])
    tracks = (
        tracks[(tracks.genre == "R&B") & tracks.track_id.notna()]
        .set_index("track_id")
        .sort_index()
    )
    tracks = tracks[np.isfinite(tracks[list(SOUND_MEASURES)].astype(float)).all(axis=1)]
    features = tracks[list(SOUND_MEASURES)].astype(float)
    features /= features[tracks.popularity >= 54].mean()
    hit_features = features[tracks.popularity >= 54]
    sleeper_features = features[tracks.popularity < 49]
    distance_matrix = pairwise_distances(
        sleeper_features.to_numpy(), hit_features.to_numpy()
    )

    actual = collect_sorted_tuples(
        talent_plans.sleeper_nearest_hit(spark, data_dirs[data])
    )
    assert [row[:2] for row in actual] == list(
        tracks.popularity[sleeper_features.index].items()
    )
    for (_, _, hit_id, distance), hit_distances in zip(
        actual, distance_matrix, strict=True
    ):
        assert (
            distance
            == pytest.approx(hit_distances.min())
            == hit_distances[hit_features.index.get_loc(hit_id)]
        )


def test_market_includes_only_qualifying_genres(spark):
    scores_by_genre = {
        "Big": [40] * 9,
        "Small": [50, 50, 51],
        "Tiny": [99],
        "Unloved": [30] * 20,
    }
    tracks_df = make_df(
        spark,
        [
            make_listing(genre=genre, popularity=score)
            for genre in scores_by_genre
            for score in scores_by_genre[genre]
        ],
    )
    assert collect_sorted_tuples(market.opportunities(tracks_df, min_tracks=2)) == [
        (1, "Small", 3, 50.33, 0.58, 37.75)
    ]


def test_top_songs_groups_reissues_and_includes_uncredited_tracks_in_genre_mean(spark):
    rows = [
        make_listing(popularity=90),
        make_listing(track_name=" Song ", artist_name="Artist ", popularity=71),
        make_listing(artist_name=" ", popularity=100),
    ]
    top_songs_df = market.top_songs(make_df(spark, rows), min_tracks=1)
    assert collect_sorted_tuples(top_songs_df) == [
        ("Pop", 1, "Song", "Artist", 80.5, 87.0, -6.5)
    ]


@pytest.mark.parametrize("limit", [0, 2, 5000])
def test_top_songs_keeps_untitled_and_duplicate_tracks_and_skips_genres_without_songs(
    spark, limit
):
    rows = [
        make_listing(track_id=None, track_name=None, popularity=80),
        *[make_listing(popularity=80)] * 2,
        make_listing(track_name="Flop", popularity=-40),
        make_listing(track_name=None, artist_name=None, popularity=100),
        make_listing(track_name="Unscored", popularity=None),
        *[
            make_listing(genre="Uncredited", artist_name=None),
            make_listing(genre="Unloved", popularity=35),
        ]
        * 2,
        *[make_listing(genre=None)] * 2,
        make_listing(genre="Tiny"),
    ]
    expected = [
        ("Pop", 1, None, "Artist", 80.0, 60.0, 20.0),
        ("Pop", 2, "Song", "Artist", 80.0, 60.0, 20.0),
        ("Pop", 3, "Flop", "Artist", -40.0, 60.0, -100.0),
    ]
    assert (
        collect_sorted_tuples(
            market.top_songs(
                make_df(spark, rows), genres=None, limit=limit, min_tracks=2
            )
        )
        == expected[:limit]
    )


def test_emerging_artists_breaks_popularity_ties_by_fewest_tracks(spark):
    scores_by_artist = {"Ann": [70, 70], "Bo": [70], "Veteran": [99] * 6, "Dim": [59]}
    tracks_df = make_df(
        spark,
        [
            make_listing(artist_name=name, popularity=score)
            for name in scores_by_artist
            for score in scores_by_artist[name]
        ],
    )
    assert collect_sorted_tuples(
        artists.emerging(tracks_df, limit=9), "rank_in_genre", "artist_name"
    ) == [(1, "Bo"), (2, "Ann")]


def test_hit_rate_counts_null_popularity_as_non_hit(spark):
    tracks_df = make_df(
        spark,
        [make_listing(genre="Folk", popularity=score) for score in (20, 19, None)],
    )
    hit_rates_df = hits.rank_by_hit_rate(
        tracks_df, "mode", {"Folk": Cutoff(10, 20)}, min_tracks=3
    )
    assert collect_sorted_tuples(hit_rates_df) == [("Folk", 1, "Major", 3, 33.33)]


def test_hit_difference_is_null_when_a_comparison_group_is_empty(spark):
    rows = [
        make_listing(popularity=77, tempo=130.0),
        make_listing(popularity=76),
        make_listing(genre="Rap", popularity=72),
    ]
    assert collect_sorted_tuples(
        hits.hit_difference(make_df(spark, rows)), "genre", "diff_tempo"
    ) == [("Pop", 10.0), ("Rap", None)]


@pytest.mark.parametrize("search", [similarity.sleepers, similarity.nearest_hits])
def test_returns_no_sleepers_when_hit_profile_has_zero_mean(spark, search):
    rows = [
        make_listing(genre="R&B", track_id="hit", popularity=60, tempo=0.0),
        make_listing(genre="R&B", popularity=10),
    ]
    assert search(make_df(spark, rows)).collect() == []


def test_detects_conflicts_from_differing_or_partly_null_values_in_any_column(spark):
    rows, expected = [], []
    for column in set(LISTING_COLUMNS) - {"genre", "track_id"}:
        default = make_listing()[column]
        cases = {
            "other": [default, default * 2],
            "partly null": [default, None, None],
            "all null": [None, None],
        }
        rows += [
            make_listing(track_id=f"{column} {case}", **{column: value})
            for case in cases
            for value in cases[case]
        ]
        expected += [(f"{column} other", column), (f"{column} partly null", column)]
    assert collect_sorted_tuples(
        audit.conflicting_listings(make_df(spark, rows)),
        "track_id",
        "differing_columns",
    ) == sorted(expected)


@pytest.mark.parametrize("single_listings", [0, 20_000])
def test_conflicts_count_duplicates_and_ignore_null_ids_and_genres(
    spark, single_listings
):
    rows = [
        *(make_listing(track_id=str(i)) for i in range(single_listings)),
        *(make_listing(track_id=None, popularity=score) for score in (1, 2)),
        *(
            make_listing(track_id="copies", genre=genre, tempo=np.nan)
            for genre in ("Pop", "Pop", "Rap")
        ),
        *(make_listing(track_id="zeros", tempo=tempo) for tempo in (0.0, -0.0)),
        *(
            make_listing(track_id="bare", genre=None, popularity=None, key=key)
            for key in ("", None)
        ),
        *(
            make_listing(track_id="hot", genre=genre)
            for genre in [None, "", "Pop", "pop", "Pop "] * 100
        ),
        make_listing(
            track_id="hot", artist_name="Artist ", popularity=7, valence=np.nan
        ),
    ]
    assert collect_sorted_tuples(audit.conflicting_listings(make_df(spark, rows))) == [
        ("bare", 2, 0, None, None, "key"),
        ("hot", 501, 4, 7, 50, "artist_name,popularity,valence"),
    ]
