"""Talent scouting queries: artists to sign, tracks to promote and candidate recordings."""

from pyspark.sql import DataFrame, SparkSession

from hitscope.analytics import artists, similarity
from hitscope.plans.inputs import load_cutoffs, load_tracks
from hitscope.policy import FOCUS_GENRES, SLEEPER_GENRE, SOUND_MEASURES
from hitscope.sources.tables import read_table

_SLEEPER_INPUT_COLUMNS = (*similarity.SLEEPER_COLUMNS, *SOUND_MEASURES)


def emerging_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two emerging artists (few tracks, high mean popularity) in each of Pop and Rap."""
    return artists.emerging(
        load_tracks(spark, data_dir, "artist_name", genres=FOCUS_GENRES)
    )


def investment_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two emerging artists in each popular, under-supplied genre."""
    return artists.investment_shortlist(load_tracks(spark, data_dir, "artist_name"))


def artist_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each artist's catalogue size, reach, popularity and hits."""
    return artists.build_artist_scorecard(
        load_tracks(spark, data_dir, "artist_name"), load_cutoffs(spark, data_dir)
    )


def artist_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's three most popular tracks."""
    return artists.top_tracks(load_tracks(spark, data_dir, "artist_name", "track_name"))


def sleeper_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five low-popularity R&B tracks most similar to the average R&B hit."""
    return similarity.sleepers(
        load_tracks(spark, data_dir, *_SLEEPER_INPUT_COLUMNS, genres=[SLEEPER_GENRE])
    )


def sleepers_all_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's five below-median tracks most similar to its top popularity decile."""
    return similarity.sleepers_by_genre(
        load_tracks(spark, data_dir, *_SLEEPER_INPUT_COLUMNS)
    )


def sleeper_nearest_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most similar R&B hit for each low-popularity R&B track."""
    return similarity.nearest_hits(
        load_tracks(spark, data_dir, *SOUND_MEASURES, genres=[SLEEPER_GENRE])
    )


def candidate_hit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unreleased recording to the genre with the most similar average hit."""
    candidates = read_table(spark, data_dir, "candidate_tracks")
    tracks = load_tracks(spark, data_dir, *SOUND_MEASURES)
    return similarity.genre_fit(candidates, tracks, load_cutoffs(spark, data_dir))
