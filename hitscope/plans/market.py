"""Queries for genre-level market analysis, popularity thresholds and moods."""

from pyspark.sql import DataFrame, SparkSession

from hitscope.analytics import market, moods, thresholds
from hitscope.plans.inputs import load_cutoffs, load_tracks
from hitscope.policy import BENCHMARK_GENRES, FOCUS_GENRES, SLEEPER_GENRE
from hitscope.schema import AUDIO_MEASURES


def market_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank popular genres with a below-average track count, best first."""
    return market.opportunities(load_tracks(spark, data_dir))


def genre_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, market share and popularity distribution of each genre."""
    return market.genre_summary(load_tracks(spark, data_dir))


def top_tracks_vs_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three songs in Pop, Rock and Rap, with their popularity margin over the genre."""
    return market.top_songs(
        load_tracks(
            spark, data_dir, "artist_name", "track_name", genres=BENCHMARK_GENRES
        )
    )


def popularity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50th, 75th and 90th popularity percentiles for each of Pop and Rap."""
    return thresholds.popularity_percentiles(
        load_tracks(spark, data_dir, genres=FOCUS_GENRES)
    )


def single_genre_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the R&B popularity percentiles on which the sleeper search cutoffs are based."""
    return thresholds.genre_percentiles(
        load_tracks(spark, data_dir, genres=[SLEEPER_GENRE]), SLEEPER_GENRE
    )


def audio_percentiles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and upper percentiles of each audio measure per genre."""
    return thresholds.audio_percentiles(load_tracks(spark, data_dir, *AUDIO_MEASURES))


def hit_threshold_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each genre's exact percentiles with its manually maintained cutoffs."""
    return thresholds.compare_cutoffs(
        load_tracks(spark, data_dir), load_cutoffs(spark, data_dir)
    )


def track_hit_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each track a popularity tier based on its genre's percentiles."""
    return thresholds.assign_popularity_tiers(load_tracks(spark, data_dir))


def mood_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean popularity per energy/valence quadrant for Pop and Rap."""
    return moods.mood_popularity(_load_mood_tracks(spark, data_dir))


def best_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most popular mood quadrant for each of Pop and Rap."""
    return moods.best_mood(_load_mood_tracks(spark, data_dir))


def mood_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster Pop and Rap tracks with k-means, using the four moods as initial centroids."""
    return moods.mood_clusters(_load_mood_tracks(spark, data_dir))


def _load_mood_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_tracks(spark, data_dir, "energy", "valence", genres=FOCUS_GENRES)
