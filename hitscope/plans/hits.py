"""Queries that analyse the characteristics of hit tracks."""

from pyspark.sql import DataFrame, SparkSession

from hitscope.analytics import effects, hits, readings, thresholds
from hitscope.operators.materialize import materialize
from hitscope.plans.inputs import load_cutoffs, load_tracks
from hitscope.policy import FOCUS_GENRES, NEAR_HIT_MEASURES, TOP_KEYS
from hitscope.schema import AUDIO_MEASURES, CATEGORICAL_COLUMNS
from hitscope.sources.tables import read_table


def hit_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean audio measures for hits and non-hits in Pop and Rap."""
    return hits.hit_profile(
        load_tracks(spark, data_dir, *AUDIO_MEASURES, genres=FOCUS_GENRES)
    )


def hit_feature_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference in each audio measure (hits minus non-hits) for Pop and Rap."""
    return hits.hit_difference(
        load_tracks(spark, data_dir, *AUDIO_MEASURES, genres=FOCUS_GENRES)
    )


def near_hit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean audio measures for near-hits and hits in Pop and Rap."""
    return hits.near_hit_profile(
        load_tracks(spark, data_dir, *NEAR_HIT_MEASURES, genres=FOCUS_GENRES)
    )


def near_hit_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference in seven audio measures (hits minus near-hits) for Pop and Rap."""
    return hits.near_hit_difference(
        load_tracks(spark, data_dir, *NEAR_HIT_MEASURES, genres=FOCUS_GENRES)
    )


def near_hit_gaps_all_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hits with near-hits in every genre that has cutoffs."""
    return hits.near_hit_gaps(
        load_tracks(spark, data_dir, *NEAR_HIT_MEASURES), load_cutoffs(spark, data_dir)
    )


def near_hit_gaps_measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hits with near-hits, using each genre's 90th and 75th percentiles as cutoffs."""
    tracks = materialize(
        load_tracks(spark, data_dir, *NEAR_HIT_MEASURES).drop("track_id")
    )
    return hits.near_hit_gaps(tracks, thresholds.compute_percentile_cutoffs(tracks))


def hit_rate_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five musical keys by hit rate for each of Pop and Rap."""
    return hits.rank_by_hit_rate(
        load_tracks(spark, data_dir, "key", genres=FOCUS_GENRES), "key", limit=TOP_KEYS
    )


def hit_rate_by_time_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank time signatures by hit rate for each of Pop and Rap."""
    return hits.rank_by_hit_rate(
        load_tracks(spark, data_dir, "time_signature", genres=FOCUS_GENRES),
        "time_signature",
    )


def hit_rates_all_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rates by key, mode and time signature in every genre that has cutoffs."""
    return hits.hit_rates(
        load_tracks(spark, data_dir, *CATEGORICAL_COLUMNS),
        load_cutoffs(spark, data_dir),
    )


def hit_drivers_all_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the audio measures that best distinguish each genre's top decile, by effect size."""
    return effects.compute_hit_effect_sizes(
        load_tracks(spark, data_dir, *AUDIO_MEASURES)
    )


def feature_popularity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each audio measure and popularity, per genre."""
    return effects.popularity_correlations(
        load_tracks(spark, data_dir, *AUDIO_MEASURES)
    )


def breakout_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks that became hits between their first and latest readings."""
    return readings.find_breakout_tracks(
        read_table(spark, data_dir, "track_refreshes"), load_cutoffs(spark, data_dir)
    )
