"""Audio similarity to hits, for sleepers (low-popularity catalogue tracks) and unreleased candidates."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitscope.analytics.catalog import scored
from hitscope.analytics.thresholds import (
    Cutoffs,
    is_hit,
    popularity_percentiles,
    with_cutoffs,
)
from hitscope.functions.audio import profile_distance
from hitscope.functions.numbers import all_finite
from hitscope.operators.joins import attach_array_column, lookup_join
from hitscope.operators.materialize import materialize
from hitscope.operators.neighbours import nearest_neighbours
from hitscope.operators.ranking import top_n_per_group, top_n_rows
from hitscope.policy import (
    SLEEPER_POPULARITY_THRESHOLD,
    SLEEPER_GENRE,
    SLEEPER_HIT_MIN,
    SOUND_MEASURES,
)

SLEEPER_COLUMNS = ("track_id", "track_name", "artist_name", "popularity")


def sleepers(
    tracks: DataFrame,
    genre: str = SLEEPER_GENRE,
    hit_min: int = SLEEPER_HIT_MIN,
    below: int = SLEEPER_POPULARITY_THRESHOLD,
    limit: int = 5,
    measures: Sequence[str] = SOUND_MEASURES,
) -> DataFrame:
    """Return the genre's tracks with popularity under ``below`` that are closest to its mean hit profile."""
    genre_tracks = materialize(
        scored(tracks, [genre]).select(*SLEEPER_COLUMNS, *measures)
    )
    profile = (
        genre_tracks.filter(F.col("popularity") >= hit_min)
        .agg(_mean_profile(measures))
        .scalar()
    )
    distances = _with_distance(
        genre_tracks.filter(F.col("popularity") < below).withColumn("profile", profile),
        measures,
    )
    nearest = top_n_rows(
        distances.select(*SLEEPER_COLUMNS, "audio_distance"),
        ["audio_distance", "track_id"],
        limit,
    )
    return nearest.withColumn("audio_distance", F.round("audio_distance", 4))


def sleepers_by_genre(
    tracks: DataFrame, limit: int = 5, measures: Sequence[str] = SOUND_MEASURES
) -> DataFrame:
    """Return each genre's tracks below median popularity that are closest to the mean profile of its top decile."""
    df = materialize(scored(tracks).select("genre", *SLEEPER_COLUMNS, *measures))
    df = lookup_join(
        df, popularity_percentiles(df).select("genre", "p50", "p90"), ["genre"]
    )
    profiles = (
        df.filter(F.col("popularity") >= F.col("p90"))
        .groupBy("genre")
        .agg(_mean_profile(measures))
    )
    below_median = lookup_join(
        df.filter(F.col("popularity") < F.col("p50")), profiles, ["genre"]
    )
    order_by = ["audio_distance", "track_id"]
    nearest = top_n_per_group(
        _with_distance(below_median, measures),
        "genre",
        order_by,
        limit,
        "rank_in_genre",
    )
    return nearest.select("genre", "rank_in_genre", *SLEEPER_COLUMNS, "audio_distance")


def nearest_hits(
    tracks: DataFrame,
    genre: str = SLEEPER_GENRE,
    hit_min: int = SLEEPER_HIT_MIN,
    below: int = SLEEPER_POPULARITY_THRESHOLD,
    measures: Sequence[str] = SOUND_MEASURES,
    slack: float = 1.1,
) -> DataFrame:
    """Match each sleeper in a genre to an approximate nearest hit, within ``slack`` times the minimum distance.

    Each measure is normalized by its mean over the hits. The result is empty if there are no hits or a mean is zero.
    """
    valid_tracks = scored(tracks, [genre]).filter(
        F.col("track_id").isNotNull() & all_finite(measures)
    )
    df = materialize(valid_tracks.select("track_id", "popularity", *measures))
    hit_condition = F.col("popularity") >= hit_min
    means = df.filter(hit_condition).agg(_mean_profile(measures)).first().profile
    scaled = df.withColumns(
        {
            name: F.try_divide(name, F.lit(means[name]).cast("double"))
            for name in measures
        }
    )
    scaled = scaled.filter(all_finite(measures))
    hits = scaled.filter(hit_condition).select(
        F.col("track_id").alias("hit_track_id"), *measures
    )
    matches = nearest_neighbours(
        scaled.filter(F.col("popularity") < below),
        hits,
        measures,
        "hit_track_id",
        slack=slack,
    )
    return matches.withColumnRenamed("distance", "audio_distance")


def genre_fit(
    candidates: DataFrame,
    tracks: DataFrame,
    cutoffs: Cutoffs,
    measures: Sequence[str] = SOUND_MEASURES,
) -> DataFrame:
    """Return each candidate's nearest genre by mean hit profile, and its distance to its own genre's profile."""
    profiles = (
        with_cutoffs(tracks, cutoffs)
        .filter(is_hit())
        .groupBy("genre")
        .agg(*(F.avg(name).alias(name) for name in measures))
        .filter(reduce(and_, (F.col(name) != 0 for name in measures)))
    )
    valid_candidates = candidates.filter(all_finite(measures)).select(
        "candidate_id", "genre", *measures
    )
    valid_candidates, block_count = attach_array_column(
        valid_candidates, profiles, "profiles"
    )

    def to_genre_distance(profile: Column) -> Column:
        return F.struct(
            profile_distance(profile, measures).alias("distance"),
            profile["genre"].alias("genre"),
        )

    own_profile = F.filter(
        "profiles", lambda profile: profile["genre"] == F.col("genre")
    )
    distances = valid_candidates.select(
        "candidate_id",
        "genre",
        F.array_min(F.transform(own_profile, to_genre_distance)).alias("own"),
        F.array_min(F.transform("profiles", to_genre_distance)).alias("best"),
    )
    if block_count > 1:
        distances = distances.groupBy("candidate_id", "genre").agg(
            F.min("own").alias("own"), F.min("best").alias("best")
        )
    return distances.select(
        "candidate_id",
        "genre",
        F.col("own.distance").alias("own_distance"),
        F.col("best.genre").alias("best_genre"),
        F.col("best.distance").alias("best_distance"),
    )


def _mean_profile(measures: Sequence[str]) -> Column:
    return F.struct(*(F.avg(name).alias(name) for name in measures)).alias("profile")


def _with_distance(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    distances = df.withColumn(
        "audio_distance", profile_distance(F.col("profile"), measures)
    )
    return distances.filter(F.col("audio_distance").isNotNull())
