"""Artist performance metrics and signing candidates. Artists are identified by their trimmed name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitscope.analytics.catalog import scored
from hitscope.analytics.market import opportunities
from hitscope.analytics.thresholds import Cutoffs, is_hit, with_cutoffs
from hitscope.functions.numbers import rounded_ratio
from hitscope.functions.text import has_text
from hitscope.operators.joins import lookup_join
from hitscope.operators.materialize import materialize
from hitscope.operators.ranking import top_n_per_group
from hitscope.policy import EMERGING_MAX_TRACKS, EMERGING_MIN_POPULARITY, FOCUS_GENRES


def emerging(
    tracks: DataFrame,
    genres: Sequence[str] | None = FOCUS_GENRES,
    limit: int = 2,
    max_tracks: int = EMERGING_MAX_TRACKS,
    min_popularity: float = EMERGING_MIN_POPULARITY,
) -> DataFrame:
    """Return each genre's most popular artists among those with few tracks in it. Ties favour fewer tracks."""
    artists = (
        _explode_artists(scored(tracks, genres))
        .groupBy("genre", "artist_name")
        .agg(*_artist_aggregates(), F.sum("popularity").alias("popularity_sum"))
        .filter(_is_emerging(max_tracks, min_popularity))
    )
    order_by = [F.desc("avg_popularity"), "track_count", "artist_name"]
    return top_n_per_group(artists, "genre", order_by, limit, "rank_in_genre").select(
        "genre",
        "rank_in_genre",
        "artist_name",
        "track_count",
        rounded_ratio(F.col("popularity_sum"), F.col("track_count")).alias(
            "avg_popularity"
        ),
        "peak_popularity",
    )


def investment_shortlist(tracks: DataFrame, limit: int = 2) -> DataFrame:
    """Return the top emerging artists in each popular, under-supplied genre, with the genre's opportunity score."""
    scored_tracks = materialize(
        scored(tracks).select("genre", "artist_name", "popularity")
    )
    genre_scores = opportunities(scored_tracks).select("genre", "opportunity_score")
    artists = emerging(
        lookup_join(scored_tracks, genre_scores, ["genre"]), genres=None, limit=limit
    )
    return lookup_join(artists, genre_scores, ["genre"]).select(
        "genre",
        "opportunity_score",
        "rank_in_genre",
        "artist_name",
        "track_count",
        "avg_popularity",
    )


def build_artist_scorecard(tracks: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Return one row per artist with track, genre and hit counts, mean and peak popularity, and an emerging flag."""
    artists = (
        with_cutoffs(_explode_artists(tracks), cutoffs, "left")
        .groupBy("artist_name")
        .agg(
            *_artist_aggregates(),
            F.count_distinct(F.when(has_text("genre"), F.col("genre"))).alias(
                "genre_count"
            ),
            F.count_if(is_hit()).alias("hit_count"),
        )
    )
    return artists.select(
        "artist_name",
        "track_count",
        "genre_count",
        "avg_popularity",
        "peak_popularity",
        "hit_count",
        _is_emerging(EMERGING_MAX_TRACKS, EMERGING_MIN_POPULARITY).alias("emerging"),
    )


def top_tracks(tracks: DataFrame, limit: int = 3) -> DataFrame:
    """Return each artist's most popular tracks and their difference from the artist's mean popularity.

    The mean uses a separate aggregation because a second window would send all of a prolific artist's rows to one task.
    """
    artist_tracks = _explode_artists(tracks)
    artist_means = artist_tracks.groupBy("artist_name").agg(
        F.avg("popularity").alias("artist_avg")
    )
    ranked = top_n_per_group(
        artist_tracks,
        "artist_name",
        [F.desc("popularity"), "track_id"],
        limit,
        "rank_in_artist",
    )
    return ranked.join(artist_means, "artist_name").select(
        "artist_name",
        "rank_in_artist",
        "track_id",
        "track_name",
        "popularity",
        "artist_avg",
        (F.col("popularity") - F.col("artist_avg")).alias("delta_vs_artist"),
    )


def _explode_artists(tracks: DataFrame) -> DataFrame:
    valid_tracks = tracks.filter(
        F.col("popularity").isNotNull() & has_text("artist_name")
    )
    return valid_tracks.withColumn("artist_name", F.trim("artist_name"))


def _artist_aggregates() -> list[Column]:
    return [
        F.count("*").alias("track_count"),
        F.avg("popularity").alias("avg_popularity"),
        F.max("popularity").alias("peak_popularity"),
    ]


def _is_emerging(max_tracks: int, min_popularity: float) -> Column:
    return (F.col("track_count") <= max_tracks) & (
        F.col("avg_popularity") >= min_popularity
    )
