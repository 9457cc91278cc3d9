"""Popularity thresholds per genre: percentiles computed from the tracks, and manually maintained cut-offs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitscope.analytics.catalog import scored
from hitscope.functions.numbers import nan_to_null
from hitscope.functions.text import has_text
from hitscope.operators.joins import lookup_join
from hitscope.operators.materialize import in_workspace, materialize
from hitscope.operators.summaries import (
    PERCENTILES,
    continuous_percentiles,
    histogram,
    with_percentiles,
)
from hitscope.policy import Cutoff
from hitscope.schema import AUDIO_MEASURES

# A mapping of genre to cut-offs, or a DataFrame with the columns genre, near_hit_min and hit_min.
Cutoffs = Mapping[str, Cutoff] | DataFrame

_PERCENTILES = tuple(f"p{percent}" for percent in PERCENTILES)


def with_cutoffs(df: DataFrame, cutoffs: Cutoffs, how: str = "inner") -> DataFrame:
    """Add the ``near_hit_min`` and ``hit_min`` of each row's genre. With ``how="left"``, unmatched genres get nulls."""
    if isinstance(cutoffs, DataFrame):
        return lookup_join(df, cutoffs.select("genre", *Cutoff._fields), ["genre"], how)

    def lookup_cutoff(field: str) -> Column:
        cases = (
            F.when(F.col("genre") == genre, getattr(cutoff, field))
            for genre, cutoff in cutoffs.items()
        )
        return F.coalesce(*cases, F.lit(None).cast("int"))

    filtered = df if how == "left" else df.filter(F.col("genre").isin(list(cutoffs)))
    return filtered.withColumns(
        {field: lookup_cutoff(field) for field in Cutoff._fields}
    )


def is_hit() -> Column:
    """Return whether a row from ``with_cutoffs`` is a hit, or null if its popularity or cut-off is null."""
    return F.col("popularity") >= F.col("hit_min")


def popularity_percentiles(
    tracks: DataFrame, genres: Sequence[str] | None = None
) -> DataFrame:
    """Compute the exact 50th, 75th and 90th popularity percentiles for each genre that has scored tracks."""
    return (
        _build_popularity_histogram(scored(tracks, genres))
        .groupBy("genre")
        .agg(*_histogram_aggregates())
    )


def genre_percentiles(tracks: DataFrame, genre: str) -> DataFrame:
    """Return one genre's ``popularity_percentiles`` as exactly one row, with nulls if it has no scored tracks."""
    return _build_popularity_histogram(scored(tracks, [genre])).agg(
        F.lit(genre).alias("genre"), *_histogram_aggregates()
    )


def compute_percentile_cutoffs(
    tracks: DataFrame, genres: Sequence[str] | None = None
) -> DataFrame:
    """Compute cut-offs at the 75th and 90th percentiles, as a drop-in replacement for manual cut-offs."""
    return (
        popularity_percentiles(tracks, genres)
        .select("genre", "p75", "p90")
        .toDF("genre", *Cutoff._fields)
    )


def compare_cutoffs(tracks: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Compare each genre's computed percentiles with its manual cut-offs, including genres that lack either."""
    genre_stats = (
        with_cutoffs(_build_popularity_histogram(scored(tracks)), cutoffs, "left")
        .groupBy("genre")
        .agg(
            *_histogram_aggregates(),
            F.sum(is_hit().cast("int") * F.col("row_count")).alias("hit_count"),
        )
    )
    return genre_stats.join(cutoffs, "genre", "full").select(
        "genre",
        F.zeroifnull("track_count").alias("track_count"),
        *_PERCENTILES,
        *Cutoff._fields,
        (F.col("hit_count") / F.col("track_count")).alias("hit_share"),
        (F.col("hit_min") - F.col("p90")).alias("hit_gap"),
    )


def assign_popularity_tiers(tracks: DataFrame) -> DataFrame:
    """Assign each scored track a tier from its genre's percentiles, and add its difference from the genre mean."""
    scored_tracks = materialize(
        scored(tracks).select("track_id", "genre", "popularity")
    )
    popularity = F.col("popularity")
    mean = F.sum(popularity * F.col("row_count")) / F.sum("row_count")
    genre_stats = (
        _build_popularity_histogram(scored_tracks)
        .groupBy("genre", *_PERCENTILES)
        .agg(mean.alias("genre_avg"))
    )
    tier = (
        F.when(popularity >= F.col("p90"), "Real Hit")
        .when(popularity >= F.col("p75"), "Almost Hit")
        .when(popularity >= F.col("p50"), "Middle")
        .otherwise("Low")
    )
    return lookup_join(scored_tracks, genre_stats, ["genre"]).select(
        *scored_tracks.columns,
        tier.alias("tier"),
        (popularity - F.col("genre_avg")).alias("delta_vs_genre"),
    )


@in_workspace
def audio_percentiles(
    tracks: DataFrame, measures: Sequence[str] = AUDIO_MEASURES, rank_error: float = 0.0
) -> DataFrame:
    """Compute the median and upper percentiles of each measure per genre, ignoring nulls and NaNs.

    Results are exact by default. ``rank_error`` is the allowed error in rank, as a fraction of the value count.
    """
    measure_cols = (nan_to_null(F.col(name)).alias(name) for name in measures)
    wide_df = materialize(
        tracks.filter(has_text("genre")).select("genre", *measure_cols)
    )
    long_df = wide_df.unpivot("genre", None, "feature", "value")
    return continuous_percentiles(
        long_df, ["genre", "feature"], "value", rank_error=rank_error
    )


def _build_popularity_histogram(df: DataFrame) -> DataFrame:
    return with_percentiles(
        histogram(df, ["genre"], "popularity"), ["genre"], "popularity"
    )


def _histogram_aggregates() -> list[Column]:
    return [
        *(F.min(name).alias(name) for name in _PERCENTILES),
        F.zeroifnull(F.sum("row_count")).alias("track_count"),
    ]
