"""Comparisons of hits with other tracks, given a cut-off per genre. All genres are processed in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitscope.analytics.thresholds import Cutoffs, is_hit, with_cutoffs
from hitscope.functions.numbers import rounded_ratio, stable_round
from hitscope.operators.joins import lookup_join
from hitscope.operators.materialize import materialize_with_size
from hitscope.operators.ranking import top_n_per_group
from hitscope.operators.summaries import aggregate_per_measure
from hitscope.policy import CUTOFFS, NEAR_HIT_MEASURES, REPORT_DECIMALS
from hitscope.schema import AUDIO_MEASURES, CATEGORICAL_COLUMNS

# Minimum sample size: a hit rate based on fewer tracks is mostly noise.
MIN_RATE_TRACKS = 30


def hit_profile(
    tracks: DataFrame,
    cutoffs: Cutoffs = CUTOFFS,
    measures: Sequence[str] = AUDIO_MEASURES,
) -> DataFrame:
    """Compute the mean audio measures of each genre's hits and scored non-hits."""
    status = F.when(is_hit(), "Hit").otherwise("Non-Hit").alias("hit_status")
    return (
        _filter_scored_with_cutoffs(tracks, cutoffs)
        .groupBy("genre", status)
        .agg(*_rounded_means(measures))
    )


def hit_difference(
    tracks: DataFrame,
    cutoffs: Cutoffs = CUTOFFS,
    measures: Sequence[str] = AUDIO_MEASURES,
) -> DataFrame:
    """Compute each measure's hit mean minus its scored non-hit mean, per genre; null if either group is empty."""
    return (
        _filter_scored_with_cutoffs(tracks, cutoffs)
        .groupBy("genre")
        .agg(*_rounded_differences(measures))
    )


def near_hit_profile(
    tracks: DataFrame,
    cutoffs: Cutoffs = CUTOFFS,
    measures: Sequence[str] = NEAR_HIT_MEASURES,
) -> DataFrame:
    """Compute the track count and mean audio measures of each genre's hits and near-hits."""
    status = F.when(is_hit(), "Real Hit").otherwise("Almost Hit").alias("hit_status")
    grouped = _filter_hits_and_near_hits(tracks, cutoffs).groupBy("genre", status)
    return grouped.agg(F.count("*").alias("track_count"), *_rounded_means(measures))


def near_hit_difference(
    tracks: DataFrame,
    cutoffs: Cutoffs = CUTOFFS,
    measures: Sequence[str] = NEAR_HIT_MEASURES,
) -> DataFrame:
    """Compute each measure's hit mean minus its near-hit mean, per genre; null if either group is empty."""
    return (
        _filter_hits_and_near_hits(tracks, cutoffs)
        .groupBy("genre")
        .agg(*_rounded_differences(measures))
    )


def near_hit_gaps(
    tracks: DataFrame, cutoffs: Cutoffs, measures: Sequence[str] = NEAR_HIT_MEASURES
) -> DataFrame:
    """Return ``near_hit_difference`` unrounded and in long format, with the count and mean of both groups."""
    group_stats = aggregate_per_measure(
        _filter_hits_and_near_hits(tracks, cutoffs),
        ["genre"],
        measures,
        real_count=lambda value: F.count(F.when(is_hit(), value)),
        almost_count=lambda value: F.count(F.when(~is_hit(), value)),
        real_mean=lambda value: F.avg(F.when(is_hit(), value)),
        almost_mean=lambda value: F.avg(F.when(~is_hit(), value)),
    )
    return group_stats.withColumn("gap", F.col("real_mean") - F.col("almost_mean"))


def rank_by_hit_rate(
    tracks: DataFrame,
    attribute: str,
    cutoffs: Cutoffs = CUTOFFS,
    limit: int | None = None,
    min_tracks: int = MIN_RATE_TRACKS,
) -> DataFrame:
    """Rank the values of ``attribute`` within each genre by hit percentage. Unscored tracks count as non-hits."""
    rates = (
        with_cutoffs(tracks, cutoffs)
        .filter(F.col(attribute) != "")
        .groupBy("genre", attribute)
        .agg(*_hit_count_aggregates())
        .filter(F.col("total_tracks") >= min_tracks)
        .withColumn("hit_rate", _hit_rate())
    )
    ranked = top_n_per_group(
        rates, "genre", [F.desc("hit_rate"), attribute], limit, "rank_in_genre"
    )
    return ranked.select(
        "genre", "rank_in_genre", attribute, "total_tracks", "hit_rate"
    )


def hit_rates(
    tracks: DataFrame,
    cutoffs: Cutoffs,
    attributes: Sequence[str] = CATEGORICAL_COLUMNS,
    min_tracks: int = MIN_RATE_TRACKS,
) -> DataFrame:
    """Compute the hit rate for each value of each attribute, alongside the genre's overall hit rate."""
    counts = materialize_with_size(
        with_cutoffs(tracks, cutoffs)
        .groupBy("genre", *attributes)
        .agg(*_hit_count_aggregates())
    )
    sums = [F.sum(name).alias(name) for name in ("total_tracks", "hit_count")]
    category_rates = (
        counts.unpivot(
            ["genre", "total_tracks", "hit_count"],
            list(attributes),
            "attribute",
            "category",
        )
        .filter(F.col("category") != "")
        .groupBy("genre", "attribute", "category")
        .agg(*sums)
        .filter(F.col("total_tracks") >= min_tracks)
        .withColumn("hit_rate", _hit_rate())
    )
    genre_rates = (
        counts.groupBy("genre")
        .agg(*sums)
        .select("genre", _hit_rate().alias("genre_hit_rate"))
    )
    return lookup_join(category_rates, genre_rates, ["genre"])


def _filter_scored_with_cutoffs(tracks: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    return with_cutoffs(tracks, cutoffs).filter(F.col("popularity").isNotNull())


def _filter_hits_and_near_hits(tracks: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    return with_cutoffs(tracks, cutoffs).filter(
        F.col("popularity") >= F.col("near_hit_min")
    )


def _rounded_means(measures: Sequence[str]) -> list[Column]:
    return [
        stable_round(F.avg(name), REPORT_DECIMALS[name]).alias(name)
        for name in measures
    ]


def _rounded_differences(measures: Sequence[str]) -> list[Column]:
    def mean_difference(name: str) -> Column:
        return F.avg(F.when(is_hit(), F.col(name))) - F.avg(
            F.when(~is_hit(), F.col(name))
        )

    return [
        stable_round(mean_difference(name), REPORT_DECIMALS[name]).alias(f"diff_{name}")
        for name in measures
    ]


def _hit_count_aggregates() -> list[Column]:
    return [F.count("*").alias("total_tracks"), F.count_if(is_hit()).alias("hit_count")]


def _hit_rate() -> Column:
    return rounded_ratio(F.col("hit_count") * 100, F.col("total_tracks"))
