"""Associations between audio measures and popularity in each genre, without predefined cut-offs.

Both analyses start from the moments of each measure per genre and popularity score. A single pass is enough: the top
decile is a range of scores, so it can be selected from the aggregated rows without rescanning the tracks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitscope.analytics.catalog import scored
from hitscope.functions.numbers import is_finite
from hitscope.operators.ranking import top_n_per_group
from hitscope.operators.summaries import aggregate_per_measure, with_percentiles
from hitscope.schema import AUDIO_MEASURES

_GROUP_KEYS = ("genre", "feature")


def compute_hit_effect_sizes(
    tracks: DataFrame, measures: Sequence[str] = AUDIO_MEASURES
) -> DataFrame:
    """Rank the measures by how strongly they separate each genre's top popularity decile from its other tracks.

    ``effect_size`` is the difference between the two means divided by the standard deviation of the whole genre.
    """
    bins = with_percentiles(
        _moments_by_score(scored(tracks), measures), _GROUP_KEYS, "popularity", [90]
    )
    in_top_decile = F.col("popularity") >= F.col("p90")

    def mean_where(condition: Column) -> Column:
        return F.try_divide(
            F.sum(F.when(condition, F.col("total"))),
            F.sum(F.when(condition, F.col("n"))),
        )

    effects = bins.groupBy(*_GROUP_KEYS).agg(
        mean_where(in_top_decile).alias("hit_mean"),
        mean_where(~in_top_decile).alias("non_hit_mean"),
        F.try_divide(
            mean_where(in_top_decile) - mean_where(~in_top_decile),
            F.sqrt(F.try_divide(_squared_deviations(), F.sum("n") - 1)),
        ).alias("effect_size"),
    )
    # Round so that floating-point noise does not break ties between equal effect sizes.
    order_by = [F.round(F.abs("effect_size"), 9).desc(), "feature"]
    return top_n_per_group(effects, "genre", order_by, len(measures), "rank_in_genre")


def popularity_correlations(
    tracks: DataFrame, measures: Sequence[str] = AUDIO_MEASURES
) -> DataFrame:
    """Compute the Pearson correlation of popularity with each measure's finite values; null if either is constant."""
    cleaned = scored(tracks).withColumns(
        {name: F.when(is_finite(F.col(name)), F.col(name)) for name in measures}
    )
    n, popularity = F.col("n"), F.col("popularity")
    bins = _moments_by_score(cleaned, measures).withColumn(
        "score_offset", popularity - _group_mean(n * popularity)
    )
    score_offset = F.col("score_offset")
    correlation = F.try_divide(
        F.sum(n * score_offset * F.col("offset")),
        F.sqrt(F.sum(n * score_offset**2)) * F.sqrt(_squared_deviations()),
    )
    return bins.groupBy(*_GROUP_KEYS).agg(
        F.sum(n).alias("pair_count"),
        F.when(F.count_if(n > 0) > 1, correlation).alias("correlation"),
    )


def _moments_by_score(tracks: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute moments per genre, score and measure. ``offset`` is the mean at that score minus the genre mean."""
    bins = aggregate_per_measure(
        tracks.withColumns({name: F.col(name).cast("double") for name in measures}),
        ["genre", "popularity"],
        measures,
        row_count=lambda _: F.count("*"),
        n=F.count,
        total=F.sum,
        variance=F.var_pop,
        low=F.min,
        high=F.max,
    )
    return bins.withColumn(
        "offset", F.try_divide("total", "n") - _group_mean(F.col("total"))
    )


def _group_mean(total: Column) -> Column:
    group_window = Window.partitionBy(*_GROUP_KEYS)
    return F.try_divide(F.sum(total).over(group_window), F.sum("n").over(group_window))


def _squared_deviations() -> Column:
    """Return a measure's total sum of squares: the within-score plus the between-score squared deviations.

    Null for a constant measure, which is detected by its range because rounding can leave the sum just above zero.
    """
    return F.when(
        F.max("high") - F.min("low") != 0,
        F.sum(F.col("n") * (F.col("variance") + F.col("offset") ** 2)),
    )
