"""Analytics on readings (re-fetched listings), which may be late, out of order or duplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitscope.analytics.catalog import DEDUP_ORDER_COLUMNS
from hitscope.analytics.thresholds import Cutoffs, is_hit, with_cutoffs
from hitscope.operators.dedup import max_row_per_key

# Readings are ordered by event time, never by arrival time.
_RECENCY_COLUMNS = ("fetched_at", "refresh_id")


def get_latest_readings(
    readings: DataFrame, columns: Sequence[str] = DEDUP_ORDER_COLUMNS
) -> DataFrame:
    """Return each track's latest valid reading with ``fetched_at``, ``refresh_id`` and ``columns``. Supports streaming."""
    return max_row_per_key(
        _filter_valid_readings(readings), ["track_id"], [*_RECENCY_COLUMNS, *columns]
    )


def find_breakout_tracks(readings: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Return tracks that are hits at their latest reading but not their first, using the latest genre's cut-off."""
    # Pre-aggregate to one row per score to bound the row count of frequently fetched tracks.
    score_stats = _filter_valid_readings(readings).groupBy("track_id", "popularity")
    score_stats = score_stats.agg(
        F.count_distinct("refresh_id").alias("readings"),
        F.min(F.struct(*_RECENCY_COLUMNS, "popularity")).alias("first"),
        F.max(F.struct(*_RECENCY_COLUMNS, "popularity", "genre")).alias("latest"),
    )
    histories = score_stats.groupBy("track_id").agg(
        F.max("latest").genre.alias("genre"),
        F.sum("readings").alias("reading_count"),
        F.min("first").popularity.alias("first_popularity"),
        F.max("latest").popularity.alias("latest_popularity"),
        F.collect_list("first").alias("debuts"),
    )
    hit_min = F.col("hit_min")
    breakouts = with_cutoffs(histories, cutoffs).filter(
        (F.col("first_popularity") < hit_min) & (F.col("latest_popularity") >= hit_min)
    )
    first_hit = F.array_min(
        F.filter("debuts", lambda reading: reading.popularity >= hit_min)
    )
    return breakouts.select(
        *histories.drop("debuts").columns, first_hit.fetched_at.alias("first_hit_at")
    )


def compute_daily_increments(readings: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Compute each reading's increments to the daily genre totals, keyed by ``refresh_id``. Supports streaming."""
    popularity = F.col("popularity")
    return with_cutoffs(
        readings.filter(F.col("fetched_at").isNotNull()), cutoffs
    ).select(
        "refresh_id",
        F.col("fetched_at").cast("date").alias("fetch_date"),
        "genre",
        F.lit(1).alias("reading_count"),
        F.when(is_hit(), 1).otherwise(0).alias("hit_count"),
        popularity.isNotNull().cast("int").alias("scored_count"),
        popularity.alias("popularity_sum"),
    )


def daily_hit_rates(totals: DataFrame) -> DataFrame:
    """Compute hit rate and mean popularity from ``compute_daily_increments`` output summed per day and genre."""
    return totals.select(
        "fetch_date",
        "genre",
        "reading_count",
        "hit_count",
        (F.col("hit_count") * 100 / F.col("reading_count")).alias("hit_rate"),
        F.try_divide("popularity_sum", "scored_count").alias("avg_popularity"),
    )


def _filter_valid_readings(readings: DataFrame) -> DataFrame:
    return readings.filter(
        F.col("track_id").isNotNull()
        & F.col("fetched_at").isNotNull()
        & F.col("popularity").isNotNull()
    )
