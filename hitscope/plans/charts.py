"""Queries that build chart data from the full catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitscope.analytics.catalog import deduplicate
from hitscope.analytics.thresholds import is_hit, with_cutoffs
from hitscope.dashboard import feeds
from hitscope.functions.text import has_text
from hitscope.plans.inputs import load_tracks
from hitscope.policy import CUTOFFS, FOCUS_GENRES
from hitscope.schema import AUDIO_MEASURES
from hitscope.sources.tables import read_table

# These measures all range from 0 to 1, so they can share an axis.
_COMPARABLE_MEASURES = (
    "acousticness",
    "danceability",
    "energy",
    "liveness",
    "speechiness",
    "valence",
)


def chart_heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heatmap data for mean popularity by genre and musical key."""
    tracks = load_tracks(spark, data_dir, "key").filter(
        has_text("genre") & has_text("key")
    )
    cells = feeds.heatmap_cells(tracks, "genre", "key", "popularity")
    return cells.toDF("genre", "key", "track_count", "avg_popularity")


def chart_grouped_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grouped bar chart data for six audio measures in the twelve largest genres."""
    genre_stats = (
        load_tracks(spark, data_dir, *_COMPARABLE_MEASURES)
        .filter(has_text("genre"))
        .groupBy("genre")
        .agg(
            F.count("*").alias("track_count"),
            *(F.avg(name).alias(name) for name in _COMPARABLE_MEASURES)
        )
    )
    bars = feeds.grouped_bars(
        genre_stats, "genre", _COMPARABLE_MEASURES, [F.desc("track_count"), "genre"]
    )
    return bars.withColumnsRenamed({"label": "genre", "value": "bar_value"})


def chart_ranked_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked bar chart data for the twelve artists with the most Pop and Rap hits."""
    artist_hit_counts = (
        with_cutoffs(
            load_tracks(spark, data_dir, "artist_name", genres=FOCUS_GENRES), CUTOFFS
        )
        .filter(is_hit() & has_text("artist_name"))
        .groupBy(F.trim("artist_name").alias("artist"))
        .count()
    )
    bars = feeds.ranked_bars(artist_hit_counts, "artist", "count")
    return bars.withColumnsRenamed({"name": "artist_name", "value": "hit_count"})


def chart_column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the catalogue-wide mean of every numeric column."""
    return feeds.column_means(load_tracks(spark, data_dir, *AUDIO_MEASURES))


def catalog_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most popular tracks, with values rounded for display."""
    return feeds.preview(
        deduplicate(read_table(spark, data_dir, "tracks")),
        [F.desc("popularity"), "track_id"],
    )
