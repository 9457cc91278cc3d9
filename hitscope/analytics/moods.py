"""Popularity by mood, where a mood is a region of the energy-valence plane."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitscope.analytics.catalog import scored
from hitscope.functions.audio import MOOD_CENTROIDS, mood_name, mood_order
from hitscope.functions.numbers import is_finite, rounded_ratio
from hitscope.operators.materialize import materialize, create_local_df
from hitscope.operators.ranking import top_n_per_group
from hitscope.policy import FOCUS_GENRES

_CLUSTER_SCHEMA = "genre string, mood string, centre_energy double, centre_valence double, track_count bigint, avg_popularity double"


def mood_totals(
    tracks: DataFrame, genres: Sequence[str] | None = FOCUS_GENRES
) -> DataFrame:
    """Compute the scored track count, popularity sum and unrounded mean popularity per genre and mood quadrant."""
    return (
        scored(tracks, genres)
        .filter(F.col("energy").isNotNull() & F.col("valence").isNotNull())
        .groupBy("genre", mood_order().alias("mood_order"))
        .agg(
            F.count("*").alias("track_count"),
            F.sum("popularity").alias("popularity_sum"),
            F.avg("popularity").alias("avg_popularity"),
        )
        .withColumn("mood", mood_name(F.col("mood_order")))
    )


def mood_popularity(
    tracks: DataFrame, genres: Sequence[str] | None = FOCUS_GENRES
) -> DataFrame:
    """Return the mean popularity and track count of each non-empty mood quadrant per genre."""
    return mood_totals(tracks, genres).select(
        "genre", "mood_order", "mood", _rounded_avg_popularity(), "track_count"
    )


def best_mood(
    tracks: DataFrame, genres: Sequence[str] | None = FOCUS_GENRES
) -> DataFrame:
    """Return each genre's mood quadrant with the highest mean popularity, regardless of track count."""
    top_moods = top_n_per_group(
        mood_totals(tracks, genres),
        "genre",
        [F.desc("avg_popularity"), "mood"],
        1,
        "place",
    )
    return top_moods.select("genre", "mood", _rounded_avg_popularity(), "track_count")


def mood_clusters(
    tracks: DataFrame, genres: Sequence[str] = FOCUS_GENRES, iterations: int = 10
) -> DataFrame:
    """Cluster each genre's tracks into four moods using k-means, initialized at the quadrant centres.

    MLlib's k-means does not accept initial centroids in Python, and these determine each cluster's mood label. Each
    iteration processes all genres in a single aggregation that returns four rows per genre.
    """
    spark = tracks.sparkSession
    points = materialize(
        scored(tracks, genres)
        .filter(is_finite(F.col("energy")) & is_finite(F.col("valence")))
        .groupBy(
            (F.array_position(F.lit(list(genres)), F.col("genre")) - 1).alias(
                "genre_no"
            ),
            "energy",
            "valence",
        )
        .agg(F.count("*").alias("tracks"), F.sum("popularity").alias("popularity_sum"))
    )
    cluster_size = F.sum("tracks")
    cluster_aggregates = [
        F.array(
            *(
                F.sum(F.col(axis) * F.col("tracks")) / cluster_size
                for axis in ("energy", "valence")
            )
        ).alias("centre"),
        F.struct(cluster_size, F.sum("popularity_sum") / cluster_size).alias(
            "size_and_popularity"
        ),
    ]
    nearest_index = _nearest_centroid(F.col("centres")).alias("mood_no")

    centroids = np.array([list(MOOD_CENTROIDS.values())] * len(genres))
    cluster_stats = {}
    for _ in range(iterations):
        # Pass the centroids as one array literal so that every iteration reuses Spark's generated code.
        assigned = points.withColumn("centres", F.lit(centroids.ravel())).groupBy(
            "genre_no", nearest_index
        )
        clusters = assigned.agg(*cluster_aggregates).collect()
        cluster_stats = {
            (row.genre_no, row.mood_no): row.size_and_popularity for row in clusters
        }
        for row in clusters:
            centroids[row.genre_no, row.mood_no] = row.centre

    rows = [
        (
            genres[genre_no],
            mood,
            *centroids[genre_no, mood_no],
            *cluster_stats.get((genre_no, mood_no), (0, None)),
        )
        for genre_no in sorted({genre_no for genre_no, _ in cluster_stats})
        for mood_no, mood in enumerate(MOOD_CENTROIDS)
    ]
    return create_local_df(spark, rows, _CLUSTER_SCHEMA)


def _nearest_centroid(centroids: Column) -> Column:
    """Return the genre's nearest centroid index, lowest on a tie. ``centroids`` is flattened by genre, mood and axis."""

    def squared_distance(mood_no: int) -> Column:
        offset = (F.col("genre_no") * len(MOOD_CENTROIDS) + mood_no) * 2
        return (F.col("energy") - centroids[offset]) ** 2 + (
            F.col("valence") - centroids[offset + 1]
        ) ** 2

    squared_distances = F.array(*map(squared_distance, range(len(MOOD_CENTROIDS))))
    return F.array_position(squared_distances, F.array_min(squared_distances)) - 1


def _rounded_avg_popularity() -> Column:
    return rounded_ratio(F.col("popularity_sum"), F.col("track_count")).alias(
        "avg_popularity"
    )
