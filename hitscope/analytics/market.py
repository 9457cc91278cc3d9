"""Market analysis by genre: market size, under-supplied genres and benchmark songs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitscope import policy
from hitscope.analytics.catalog import scored
from hitscope.functions.numbers import widen_integer, rounded_ratio
from hitscope.functions.text import has_text
from hitscope.operators.materialize import materialize_with_size
from hitscope.operators.ranking import number_summary_rows, top_n_per_group


def genre_summary(tracks: DataFrame) -> DataFrame:
    """Return the track count, market share and popularity statistics of each genre, unrounded."""
    genre_stats = materialize_with_size(_genre_statistics(tracks))
    return genre_stats.select(
        "genre",
        "track_count",
        (F.col("track_count") / genre_stats.agg(F.sum("track_count")).scalar()).alias(
            "market_share"
        ),
        "avg_popularity",
        "popularity_stddev",
        "min_popularity",
        "max_popularity",
    )


def opportunities(
    tracks: DataFrame, min_tracks: int = 100, popularity_above: float = 30
) -> DataFrame:
    """Rank the genres that are popular but have fewer tracks than the average genre.

    The market consists of the genres with at least ``min_tracks`` and a mean popularity above ``popularity_above``.
    ``opportunity_score`` is a genre's rounded mean popularity multiplied by one minus its share of that market.
    """
    is_eligible = (F.col("track_count") >= min_tracks) & (
        F.col("avg_popularity") > popularity_above
    )
    genre_stats = materialize_with_size(_genre_statistics(tracks).filter(is_eligible))
    market_totals = genre_stats.agg(
        F.struct(F.sum("track_count").alias("tracks"), F.count("*").alias("genres"))
    ).scalar()

    genre_size = F.col("track_count")
    market_size = F.col("market.tracks")
    rounded_mean = rounded_ratio(F.col("popularity_sum"), genre_size)
    mean_hundredths = widen_integer(F.round(rounded_mean * 100))
    under_supplied = (
        genre_stats.withColumn("market", market_totals)
        .filter(widen_integer(genre_size) * F.col("market.genres") < market_size)
        .select(
            "genre",
            "track_count",
            rounded_mean.alias("avg_popularity"),
            F.round("popularity_stddev", 2).alias("popularity_stddev"),
            rounded_ratio(
                mean_hundredths * (market_size - genre_size), market_size * 100
            ).alias("opportunity_score"),
        )
    )
    return number_summary_rows(
        under_supplied, [F.desc("opportunity_score"), "genre"], "place"
    )


def top_songs(
    tracks: DataFrame,
    genres: Sequence[str] | None = policy.BENCHMARK_GENRES,
    limit: int = 3,
    min_tracks: int = 500,
    popularity_above: float = 35,
) -> DataFrame:
    """Return the most popular songs in each large, popular genre and their difference from the genre mean.

    Songs are keyed by trimmed title and artist, so reissues under other ids are averaged. Tracks without an artist are
    excluded from the ranking but still count towards the genre statistics.
    """
    # Aggregate both levels in one pass: genre totals (null names) over all tracks, song totals over those with an artist.
    for_song = F.col("_for_song")
    is_song = F.col("artist_name").isNotNull()
    totals = (
        scored(tracks, genres)
        .withColumn("_for_song", F.explode(F.lit([False, True])))
        .filter(~for_song | has_text("artist_name"))
        .groupBy(
            "genre",
            *(
                F.when(for_song, F.trim(name)).alias(name)
                for name in ("track_name", "artist_name")
            )
        )
        .agg(F.sum("popularity").alias("total"), F.count("*").alias("count"))
    )
    song_sum, song_count, genre_sum, genre_count = map(
        F.col, ("total", "count", "genre_sum", "genre_count")
    )
    # The genre total sorts first so it passes the top-N filter, which leaves few enough rows per genre for a window.
    order_by = [
        F.when(is_song, song_sum / song_count).desc_nulls_first(),
        "track_name",
        "artist_name",
    ]
    genre_totals = {
        name: F.max(F.when(~is_song, metric)).over(Window.partitionBy("genre"))
        for name, metric in (("genre_sum", song_sum), ("genre_count", song_count))
    }
    delta = rounded_ratio(
        widen_integer(song_sum) * genre_count - widen_integer(genre_sum) * song_count,
        widen_integer(song_count) * genre_count,
    )
    return (
        top_n_per_group(totals, "genre", order_by, limit + 1, "place")
        .withColumns({**genre_totals, "rank_in_genre": F.col("place") - 1})
        .filter(
            is_song
            & (genre_count >= min_tracks)
            & (genre_sum / genre_count > popularity_above)
        )
        .select(
            "genre",
            "rank_in_genre",
            "track_name",
            "artist_name",
            rounded_ratio(song_sum, song_count).alias("track_popularity"),
            rounded_ratio(genre_sum, genre_count).alias("genre_avg"),
            delta.alias("delta_vs_genre"),
        )
    )


def _genre_statistics(tracks: DataFrame) -> DataFrame:
    return (
        scored(tracks)
        .groupBy("genre")
        .agg(
            F.count("*").alias("track_count"),
            F.sum("popularity").alias("popularity_sum"),
            F.avg("popularity").alias("avg_popularity"),
            F.stddev_samp("popularity").alias("popularity_stddev"),
            F.min("popularity").alias("min_popularity"),
            F.max("popularity").alias("max_popularity"),
        )
    )
