"""Group reissues of a recording into songs. Reissues have different track ids, so deduplication keeps them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitscope.analytics.catalog import deduplicate
from hitscope.functions.text import has_text
from hitscope.operators.components import connected_components
from hitscope.operators.joins import skew_aware_join
from hitscope.operators.materialize import materialize


def group_tracks_into_songs(listings: DataFrame) -> DataFrame:
    """Return one row per track id with its song id, the song's release count and mean popularity, and ``is_main``.

    Track ids that share a trimmed artist and title belong to the same song, transitively across spelling variants.
    The song id is the minimum track id. The main release is the most popular one, with ties broken by lowest id.
    """
    listings = listings.filter(F.col("track_id").isNotNull())
    songs = connected_components(_build_same_title_edges(listings)).toDF(
        "track_id", "song_id"
    )
    tracks = deduplicate(listings, ["track_id", "popularity"]).join(
        songs, "track_id", "left"
    )
    tracks = materialize(
        tracks.withColumn("song_id", F.coalesce("song_id", "track_id"))
    )

    popularity = F.col("popularity")
    sort_key = F.struct(popularity.isNull(), -popularity.cast("long"), "track_id")
    song_stats = tracks.groupBy("song_id").agg(
        F.count("*").alias("releases"),
        F.avg(popularity).alias("mean"),
        F.min(sort_key).track_id.alias("main_id"),
    )
    return skew_aware_join(
        tracks,
        materialize(song_stats.filter("releases > 1")),
        ["song_id"],
        "releases",
        "left",
    ).select(
        "track_id",
        "song_id",
        F.coalesce("releases", F.lit(1)).alias("release_count"),
        popularity,
        F.coalesce("mean", popularity).alias("song_popularity"),
        (F.coalesce("main_id", "track_id") == F.col("track_id")).alias("is_main"),
    )


def _build_same_title_edges(listings: DataFrame) -> DataFrame:
    """Link each track id to the minimum id with the same artist and title, which avoids generating all pairs."""
    valid = listings.filter(has_text("artist_name") & has_text("track_name"))
    trimmed = valid.select(
        F.trim("artist_name").alias("artist"),
        F.trim("track_name").alias("title"),
        "track_id",
    )
    title_stats = trimmed.groupBy("artist", "title").agg(
        F.min("track_id").alias("least_id"),
        F.max("track_id").alias("greatest_id"),
        F.count("*").alias("listings"),
    )
    shared_titles = materialize(title_stats.filter("least_id < greatest_id"))
    return skew_aware_join(
        trimmed, shared_titles, ["artist", "title"], "listings"
    ).select("track_id", "least_id")
