"""Data quality checks for raw listings, and reports on the information lost in deduplication."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitscope.analytics.catalog import DEDUP_ORDER_COLUMNS
from hitscope.functions.numbers import is_finite
from hitscope.functions.text import has_text
from hitscope.operators.joins import lookup_join
from hitscope.operators.materialize import materialize_with_size
from hitscope.operators.skew import is_hot_key


def profile_column_quality(df: DataFrame) -> DataFrame:
    """Count the null, blank, space-padded, non-finite and usable values in each column."""

    def build_column_metrics(name: str, dtype: str) -> Column:
        value = F.col(name)
        blank_count = padded_count = non_finite_count = F.lit(0).cast("bigint")
        if dtype == "string":
            blank_count = F.count_if(~has_text(value))
            padded_count = F.count_if(has_text(value) & (F.trim(value) != value))
        elif dtype == "double":
            non_finite_count = F.count_if(~is_finite(value))
        return F.struct(
            F.lit(name).alias("column_name"),
            (F.count("*") - F.count(value)).alias("null_count"),
            blank_count.alias("blank_count"),
            padded_count.alias("padded_count"),
            non_finite_count.alias("non_finite_count"),
            (F.count(value) - blank_count - non_finite_count).alias("usable_count"),
        )

    column_metrics = F.array(
        *(build_column_metrics(name, dtype) for name, dtype in df.dtypes)
    )
    return df.agg(column_metrics.alias("columns")).select(F.inline("columns"))


def measure_genre_dedup_loss(listings: DataFrame) -> DataFrame:
    """Count the tracks each genre loses to earlier genres in deduplication, with mean popularity before and after."""
    order_columns = DEDUP_ORDER_COLUMNS[1 : DEDUP_ORDER_COLUMNS.index("popularity") + 1]
    track_genres = listings.groupBy("track_id", "genre").agg(
        F.count("*").alias("rows"),
        F.count("popularity").alias("scores"),
        F.sum("popularity").alias("total"),
        F.min(F.struct(*order_columns)).popularity.alias("popularity"),
    )
    # Pre-aggregation limits each window partition to one row per genre, however many listings the track has.
    ranked = track_genres.withColumn(
        "kept",
        F.row_number().over(Window.partitionBy("track_id").orderBy("genre")) == 1,
    )
    return ranked.groupBy("genre").agg(
        F.sum("rows").alias("listed_rows"),
        F.count("*").alias("listed_tracks"),
        F.count_if("kept").alias("kept_tracks"),
        F.count_if(~F.col("kept")).alias("lost_tracks"),
        F.try_divide(F.sum("total"), F.sum("scores")).alias("listed_avg"),
        F.avg(F.when(F.col("kept"), F.col("popularity"))).alias("kept_avg"),
    )


def conflicting_listings(listings: DataFrame) -> DataFrame:
    """Return tracks whose listings differ in columns other than genre, with the names of those columns.

    A track's aggregation buffer is twice as wide as a listing, and most tracks have too few listings to benefit from
    partial aggregation. Listings are therefore shuffled once unaggregated, and only hot keys are aggregated map-side.
    """

    def has_conflict(name: str) -> Column:
        """Check for multiple distinct values, counting null as a value, using constant state per track."""
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    def summarize_conflicts(df: DataFrame) -> DataFrame:
        return df.groupBy("track_id").agg(
            F.count("*").alias("row_count"),
            F.count_distinct("genre").alias("genre_count"),
            F.min("popularity").alias("min_popularity"),
            F.max("popularity").alias("max_popularity"),
            F.concat_ws(
                ",",
                *(F.when(has_conflict(name), name) for name in DEDUP_ORDER_COLUMNS[1:]),
            ).alias("differing_columns"),
        )

    valid_listings = listings.filter(F.col("track_id").isNotNull())
    is_hot = is_hot_key(valid_listings, "track_id")
    # A single listing cannot conflict. The aggregation reuses this window's shuffle and its sort by genre.
    track_window = (
        Window.partitionBy("track_id")
        .orderBy("genre")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    duplicates = (
        valid_listings.filter(~is_hot)
        .withColumn("_listings", F.count("*").over(track_window))
        .filter("_listings > 1")
    )
    return (
        summarize_conflicts(duplicates)
        .union(summarize_conflicts(valid_listings.filter(is_hot)))
        .filter(F.col("differing_columns") != "")
    )


def genre_overlap(listings: DataFrame) -> DataFrame:
    """Return pairs of genres that share tracks, with the Jaccard index of their track sets as ``overlap``.

    Tracks are first counted per genre combination. Only those few combinations are exploded, and every resulting pair
    appears in the output, which avoids a self-join on listings however often a track repeats. Pair generation for each
    combination is distributed across tasks in case a track has very many genres.
    """
    combinations = (
        listings.filter(F.col("track_id").isNotNull() & has_text("genre"))
        .groupBy("track_id")
        .agg(F.sort_array(F.collect_set("genre")).alias("genres"))
        .groupBy("genres")
        .agg(F.count("*").alias("tracks"))
    )
    # Each genre is also paired with itself to get its track count.
    pairs = materialize_with_size(
        combinations.select("*", F.posexplode("genres").alias("position", "genre_a"))
        .repartition("genres", "position")
        .withColumn(
            "genre_b",
            F.explode(F.slice("genres", F.col("position") + 1, F.size("genres"))),
        )
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("tracks").alias("shared_tracks"))
    )
    genre_sizes = pairs.filter(F.col("genre_a") == F.col("genre_b")).select(
        "genre_a", "shared_tracks"
    )
    overlaps = pairs.filter(F.col("genre_a") < F.col("genre_b"))
    for side in "ab":
        overlaps = lookup_join(
            overlaps,
            genre_sizes.toDF(f"genre_{side}", f"tracks_{side}"),
            [f"genre_{side}"],
        )
    shared_count = F.col("shared_tracks")
    return overlaps.withColumn(
        "overlap", shared_count / (F.col("tracks_a") + F.col("tracks_b") - shared_count)
    )
