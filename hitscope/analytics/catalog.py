"""Deduplication of listings into tracks, and catalogue-wide counts and rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitscope.functions.text import has_text
from hitscope.operators.dedup import min_row_per_key
from hitscope.operators.materialize import materialize
from hitscope.operators.ranking import number_rows
from hitscope.schema import LISTING_COLUMNS

# Sort order used to choose between listings of the same track.
DEDUP_ORDER_COLUMNS = tuple(name for name in LISTING_COLUMNS if name != "track_id")

# 2**14 registers per HyperLogLog sketch give a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCHES_PER_MERGE = 1000


def deduplicate(
    listings: DataFrame,
    columns: Sequence[str] = LISTING_COLUMNS,
    genres: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by ``track_id``, keeping the listing with the alphabetically first genre. Supports streaming.

    Null genres sort first, ties are broken by the remaining columns in schema order, and all null ids count as one
    track. ``count_as`` names an extra column holding the track's listing count.

    Spark cannot push a projection or a genre filter through this step, so pass them here. ``columns`` and ``genres``
    give the same result as selecting and filtering afterwards, but read and shuffle far less data.
    """
    if genres is not None and count_as:
        raise ValueError(
            "Listings cannot be counted while those of other genres are skipped."
        )
    # Columns after the last requested one would only break ties between rows that produce identical output.
    last_requested_index = max(
        DEDUP_ORDER_COLUMNS.index(name)
        for name in ("genre", *columns)
        if name != "track_id"
    )
    order_columns = DEDUP_ORDER_COLUMNS[: last_requested_index + 1]
    if genres is None:
        return min_row_per_key(listings, ["track_id"], order_columns, count_as).select(
            *columns, *filter(None, [count_as])
        )

    # Genres that sort after the requested ones never take precedence. Earlier ones can, but only their name is needed.
    is_requested_genre = F.col("genre").isin(list(genres))
    candidates = listings.filter(
        F.col("genre").isNull() | (F.col("genre") <= max(genres, default=""))
    )
    masked_columns = (
        F.when(is_requested_genre, F.col(name)).alias(name)
        for name in order_columns[1:]
    )
    projected = candidates.select("track_id", "genre", *masked_columns)
    return (
        min_row_per_key(projected, ["track_id"], order_columns)
        .filter(is_requested_genre)
        .select(*columns)
    )


def scored(tracks: DataFrame, genres: Sequence[str] | None = None) -> DataFrame:
    """Filter to tracks with a non-null popularity and a genre in ``genres`` (by default, any non-blank genre)."""
    in_scope = (
        has_text("genre") if genres is None else F.col("genre").isin(list(genres))
    )
    return tracks.filter(F.col("popularity").isNotNull() & in_scope)


def count_listings_and_tracks(listings: DataFrame) -> DataFrame:
    """Return a single row with the counts of listings, unique tracks and rows removed by deduplication."""
    return counts_of_tracks(
        listings.groupBy("track_id").agg(F.count("*").alias("listing_count"))
    )


def counts_of_tracks(tracks: DataFrame) -> DataFrame:
    """Compute the same summary as ``count_listings_and_tracks`` from tracks with a ``listing_count`` column."""
    raw_rows = F.zeroifnull(F.sum("listing_count"))
    return tracks.agg(
        raw_rows.alias("raw_rows"),
        F.count("*").alias("unique_tracks"),
        (raw_rows - F.count("*")).alias("removed_rows"),
        F.zeroifnull(
            F.sum(F.when(F.col("track_id").isNull(), F.col("listing_count")))
        ).alias("null_id_rows"),
    )


def control_totals(tracks: DataFrame) -> DataFrame:
    """Compute counts and sums per genre value for reconciling a stored catalogue with its source."""
    return tracks.groupBy("genre").agg(
        F.count("*").alias("track_count"),
        F.count_distinct("artist_name").alias("artist_count"),
        F.sum("popularity").alias("popularity_sum"),
        F.sum("duration_ms").alias("duration_ms_sum"),
    )


def estimate_distinct_counts(listings: DataFrame) -> DataFrame:
    """Estimate distinct track and artist counts per genre, plus a grand total row with a null genre.

    Only fixed-size sketches are shuffled. They are merged in stages so that no task receives one from every partition.
    The grand total is the union of the per-genre sketches, which avoids a second scan.
    """
    sketch_columns = ("tracks", "artists")
    merge_aggregates = [
        F.zeroifnull(F.sum("listed_rows")).alias("listed_rows"),
        *(F.hll_union_agg(name).alias(name) for name in sketch_columns),
    ]
    genre_sketches = materialize(
        listings.filter(has_text("genre"))
        .withColumn("lot", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy("genre", "lot")
        .agg(
            F.count("*").alias("listed_rows"),
            _hll_sketch(F.col("track_id")).alias("tracks"),
            _hll_sketch(F.nullif(F.trim("artist_name"), F.lit(""))).alias("artists"),
        )
        .groupBy("genre")
        .agg(*merge_aggregates)
    )
    return genre_sketches.unionByName(
        genre_sketches.agg(*merge_aggregates), allowMissingColumns=True
    ).select(
        "genre",
        "listed_rows",
        *(
            F.hll_sketch_estimate(name).alias(f"approx_{name}")
            for name in sketch_columns
        ),
    )


def rank_by_popularity(tracks: DataFrame) -> DataFrame:
    """Rank scored tracks by popularity, both overall and within each genre value."""
    scored_tracks = tracks.filter(F.col("popularity").isNotNull()).select(
        "track_id", "genre", "popularity"
    )
    return number_rows(
        scored_tracks,
        [F.desc("popularity"), "track_id"],
        {"overall_place": [], "genre_place": ["genre"]},
    )


def _hll_sketch(text: Column) -> Column:
    # Hash the text first, because the sketch would otherwise ignore empty strings.
    return F.hll_sketch_agg(F.when(text.isNotNull(), F.xxhash64(text)), _SKETCH_BITS)
