"""The market report: which genres to invest in, and what performs well in the label's current genres."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hitscope.analytics import catalog, hits, market, moods, thresholds
from hitscope.jobs.report import Section, run_report
from hitscope.policy import CUTOFFS, Cutoff
from hitscope.sources.csv_exports import DOUBLED_QUOTE, read_exports

_COUNTS_SECTION = Section(
    "catalog_counts",
    "Raw rows and unique tracks",
    catalog.counts_of_tracks,
    ("raw_rows",),
)


def run(
    spark: SparkSession,
    csv_path: str,
    escape: str = DOUBLED_QUOTE,
    cutoffs: Mapping[str, Cutoff] = CUTOFFS,
) -> DataFrame:
    """Print the report for the CSV exports at ``csv_path`` and return one row per report cell."""
    listings = read_exports(spark, csv_path, escape)
    print(f"Market report for {csv_path}")
    listings.printSchema()
    return run_report(listings, [_COUNTS_SECTION, *sections(cutoffs)])


def sections(cutoffs: Mapping[str, Cutoff] = CUTOFFS) -> list[Section]:
    """Return the market-wide sections, followed by the sections for the genres in ``cutoffs``."""
    genres = list(cutoffs)
    return [
        Section(
            "market_opportunity",
            "Popular genres with few tracks",
            market.opportunities,
            ("place",),
        ),
        Section(
            "top_tracks_vs_genre",
            "Top songs against their genre",
            market.top_songs,
            ("genre", "rank_in_genre"),
        ),
        Section(
            "popularity_percentiles",
            "Popularity needed for the top half, quarter and tenth",
            partial(thresholds.popularity_percentiles, genres=genres),
        ),
        Section(
            "hit_feature_profile",
            "The sound of hits and non-hits",
            partial(hits.hit_profile, cutoffs=cutoffs),
            ("genre", "hit_status"),
            descending=("hit_status",),
        ),
        Section(
            "hit_feature_difference",
            "Hits minus non-hits",
            partial(hits.hit_difference, cutoffs=cutoffs),
        ),
        Section(
            "mood_popularity",
            "Popularity by mood",
            partial(moods.mood_popularity, genres=genres),
            ("genre", "mood_order"),
        ),
        Section(
            "best_mood",
            "The mood that does best",
            partial(moods.best_mood, genres=genres),
        ),
    ]
