"""The talent report: artists to sign, tracks to promote, and what separates near-hits from hits."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hitscope.analytics import artists, hits, similarity, thresholds
from hitscope.jobs.report import Section, run_report
from hitscope.policy import (
    CUTOFFS,
    SLEEPER_POPULARITY_THRESHOLD,
    SLEEPER_GENRE,
    TOP_KEYS,
    Cutoff,
)
from hitscope.sources.csv_exports import DOUBLED_QUOTE, read_exports

_RANK_ORDER = ("genre", "rank_in_genre")


def run(
    spark: SparkSession,
    csv_path: str,
    escape: str = DOUBLED_QUOTE,
    cutoffs: Mapping[str, Cutoff] = CUTOFFS,
) -> DataFrame:
    """Print the report for the CSV exports at ``csv_path`` and return one row per report cell."""
    print(f"Talent report for {csv_path}")
    return run_report(read_exports(spark, csv_path, escape), sections(cutoffs))


def sections(cutoffs: Mapping[str, Cutoff] = CUTOFFS) -> list[Section]:
    """Return the sections for the genres in ``cutoffs``, along with the sleeper track sections."""
    captions = {
        genre: f"{genre}: a hit from popularity {cutoff.hit_min}"
        for genre, cutoff in cutoffs.items()
    }
    return [
        Section(
            "emerging_artists",
            "Artists with few tracks and high popularity",
            partial(artists.emerging, genres=list(cutoffs)),
            _RANK_ORDER,
        ),
        Section(
            "near_hit_profile",
            "The sound of almost-hits and real hits",
            partial(hits.near_hit_profile, cutoffs=cutoffs),
            ("genre", "hit_status"),
        ),
        Section(
            "near_hit_difference",
            "Hits minus almost-hits",
            partial(hits.near_hit_difference, cutoffs=cutoffs),
        ),
        Section(
            "single_genre_percentiles",
            f"Popularity percentiles of {SLEEPER_GENRE}",
            partial(thresholds.genre_percentiles, genre=SLEEPER_GENRE),
        ),
        Section(
            "sleeper_tracks",
            f"{SLEEPER_GENRE} tracks below popularity {SLEEPER_POPULARITY_THRESHOLD} that sound like hits",
            similarity.sleepers,
            ("place",),
        ),
        Section(
            "hit_rate_by_key",
            "Keys with the highest hit rate",
            partial(
                hits.rank_by_hit_rate, attribute="key", cutoffs=cutoffs, limit=TOP_KEYS
            ),
            _RANK_ORDER,
            captions=captions,
        ),
        Section(
            "hit_rate_by_time_signature",
            "Time signatures by hit rate",
            partial(hits.rank_by_hit_rate, attribute="time_signature", cutoffs=cutoffs),
            _RANK_ORDER,
            captions=captions,
        ),
    ]
