"""Streaming jobs that incrementally update the catalogue and its reports from listings and readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hitscope.analytics.catalog import deduplicate
from hitscope.analytics.moods import mood_totals
from hitscope.analytics.readings import (
    daily_hit_rates,
    compute_daily_increments,
    get_latest_readings,
)
from hitscope.analytics.thresholds import Cutoffs
from hitscope.operators.dedup import deduplicate_stream
from hitscope.policy import CUTOFFS, FOCUS_GENRES
from hitscope.schema import LISTING_TYPES, to_ddl
from hitscope.streaming.sinks import UpsertTable, RunningTotals


class CurrentTracks:
    """Maintains the deduplicated catalogue. A new listing replaces a track's row if its genre sorts earlier."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(
            spark,
            folder,
            to_ddl({**LISTING_TYPES, "listing_count": "bigint"}),
            ["track_id"],
        )

    def start(self, listings: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query on ``listings``."""
        return self._table.follow(
            deduplicate(listings, count_as="listing_count"), interval
        )

    def result(self) -> DataFrame:
        """Return each track's 18 listing columns and its running listing count."""
        return self._table.read()


class CurrentMoods:
    """Maintains the mood report using only the latest reading of each track.

    Readings of all genres are retained, because a newer one can move a track out of a reported genre.
    """

    _COLUMNS = ("genre", "popularity", "energy", "valence")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        genres: Sequence[str] | None = FOCUS_GENRES,
    ):
        schema = to_ddl(
            {name: LISTING_TYPES[name] for name in ("track_id", *self._COLUMNS)}
        )
        self._table = UpsertTable(spark, folder, schema, ["track_id"])
        self._genres = genres

    def start(self, readings: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query on ``readings``."""
        return self._table.follow(
            get_latest_readings(readings, self._COLUMNS).select(
                "track_id", *self._COLUMNS
            ),
            interval,
        )

    def result(self) -> DataFrame:
        """Return the track count and mean popularity per genre and mood."""
        return mood_totals(self._table.read(), self._genres).select(
            "genre", "mood", "track_count", "avg_popularity"
        )


class DailyHitRates:
    """Maintains hit rate and mean popularity per day and genre. Late readings update their day; duplicates are dropped.

    There is no watermark, because readings and their duplicates must be handled however late they arrive. The
    trade-off is one small state row per reading.
    """

    _KEYS = {"fetch_date": "date", "genre": "string"}
    _TOTALS = dict.fromkeys(
        ("reading_count", "hit_count", "scored_count", "popularity_sum"), "bigint"
    )

    def __init__(self, spark: SparkSession, folder: str, cutoffs: Cutoffs = CUTOFFS):
        self._table = RunningTotals(
            spark, folder, to_ddl(self._KEYS | self._TOTALS), list(self._KEYS)
        )
        self._cutoffs = cutoffs

    def start(self, readings: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query on ``readings``."""
        return self._table.follow(
            deduplicate_stream(compute_daily_increments(readings, self._cutoffs)).drop(
                "refresh_id"
            ),
            interval,
        )

    def result(self) -> DataFrame:
        """Return one row per day and genre that has readings."""
        return daily_hit_rates(self._table.read())
