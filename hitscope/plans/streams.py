"""Entry points that run the streaming jobs on the tables of a data directory.

Given a ``folder``, a job resumes from the checkpoint there and processes only new files. Otherwise it starts from the
beginning in a scratch directory. It returns once all available data is processed, unless a trigger ``interval`` is set.
"""

from pyspark.sql import DataFrame, SparkSession

from hitscope.plans.inputs import load_cutoffs
from hitscope.sources.files import create_scratch_dir
from hitscope.sources.tables import read_table, stream_table
from hitscope.streaming.catalog import CurrentMoods, CurrentTracks, DailyHitRates
from hitscope.streaming.ingest import CsvIngest
from hitscope.streaming.scoring import CandidateScores


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest CSV lines into a typed table, and count loaded and quarantined rows per file."""
    job = CsvIngest(spark, _home(spark, folder))
    job.start(
        stream_table(spark, data_dir, "track_csv_lines"), interval
    ).awaitTermination()
    return job.result()


def stream_dedup_tracks(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the deduplicated catalogue as listings arrive."""
    job = CurrentTracks(spark, _home(spark, folder))
    job.start(stream_table(spark, data_dir, "tracks"), interval).awaitTermination()
    return job.result().select(
        "track_id", "genre", "artist_name", "track_name", "popularity", "listing_count"
    )


def stream_daily_hit_rates(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Compute daily hit rate and mean popularity per genre, handling late and duplicate readings."""
    job = DailyHitRates(spark, _home(spark, folder), load_cutoffs(spark, data_dir))
    job.start(
        stream_table(spark, data_dir, "track_refreshes"), interval
    ).awaitTermination()
    return job.result()


def stream_current_moods(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Build the Pop and Rap mood report from each track's latest reading."""
    job = CurrentMoods(spark, _home(spark, folder))
    job.start(
        stream_table(spark, data_dir, "track_refreshes"), interval
    ).awaitTermination()
    return job.result()


def stream_score_candidates(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score unreleased recordings as they arrive, with a linear model that is trained once."""
    job = CandidateScores(
        spark, _home(spark, folder), read_table(spark, data_dir, "tracks")
    )
    job.start(
        stream_table(spark, data_dir, "candidate_tracks"), interval
    ).awaitTermination()
    return job.result()


def _home(spark: SparkSession, folder: str | None) -> str:
    return folder or create_scratch_dir(spark, "stream")
