"""Track version history (SCD Type 2), built from readings that may be late, out of order or duplicated."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitscope.operators.dedup import max_row_per_key
from hitscope.operators.joins import skew_aware_join
from hitscope.operators.materialize import materialize
from hitscope.operators.slices import with_previous_non_null, with_running_sums

_READING_KEYS = ["track_id", "fetched_at"]


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Drop readings with a null id, time or popularity, then keep the highest ``refresh_id`` per track and time."""
    valid_readings = readings.dropna(subset=[*_READING_KEYS, "popularity"])
    return max_row_per_key(
        valid_readings, _READING_KEYS, ["refresh_id", "genre", "popularity"]
    )


def build_track_versions(readings: DataFrame) -> DataFrame:
    """Collapse a track's consecutive readings with the same genre and popularity into a version, valid until the next.

    ``readings`` must come from ``deduplicate_readings``. Runs of unchanged readings are detected across evenly sized
    partitions of all readings, so a frequently fetched track does not end up in a single task.
    """
    state = F.struct("track_id", "genre", "popularity")
    previous_state = F.col("before")
    is_run_start = ~previous_state.eqNullSafe(state)
    is_same_track = previous_state.track_id == F.col("track_id")
    change = F.when(
        is_run_start & is_same_track,
        F.col("popularity").cast("long") - previous_state.popularity,
    )
    flagged = with_previous_non_null(readings, _READING_KEYS, state, "before")
    flagged = flagged.withColumns(
        {"starts": is_run_start.cast("int"), "change": change}
    )
    with_run_ids = with_running_sums(
        flagged.drop("before", "refresh_id"), _READING_KEYS, run=F.col("starts")
    )
    runs = materialize(
        with_run_ids.groupBy("track_id", "run", "genre", "popularity").agg(
            F.min("fetched_at").alias("valid_from"),
            F.count("*").alias("reading_count"),
            F.max("change").alias("change"),
        )
    )
    track_stats = materialize(
        runs.groupBy("track_id").agg(
            F.min("run").alias("first_run"), F.count("*").alias("runs")
        )
    )
    end_times = runs.select(
        "track_id",
        (F.col("run") - 1).alias("run"),
        F.col("valid_from").alias("valid_to"),
    )
    versions = skew_aware_join(runs, track_stats, ["track_id"], "runs").join(
        end_times, ["track_id", "run"], "left"
    )
    return versions.select(
        "track_id",
        (F.col("run") - F.col("first_run") + 1).cast("int").alias("version_no"),
        "genre",
        "popularity",
        "valid_from",
        "valid_to",
        "reading_count",
        F.col("change").alias("popularity_change"),
    )


def get_versions_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each track that was valid at ``as_of``, a naive datetime in UTC."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    return versions.filter(
        (F.col("valid_from") <= as_of_ts)
        & (F.col("valid_to").isNull() | (F.col("valid_to") > as_of_ts))
    )
