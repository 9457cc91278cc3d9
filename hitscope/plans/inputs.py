"""Input loaders shared by the predefined queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hitscope.analytics.catalog import deduplicate
from hitscope.operators.materialize import scratch_path
from hitscope.sources.csv_lines import write_exports
from hitscope.sources.tables import read_table


def load_tracks(
    spark: SparkSession,
    data_dir: str,
    *columns: str,
    genres: Sequence[str] | None = None
) -> DataFrame:
    """Load deduplicated tracks with ID, genre, popularity and ``columns``, optionally filtered to ``genres``."""
    selected_columns = list(
        dict.fromkeys(["track_id", "genre", "popularity", *columns])
    )
    return deduplicate(read_table(spark, data_dir, "tracks"), selected_columns, genres)


def load_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually maintained cutoffs for all genres."""
    return read_table(spark, data_dir, "hit_thresholds")


def unpack_exports(spark: SparkSession, data_dir: str) -> str:
    """Write the archived CSV lines to files in a scratch directory and return its path."""
    export_dir = scratch_path(spark, "exports")
    write_exports(read_table(spark, data_dir, "track_csv_lines"), export_dir)
    return export_dir
