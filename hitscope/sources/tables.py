"""Readers for the Parquet tables in a data directory. Table NAME is the file or directory ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from hitscope.schema import LISTING_TYPES, to_ddl

_RECORDING_TYPES = {
    name: dtype
    for name, dtype in LISTING_TYPES.items()
    if name not in ("track_id", "popularity")
}
_READING_TYPES = {
    "refresh_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}

TABLE_TYPES = {
    "tracks": LISTING_TYPES,
    "track_csv_lines": {"file_name": "string", "line_no": "bigint", "line": "string"},
    "track_refreshes": {**_READING_TYPES, **LISTING_TYPES},
    "candidate_tracks": {"candidate_id": "bigint", **_RECORDING_TYPES},
    "hit_thresholds": {"genre": "string", "near_hit_min": "int", "hit_min": "int"},
    "saved_statements": {
        "statement_id": "bigint",
        "title": "string",
        "sql_text": "string",
    },
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_TYPES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream that picks up new files."""
    reader = spark.readStream.schema(to_ddl(TABLE_TYPES[name])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source treats a plain path as a directory. A glob can also match a single file.
    return reader.parquet(f"{data_dir}/{name}.{{parquet}}")
