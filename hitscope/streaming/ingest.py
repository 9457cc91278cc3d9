"""Streaming ingestion of CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitscope.schema import LISTING_COLUMNS, LISTING_TYPES, to_ddl
from hitscope.sources.csv_lines import inspect_lines, parse_sound_line
from hitscope.streaming.sinks import AppendTable

_QUARANTINE_TYPES = {
    "line_no": "bigint",
    "line": "string",
    "reason": "string",
    "bad_column": "string",
}


class CsvIngest:
    """Routes valid lines to typed ``listings`` and malformed lines to ``quarantine``.

    Both are partitions of one sink, so each line is read once and both outputs of a batch are committed atomically.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = to_ddl(
            {
                "file_name": "string",
                **LISTING_TYPES,
                **_QUARANTINE_TYPES,
                "destination": "string",
            }
        )
        self._table = AppendTable(spark, folder, schema, partition_by=["destination"])

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start ingesting a stream with ``file_name``, ``line_no`` and ``line`` columns."""
        is_valid = F.col("reason").isNull()
        routed_lines = inspect_lines(lines).select(
            "file_name",
            F.inline_outer(F.when(is_valid, F.array(parse_sound_line()))),
            *(F.when(~is_valid, F.col(name)).alias(name) for name in _QUARANTINE_TYPES),
            F.when(is_valid, "listings").otherwise("quarantine").alias("destination"),
        )
        return self._table.follow(routed_lines, interval)

    def listings(self) -> DataFrame:
        """Return the valid lines as the 18 typed listing columns plus ``file_name``."""
        return (
            self._table.read()
            .filter(F.col("destination") == "listings")
            .select(*LISTING_COLUMNS, "file_name")
        )

    def quarantine(self) -> DataFrame:
        """Return the raw malformed lines with their source location and rejection reason."""
        return (
            self._table.read()
            .filter(F.col("destination") == "quarantine")
            .select("file_name", *_QUARANTINE_TYPES)
        )

    def result(self) -> DataFrame:
        """Return loaded and quarantined row counts per file, plus a popularity sum for reconciliation."""
        is_loaded = F.col("destination") == "listings"
        return (
            self._table.read()
            .groupBy("file_name")
            .agg(
                F.count_if(is_loaded).alias("loaded_rows"),
                F.count_if(~is_loaded).alias("quarantined_rows"),
                F.zeroifnull(F.sum("popularity")).alias("popularity_sum"),
            )
        )
