"""Idempotent streaming sinks. Each applies a micro-batch exactly once, even if it is replayed."""

import math
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hitscope.operators.dedup import max_row_per_key
from hitscope.operators.materialize import create_local_df
from hitscope.sources import files
from hitscope.sources.versions import VersionedFolder

# State grows with the catalogue, so use off-heap storage and incremental checkpoints unless the session overrides them.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class AppendTable:
    """Append-only table. Spark's file sink logs the files of each committed batch, and readers see only those."""

    spark: SparkSession
    folder: str
    schema: str
    partition_by: Sequence[str] = ()

    def follow(self, df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query that appends ``df`` to the table."""
        writer = df.writeStream.format("parquet").option("path", f"{self.folder}/rows")
        return _start_query(
            self.spark, writer.partitionBy(*self.partition_by), self.folder, interval
        )

    def read(self) -> DataFrame:
        """Return all rows from committed batches."""
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/rows")


@dataclass(frozen=True)
class UpsertTable:
    """Merge-on-read table holding the latest row for each key of a streaming aggregate.

    Each batch writes only its changed rows, versioned by batch ID, so write cost scales with batch size and replays
    are idempotent. Readers take each key from its latest version. To bound read cost, a batch compacts the table into
    a full snapshot once ``max_versions`` versions are active.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    max_versions: int = 32

    def follow(
        self, aggregate: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that upserts the updates of a streaming aggregate."""
        writer = aggregate.writeStream.outputMode("update").foreachBatch(self.apply)
        return _start_query(self.spark, writer, self.folder, interval)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of changed rows, compacting the table if needed."""
        df = changes.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        version_type = "changes"
        previous_paths = self._paths_in_use(before=batch_id)
        if len(previous_paths) >= self.max_versions:
            df = self._combine(df.unionByName(self._scan(previous_paths)))
            version_type = "whole"
        with self._versions.new_version(batch_id) as path:
            df.write.parquet(f"{path}/{version_type}")

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        empty_df = create_local_df(self.spark, [], self.schema)
        active_paths = self._paths_in_use()
        if not active_paths:
            return empty_df
        df = self._scan(active_paths)
        return (self._combine(df) if len(active_paths) > 1 else df).select(
            *empty_df.columns
        )

    @property
    def _versions(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.folder}/rows")

    def _paths_in_use(self, before: float = math.inf) -> list[str]:
        paths = []
        for version_path in (
            path for version, path in self._versions.history() if version < before
        ):
            if files.exists(self.spark, f"{version_path}/whole"):
                return [*paths, f"{version_path}/whole"]
            paths.append(f"{version_path}/changes")
        return paths

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, _batch bigint").parquet(*paths)

    def _values(self, df: DataFrame) -> list[str]:
        return [name for name in df.columns if name not in ("_batch", *self.keys)]

    def _combine(self, df: DataFrame) -> DataFrame:
        return max_row_per_key(df, self.keys, ["_batch", *self._values(df)])


class RunningTotals(UpsertTable):
    """Keyed table that adds each batch's values to the existing totals instead of replacing them."""

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Sum one micro-batch by key and write the increments."""
        super().apply(self._combine(changes), batch_id)

    def _combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in self._values(df))
        )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _use_state_store_defaults(spark):
        return writer.option("checkpointLocation", f"{folder}/progress").start()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply the state store defaults only while a query starts, since it copies the session config at that point."""
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
