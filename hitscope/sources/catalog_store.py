"""Persistent storage for the deduplicated catalogue, so reports do not have to reload and deduplicate it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitscope.schema import LISTING_COLUMNS, LISTING_TYPES, to_ddl
from hitscope.sources.versions import VersionedFolder

# Part of the storage layout: a table must be read with the same bucket count it was written with.
_GENRE_BUCKETS = 16
_REFRESH_TYPES = {
    "fetched_at": "timestamp_ntz",
    "refresh_id": "bigint",
    "outcome": "string",
}


class CatalogStore:
    """Parquet table with one row per track. Each write creates a new version that is visible only once committed.

    The table is partitioned by a hash of the genre, and files are sorted by genre. Partitioning by the genre itself
    would conflate null with the empty string and, on case-insensitive file systems, ``Pop`` with ``pop``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = VersionedFolder(spark, path)

    def publish(self, tracks: DataFrame) -> None:
        """Replace the stored catalogue with the given deduplicated tracks."""
        self._write(tracks.select(*LISTING_COLUMNS))

    def read(self, genres: Sequence[str] | None = None) -> DataFrame:
        """Read the stored tracks, optionally filtered to ``genres`` with partition pruning.

        The 18 listing columns are followed by the ``fetched_at`` and ``refresh_id`` of the row's source reading, if
        any, and its ``outcome`` since the catalogue was published: ``kept``, ``updated`` or ``inserted``.
        """
        schema = to_ddl({**LISTING_TYPES, **_REFRESH_TYPES, "genre_bucket": "int"})
        stored = self._spark.read.schema(schema).parquet(self._versions.latest())
        if genres is not None:
            buckets = [_bucket(F.lit(genre)) for genre in genres]
            stored = stored.filter(
                F.col("genre_bucket").isin(buckets) & F.col("genre").isin(list(genres))
            )
        return stored.drop("genre_bucket").fillna({"outcome": "kept"})

    def merge(self, readings: DataFrame) -> None:
        """Upsert readings (at most one per track), skipping tracks that already have a newer reading.

        Each stored row records its source reading, so merges are idempotent and batches can be applied in any order.
        """
        columns = [*LISTING_COLUMNS, "fetched_at", "refresh_id"]
        stored = self.read().select(
            "track_id", F.struct(*columns).alias("old"), "outcome"
        )
        joined = stored.join(
            readings.select("track_id", F.struct(*columns).alias("new")),
            "track_id",
            "full",
        )
        is_newer = F.struct("new.fetched_at", "new.refresh_id") > F.struct(
            "old.fetched_at", "old.refresh_id"
        )
        latest_row = F.when(is_newer, F.col("new")).otherwise(F.col("old"))
        was_published = F.col("outcome").isin("kept", "updated")
        outcome = (
            F.when(~is_newer, F.col("outcome"))
            .when(was_published, "updated")
            .otherwise("inserted")
        )
        self._write(
            joined.select(latest_row.alias("row"), outcome.alias("outcome")).select(
                "row.*", "outcome"
            )
        )

    def _write(self, df: DataFrame) -> None:
        # Keep the existing partitioning by track ID, so writes for a skewed genre are spread across all tasks.
        bucketed = df.withColumn("genre_bucket", _bucket(F.col("genre")))
        with self._versions.new_version() as path:
            bucketed.sortWithinPartitions("genre_bucket", "genre").write.partitionBy(
                "genre_bucket"
            ).parquet(path)


def _bucket(genre: Column) -> Column:
    return F.pmod(F.hash(genre), F.lit(_GENRE_BUCKETS))
