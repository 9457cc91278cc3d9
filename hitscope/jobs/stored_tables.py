"""Jobs that maintain a derived table in a folder. Each run commits a new version that supersedes the previous one."""

from pyspark.sql import DataFrame, SparkSession

from hitscope.analytics.history import deduplicate_readings, build_track_versions
from hitscope.analytics.songs import group_tracks_into_songs
from hitscope.operators.joins import skew_aware_join
from hitscope.operators.materialize import materialize, workspace
from hitscope.sources.versions import VersionedFolder


def publish_songs(listings: DataFrame, folder: str) -> DataFrame:
    """Write a new version of the track-to-song mapping and read it back."""
    spark = listings.sparkSession
    with workspace(spark), VersionedFolder(spark, folder).new_version() as path:
        group_tracks_into_songs(listings).write.parquet(path)
    return spark.read.parquet(path)


class TrackHistory:
    """Track version history, stored with its source readings because late-arriving data can split or merge versions."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._stored = VersionedFolder(spark, folder)

    def read(self) -> DataFrame:
        """Return one row per track version."""
        return self._table("versions")

    def merge(self, readings: DataFrame) -> None:
        """Merge readings idempotently, regardless of batching or order. Only the affected tracks are recomputed."""
        with workspace(self._spark), self._stored.new_version() as path:
            deduplicated_readings = materialize(deduplicate_readings(readings))
            if self._stored.is_empty():
                versions = build_track_versions(deduplicated_readings)
            else:
                deduplicated_readings, versions = self._with_stored(
                    deduplicated_readings
                )
            deduplicated_readings.write.parquet(f"{path}/moments")
            versions.write.parquet(f"{path}/versions")

    def _with_stored(self, new_readings: DataFrame) -> tuple[DataFrame, DataFrame]:
        readings = self._table("moments").unionByName(new_readings)
        affected_tracks = materialize(
            readings.groupBy("track_id")
            .count()
            .join(new_readings.select("track_id").distinct(), "track_id")
        )
        readings = skew_aware_join(
            readings, affected_tracks, ["track_id"], "count", "left"
        )
        versions = skew_aware_join(
            self.read(), affected_tracks, ["track_id"], "count", "left"
        )
        affected_readings = materialize(
            deduplicate_readings(readings.filter("count is not null"))
        )
        readings, versions = (
            df.filter("count is null").drop("count") for df in (readings, versions)
        )
        return readings.unionByName(affected_readings), versions.unionByName(
            build_track_versions(affected_readings)
        )

    def _table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._stored.latest()}/{name}")
