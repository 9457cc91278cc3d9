"""Queries that build, audit and publish the deduplicated catalogue."""

from pyspark.sql import DataFrame, SparkSession

from hitscope.analytics import audit, catalog, readings
from hitscope.plans.inputs import load_tracks
from hitscope.sources.catalog_store import CatalogStore
from hitscope.sources.files import create_scratch_dir
from hitscope.sources.tables import read_table


def catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows and distinct tracks."""
    return catalog.count_listings_and_tracks(read_table(spark, data_dir, "tracks"))


def catalog_column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null, blank, padded and non-finite values in each column of the raw listings."""
    return audit.profile_column_quality(read_table(spark, data_dir, "tracks"))


def dedup_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per track, keeping the listing with the alphabetically first genre."""
    return catalog.deduplicate(read_table(spark, data_dir, "tracks"))


def dedup_genre_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tracks each genre loses to deduplication and the change in its mean popularity."""
    return audit.measure_genre_dedup_loss(read_table(spark, data_dir, "tracks"))


def conflicting_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks whose listings conflict on columns other than genre."""
    return audit.conflicting_listings(read_table(spark, data_dir, "tracks"))


def genre_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of genres that share tracks."""
    return audit.genre_overlap(read_table(spark, data_dir, "tracks"))


def genre_size_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct track and artist counts per genre and overall, without deduplicating."""
    return catalog.estimate_distinct_counts(read_table(spark, data_dir, "tracks"))


def catalog_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every scored track by popularity, overall and within its genre."""
    return catalog.rank_by_popularity(load_tracks(spark, data_dir))


def catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the deduplicated catalogue and return per-genre control totals from the stored data."""
    return catalog.control_totals(_publish_catalog(spark, data_dir).read())


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalogue, upsert each track's latest refresh, and return the updated table."""
    store = _publish_catalog(spark, data_dir)
    store.merge(
        readings.get_latest_readings(read_table(spark, data_dir, "track_refreshes"))
    )
    return store.read().drop("refresh_id")


def _publish_catalog(spark: SparkSession, data_dir: str) -> CatalogStore:
    store = CatalogStore(spark, create_scratch_dir(spark, "catalog"))
    store.publish(dedup_tracks(spark, data_dir))
    return store
