"""Shared job setup: load the deduplicated catalogue and register it as a temp view."""

from pyspark.sql import DataFrame

from hitscope.analytics.catalog import deduplicate
from hitscope.operators.materialize import materialize

VIEW_NAME = "tracks_deduplicated"


def load_catalog(listings: DataFrame) -> DataFrame:
    """Deduplicate and materialize the listings once per job, and register the temp view ``tracks_deduplicated``.

    The returned DataFrame also includes ``listing_count``, so counting the raw rows does not need a second scan.
    """
    tracks = materialize(deduplicate(listings, count_as="listing_count"))
    tracks.drop("listing_count").createOrReplaceTempView(VIEW_NAME)
    return tracks
