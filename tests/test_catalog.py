"""Tests for track deduplication and CatalogStore."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hitscope.analytics.catalog import deduplicate
from hitscope.analytics.readings import get_latest_readings
from hitscope.schema import LISTING_COLUMNS
from hitscope.sources.catalog_store import CatalogStore
from hitscope.sources.tables import read_table
from tests.catalogues import make_listing, make_reading
from tests.helpers import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_sorted_tuples,
)

LOOK_ALIKE_GENRES = [
    None,
    "",
    " ",
    "Pop",
    "pop",
    "Pop ",
    "R&B/Soul=1%",
    "007",
    "__HIVE_DEFAULT_PARTITION__",
]


@pytest.fixture
def store(spark, tmp_path):
    return CatalogStore(spark, str(tmp_path))


@pytest.fixture
def tracks(spark):
    return make_df(
        spark,
        [
            make_listing(track_id=f"t{i}", genre=genre)
            for i, genre in enumerate(LOOK_ALIKE_GENRES)
        ],
    )


def test_deduplicate_keeps_first_sorted_genre_and_groups_null_ids(spark):
    rows = [
        ("a", "Pop", 1),
        ("a", None, 2),
        ("b", "Rap", 3),
        ("b", "pop", 0),
        (None, "Z", 4),
        (None, "Y", 5),
    ]
    listings_df = make_df(
        spark,
        [
            make_listing(track_id=track_id, genre=genre, popularity=score)
            for track_id, genre, score in rows
        ],
    )
    deduplicated_rows = collect_sorted_tuples(
        deduplicate(listings_df), "track_id", "genre", "popularity"
    )
    assert deduplicated_rows == [(None, "Y", 5), ("a", None, 2), ("b", "Rap", 3)]


@pytest.mark.parametrize(
    ("columns", "genres"),
    [
        (["track_id", "popularity"], None),
        (["tempo", "genre"], ["Rap", ""]),
        (LISTING_COLUMNS, ["～", "🎶"]),
        (["key"], []),
    ],
)
def test_projection_and_filter_pushdown_preserves_deduplication_result(
    spark, data_dirs, columns, genres
):
    listings_df = read_table(spark, data_dirs["awkward"], "tracks")
    deduplicated_df = deduplicate(listings_df)
    expected_df = (
        deduplicated_df
        if genres is None
        else deduplicated_df.filter(F.col("genre").isin(genres))
    )
    assert_same_rows(
        collect_sorted_tuples(deduplicate(listings_df, columns, genres)),
        collect_sorted_tuples(expected_df, *columns),
    )


def test_publish_overwrites_existing_table(store, tracks):
    store.publish(tracks.withColumn("popularity", F.lit(1)))
    store.publish(tracks)
    stored_df = store.read().select(*LISTING_COLUMNS)
    assert stored_df.dtypes == tracks.dtypes
    assert collect_sorted_tuples(stored_df) == collect_sorted_tuples(tracks)


def test_read_by_genre_prunes_partitions(store, tracks):
    store.publish(tracks)
    filtered_df = store.read(["pop", ""])
    assert collect_sorted_tuples(filtered_df, "genre") == [("",), ("pop",)]
    assert "PartitionFilters: [genre_bucket" in get_physical_plan(filtered_df)


def test_failed_write_leaves_table_unchanged(store, tracks):
    store.publish(tracks)
    failing_df = tracks.withColumn(
        "key", F.when(F.col("genre") == "pop", F.raise_error("lost")).otherwise("D")
    )
    with pytest.raises(Exception, match="lost"):
        store.publish(failing_df)
    assert collect_sorted_tuples(
        store.read(), *LISTING_COLUMNS
    ) == collect_sorted_tuples(tracks)
    store.publish(tracks.limit(2))
    assert store.read().count() == 2


def test_store_preserves_unrelated_files_in_its_directory(store, tracks, tmp_path):
    Path(tmp_path, "notes.txt").write_text("keep")
    with pytest.raises(FileNotFoundError):
        store.read()
    store.publish(tracks)
    assert Path(tmp_path, "notes.txt").read_text() == "keep"


@pytest.mark.parametrize(
    "batches",
    [[range(8)], [[7, 4, 2], [0, 3], [1, 5, 6, 2]], [[0, 3], [1, 4], range(8)]],
)
def test_merge_upserts_latest_reading_regardless_of_batching(spark, store, batches):
    readings = [
        make_reading(9, 1, track_id="a", popularity=1),
        make_reading(2, 5, track_id="a", popularity=2),
        make_reading(3, 5, track_id="a", popularity=3, genre=None),
        make_reading(4, 1, track_id="new", popularity=4),
        make_reading(5, 2, track_id="new", popularity=5),
        make_reading(6, None, track_id="b", popularity=6),
        make_reading(7, 9, track_id="b", popularity=None),
        make_reading(8, 9, track_id=None, popularity=8),
    ]
    store.publish(
        make_df(
            spark, [make_listing(track_id=track_id) for track_id in ("a", "b", None)]
        )
    )
    for batch in batches:
        store.merge(
            get_latest_readings(
                make_df(spark, [readings[i] for i in batch], "track_refreshes")
            )
        )
    assert collect_sorted_tuples(
        store.read(), "track_id", "genre", "popularity", "outcome"
    ) == [
        (None, "Pop", 50, "kept"),
        ("a", None, 3, "updated"),
        ("b", "Pop", 50, "kept"),
        ("new", "Pop", 5, "inserted"),
    ]
