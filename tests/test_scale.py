"""Scalability tests: properties the queries need to run on tables far larger than the test data."""

import re

import pytest

from hitscope.analytics import audit
from hitscope.operators import joins
from hitscope.plans import registry
from tests.catalogues import make_listing
from tests.helpers import assert_matches_sql, make_df, get_physical_plan

QUERIES = registry.get_queries()


@pytest.mark.parametrize(
    "name",
    [
        "artist_scorecard",
        "baseline_metrics",
        "candidate_hit_fit",
        "catalog_ranking",
        "category_index",
        "chart_heatmap_cells",
        "genre_overlap",
        "hit_rate_by_time_signature",
        "hit_rates_all_genres",
        "investment_shortlist",
        "sleepers_all_genres",
        "stream_daily_hit_rates",
        "track_hit_tiers",
    ],
)
def test_results_match_sql_without_broadcast(spark, data_dirs, nothing_is_small, name):
    result_df = QUERIES[name](spark, data_dirs["awkward"])
    assert_matches_sql(result_df, name, data_dirs["awkward"])
    assert "Broadcast" not in get_physical_plan(result_df)


@pytest.mark.parametrize("name", ["candidate_hit_fit", "chart_heatmap_cells"])
def test_results_match_sql_when_array_spans_multiple_blocks(
    spark, data_dirs, nothing_is_small, monkeypatch, name
):
    monkeypatch.setattr(joins, "BLOCK_ITEMS", 2)
    assert_matches_sql(
        QUERIES[name](spark, data_dirs["awkward"]), name, data_dirs["awkward"]
    )


def test_deduplication_prunes_columns_and_pushes_down_genre_filter(
    spark, data_dirs, settings
):
    settings("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(
        QUERIES["popularity_percentiles"](spark, data_dirs["sf0.001"])
    )
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "genre",
        "artist_name",
        "track_name",
        "track_id",
        "popularity",
    ]
    assert "PushedFilters: [Or(IsNull(genre),LessThanOrEqual(genre,Rap))]" in plan


def test_deduplication_partially_aggregates_before_single_shuffle(spark, data_dirs):
    _, before_shuffle = get_physical_plan(
        QUERIES["dedup_tracks"](spark, data_dirs["sf0.001"])
    ).split("Exchange")
    assert "partial_min" in before_shuffle


@pytest.mark.parametrize(
    "name",
    [
        "artist_top_tracks",
        "emerging_artists",
        "sleepers_all_genres",
        "top_tracks_vs_genre",
    ],
)
def test_top_n_applies_partial_limit_before_shuffle(spark, data_dirs, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(QUERIES[name](spark, data_dirs["sf0.01"])),
    )


@pytest.mark.parametrize("name", ["model_rows", "split_by_track"])
def test_row_level_transforms_do_not_shuffle(spark, data_dirs, name):
    assert "Exchange" not in get_physical_plan(
        QUERIES[name](spark, data_dirs["sf0.001"])
    )


@pytest.mark.parametrize("offsets_fit", [True, False])
def test_ranking_joins_offsets_once_without_salting(
    spark, data_dirs, request, offsets_fit
):
    if not offsets_fit:
        request.getfixturevalue("nothing_is_small")
    result_df = QUERIES["catalog_ranking"](spark, data_dirs["awkward"])
    plan = get_physical_plan(result_df)
    assert re.findall(r"\w+Join", plan) == [
        "BroadcastHashJoin" if offsets_fit else "SortMergeJoin"
    ]
    assert "_salt" not in plan and "Generate" not in plan
    assert_matches_sql(result_df, "catalog_ranking", data_dirs["awkward"])


@pytest.mark.parametrize(
    "name", ["breakout_tracks", "conflicting_listings", "dedup_genre_loss"]
)
def test_audits_scan_source_table_once(spark, data_dirs, name):
    plan = get_physical_plan(QUERIES[name](spark, data_dirs["sf0.001"]))
    assert len(re.findall(r"FileScan parquet \[[^]]*track_id", plan)) == 1


def test_conflicting_listings_shuffles_and_sorts_once_without_pre_aggregation(
    spark, data_dirs
):
    plan = get_physical_plan(
        QUERIES["conflicting_listings"](spark, data_dirs["sf0.001"])
    )
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert "Aggregate" not in plan.partition("Exchange")[2]


def test_hot_key_listings_are_partially_aggregated_before_shuffle(spark):
    rows = [
        make_listing(track_id=str(i) if i % 5 else "hot", popularity=i)
        for i in range(1000)
    ]
    plan = get_physical_plan(audit.conflicting_listings(make_df(spark, rows)))
    assert re.search(r"Exchange hashpartitioning.*\n.*partial_min", plan)


def test_top_tracks_and_genre_benchmarks_share_one_scan(spark, data_dirs):
    plan = get_physical_plan(
        QUERIES["top_tracks_vs_genre"](spark, data_dirs["sf0.001"])
    )
    assert plan.count("FileScan") == 1 and "Join" not in plan
