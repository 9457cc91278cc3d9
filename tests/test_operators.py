"""Test the generic DataFrame operators against plain Python reference implementations."""

import math
import random
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hitscope.operators import joins, materialize
from hitscope.operators.components import connected_components
from hitscope.operators.dedup import max_row_per_key, min_row_per_key
from hitscope.operators.materialize import (
    MAX_BROADCAST_ROWS_KEY,
    is_broadcastable,
    materialize_with_size,
    create_local_df,
    workspace,
)
from hitscope.operators.ranking import number_rows, top_n_per_group
from hitscope.operators.skew import is_hot_key
from hitscope.operators.slices import with_previous_non_null, with_running_sums
from hitscope.operators.summaries import (
    continuous_percentiles,
    histogram,
    with_percentiles,
)
from hitscope.sources.files import get_checkpoint_root, exists, create_scratch_dir
from tests.helpers import sort_rows, get_physical_plan, collect_sorted_tuples


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test twice: with default settings, and with every broadcast size check failing."""
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")
    return request.param


@pytest.fixture(scope="module")
def scores():
    rng = random.Random(1)
    groups = ["hot"] * 6 + ["a", "b", "", None]
    return [
        (row_id, rng.choice(groups), rng.choice([50, rng.randrange(101)]))
        for row_id in range(6000)
    ]


@pytest.fixture(scope="module")
def score_table(spark, scores):
    return create_local_df(
        spark, scores, "id int, group string, score int"
    ).repartition(5)


def expected_ranks(rows):
    """Return each id's rank within its group, ordered by score descending, then id."""
    group_counts = Counter()
    ranks = {}
    for row_id, group, _ in sorted(rows, key=lambda row: (-row[2], row[0])):
        group_counts[group] += 1
        ranks[row_id] = group_counts[group]
    return ranks


def test_deduplication_selects_whole_row_with_nulls_first_and_nan_last(spark):
    rows = [
        ("a", "x", math.nan),
        ("a", "x", 9.0),
        ("a", "y", 0.0),
        (None, None, 2.0),
        (None, "", 1.0),
    ]
    df = create_local_df(
        spark, rows, "id string, name string, value double"
    ).repartition(3)
    assert collect_sorted_tuples(
        min_row_per_key(df, ["id"], ["name", "value"], "n")
    ) == [(None, None, 2.0, 2), ("a", "x", 9.0, 3)]
    assert collect_sorted_tuples(max_row_per_key(df, ["id"], ["name", "value"])) == [
        (None, "", 1.0),
        ("a", "y", 0.0),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_broadcasts_only_small_tables(
    spark, scores, score_table, either_size, how
):
    weights = {"hot": 1, None: 2, "unused": 3}
    joined_df = joins.lookup_join(
        score_table,
        create_local_df(spark, weights.items(), "group string, w int"),
        ["group"],
        how,
    )
    assert collect_sorted_tuples(joined_df) == [
        (*row, weights.get(row[1]))
        for row in scores
        if how == "left" or row[1] in weights
    ]
    assert ("Broadcast" in get_physical_plan(joined_df)) == (either_size == "small")


@pytest.mark.parametrize(("block_items", "block_count"), [(100, 1), (4, 3)])
def test_attach_array_column_pairs_each_row_with_each_item_once(
    spark, monkeypatch, block_items, block_count
):
    monkeypatch.setattr(joins, "BLOCK_ITEMS", block_items)
    joined_df, num_blocks = joins.attach_array_column(
        spark.range(5), spark.range(10).toDF("item"), "items"
    )
    assert num_blocks == block_count
    assert collect_sorted_tuples(joined_df.select("id", F.inline("items"))) == [
        (row_id, item) for row_id in range(5) for item in range(10)
    ]


@pytest.mark.parametrize("hot", [-1, None])
def test_hot_key_is_detected_with_few_false_positives(spark, hot):
    df = spark.range(5000).select(
        F.when(F.col("id") % 5 == 0, hot).otherwise(F.col("id")).alias("key")
    )
    key_flags = collect_sorted_tuples(df.select("key", is_hot_key(df, "key")))
    assert key_flags.count((hot, True)) == 1000
    assert sum(is_hot is False for _, is_hot in key_flags) > 3900


def test_rows_are_numbered_across_partitions(
    scores, score_table, settings, either_size
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = number_rows(
        score_table, [F.desc("score"), "id"], {"overall": [], "within": ["group"]}
    )
    global_ranks = expected_ranks(
        [(row_id, None, score) for row_id, _, score in scores]
    )
    group_ranks = expected_ranks(scores)
    assert collect_sorted_tuples(numbered_df) == [
        (*row, global_ranks[row[0]], group_ranks[row[0]]) for row in scores
    ]


@pytest.mark.parametrize("limit", [3, 2000, None])
def test_top_n_per_group_matches_expected_ranks(
    scores, score_table, either_size, limit
):
    top_df = top_n_per_group(
        score_table, "group", [F.desc("score"), "id"], limit, "place"
    )
    assert collect_sorted_tuples(top_df, "id", "place") == sorted(
        row for row in expected_ranks(scores).items() if row[1] <= (limit or math.inf)
    )


def test_histogram_percentiles_are_exact(scores, score_table):
    percentiles = (1, 50, 90, 100)
    bins_df = with_percentiles(
        histogram(score_table, ["group"], "score"), ["group"], "score", percentiles
    )
    expected = []
    for group in {row[1] for row in scores}:
        values = sorted(row[2] for row in scores if row[1] == group)
        expected.append(
            (
                group,
                *(
                    values[math.ceil(pct * len(values) / 100) - 1]
                    for pct in percentiles
                ),
            )
        )
    assert collect_sorted_tuples(
        bins_df.drop("score", "row_count").distinct()
    ) == sort_rows(expected)


def test_continuous_percentiles_are_exact(spark, either_size):
    rng = random.Random(2)
    groups = {
        "any size": [
            rng.gauss(0, 1) * 10.0 ** rng.randrange(-300, 300) for _ in range(1000)
        ],
        "one band": [120 + rng.random() / 1e6 for _ in range(1000)],
        "one value": [-7.5] * 700 + [rng.gauss(-7.5, 0.01) for _ in range(1300)],
        "ends": [-math.inf, -5e-324, 0.0, 5e-324, math.inf],
        None: [0.0],
    }
    percentiles = (1, 30, 50, 75, 100)
    rows = [
        (group, value) for group, values in groups.items() for value in (*values, None)
    ] + [("no values", None)]
    df = create_local_df(spark, rows, "group string, value double").repartition(4)
    assert collect_sorted_tuples(
        continuous_percentiles(df, ["group"], "value", percentiles)
    ) == sort_rows(
        (
            group,
            len(values),
            *(
                sorted(values)[math.ceil(pct * len(values) / 100) - 1]
                for pct in percentiles
            ),
        )
        for group, values in groups.items()
    )


def test_is_broadcastable_enforces_row_and_byte_limits(spark, settings, monkeypatch):
    settings(MAX_BROADCAST_ROWS_KEY, "10")
    monkeypatch.setattr(materialize, "SMALL_BYTES", 1000)
    assert is_broadcastable(materialize_with_size(spark.range(10)))
    assert not is_broadcastable(materialize_with_size(spark.range(11)))
    assert not is_broadcastable(
        materialize_with_size(spark.range(2).select(F.lit("x" * 600)))
    )
    assert not is_broadcastable(
        materialize_with_size(
            spark.range(2).select(F.array_repeat(F.lit("x"), 600).alias("a.b"))
        )
    )
    assert collect_sorted_tuples(materialize_with_size(spark.range(50))) == [
        (i,) for i in range(50)
    ]


def test_scratch_dirs_are_unique_and_under_checkpoint_root(spark):
    first_dir = create_scratch_dir(spark, "test")
    second_dir = create_scratch_dir(spark, "test")
    assert first_dir != second_dir
    assert Path(first_dir).parent == Path(get_checkpoint_root(spark))


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_materialized_lookup_is_computed_once(spark, either_size):
    eval_count = spark.sparkContext.accumulator(0)

    def count_evaluations(batches):
        eval_count.add(1)
        return batches

    lookup_df = spark.range(0, 20, 1, 1).mapInArrow(count_evaluations, "id long")
    assert joins.lookup_join(spark.range(30), lookup_df, ["id"]).count() == 20
    assert eval_count.value == 1


def test_workspace_deletes_intermediate_files_and_retains_result(spark):
    with workspace(spark) as retain:
        intermediate_df = materialize.materialize(spark.range(3))
        result_df = retain(intermediate_df)
        files = intermediate_df.inputFiles()
    assert collect_sorted_tuples(result_df) == [(0,), (1,), (2,)] and not any(
        exists(spark, file) for file in files
    )


@pytest.mark.parametrize("counted", [False, True])
def test_join_spreads_hot_key_across_partitions(
    spark, settings, nothing_is_small, counted
):
    settings("spark.sql.adaptive.enabled", "false")
    facts_df = spark.range(0, 9000, 1, 16).select(
        F.when(F.col("id") % 9 == 0, F.col("id")).otherwise(1).alias("key")
    )
    key_counts_df = materialize.materialize(facts_df.groupBy("key").count())
    if counted:
        joined_df = joins.skew_aware_join(facts_df, key_counts_df, ["key"], "count")
    else:
        joined_df = joins.lookup_join(facts_df, key_counts_df, ["key"])
    rows = joined_df.select("count", F.spark_partition_id()).collect()
    assert Counter(count for count, _ in rows) == {8000: 8000, 1: 1000}
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 4000


@pytest.mark.parametrize(("words", "most"), [(2**20, 700), (16, 20_000)])
def test_bloom_prefilter_has_no_false_negatives(spark, monkeypatch, words, most):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    candidate_ids = {
        row.id
        for row in joins.bloom_prefilter(
            spark.range(20_000), spark.range(0, 20_000, 50), ["id"]
        ).collect()
    }
    assert candidate_ids >= set(range(0, 20_000, 50)) and len(candidate_ids) < most


def test_anti_join_returns_exactly_the_unmatched_rows(spark, either_size):
    unmatched_df = joins.anti_join(
        spark.range(5000), spark.range(0, 9000, 3).union(spark.range(3)), ["id"]
    )
    assert collect_sorted_tuples(unmatched_df) == [
        (i,) for i in range(3, 5000) if i % 3
    ]


def test_window_operators_span_partitions(scores, score_table, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    running_sums_df = with_running_sums(score_table, ["id"], total=F.col("score"))
    assert collect_sorted_tuples(running_sums_df, "id", "total") == list(
        enumerate(accumulate(row[2] for row in scores))
    )
    lagged_df = with_previous_non_null(
        score_table, ["id"], F.when(F.col("id") % 2500 == 9, F.col("id")), "mark"
    )
    expected = [
        (row_id, max(range(9, row_id, 2500), default=None)) for row_id, _, _ in scores
    ]
    assert collect_sorted_tuples(lagged_df, "id", "mark") == expected


def test_connected_components_on_shuffled_chain_and_star_graph(spark):
    chain = random.Random(4).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(100, 999)),
        (50, 50),
        (None, 51),
        (101, 100),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "a int, b int").repartition(3)
    )
    assert collect_sorted_tuples(components_df) == [
        (node, 0) for node in range(1, 40)
    ] + [(node, 100) for node in range(101, 1000)]


@pytest.mark.parametrize("rank_error", [0, 1e-4])
def test_percentiles_refine_dense_bucket_without_sorting_values(
    spark, monkeypatch, rank_error
):
    plans = []
    original_materialize = materialize.materialize
    monkeypatch.setattr(
        materialize,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    values_df = spark.range(1, 100_001).select(
        (120 + F.col("id") / 2**30).alias("value")
    )
    (result,) = continuous_percentiles(
        values_df, [], "value", (50, 90), rank_error
    ).collect()
    assert [(value - 120) * 2**30 for value in result[1:]] == pytest.approx(
        [50_000, 90_000], abs=100_000 * rank_error
    )
    sort_nodes = [
        line for plan in plans for line in plan.splitlines() if "- Sort" in line
    ]
    assert sort_nodes and not any("value#" in line for line in sort_nodes)
