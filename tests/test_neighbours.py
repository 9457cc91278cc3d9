"""Test nearest-neighbour search against brute-force pairwise distances."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hitscope.operators.kdtree import KdTree
from hitscope.operators.materialize import create_local_df
from hitscope.operators.neighbours import (
    partition_space,
    replicate_to_candidate_cells,
    nearest_neighbours,
)
from tests.solvers import pairwise_distances

# Use few distinct coordinates so that ties and duplicate points are common.
POINTS_STRATEGY = st.lists(
    st.tuples(*[st.sampled_from([-1e6, -2.5, 0.0, 0.1, 0.3, 1.0, 7.0])] * 3),
    min_size=1,
    max_size=150,
)
AXES = ["x", "y", "z"]


def table(spark, points, id_col):
    rows = [(i, *point) for i, point in enumerate(points)]
    return create_local_df(
        spark, rows, f"{id_col} int, x double, y double, z double"
    ).repartition(4)


def run_neighbour_search(spark, probes, targets, *options):
    matches_df = nearest_neighbours(
        table(spark, probes, "probe"),
        table(spark, targets, "target"),
        AXES,
        "target",
        *options,
    )
    return matches_df.toPandas().sort_values("probe")


@settings(deadline=None, database=None)
@given(points=POINTS_STRATEGY, queries=POINTS_STRATEGY)
def test_kdtree_finds_nearest_point(points, queries):
    points = np.array(points)
    queries = np.array(queries) + 0.05
    indexes, squared_distances = KdTree(points).nearest(queries)
    distances = pairwise_distances(queries, points)
    np.testing.assert_allclose(np.sqrt(squared_distances), distances.min(axis=1))
    np.testing.assert_allclose(
        np.sqrt(squared_distances), distances[np.arange(len(queries)), indexes]
    )


@pytest.mark.parametrize("task_points", [10_000, 200])
def test_neighbour_join_is_exact_with_single_or_multiple_cells(spark, task_points):
    rng = np.random.default_rng(3)
    # A third of each input duplicates a single point, and some probes are outliers far from all targets.
    targets = np.vstack([rng.normal(size=(2000, 3)), np.ones((1000, 3))])
    probes = np.vstack(
        [rng.normal(size=(900, 3)), np.zeros((500, 3)), rng.normal(size=(100, 3)) * 50]
    )

    matches_pdf = run_neighbour_search(spark, probes, targets, task_points)
    distances = pairwise_distances(probes, targets)
    assert list(matches_pdf.probe) == list(range(len(probes)))
    np.testing.assert_allclose(matches_pdf.distance, distances.min(axis=1))
    np.testing.assert_allclose(
        matches_pdf.distance, distances[matches_pdf.probe, matches_pdf.target]
    )


def test_empty_targets_return_no_matches(spark):
    probes_df = create_local_df(spark, [(1, 0.5)], "probe int, x double")
    targets_df = create_local_df(spark, [], "target int, x double")
    assert nearest_neighbours(probes_df, targets_df, ["x"], "target").collect() == []


def test_distances_are_within_approximation_factor(spark):
    targets, probes = np.random.default_rng(5).normal(size=(2, 1500, 3))
    matches_pdf = run_neighbour_search(spark, probes, targets, 40, 1.1)
    distances = pairwise_distances(probes, targets)
    np.testing.assert_allclose(
        matches_pdf.distance, distances[matches_pdf.probe, matches_pdf.target]
    )
    assert (matches_pdf.distance <= 1.1 * distances.min(axis=1)).all()


@pytest.mark.parametrize("cells", [8, 216])
def test_probe_replication_stays_bounded_as_cell_count_grows(spark, cells):
    rng = np.random.default_rng(6)
    targets_df, levels = partition_space(
        table(spark, rng.normal(size=(cells * 450, 3)), "target"), AXES, 600
    )
    probes = table(spark, rng.normal(size=(300, 3)), "probe").selectExpr(
        "*", "0L AS _cell"
    )
    for level in levels:
        probes = level.descend(probes)
    targets_by_cell, probes = (
        dict(list(targets_df.toPandas().groupby("_cell"))),
        probes.toPandas(),
    )
    probes["distance"] = [
        pairwise_distances(point[None], targets_by_cell[cell][AXES].to_numpy()).min()
        for point, cell in zip(probes[AXES].to_numpy(), probes["_cell"])
    ]
    assert (
        len(targets_by_cell) == cells and max(map(len, targets_by_cell.values())) <= 600
    )
    assert replicate_to_candidate_cells(
        spark.createDataFrame(probes), levels, 1.1
    ).count() < 0.5 * len(probes)
