"""Distributed nearest-neighbour join between two potentially large tables.

The feature space is partitioned at target quantiles, one axis at a time, into cells of roughly equal size. Only the
boundary tables are shared across tasks. Each probe (query point) first searches its own cell, which gives an upper
bound on the nearest-neighbour distance, and is then replicated only to the cells within that bound. Cell width and the
bound both shrink as target density grows, so the replication factor stays roughly constant.
"""

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitscope.operators import kdtree
from hitscope.operators.dedup import min_row_per_key
from hitscope.operators.joins import lookup_join
from hitscope.operators.materialize import (
    materialize,
    materialize_with_metrics,
    materialize_with_size,
)

MAX_POINTS_PER_TASK = 65_536
# Size cells at 75% of the limit and estimate boundaries to within 1/20 of a cell, so few cells exceed the limit.
_TARGET_FILL_RATIO = 0.75
_BOUNDARY_ACCURACY = 20

# Pickle these modules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(kdtree)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class PartitionLevel:
    """One partitioning level: splits each ``_cell`` along an axis, at its ``_cuts``, into up to ``fanout`` children."""

    axis: str
    fanout: int
    borders: DataFrame

    def descend(self, points: DataFrame) -> DataFrame:
        """Reassign each point from its current ``_cell`` to the child cell that contains it."""
        child_index = F.size(
            F.filter("_cuts", lambda boundary: boundary <= F.col(self.axis))
        )
        joined = lookup_join(points, self.borders, ["_cell"])
        return joined.withColumn(
            "_cell", F.col("_cell") * self.fanout + child_index
        ).drop("_cuts")

    def spread(self, probes: DataFrame) -> DataFrame:
        """Replicate each probe to every child of its ``_cell`` within ``_reach``, the remaining squared search radius."""
        value = F.col(self.axis)

        def build_child_struct(child_index: Column) -> Column:
            axis_distance = F.greatest(
                F.get("_cuts", child_index - 1) - value,
                value - F.get("_cuts", child_index),
                F.lit(0.0),
            )
            return F.struct(
                child_index.alias("part"),
                (F.col("_reach") - axis_distance**2).alias("reach"),
            )

        children = F.filter(
            F.transform(F.sequence(F.lit(0), F.size("_cuts")), build_child_struct),
            lambda child: child.reach > 0,
        )
        replicated = lookup_join(probes, self.borders, ["_cell"]).withColumn(
            "_step", F.explode(children)
        )
        updates = {
            "_cell": F.col("_cell") * self.fanout + F.col("_step.part"),
            "_reach": F.col("_step.reach"),
        }
        return replicated.withColumns(updates).drop("_cuts", "_step")


def nearest_neighbours(
    probes: DataFrame,
    targets: DataFrame,
    axes: Sequence[str],
    target_id: str,
    points_per_task: int = MAX_POINTS_PER_TASK,
    slack: float = 1.0,
) -> DataFrame:
    """Return each probe's non-axis columns, the ``target_id`` of its nearest target, and the Euclidean ``distance``.

    ``axes`` must name finite double columns in both tables, and the other columns of ``probes`` must form a unique key.
    Each task holds at most about ``points_per_task`` probes and as many targets, regardless of skew. A ``slack`` above
    1 makes the search approximate: fewer cells are searched, and each distance is at most ``slack`` times the minimum.
    """
    probe_keys = [name for name in probes.columns if name not in axes]
    targets, levels = partition_space(
        targets.groupBy(*axes).agg(F.min(target_id).alias(target_id)),
        axes,
        points_per_task,
    )
    probes = _with_root_cell(probes)
    for level in levels:
        probes = level.descend(probes)
    matches = _search_cells(probes, targets, axes, target_id, points_per_task)
    if levels:
        matches = materialize(matches)
        replicated = materialize(
            replicate_to_candidate_cells(matches, levels, slack).select(probes.columns)
        )
        matches = matches.unionByName(
            _search_cells(replicated, targets, axes, target_id, points_per_task)
        )
    return min_row_per_key(matches, probe_keys, ["distance", target_id]).select(
        *probe_keys, target_id, "distance"
    )


def partition_space(
    targets: DataFrame, axes: Sequence[str], points_per_task: int
) -> tuple[DataFrame, list[PartitionLevel]]:
    """Return the targets with a ``_cell`` column, and the partition levels. Higher-variance axes get more splits."""
    stddevs = F.array(*(F.zeroifnull(F.stddev_pop(axis)) for axis in axes))
    targets, metrics = materialize_with_metrics(
        _with_root_cell(targets), count=F.count("*"), spreads=stddevs
    )
    fanouts, stddevs = dict.fromkeys(axes, 1), dict(zip(axes, metrics["spreads"]))
    while (
        math.prod(fanouts.values()) * _TARGET_FILL_RATIO * points_per_task
        < metrics["count"]
    ):
        fanouts[max(axes, key=lambda axis: stddevs[axis] / fanouts[axis])] += 1

    levels = []
    for axis, fanout in fanouts.items():
        if fanout > 1:
            quantiles = F.percentile_approx(
                axis,
                [i / fanout for i in range(1, fanout)],
                _BOUNDARY_ACCURACY * fanout,
            )
            # Every boundary is a target value above the minimum, so no cell is empty.
            boundaries = F.array_remove(F.array_distinct(quantiles), F.min(axis))
            levels.append(
                PartitionLevel(
                    axis,
                    fanout,
                    materialize_with_size(
                        targets.groupBy("_cell").agg(boundaries.alias("_cuts"))
                    ),
                )
            )
            targets = levels[-1].descend(targets)
    return materialize(targets) if levels else targets, levels


def replicate_to_candidate_cells(
    matches: DataFrame, levels: Sequence[PartitionLevel], slack: float
) -> DataFrame:
    """Replicate each probe to every other cell that could contain a target closer than ``distance / slack``."""
    replicated = _with_root_cell(
        matches.withColumns(
            {"_home": F.col("_cell"), "_reach": (F.col("distance") / slack) ** 2}
        )
    )
    for level in levels:
        replicated = level.spread(replicated)
    return replicated.filter("_cell <> _home")


def _with_root_cell(points: DataFrame) -> DataFrame:
    return points.withColumn("_cell", F.lit(0).cast("long"))


def _search_cells(
    probes: DataFrame,
    targets: DataFrame,
    axes: Sequence[str],
    target_id: str,
    points_per_task: int,
) -> DataFrame:
    """Find each probe's nearest target within its ``_cell``, returning one row per probe and target shard."""
    probe_columns = probes.columns

    def search_shard(shard: pa.Table) -> pa.Table:
        shard_targets = shard.filter(shard["_is_target"])
        shard_probes = (
            shard.filter(pc.invert(shard["_is_target"]))
            if shard_targets.num_rows
            else shard_targets
        )
        indexes = np.empty(0, dtype=np.int64)
        squared_distances = np.empty(0)
        if shard_probes.num_rows:
            tree = kdtree.KdTree(_to_matrix(shard_targets.select(axes).columns))
            indexes, squared_distances = tree.nearest(
                _to_matrix(shard_probes.select(axes).columns)
            )
        matches = shard_probes.select(probe_columns).append_column(
            target_id, shard_targets[target_id].take(indexes)
        )
        return matches.append_column("distance", pa.array(np.sqrt(squared_distances)))

    points = targets.withColumn("_is_target", F.lit(True))
    points = points.unionByName(
        probes.withColumn("_is_target", F.lit(False)), allowMissingColumns=True
    )
    shards = _shard_skewed_cells(points, [*probe_columns, target_id], points_per_task)
    schema = shards.select(
        *probe_columns, target_id, F.lit(None).cast("double").alias("distance")
    ).schema
    return shards.groupBy("_cell", "_probe_shard", "_target_shard").applyInArrow(
        search_shard, schema
    )


def _shard_skewed_cells(
    points: DataFrame, hash_columns: Sequence[str], points_per_task: int
) -> DataFrame:
    """Salt each cell's probes and targets into bounded shards, pairing every probe shard with every target shard."""
    sides = {"_probe_shard": ~F.col("_is_target"), "_target_shard": F.col("_is_target")}
    shard_counts = points.groupBy("_cell").agg(
        *(
            F.ceil(F.count_if(on_side) / points_per_task).alias(name)
            for name, on_side in sides.items()
        )
    )
    shards = lookup_join(points, shard_counts.filter(F.least(*sides) > 0), ["_cell"])
    for name, on_side in sides.items():
        hashed_shard = F.array(F.pmod(F.xxhash64(*hash_columns), F.col(name)))
        all_shards = F.sequence(F.lit(0), F.col(name) - 1)
        shards = shards.withColumn(
            name, F.explode(F.when(on_side, hashed_shard).otherwise(all_shards))
        )
    return shards


def _to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    return np.column_stack([column.to_numpy() for column in columns])
