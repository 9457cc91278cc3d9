"""A k-d tree for vectorized, batched nearest-neighbour search over the points of a single task."""

import math

import numpy as np

# Scanning a whole leaf is cheaper than descending further, as long as each batch of leaves fits in the CPU cache.
_LEAF_SIZE = 64
_LEAF_BATCH_SIZE = 512
_QUERY_BATCH_SIZE = 1024


class KdTree:
    """A k-d tree that splits each node at the median of its highest-variance axis. Node i has children 2i, 2i + 1."""

    def __init__(self, points: np.ndarray, min_depth: int = 0):
        self.depth = max(min_depth, math.ceil(math.log2(len(points) / _LEAF_SIZE)))
        leaf_size = math.ceil(len(points) / 2**self.depth)
        # Pad with repeated points so that all nodes of a level have the same size and fit in one array.
        point_indices = np.resize(np.arange(len(points)), (1, leaf_size << self.depth))
        self._splits = []
        for _ in range(self.depth):
            axes = points[point_indices].var(axis=1).argmax(axis=1)
            values = points[point_indices, axes[:, None]]
            mid = point_indices.shape[1] // 2
            order = np.argpartition(values, mid, axis=1)
            self._splits.append((axes, values[np.arange(len(axes)), order[:, mid]]))
            point_indices = np.take_along_axis(point_indices, order, axis=1).reshape(
                -1, mid
            )
        self._members = point_indices
        self._coordinates = [
            np.ascontiguousarray(axis[point_indices]) for axis in points.T
        ]

    def home(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return the node at ``depth`` whose region contains each query."""
        query_ids = np.arange(len(queries))
        nodes = np.zeros(len(queries), dtype=np.int64)
        for axes, thresholds in self._splits[:depth]:
            nodes = 2 * nodes + (queries[query_ids, axes[nodes]] >= thresholds[nodes])
        return nodes

    def reach(
        self, queries: np.ndarray, squared_radii: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, node at ``depth``) pairs where the node overlaps the search radius, sorted by query."""
        query_ids = np.arange(len(queries))
        nodes = np.zeros(len(queries), dtype=np.int64)
        sq_offsets = np.zeros(queries.shape)
        for axes, thresholds in self._splits[:depth]:
            offsets = queries[query_ids, axes[nodes]] - thresholds[nodes]
            near_children = 2 * nodes + (offsets >= 0)
            far_sq_offsets = sq_offsets.copy()
            far_sq_offsets[np.arange(len(query_ids)), axes[nodes]] = offsets**2
            far_in_range = np.flatnonzero(
                sum(far_sq_offsets.T) <= squared_radii[query_ids]
            )
            query_ids = np.concatenate([query_ids, query_ids[far_in_range]])
            nodes = np.concatenate([near_children, near_children[far_in_range] ^ 1])
            sq_offsets = np.concatenate([sq_offsets, far_sq_offsets[far_in_range]])
        order = np.argsort(query_ids, kind="stable")
        return query_ids[order], nodes[order]

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of each query's nearest neighbour."""
        indices = np.empty(len(queries), dtype=np.int64)
        distances = np.empty(len(queries))
        for batch_slice in _slices(len(queries), _QUERY_BATCH_SIZE):
            batch = queries[batch_slice]
            _, squared_radii = self._nearest_in_leaf(
                batch, self.home(batch, self.depth)
            )
            query_ids, leaves = self.reach(batch, squared_radii, self.depth)
            candidates, sq_distances = self._nearest_in_leaf(batch[query_ids], leaves)
            best = np.lexsort((sq_distances, query_ids))[
                np.searchsorted(query_ids, np.arange(len(batch)))
            ]
            indices[batch_slice], distances[batch_slice] = (
                candidates[best],
                sq_distances[best],
            )
        return indices, distances

    def _nearest_in_leaf(
        self, queries: np.ndarray, leaves: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positions = np.empty(len(leaves), dtype=np.int64)
        distances = np.empty(len(leaves))
        for batch_slice in _slices(len(leaves), _LEAF_BATCH_SIZE):
            sq_distances = sum(
                (values[leaves[batch_slice]] - queries[batch_slice, axis, None]) ** 2
                for axis, values in enumerate(self._coordinates)
            )
            positions[batch_slice] = sq_distances.argmin(axis=1)
            distances[batch_slice] = sq_distances[
                np.arange(len(sq_distances)), positions[batch_slice]
            ]
        return self._members[leaves, positions], distances


def _slices(length: int, batch_size: int) -> list[slice]:
    return [slice(start, start + batch_size) for start in range(0, length, batch_size)]
