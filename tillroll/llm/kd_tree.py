"""Two-level kd-tree: a spatial partitioner assigns points to tasks, and a per-task tree answers batched queries."""

from collections.abc import Iterator

import numpy as np


def squared_distances_to_box(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to a bounding box, or 0 for points inside it."""
    deltas = points - np.clip(points, low, high)
    return np.einsum("ij,ij->i", deltas, deltas)


class SpatialPartitioner:
    """Split space into ``2 ** levels`` partitions, recursively at the ``sample`` median of the widest dimension."""

    def __init__(self, sample: np.ndarray, levels: int) -> None:
        self._levels = levels
        self._sides = np.zeros(2**levels, np.int64)
        self._cuts = np.full(2**levels, np.inf)
        # The root is node 1, and the children of node n are 2n and 2n + 1.
        points_by_node = {1: sample}
        for node in range(1, 2**levels):
            node_points = points_by_node.pop(node)
            if len(node_points):
                self._sides[node] = np.ptp(node_points, axis=0).argmax()
                self._cuts[node] = np.median(node_points[:, self._sides[node]])
            is_above = node_points[:, self._sides[node]] > self._cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_above],
                node_points[is_above],
            )

    def of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based partition id of each point."""
        nodes = np.ones(len(points), np.int64)
        row_indices = np.arange(len(points))
        for _ in range(self._levels):
            nodes = 2 * nodes + (
                points[row_indices, self._sides[nodes]] > self._cuts[nodes]
            )
        return nodes - 2**self._levels


class KdTree:
    """A kd-tree that splits ``points`` at the median of the widest dimension, even if they are duplicates."""

    def __init__(
        self,
        points: np.ndarray,
        leaf_size: int = 128,
        row_indices: np.ndarray | None = None,
    ) -> None:
        self._rows = np.arange(len(points)) if row_indices is None else row_indices
        self._points = points
        node_points = points[self._rows]
        self._low = node_points.min(axis=0)
        self._high = node_points.max(axis=0)
        self._halves = []
        if len(node_points) > leaf_size:
            sorted_indices = self._rows[
                np.argsort(
                    node_points[:, np.argmax(self._high - self._low)], kind="stable"
                )
            ]
            self._halves = [
                KdTree(points, leaf_size, indices)
                for indices in np.array_split(sorted_indices, 2)
            ]

    def ring(
        self,
        queries: np.ndarray,
        inner_sq: np.ndarray,
        outer_sq: np.ndarray,
        active_indices: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per leaf, the (query, point) pairs whose squared distance is in ``(inner_sq, outer_sq]``.

        Pairs are returned as two arrays of row indices. Only queries in ``active_indices`` are evaluated,
        and each prunes nodes whose bounding box lies beyond its outer radius.
        """
        active_queries = queries[active_indices]
        in_range = (
            squared_distances_to_box(active_queries, self._low, self._high)
            <= outer_sq[active_indices]
        )
        active_indices = active_indices[in_range]
        active_queries = active_queries[in_range]
        if not len(active_indices):
            return
        if self._halves:
            for child in self._halves:
                yield from child.ring(queries, inner_sq, outer_sq, active_indices)
            return
        leaf_points = self._points[self._rows]
        distances_sq = (
            np.square(active_queries).sum(axis=1)[:, None]
            - 2 * active_queries @ leaf_points.T
            + np.square(leaf_points).sum(axis=1)
        )
        query_indices, point_indices = np.nonzero(
            (distances_sq > inner_sq[active_indices, None])
            & (distances_sq <= outer_sq[active_indices, None])
        )
        yield active_indices[query_indices], self._rows[point_indices]
