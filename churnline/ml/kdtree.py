"""A balanced k-d tree with vectorized batch queries."""

from __future__ import annotations

import numpy as np


def as_points(table, columns: list[str]) -> np.ndarray:
    """Convert the given columns of an Arrow table or batch to a matrix with one row per point."""
    return np.column_stack([table[column].to_numpy() for column in columns])


class KdTree:
    """A k-d tree built by median splits along the axis with the highest variance.

    Each leaf holds about `leaf_size` points. Nodes are indexed in level order, so the children of
    node n are 2n + 1 and 2n + 2.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.depth = max(len(points) // leaf_size, 1).bit_length() - 1
        split_axes, split_values, groups = [], [], [np.arange(len(points))]
        for _ in range(self.depth):
            child_groups = []
            for indices in groups:
                axis = points[indices].var(axis=0).argmax()
                lower, upper = np.array_split(
                    indices[points[indices, axis].argsort()], 2
                )
                split_axes.append(axis)
                split_values.append(
                    (points[lower[-1], axis] + points[upper[0], axis]) / 2
                )
                child_groups += [lower, upper]
            groups = child_groups
        self._axes = np.array(split_axes, dtype=int)
        self._cuts = np.array(split_values)
        # Point indices for each leaf; smaller leaves are padded by repeating an index.
        self.members = np.stack(
            [np.resize(indices, len(groups[0])) for indices in groups]
        )
        self.set_boxes(
            points[self.members].min(axis=1), points[self.members].max(axis=1)
        )

    def set_boxes(self, low: np.ndarray, high: np.ndarray) -> None:
        """Set each leaf's bounding box and propagate the bounds up to the root."""
        lows, highs = [low], [high]
        for _ in range(self.depth):
            lows.insert(0, np.minimum(lows[0][::2], lows[0][1::2]))
            highs.insert(0, np.maximum(highs[0][::2], highs[0][1::2]))
        self._low, self._high = np.concatenate(lows), np.concatenate(highs)

    def leaf_of(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose region contains each query point."""
        rows = np.arange(len(queries))
        nodes = np.zeros(len(queries), dtype=int)
        for _ in range(self.depth):
            nodes = (
                2 * nodes + 1 + (queries[rows, self._axes[nodes]] >= self._cuts[nodes])
            )
        return nodes - len(self._cuts)

    def other_leaves_within(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the leaves whose bounding box is closer to a query than its search radius.

        Returns parallel arrays of query and leaf indices, excluding each query's own leaf.
        """
        rows = np.arange(len(queries))
        nodes = np.zeros(len(queries), dtype=int)
        for _ in range(self.depth):
            rows = np.repeat(rows, 2)
            nodes = (2 * nodes[:, None] + [1, 2]).ravel()
            offsets = queries[rows] - queries[rows].clip(
                self._low[nodes], self._high[nodes]
            )
            within_radius = np.linalg.norm(offsets, axis=1) < radii[rows]
            rows = rows[within_radius]
            nodes = nodes[within_radius]
        leaves = nodes - len(self._cuts)
        is_other_leaf = leaves != self.leaf_of(queries)[rows]
        return rows[is_other_leaf], leaves[is_other_leaf]


def find_nearest(
    points: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each query's nearest neighbour in `points` and the distance to it."""
    tree = KdTree(points, leaf_size=16)
    nearest_indices = np.zeros(len(queries), dtype=int)
    distances = np.full(len(queries), np.inf)

    def search_leaves(rows: np.ndarray, leaves: np.ndarray) -> None:
        candidates = tree.members[leaves]
        candidate_distances = np.linalg.norm(
            points[candidates] - queries[rows, None], axis=2
        )
        np.minimum.at(distances, rows, candidate_distances.min(axis=1))
        pair_indices, leaf_offsets = np.nonzero(
            candidate_distances == distances[rows, None]
        )
        nearest_indices[rows[pair_indices]] = candidates[pair_indices, leaf_offsets]

    for rows in _index_blocks(len(queries), 1_024):
        search_leaves(rows, tree.leaf_of(queries[rows]))
        query_offsets, leaves = tree.other_leaves_within(queries[rows], distances[rows])
        for pairs in _index_blocks(len(leaves), 8_192):
            search_leaves(rows[query_offsets[pairs]], leaves[pairs])
    return nearest_indices, distances


def _index_blocks(count: int, size: int) -> list[np.ndarray]:
    """Split `range(count)` into blocks of at most `size` indices to limit memory use."""
    return np.array_split(np.arange(count), count // size + 1)
