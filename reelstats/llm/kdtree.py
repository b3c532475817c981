"""A balanced kd-tree with incremental nearest-neighbour search."""

import heapq
from collections.abc import Iterator

import numpy as np

# Maximum number of points yielded per batch.
_BATCH_SIZE = 1024


def squared_box_distances(
    lows: np.ndarray, highs: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Return the squared distance from ``target`` to each bounding box."""
    deltas = np.maximum(np.maximum(lows - target, target - highs), 0)
    return np.einsum("ij,ij->i", deltas, deltas)


class KdTree:
    """A kd-tree built from ``depth`` levels of median splits on the highest-variance axis.

    Node n has children 2n and 2n + 1.
    """

    def __init__(self, points: np.ndarray, depth: int):
        self.leaf_count = 1 << depth
        self.axes, self.cuts = np.zeros(self.leaf_count, np.int64), np.zeros(
            self.leaf_count
        )
        self._lows = np.full((2 * self.leaf_count, points.shape[1]), np.inf)
        self._highs = -self._lows
        self._leaves = {}
        self._grow(1, np.arange(len(points)), points)

    def _grow(self, node: int, rows: np.ndarray, points: np.ndarray) -> None:
        if not len(rows):
            return
        self._lows[node], self._highs[node] = points.min(axis=0), points.max(axis=0)
        if node >= self.leaf_count:
            self._leaves[node] = rows, np.ascontiguousarray(points.T)
            return
        axis = points.var(axis=0).argmax()
        mid = len(rows) // 2
        order = points[:, axis].argpartition(mid)
        self.axes[node], self.cuts[node] = axis, points[order[mid], axis]
        self._grow(2 * node, rows[order[:mid]], points[order[:mid]])
        self._grow(2 * node + 1, rows[order[mid:]], points[order[mid:]])

    def nearest_first(
        self, target: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row indices and squared distances, nearest first.

        Uses best-first search (Hjaltason and Samet 1999), doubling the leaves visited each round.
        A point is yielded once no unvisited node can contain a closer one, so a search that stops
        early scans little of the tree.
        """
        bounds = squared_box_distances(self._lows, self._highs, target).tolist()
        frontier = [(bounds[1], 1), (np.inf, 0)]
        max_leaves = 1
        rows = np.empty(0, np.int64)
        distances = np.empty(0)
        while frontier[0][0] < np.inf:
            leaves = []
            while len(leaves) < max_leaves and frontier[0][0] < np.inf:
                _, node = heapq.heappop(frontier)
                if node >= self.leaf_count:
                    leaves.append(self._leaves[node])
                else:
                    heapq.heappush(frontier, (bounds[2 * node], 2 * node))
                    heapq.heappush(frontier, (bounds[2 * node + 1], 2 * node + 1))
            new_rows, coordinates = zip(*leaves)
            deltas = np.concatenate(coordinates, axis=1)
            deltas -= target[:, None]
            rows = np.concatenate([rows, *new_rows])
            distances = np.concatenate(
                [distances, np.einsum("ij,ij->j", deltas, deltas)]
            )

            is_ready = distances <= frontier[0][0]
            ready_indices = np.flatnonzero(is_ready)[distances[is_ready].argsort()]
            for start in range(0, len(ready_indices), _BATCH_SIZE):
                batch = ready_indices[start : start + _BATCH_SIZE]
                yield rows[batch], distances[batch]
            rows = rows[~is_ready]
            distances = distances[~is_ready]
            max_leaves = 2 * max_leaves


def assign_leaves(
    points: np.ndarray, split_axes: np.ndarray, split_values: np.ndarray
) -> np.ndarray:
    """Return each point's zero-based leaf index in the tree defined by the given splits."""
    node = np.ones(len(points), np.int64)
    for _ in range(len(split_axes).bit_length() - 1):
        node = 2 * node + (
            points[np.arange(len(points)), split_axes[node]] >= split_values[node]
        )
    return node - len(split_axes)
