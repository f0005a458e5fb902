"""A balanced kd-tree with best-first leaf traversal for nearest-neighbour search."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 128

# Maximum leaves per traversal step. The step size starts at one and doubles up to this limit.
LEAVES_PER_STEP = 16

# Maximum query points per leaf visit. Larger groups are split into batches.
ORIGINS_PER_VISIT = 256


class LeafVisit(NamedTuple):
    """Query indices (``origins``), a leaf's ``rows``, and their pairwise ``distances``.

    ``bounds`` holds each query's lower bound on the distance to points in this or any later step.
    """

    origins: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    distances: np.ndarray


@dataclass(frozen=True)
class KdTree:
    """A kd-tree stored as the ``rows``, ``points`` and bounding box of each leaf.

    Unused leaf slots are padded with row index -1 and NaN coordinates.
    """

    rows: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> "KdTree":
        """Build a tree by recursively splitting ``points`` at the median of the widest axis."""

        def split_into_leaves(rows: np.ndarray) -> list[np.ndarray]:
            if len(rows) <= LEAF_SIZE:
                return [rows]
            axis = np.ptp(points[rows], axis=0).argmax()
            mid = len(rows) // 2
            rows = rows[np.argpartition(points[rows, axis], mid)]
            return split_into_leaves(rows[:mid]) + split_into_leaves(rows[mid:])

        leaves = split_into_leaves(np.arange(len(points)))
        rows = np.full((len(leaves), max(map(len, leaves))), -1)
        for leaf, leaf_rows in enumerate(leaves):
            rows[leaf, : len(leaf_rows)] = leaf_rows
        leaf_points = np.where(rows[..., None] >= 0, points[rows], np.nan)
        return cls(
            rows,
            leaf_points,
            np.nanmin(leaf_points, axis=1),
            np.nanmax(leaf_points, axis=1),
        )

    def walk(self, queries: np.ndarray, radii: np.ndarray | float = np.inf) -> Iterator:
        """Traverse the leaves best first, by the distance from each query to their bounding boxes.

        Each step yields an iterator of visits, batching the queries that reach the same leaf. A
        query stops once its lower bound exceeds its radius, and the caller may shrink ``radii``
        in place between steps. A single 1-D query instead yields ``(bound, rows, distances)`` for
        each leaf. All distances are squared.
        """
        query_matrix = np.atleast_2d(queries)
        steps = self._steps(query_matrix, np.broadcast_to(radii, len(query_matrix)))
        if queries.ndim == 1:
            return (
                (v.bounds[0], v.rows, v.distances[0])
                for visits in steps
                for v in visits
            )
        return steps

    def _routes(
        self, queries: np.ndarray, step_starts: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's leaves, nearest first, and its box distances at ``step_starts``."""
        box_distances = np.empty((len(queries), len(self.rows)))
        for leaf, box in enumerate(zip(self.low, self.high, strict=True)):
            box_distances[:, leaf] = np.square(np.clip(queries, *box) - queries).sum(
                axis=1
            )
        order = np.argsort(box_distances, axis=1, kind="stable").astype(
            np.min_scalar_type(len(self.rows))
        )
        return order, np.take_along_axis(box_distances, order[:, step_starts], axis=1)

    def _steps(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[Iterator[LeafVisit]]:
        step_offsets = [0]
        while step_offsets[-1] < len(self.rows):
            step_offsets.append(
                step_offsets[-1] + min(step_offsets[-1] + 1, LEAVES_PER_STEP)
            )
        batches = np.array_split(queries, len(queries) // ORIGINS_PER_VISIT + 1)
        traversals = (self._routes(batch, step_offsets[:-1]) for batch in batches)
        order, bounds = map(np.concatenate, zip(*traversals, strict=True))
        for step, (start, end) in enumerate(pairwise(step_offsets)):
            if not len(active_queries := np.flatnonzero(bounds[:, step] <= radii)):
                return
            visit_mask = np.zeros((len(self.rows), len(queries)), bool)
            visit_mask[order[active_queries, start:end], active_queries[:, None]] = True
            yield self._visits(queries, bounds[:, step], visit_mask)

    def _visits(
        self, queries: np.ndarray, bounds: np.ndarray, visit_mask: np.ndarray
    ) -> Iterator[LeafVisit]:
        squared_norms = np.square(queries).sum(axis=1)
        for leaf in np.flatnonzero(visit_mask.any(axis=1)):
            valid_mask = self.rows[leaf] >= 0
            query_indices = np.flatnonzero(visit_mask[leaf])
            rows = self.rows[leaf, valid_mask]
            points = self.points[leaf, valid_mask]
            for start in range(0, len(query_indices), ORIGINS_PER_VISIT):
                batch = query_indices[start : start + ORIGINS_PER_VISIT]
                distances = queries[batch] @ (-2 * points.T)
                distances += squared_norms[batch, None]
                distances += np.square(points).sum(axis=1)
                yield LeafVisit(batch, bounds[batch], rows, distances)
