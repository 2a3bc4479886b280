"""Partitioning for a metric similarity join: Voronoi cells around pivots, with replication along cell boundaries.

Each point is a member of its nearest pivot's cell (its home cell) and is replicated to other cells that could contain
a match. Each cell joins its members with one another and with the replicas it receives. Replication between any two
cells goes in one direction only, so every matching pair is compared exactly once.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Bounds are relaxed by this tolerance, so rounding errors can only cause extra comparisons.
DISTANCE_TOLERANCE = 1e-6
MAX_PIVOTS = 32

_ROW_BATCH_SIZE = 256
_COLUMN_BATCH_SIZE = 2048


class Points(ABC):
    """The points held by a single task, addressed by index."""

    #: Maximum distance between matching points.
    radius: float
    #: Maximum number of pairs for which brute-force comparison is faster than partitioning.
    direct_pairs: int

    @abstractmethod
    def distances(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the pairwise distance matrix. Distances must satisfy the triangle inequality."""

    @abstractmethod
    def links(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of the pairs that pass the exact similarity check."""

    def windows(
        self, pivot_distances: np.ndarray, nearest: np.ndarray, pivots: np.ndarray
    ) -> np.ndarray:
        """Return a point-by-cell mask of the cells that could contain a match for each point.

        A match is no closer to the point's pivot than to its own. Applying the triangle inequality twice, the point
        is then at most two radii further from the match's pivot than from its own.
        """
        return (
            pivot_distances
            <= pivot_distances.min(axis=1, keepdims=True)
            + 2 * self.radius
            + DISTANCE_TOLERANCE
        )


@dataclass(frozen=True)
class Cells:
    """Each point's ``home`` cell, whether it is in that cell's ``core``, and its replication mask (``visits``).

    The core is the ball of half a radius around the pivot, so all points in it match one another.
    """

    home: np.ndarray
    core: np.ndarray
    visits: np.ndarray

    @classmethod
    def around(
        cls,
        points: Points,
        pivots: np.ndarray,
        rows: np.ndarray,
        is_replica: np.ndarray,
    ) -> "Cells":
        """Assign ``rows`` to cells. Existing replicas are members of no cell, so they go to every candidate cell."""
        pivots = _prune_close_pivots(points, pivots)
        pivot_distances = points.distances(rows, pivots)
        home_cell = pivot_distances.argmin(axis=1)
        offsets = np.arange(len(pivots)) - home_cell[:, None]
        # Replicate to higher cells at odd offsets and lower at even ones, so each cell receives from half the others.
        can_replicate = (offsets != 0) & ((offsets > 0) == (offsets % 2 == 1))
        replica_masks = points.windows(pivot_distances, home_cell, pivots) & (
            can_replicate | is_replica[:, None]
        )
        return cls(
            home_cell,
            pivot_distances.min(axis=1) <= points.radius / 2 - DISTANCE_TOLERANCE,
            replica_masks,
        )


def find_similar_pairs(
    points: Points, members: np.ndarray, replicas: np.ndarray, self_join: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each matching pair once: between ``members`` and ``replicas``, and within ``members`` if ``self_join``.

    Points are partitioned into cells recursively, as long as each split saves at least 25% of the comparisons.
    """
    num_pairs = _pair_count(members, replicas, self_join)
    if num_pairs > points.direct_pairs:
        rows = np.concatenate([members, replicas])
        is_replica = np.arange(len(rows)) >= len(members)
        cells = Cells.around(
            points, members[:: -(-len(members) // MAX_PIVOTS)], rows, is_replica
        )
        replica_masks = cells.visits & (is_replica | self_join)[:, None]
        partitions = [
            (members[cells.home[~is_replica] == i], rows[mask])
            for i, mask in enumerate(replica_masks.T)
        ]
        if (
            sum(_pair_count(*partition, self_join) for partition in partitions)
            <= 0.75 * num_pairs
        ):
            for partition in partitions:
                yield from find_similar_pairs(points, *partition, self_join)
            return
    for row_start in range(0, len(members) if num_pairs else 0, _ROW_BATCH_SIZE):
        rows = members[row_start : row_start + _ROW_BATCH_SIZE]
        columns = (
            np.concatenate([members[row_start:], replicas]) if self_join else replicas
        )
        for col_start in range(0, len(columns), _COLUMN_BATCH_SIZE):
            col_batch = columns[col_start : col_start + _COLUMN_BATCH_SIZE]
            matches = points.links(rows, col_batch)
            on_diagonal = self_join and col_start == 0
            left, right = np.divmod(
                np.flatnonzero(np.triu(matches, 1) if on_diagonal else matches),
                len(col_batch),
            )
            yield rows[left], col_batch[right]


def _pair_count(members: np.ndarray, replicas: np.ndarray, self_join: bool) -> int:
    return (
        len(members) * len(replicas)
        + self_join * len(members) * (len(members) - 1) // 2
    )


def _prune_close_pivots(points: Points, pivots: np.ndarray) -> np.ndarray:
    """Drop pivots within one radius of an earlier pivot, so a dense cluster forms a single cell with a large core."""
    is_close = np.round(points.distances(pivots, pivots), 4) <= points.radius
    return pivots[~np.tril(is_close, -1).any(axis=1)]
