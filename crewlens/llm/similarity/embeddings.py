"""Near-duplicate detection for embeddings using an exact cosine similarity join.

On the unit sphere, a cosine similarity of at least ``t`` equals a Euclidean distance of at most ``sqrt(2 - 2t)``, so
the metric join applies. Clustered vectors rarely fall in its boundary windows. Uniformly distributed high-dimensional
vectors lie near every boundary: the result is still exact and task sizes stay bounded, but the number of comparisons
becomes quadratic in the row count.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.llm.similarity.cells import DISTANCE_TOLERANCE, Points
from crewlens.llm.similarity.metric_join import (
    group_exact_duplicates,
    join_within_regions,
    assign_components,
)
from crewlens.sources.scratch import write_scratch_table

_COSINE_TOLERANCE = 1e-12
_DIMENSIONS_PER_LOAD_UNIT = 64
_MIN_BLOCK_SIZE = 1024


class UnitVectors(Points):
    """L2-normalised float64 vectors. Inputs must be finite, non-zero and of equal dimension."""

    direct_pairs = 1 << 18

    def __init__(self, threshold: float, vectors: pa.ListArray):
        self.radius = math.sqrt(2 - 2 * threshold)
        self._threshold = threshold
        raw = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
        # Scaling by a power of two is lossless and prevents overflow or underflow when squaring.
        self._scaled = np.ldexp(
            raw, -np.frexp(np.abs(raw).max(axis=1, keepdims=True))[1]
        )
        self._squares = np.square(self._scaled).sum(axis=1)
        self._units = self._scaled / np.sqrt(self._squares)[:, None]
        self._rough = self._units.astype(np.float32)
        # Twice the worst-case float32 rounding error from the components, their products and the sum.
        self._rough_error = (raw.shape[1] + 3) * float(np.finfo(np.float32).eps)

    def distances(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * self._cosines(rows, columns), 0))

    def links(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return a mask of matching pairs, prefiltered in float32 (twice as fast) and verified in float64."""
        matches = (
            self._rough[rows] @ self._rough[columns].T
            >= self._threshold - self._rough_error
        )
        row_mask = matches.any(axis=1)
        column_mask = matches.any(axis=0)
        matches[np.ix_(row_mask, column_mask)] = self._exact_links(
            rows[row_mask], columns[column_mask]
        )
        return matches

    def windows(
        self, pivot_distances: np.ndarray, nearest: np.ndarray, pivots: np.ndarray
    ) -> np.ndarray:
        """Restrict the boundary windows to points within one radius of the hyperplane separating the two cells."""
        squared = np.square(pivot_distances)
        separation = self.distances(pivots, pivots)[nearest]
        near_boundary = (
            squared - squared.min(axis=1, keepdims=True)
            <= 2 * self.radius * separation + DISTANCE_TOLERANCE
        )
        return super().windows(pivot_distances, nearest, pivots) & near_boundary

    def _exact_links(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        cosines = self._cosines(rows, columns)
        matches = cosines >= self._threshold - _COSINE_TOLERANCE
        # Rounding in a matrix product depends on the block shape, so recheck borderline pairs individually.
        for row, column in np.argwhere(
            matches & (cosines <= self._threshold + _COSINE_TOLERANCE)
        ):
            matches[row, column] = (
                self._cosine(rows[row], columns[column]) >= self._threshold
            )
        return matches

    def _cosines(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return self._units[rows] @ self._units[columns].T

    def _cosine(self, left: int, right: int) -> float:
        dot_product = math.fsum(self._scaled[left] * self._scaled[right])
        return dot_product / math.sqrt(self._squares[left] * self._squares[right])


def embedding_components(
    vectors: DataFrame, threshold: float = 0.9, capacity: int = 32_768
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    For each input row, return ``vec_id``, ``n_links`` (the number of direct matches), ``component_id`` (the smallest
    id in its component) and ``kept`` (whether ``vec_id`` equals ``component_id``).

    Two ``embedding`` values match when their cosine similarity is at least ``threshold``. Vectors never match if they
    are null, empty or zero, contain a null or non-finite value, or differ in dimension. Rows with a null id never match
    and are kept. Repeated rows count as ordinary duplicates. Other columns are ignored, and empty input returns no
    rows. ``capacity`` is the maximum number of vectors per join block (fewer above 64 dimensions) and affects only the
    execution plan.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("point")
    )
    point = F.col("point")
    dedup_key = F.when(
        F.col("id").isNotNull() & _is_finite_nonzero(point),
        F.unhex(F.sha2(point.cast("string"), 256)),
    )
    members, _ = write_scratch_table(
        rows.withColumns({"key": dedup_key, "node": F.monotonically_increasing_id()})
    )
    groups, _ = write_scratch_table(group_exact_duplicates(members))

    points = groups.join(members.select("node", "point"), "node")
    dimensions = F.size(point).cast("long")
    points = points.withColumns(
        {"region": dimensions, "load": F.ceil(dimensions / _DIMENSIONS_PER_LOAD_UNIT)}
    )
    points, metrics = write_scratch_table(
        points.drop("key"), F.sum("load").alias("load")
    )
    block_size = min(
        capacity,
        _block_size_for_parallelism(metrics["load"] or 0, vectors.sparkSession),
    )
    matches = join_within_regions(points, partial(UnitVectors, threshold), block_size)

    labelled = assign_components(members.select("id", "key"), groups, matches)
    is_kept = F.col("id").eqNullSafe(F.col("component_id"))
    return labelled.select(
        F.col("id").alias("vec_id"), "n_links", "component_id", is_kept.alias("kept")
    )


def _block_size_for_parallelism(total_load: int, spark: SparkSession) -> int:
    """Return the largest block size giving each core a block pair. Each extra block may replicate every vector."""
    n_blocks = math.sqrt(2 * spark.sparkContext.defaultParallelism)
    return max(math.ceil(total_load / n_blocks), _MIN_BLOCK_SIZE)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    return is_finite & F.exists(vector, lambda value: value != 0)
