"""Executor-side forest training: build each block's histograms by node, feature and bin, and select the best splits.

Impurity statistics (``tallies``) hold the stay class weight, the leave class weight and the row count. Weights are
summed in row order and then block order, because floating-point rounding breaks ties between equally good splits.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle

from crewlens.ml.masks import MASKED_LEVELS, pack_bits, route_rows

BLOCK_RECORD_SCHEMA = "block int, tree int, size long, data binary"
SPLIT_SCHEMA = (
    "tree long, node long, feature long, cut long, gain double, tallies array<double>"
)
ALL_TREES = -1
CHUNK_ROWS = 16_384

Batches = Iterator[pa.RecordBatch]

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def binned_rows(candidates: list[np.ndarray], batches: Batches) -> Batches:
    """Pack a block's rows into one record, using one byte per feature bin and one for the label of each row."""
    chunks = []
    for batch in batches:
        values = batch["features"].flatten().to_numpy().reshape(-1, len(candidates))
        chunks.append(
            np.array(
                [
                    *map(np.searchsorted, candidates, values.T),
                    batch["label"].to_numpy(),
                ],
                np.uint8,
            )
        )
    if chunks:
        yield _serialize_block_record(
            TaskContext.get().partitionId(), ALL_TREES, np.hstack(chunks)
        )


def drawn_counts(trees: int, batches: Batches) -> Batches:
    """Pack a block's per-row bootstrap counts into one record per tree, encoded as bit planes."""
    chunks = []
    for batch in batches:
        rows = batch["counts"].cast(pa.binary(4 * trees))
        raw_bytes = np.frombuffer(
            rows.buffers()[1], np.uint8, len(rows) * 4 * trees, rows.offset * 4 * trees
        )
        chunks.append(raw_bytes[3::4].copy().reshape(-1, trees).T.copy())
    if chunks:
        for tree in range(trees):
            counts = np.concatenate([chunk[tree] for chunk in chunks])
            bit_masks = np.uint8(1) << np.arange(
                max(1, counts.max().item().bit_length()), dtype=np.uint8
            )
            yield _serialize_block_record(
                TaskContext.get().partitionId(),
                tree,
                np.packbits(counts & bit_masks[::-1, None], axis=1),
            )


def gini(stats: np.ndarray) -> np.ndarray:
    """Compute the Gini impurity from the class weights along the first axis of ``stats``."""
    total_weight = stats[0] + stats[1]
    p_stay, p_leave = stats[:2] / np.where(total_weight == 0, 1, total_weight)
    return np.where(total_weight == 0, 0, 1 - p_stay * p_stay - p_leave * p_leave)


@dataclass(frozen=True)
class Frontier:
    """A tree's existing splits, and the ``nodes`` to split next with their feature subsets and impurity statistics.

    The root is node 1, and node n has children 2n and 2n + 1. Rows in a bin above ``cut`` go to the right child.
    """

    feature: np.ndarray
    cut: np.ndarray
    nodes: np.ndarray
    choices: np.ndarray
    tallies: np.ndarray


class Block:
    """A block of binned rows, with precomputed arrays shared by all trees at a level.

    ``cells`` holds ``2 * bin + label`` for each feature and row. ``above`` holds a row bitmask per feature and split.
    """

    def __init__(self, columns: np.ndarray, num_bins: int):
        self.size = columns.shape[1]
        self.width = num_bins
        self.labels = columns[-1]
        self.cells = (
            columns[:-1].astype(np.min_scalar_type(2 * num_bins)) * 2 + self.labels
        ).ravel()
        self.above = np.vstack(
            [
                pack_bits(bins > np.arange(num_bins, dtype=np.uint8)[:, None])
                for bins in columns[:-1]
            ]
        )

    def weights(
        self,
        frontier: Frontier,
        depth: int,
        bit_planes: np.ndarray,
        class_weights: np.ndarray,
    ) -> np.ndarray:
        """Sum a tree's sample weights by node, candidate feature, bin and class.

        ``bit_planes`` encodes the tree's bootstrap counts.
        """
        counts = np.zeros(self.size, np.uint8)
        for plane in np.unpackbits(
            bit_planes.reshape(-1, (self.size + 7) // 8), axis=1, count=self.size
        ):
            counts += counts + plane
        sampled_rows = np.flatnonzero(counts > 0)
        weight_idx = counts.astype(np.uint16) * 2 + self.labels
        weight_lookup = np.outer(np.arange(256), class_weights).ravel()
        initial_node_idx = route_rows(
            self.above,
            frontier.feature * self.width + frontier.cut,
            min(depth, MASKED_LEVELS),
            self.size,
        )
        frontier_idx = frontier.nodes - (1 << depth)
        feature_offsets = np.zeros((frontier.choices.shape[1], 1 << depth), np.intp)
        feature_offsets[:, frontier_idx] = frontier.choices.T * self.size
        histograms = np.zeros((*feature_offsets.shape, self.width, 2))
        for start in range(0, len(sampled_rows), CHUNK_ROWS):
            rows = sampled_rows[start : start + CHUNK_ROWS]
            node_idx = _take_wrapped(initial_node_idx, rows).astype(np.intp)
            for level in range(MASKED_LEVELS, depth):
                node = node_idx + (1 << level)
                node_idx += node_idx + (
                    self.cells[frontier.feature[node] * self.size + rows] // 2
                    > frontier.cut[node]
                )
            node_offsets = node_idx * (2 * self.width)
            row_weights = _take_wrapped(weight_lookup, _take_wrapped(weight_idx, rows))
            for histogram, offsets in zip(histograms, feature_offsets):
                indices = _take_wrapped(offsets, node_idx)
                indices += rows
                indices[:] = _take_wrapped(self.cells, indices)
                indices += node_offsets
                np.add.at(histogram.ravel(), indices, row_weights)
        return histograms.swapaxes(0, 1)[frontier_idx]


@dataclass(frozen=True)
class Level:
    """One depth level across all active trees. ``cuts`` holds the number of split candidates per feature."""

    depth: int
    frontiers: dict[int, Frontier]
    cuts: np.ndarray
    class_weights: np.ndarray
    min_leaf_rows: int

    def tally(self, batches: Batches) -> Batches:
        """Build histograms from one block's records, yielding one record per tree."""
        records = {
            tree: (block_id, np.frombuffer(data, np.uint8))
            for block_id, tree, data in _deserialize_block_records(batches)
        }
        if not records:
            return
        block_id, columns = records[ALL_TREES]
        block = Block(
            columns.reshape(len(self.cuts) + 1, -1), self.cuts.max().item() + 1
        )
        for tree, frontier in self.frontiers.items():
            _, bit_planes = records[tree]
            yield _serialize_block_record(
                block_id,
                tree,
                block.weights(frontier, self.depth, bit_planes, self.class_weights),
            )

    def split(self, batches: Batches) -> Batches:
        """Merge histograms and yield each node's best split with its parent and child impurity statistics.

        The input must be sorted by tree and block.
        """
        for tree, records in groupby(
            _deserialize_block_records(batches), itemgetter(1)
        ):
            frontier = self.frontiers[tree]
            weights, counts = np.zeros(
                (2, frontier.choices.size * (self.cuts.max() + 1) * 2)
            )
            weight_per_row = np.tile(self.class_weights, len(weights) // 2)
            for _, _, data in records:
                weights += np.frombuffer(data)
                # Within a block, rounding error is far below one row's weight, so the recovered counts are exact.
                counts += np.rint(np.frombuffer(data) / weight_per_row)
            histogram = np.array(
                [weights[::2], weights[1::2], counts[::2] + counts[1::2]]
            )
            best_splits = self._best_splits(
                frontier, histogram.reshape(3, *frontier.choices.shape, -1)
            )
            yield pa.record_batch(
                {
                    "tree": np.full(len(frontier.nodes), tree),
                    "node": frontier.nodes,
                    **best_splits,
                }
            )

    def _best_splits(
        self, frontier: Frontier, histogram: np.ndarray
    ) -> dict[str, np.ndarray]:
        node_idx = np.arange(len(frontier.nodes))
        num_splits = self.cuts[frontier.choices]
        num_bins = histogram.shape[-1]
        left = histogram.cumsum(axis=-1)
        right = left[..., -1:] - left
        totals = (left[..., 0] + right[..., 0])[
            :, node_idx, (num_splits > 0).argmax(axis=1)
        ]
        parent = (
            np.where(num_splits.any(axis=1), frontier.tallies, totals)
            if self.depth
            else totals
        )
        left_weight = left[0] + left[1]
        right_weight = right[0] + right[1]
        is_valid = (np.minimum(left[2], right[2]) >= self.min_leaf_rows) & (
            np.arange(num_bins) < num_splits[..., None]
        )
        weight = np.where(is_valid, left_weight + right_weight, 1)
        gain = (
            gini(parent)[:, None, None]
            - left_weight / weight * gini(left)
            - right_weight / weight * gini(right)
        )
        gain = np.where(is_valid, gain, -1).reshape(len(node_idx), -1)
        subset_idx, split_idx = np.divmod(gain.argmax(axis=1), num_bins)
        stats = np.vstack(
            [
                parent,
                left[:, node_idx, subset_idx, split_idx],
                right[:, node_idx, subset_idx, split_idx],
            ]
        ).T.tolist()
        return {
            "feature": frontier.choices[node_idx, subset_idx],
            "cut": split_idx,
            "gain": gain.max(axis=1),
            "tallies": stats,
        }


def _take_wrapped(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    # All indices are in bounds; "wrap" is used because it is the fastest mode.
    return values.take(indices, mode="wrap")


def _serialize_block_record(
    block_id: int, tree: int, values: np.ndarray
) -> pa.RecordBatch:
    data = pa.compress(values.tobytes(), "zstd", asbytes=True)
    keys = {"block": np.int32([block_id]), "tree": np.int32([tree])}
    return pa.record_batch({**keys, "size": [values.nbytes], "data": [data]})


def _deserialize_block_records(
    batches: Batches,
) -> Iterator[tuple[int, int, pa.Buffer]]:
    for batch in batches:
        for record in batch.to_pylist():
            yield record["block"], record["tree"], pa.decompress(
                record["data"], record["size"], "zstd"
            )
