"""Executor-side gradient boosting steps: update margins, subsample rows and build residual histograms.

A ``Block`` holds the block ID, a byte matrix (each feature's bin indices, then the labels) and the row margins.
A ``Sample`` holds the block ID and the bin indices and residuals of the rows sampled from that block.
"""

import sys
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Row

from crewlens.ml.draws import bernoulli_sample_mask
from crewlens.ml.masks import pack_bits, route_rows

Block = Sample = tuple[int, np.ndarray, np.ndarray]
Histogram = tuple[int, np.ndarray, np.ndarray]

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def first_block(features: int, chunk: Row) -> Block:
    """Decompress a chunk of binned rows into an initial block with zero margins."""
    columns = np.frombuffer(
        pa.decompress(chunk.data, chunk.size, "zstd"), np.uint8
    ).reshape(features + 1, -1)
    return chunk.block, columns, np.zeros(columns.shape[1])


def moved(
    feature: np.ndarray, cut: np.ndarray, leaf_values: np.ndarray, block: Block
) -> Block:
    """Return the block with one tree's ``leaf_values``, indexed by last-level position, added to its margins."""
    block_id, columns, margins = block
    return (
        block_id,
        columns,
        margins + leaf_values.take(_node_positions(columns, feature, cut)),
    )


def sample(seed: int, share: float, is_first: bool, block: Block) -> Sample:
    """Subsample rows for one iteration. The first tree fits -1/+1 labels; later trees fit the negative log-loss gradient."""
    block_id, columns, margins = block
    row_indices = np.flatnonzero(
        bernoulli_sample_mask(seed + block_id + 1, len(margins), share)
    )
    labels = columns[-1].take(row_indices) * 2.0 - 1
    residuals = (
        labels
        if is_first
        else 4 * labels / (1 + _exp(2 * labels * margins.take(row_indices)))
    )
    return block_id, columns[:-1].take(row_indices, axis=1), residuals


def tally(
    feature: np.ndarray,
    cut: np.ndarray,
    candidate_mask: np.ndarray,
    width: int,
    blocks_per_group: int,
    samples: Iterator[Sample],
) -> Iterator[Histogram]:
    """Yield one histogram per group of blocks, for the (feature, node) pairs of a level selected by ``candidate_mask``.

    A histogram holds the group ID, the row count per bin, and the sums of residuals and squared residuals per non-empty
    bin. The two sums are stored as the real and imaginary parts of a complex number, so one pass accumulates both.
    """
    for group_id, group_samples in groupby(
        samples, lambda block_sample: block_sample[0] // blocks_per_group
    ):
        counts = np.zeros(
            (len(candidate_mask), candidate_mask.shape[1] * width), np.int64
        )
        sums = np.zeros(counts.shape, complex)
        for _, bins, residuals in group_samples:
            residual_stats = np.empty(len(residuals), complex)
            flat_indices = np.empty(len(residuals), np.intp)
            residual_stats.real, residual_stats.imag = residuals, residuals * residuals
            node_offsets = _node_positions(bins, feature, cut) * np.uint16(width)
            for feature_idx in np.flatnonzero(candidate_mask.any(axis=1)):
                flat_indices[:] = node_offsets + bins[feature_idx]
                counts[feature_idx] += np.bincount(
                    flat_indices, minlength=counts.shape[1]
                )
                np.add.at(sums[feature_idx], flat_indices, residual_stats)
        counts, sums = (
            values.reshape(*candidate_mask.shape, width)[candidate_mask]
            for values in (counts, sums)
        )
        yield group_id, counts.astype(np.min_scalar_type(counts.max())), sums[
            counts > 0
        ]


def _node_positions(
    bins: np.ndarray, feature: np.ndarray, cut: np.ndarray
) -> np.ndarray:
    split_masks = np.vstack(
        [
            pack_bits(bins[feature_idx] > threshold)
            for feature_idx, threshold in zip(feature, cut)
        ]
    )
    return route_rows(
        split_masks,
        np.arange(len(feature)),
        len(feature).bit_length() - 1,
        bins.shape[1],
    )


def _exp(values: np.ndarray) -> np.ndarray:
    # Use the complex exp: the last bit of NumPy's real exp is CPU-dependent, and rounding breaks ties between splits.
    return np.exp(values.astype(complex)).real
