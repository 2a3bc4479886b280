"""Bitmask representation of row sets, so that one bitwise operation applies a tree split to 64 rows."""

import sys

import numpy as np
from pyspark import cloudpickle

# A path of this depth fits in one byte. Deeper levels have so many nodes that per-row traversal is faster.
MASKED_LEVELS = 8

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis of ``flags`` into zero-padded 64-bit words."""
    padding = np.zeros((*flags.shape[:-1], -flags.shape[-1] % 64 // 8), np.uint8)
    return np.concatenate([np.packbits(flags, axis=-1), padding], axis=-1).view(
        np.uint64
    )


def route_rows(
    split_masks: np.ndarray, split_indices: np.ndarray, depth: int, num_rows: int
) -> np.ndarray:
    """Return each row's node position, counted from the left, at ``depth`` (at most ``MASKED_LEVELS``).

    Nodes use heap indexing: the root is 1, and the children of node n are 2n and 2n + 1.
    ``split_masks[split_indices[n]]`` is the bitmask of rows that go right at node n.
    """
    path = np.zeros(num_rows, np.uint8)
    node_masks = ~np.zeros((1, split_masks.shape[1]), np.uint64)
    for level in range(depth):
        right_masks = split_masks.take(split_indices[1 << level : 2 << level], axis=0)
        right_masks &= node_masks
        path += path
        path += np.unpackbits(
            np.bitwise_or.reduce(right_masks).view(np.uint8), count=num_rows
        )
        if level + 1 < depth:
            node_masks = np.concatenate(
                [node_masks ^ right_masks, right_masks], axis=1
            ).reshape(2 << level, -1)
    return path
