"""Connected components of a graph stored as an edge list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.llm.workers import ship_library
from crewlens.operators.skew import salted_join
from crewlens.session import get_hot_key_threshold
from crewlens.sources.scratch import write_scratch_table

_EDGE_SCHEMA = "node long, root long"
# An edge is only two longs, so a task can hold many more edges than typical rows.
_EDGES_PER_ROW = 20


class DisjointSets:
    """Vectorized union-find over ``0..size-1``. ``roots`` maps each element to the smallest element in its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each pair."""
        while len(left):
            left, right = self.roots[left], self.roots[right]
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in ``edges`` (two long columns) to its ``root``, the smallest node in its component.

    Alternates small-star and large-star steps (Kiveris et al., 2014), running small-star as a union-find over all the
    edges in a task. Edges are partitioned by their larger endpoint, so the root of a huge component is not a hot key.
    Each step is materialized, and once the remaining edges fit in one task, a final union-find completes the result.
    """
    ship_library(edges.sparkSession)
    max_edges = _EDGES_PER_ROW * get_hot_key_threshold(edges.sparkSession)

    def contract(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            lambda batches: _contract_edges(batches, 2 * max_edges), _EDGE_SCHEMA
        )

    edges, metrics = write_scratch_table(contract(edges.toDF("node", "root").dropna()))
    while metrics["rows"] > max_edges:
        edges, metrics = write_scratch_table(
            contract(edges.repartition(math.ceil(metrics["rows"] / max_edges), "node"))
        )
        parents, parent_metrics = write_scratch_table(
            edges.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("above"))
        )
        joined_df = salted_join(
            edges, parents, ["root"], "left", row_count=metrics["rows"]
        )
        joined_df, join_metrics = write_scratch_table(
            joined_df, F.count("above").alias("moved")
        )
        if not join_metrics["moved"] and parent_metrics["rows"] == metrics["rows"]:
            return edges
        edges = joined_df.select("node", F.coalesce("above", "root").alias("root"))
    return write_scratch_table(contract(edges.repartition(1)))[0]


def _contract_edges(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    """Contract edges, about ``max_edges`` at a time, into star graphs rooted at each component's smallest node."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > max_edges:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    union_find = DisjointSets(len(nodes))
    union_find.unite(*endpoints.reshape(2, -1))
    roots = nodes[union_find.roots]
    return pa.record_batch(
        {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
    )
