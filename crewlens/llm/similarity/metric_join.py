"""Exact self-join of points within a given radius of each other, based on Silva and Reed's MRSimJoin (2012).

Regions too large for one task are recursively partitioned into cells (see :mod:`crewlens.llm.similarity.cells`). A
region that pivot partitioning cannot shrink is split into tiles of bounded size. Tasks do not emit individual pairs,
only each point's match count and the smallest id connected to it.

Each input row has a unique ``node``, an ``id`` used to label components, the number of ``copies`` it represents, a
``load`` (memory usage, in the same unit as ``capacity``), an initial ``region`` and the ``point`` itself.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from crewlens.llm.similarity.cells import MAX_PIVOTS, Cells, Points, find_similar_pairs
from crewlens.llm.similarity.components import DisjointSets, connected_components
from crewlens.llm.workers import ship_library
from crewlens.operators.ranking import union_by_name
from crewlens.operators.skew import Lookup, salted_join, estimate_table_bytes
from crewlens.sources.scratch import checkpoint_with_metrics, write_scratch_table

MetricSpace = Callable[[pa.ListArray], Points]

CORE, RIM, GUEST = range(3)
MAX_LEVELS = 8
# Up to this many blocks, replicating a point to all of them is cheaper than computing its candidate blocks.
OVERSIZED_REGION_BLOCKS = 8

_POINT_COLUMNS = ["region", "node", "id", "copies", "load", "point"]


def group_exact_duplicates(members: DataFrame) -> DataFrame:
    """Return one row per non-null ``key`` with its minimum ``node`` and ``id`` and its row count as ``copies``."""
    groups = members.filter(F.col("key").isNotNull()).groupBy("key")
    return groups.agg(
        F.min("id").alias("id"),
        F.min("node").alias("node"),
        F.count("*").alias("copies"),
    )


def join_within_regions(
    points: DataFrame,
    space: MetricSpace,
    capacity: int,
    blocking_keys: DataFrame | None = None,
) -> DataFrame:
    """Self-join each region, returning ``node``, ``id``, a match count (``partners``) and a connected ``root`` id.

    Sum ``partners`` over a point's rows to get its total match count, including exact duplicates. Each task holds at
    most about twice ``capacity``.

    ``blocking_keys`` has ``node`` and ``mark`` columns, and every matching pair must share a ``mark``. It does not
    affect the result, but avoids quadratic cost in large regions where each point has few matches.
    """
    ship_library(points.sparkSession)
    assigned = points.select(
        *_POINT_COLUMNS,
        F.lit(RIM).alias("role"),
        F.lit(None).cast("long").alias("parent_load"),
    )
    leaves_by_level, n_oversized = [], 0
    for level in range(MAX_LEVELS + 1):
        large_regions = _find_large_regions(
            assigned, capacity, may_split=level < MAX_LEVELS
        )
        metric_exprs = estimate_table_bytes(large_regions.schema).alias(
            "bytes"
        ), F.count_if("split").alias("splits")
        oversized_expr = F.count_if(
            ~F.col("split") & _is_oversized_region(capacity)
        ).alias("crowded")
        large_regions, metrics = checkpoint_with_metrics(
            large_regions, *metric_exprs, oversized_expr
        )
        n_oversized += metrics["crowded"]
        with_stats = Lookup(large_regions, metrics["bytes"]).join(assigned, ["region"])
        leaves_by_level.append(with_stats.filter(~F.col("split").eqNullSafe(True)))
        if not metrics["splits"]:
            break
        assigned, _ = write_scratch_table(
            _split(with_stats.filter("split"), space, capacity)
        )

    leaves = union_by_name(leaves_by_level).withColumn("block", _assign_block(capacity))
    with_candidates = _with_candidate_blocks(
        leaves, blocking_keys if n_oversized else None, capacity
    )
    tiles = _tiled(with_candidates, capacity).groupBy("region", "left", "right")
    tile_matches = tiles.applyInArrow(
        lambda tile: _join_tile(space, tile),
        "node long, id long, partners long, root long",
    )
    core_matches = leaves.filter(
        (F.col("role") == CORE) & F.col("core_copies").isNotNull()
    ).select(
        "node",
        "id",
        (F.col("core_copies") - F.col("copies")).alias("partners"),
        F.col("core_id").alias("root"),
    )
    return write_scratch_table(tile_matches.unionByName(core_matches))[0]


def assign_components(
    members: DataFrame, groups: DataFrame, matches: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to each member. A member with a null ``key`` forms its own component."""
    match_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    roots = connected_components(matches.select("id", "root")).toDF("id", "root")
    labels = groups.join(match_counts, "node", "left").join(roots, "id", "left")
    n_links = F.col("copies") - 1 + F.coalesce("partners", F.lit(0))
    labels, _ = write_scratch_table(
        labels.select(
            "key", n_links.alias("n_links"), F.coalesce("root", "id").alias("root")
        )
    )
    return salted_join(members, labels, ["key"], "left").withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": F.coalesce("root", "id"),
        }
    )


def _find_large_regions(points: DataFrame, capacity: int, may_split: bool) -> DataFrame:
    """Return statistics for regions that exceed ``capacity``, flagging those to split.

    A region is split again only if the last split shrank it and its replica (``GUEST``) load is at most its primary
    (``CORE`` and ``RIM``) load.
    """
    role, load = F.col("role"), F.col("load")
    role_by_column = {"core": CORE, "rim": RIM, "guests": GUEST}
    regions = points.groupBy("region").agg(
        *(
            F.sum(F.when(role == value, load).otherwise(0)).alias(name)
            for name, value in role_by_column.items()
        ),
        F.sum(F.when(role == CORE, F.col("copies"))).alias("core_copies"),
        F.min(F.when(role == CORE, F.col("id"))).alias("core_id"),
        F.max("parent_load").alias("parent_load"),
    )
    primary_load = F.col("core") + F.col("rim")
    has_shrunk = F.coalesce(primary_load <= 0.9 * F.col("parent_load"), F.lit(True))
    should_split = (
        F.lit(may_split)
        & (F.col("rim") > capacity)
        & (F.col("guests") <= primary_load)
        & has_shrunk
    )
    return (
        regions.filter(primary_load + F.col("guests") > capacity)
        .withColumn("split", should_split)
        .drop("parent_load")
    )


def _split(points: DataFrame, space: MetricSpace, capacity: int) -> DataFrame:
    """Sample pivots from each region's primary points, then assign all its points to cells in chunks."""
    primary_load = F.col("core") + F.col("rim")
    n_chunks = F.ceil((primary_load + F.col("guests")) / capacity)
    node_hash = F.xxhash64("region", "node")
    slot = F.pmod(
        node_hash, F.least(F.ceil(2 * primary_load / capacity), F.lit(MAX_PIVOTS))
    )
    pivots = (
        points.filter(F.col("role") != GUEST)
        .groupBy(
            F.col("region").alias("pivot_region"),
            n_chunks.alias("chunks"),
            slot.alias("slot"),
        )
        .agg(F.min_by("point", node_hash).alias("pivot"))
        .withColumn("pivot_chunk", F.explode(_range(F.lit(0), F.col("chunks"))))
    )
    rows = points.select(
        *_POINT_COLUMNS,
        "role",
        primary_load.alias("parent_load"),
        F.pmod(node_hash, n_chunks).alias("chunk"),
    )
    schema = StructType([*rows.schema, StructField("cell", LongType())])
    cogrouped = rows.groupBy("region", "chunk").cogroup(
        pivots.groupBy("pivot_region", "pivot_chunk")
    )
    assigned = cogrouped.applyInArrow(
        lambda chunk, chunk_pivots: _assign_cells(space, chunk, chunk_pivots), schema
    )
    return assigned.withColumn("region", F.xxhash64("region", "cell")).drop(
        "chunk", "cell"
    )


def _assign_cells(space: MetricSpace, chunk: pa.Table, pivots: pa.Table) -> pa.Table:
    """Emit a row for each point's primary cell (unless it is already a replica) and each cell it is replicated to."""
    if not len(chunk):
        return chunk.append_column("cell", pa.array([], pa.int64()))
    values = chunk["point"].combine_chunks()
    points = space(
        pa.concat_arrays(
            [values, pivots.sort_by("slot")["pivot"].combine_chunks().cast(values.type)]
        )
    )
    is_replica = chunk["role"].to_numpy() == GUEST
    cells = Cells.around(
        points, len(chunk) + np.arange(len(pivots)), np.arange(len(chunk)), is_replica
    )
    primary_rows = np.flatnonzero(~is_replica)
    replica_rows, replica_cells = np.nonzero(cells.visits)
    roles = np.concatenate(
        [
            np.where(cells.core[primary_rows], CORE, RIM),
            np.full(len(replica_rows), GUEST),
        ]
    )
    assigned = chunk.take(np.concatenate([primary_rows, replica_rows]))
    assigned = assigned.set_column(
        assigned.column_names.index("role"), "role", pa.array(roles, pa.int32())
    )
    return assigned.append_column(
        "cell", pa.array(np.concatenate([cells.home[primary_rows], replica_cells]))
    )


def _block_counts(capacity: int) -> list[Column]:
    """Return the ``CORE``, ``RIM`` and ``GUEST`` block counts of a large region, or nulls for a small one."""
    return [F.ceil(F.col(name) / capacity) for name in ("core", "rim", "guests")]


def _is_oversized_region(capacity: int) -> Column:
    return F.coalesce(
        sum(_block_counts(capacity)) > OVERSIZED_REGION_BLOCKS, F.lit(False)
    )


def _assign_block(capacity: int) -> Column:
    """Hash-partition a large region's points into blocks, numbered in ``CORE``, ``RIM``, ``GUEST`` order."""
    role = F.col("role")
    n_core, n_rim, n_guest = _block_counts(capacity)
    bucket = partial(F.pmod, F.xxhash64("node", "region"))
    return (
        F.when(role == CORE, bucket(n_core))
        .when(role == RIM, n_core + bucket(n_rim))
        .otherwise(n_core + n_rim + bucket(n_guest))
    )


def _with_candidate_blocks(
    leaves: DataFrame, blocking_keys: DataFrame | None, capacity: int
) -> DataFrame:
    """Add candidate blocks as ``reach``: those sharing a blocking key with the point in oversized regions, else all."""
    with_all_blocks = leaves.withColumn(
        "reach", _range(F.lit(0), sum(_block_counts(capacity)))
    )
    if blocking_keys is None:
        return with_all_blocks
    oversized = leaves.filter(_is_oversized_region(capacity))
    node_keys, _ = write_scratch_table(
        oversized.select("region", "node", "block")
        .join(blocking_keys, "node")
        .distinct()
    )
    blocks_by_key = node_keys.groupBy("region", "mark").agg(
        F.collect_set("block").alias("blocks")
    )
    candidates = Lookup.measure(blocks_by_key).join(node_keys, ["region", "mark"])
    candidates = candidates.select(
        "region", "node", F.explode("blocks").alias("other")
    ).distinct()
    blocks_by_node = candidates.groupBy("region", "node").agg(
        F.collect_list("other").alias("reach")
    )
    return with_all_blocks.filter(~_is_oversized_region(capacity)).unionByName(
        oversized.join(blocks_by_node, ["region", "node"])
    )


def _tiled(leaves: DataFrame, capacity: int) -> DataFrame:
    """Explode each point into one row per tile it belongs to. A small region is a single tile.

    In a large region, a tile pairs a ``left`` block of primary points with a ``right`` block of equal or higher index.
    Each side includes only points that have the other as a candidate block. Pairs of core blocks are skipped because
    all their points are known to match.
    """
    role, block = F.col("role"), F.col("block")
    n_core, n_rim, _ = _block_counts(capacity)

    def make_tile(left: Column, right: Column, is_replica: Column) -> Column:
        return F.struct(
            left.cast("long").alias("left"),
            right.cast("long").alias("right"),
            is_replica.alias("is_guest"),
        )

    right_blocks = F.filter(
        "reach", lambda other: (role != GUEST) & (other >= F.greatest(block, n_core))
    )
    left_blocks = F.filter(
        "reach", lambda other: (role != CORE) & (other < F.least(block, n_core + n_rim))
    )
    tiles = F.when(
        F.col("core").isNull(), F.array(make_tile(F.lit(0), F.lit(0), role == GUEST))
    ).otherwise(
        F.concat(
            F.transform(
                right_blocks, lambda other: make_tile(block, other, F.lit(False))
            ),
            F.transform(
                left_blocks, lambda other: make_tile(other, block, F.lit(True))
            ),
        )
    )
    return leaves.select("region", "node", "id", "copies", "point", F.inline(tiles))


def _join_tile(space: MetricSpace, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("id")
    nodes, ids, copies, is_replica = (
        tile[name].to_numpy() for name in ("node", "id", "copies", "is_guest")
    )
    points = space(tile["point"].combine_chunks())
    is_self_join = tile["left"][0] == tile["right"][0]
    match_counts = np.zeros(len(tile), np.int64)
    components = DisjointSets(len(tile))
    for left, right in find_similar_pairs(
        points, np.flatnonzero(~is_replica), np.flatnonzero(is_replica), is_self_join
    ):
        np.add.at(match_counts, left, copies[right])
        np.add.at(match_counts, right, copies[left])
        components.unite(left, right)
    matched = match_counts > 0
    return pa.table(
        {
            "node": nodes[matched],
            "id": ids[matched],
            "partners": match_counts[matched],
            "root": ids[components.roots[matched]],
        }
    )


def _range(start: Column, stop: Column) -> Column:
    return F.when(start < stop, F.sequence(start.cast("long"), stop - 1)).otherwise(
        F.array()
    )
