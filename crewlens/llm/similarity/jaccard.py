"""Near-duplicate detection for text using an exact Jaccard similarity join on shingle sets.

Unrelated texts share no shingles, so they are all at distance 1 from any pivot and would fall into every boundary
window. To avoid this, the corpus is first partitioned into regions that are guaranteed not to separate any matching
pair, and documents that cannot have a match are pruned. The metric join then finds the matches within each region using
pivots, boundary windows and exact comparison.

Shingles are compared by 64-bit hash, and identical sets are deduplicated before the join.
"""

import sys
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from crewlens.llm.columns import pack_rows
from crewlens.llm.shingles import SHINGLE_WORDS, shingle_set
from crewlens.llm.similarity.cells import Points
from crewlens.llm.similarity.components import connected_components
from crewlens.llm.similarity.metric_join import (
    group_exact_duplicates,
    join_within_regions,
    assign_components,
)
from crewlens.llm.workers import map_texts
from crewlens.operators.skew import CHUNK_COLUMN, HotKeys, Lookup, estimate_table_bytes
from crewlens.sources.scratch import checkpoint_with_metrics, write_scratch_table

_HASHES_TYPE = pa.list_(pa.int64())
_PROFILE_TYPE = pa.struct(
    {
        "key": pa.binary(),
        "n_shingles": pa.int64(),
        "lowest": _HASHES_TYPE,
        "may_be_unique": pa.int64(),
    }
)
_SHINGLE_SET_TYPE = pa.struct(
    {"key": pa.binary(), "point": _HASHES_TYPE, "may_lack": pa.int64()}
)

_SHINGLES_PER_LOAD_UNIT = 1024
_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class JaccardConfig:
    """Settings for the Jaccard similarity join.

    Two texts match when their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.
    ``capacity`` is the number of typical documents per join block and affects only the execution plan.
    """

    percent: int = 80
    width: int = SHINGLE_WORDS
    capacity: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.width < 1:
            raise ValueError(
                "The similarity must lie in 1..100 percent, and a shingle needs at least one word"
            )

    def least_shared(self, size: int) -> int:
        """Return the minimum overlap needed to match a set of this size, which is also the minimum size of a match."""
        return -(-size * self.percent // 100)


class ShingleSets(Points):
    """Shingle hash sets under the Jaccard distance. Each task stores only hashes found in at least two of its sets."""

    direct_pairs = 16

    def __init__(self, percent: int, sets: pa.ListArray):
        self.radius = 1 - percent / 100
        self._percent = percent
        self._sizes = sets.value_lengths().to_numpy().astype(np.int64)
        _, shingles, counts = np.unique(
            sets.flatten().to_numpy(), return_inverse=True, return_counts=True
        )
        is_shared = counts[shingles] > 1
        self._shared = np.split(
            shingles[is_shared], np.cumsum(is_shared)[np.cumsum(self._sizes)[:-1] - 1]
        )
        self._distinct = len(counts)

    def distances(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        intersections, unions = self._overlaps(rows, columns)
        return 1 - intersections / unions

    def links(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        intersections, unions = self._overlaps(rows, columns)
        return 100 * intersections >= self._percent * unions

    def _overlaps(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute intersection and union sizes by multiplying indicator matrices of the shingles on both sides."""
        sides = [self._entries(rows), self._entries(columns)]
        is_common = np.logical_and(
            *(np.bincount(shingles, minlength=self._distinct) for _, shingles in sides)
        )
        positions = np.where(is_common, np.cumsum(is_common) - 1, -1)
        n_common = int(is_common.sum())
        sides = [(row_indices, positions[shingles]) for row_indices, shingles in sides]
        intersections = np.zeros((len(rows), len(columns)), np.int64)
        for start in range(0, n_common, _COLUMN_BATCH_SIZE):
            stop = min(start + _COLUMN_BATCH_SIZE, n_common)
            left, right = (
                _indicator_matrix(*side, size, start, stop)
                for side, size in zip(sides, intersections.shape)
            )
            intersections += (left @ right.T).astype(np.int64)
        sizes = self._sizes[rows, None]
        intersections = np.where(rows[:, None] == columns, sizes, intersections)
        return intersections, sizes + self._sizes[columns] - intersections

    def _entries(self, set_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shingles = [self._shared[index] for index in set_indices]
        return np.repeat(
            np.arange(len(set_indices)), list(map(len, shingles))
        ), np.concatenate(shingles)


def jaccard_components(
    docs: DataFrame, rule: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    For each input row, return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component) and
    ``n_links`` (the number of direct matches).

    Full texts are compared, and the threshold is inclusive. Rows with no words or a null id never match. Repeated rows
    count as ordinary duplicates, and rows with the same id belong to the same component. Other columns are ignored,
    and empty input returns no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    profiles = texts.select(
        "id",
        map_texts(partial(_profile_shingles, rule), F.col("text"), _PROFILE_TYPE).alias(
            "profile"
        ),
    )
    profiles = profiles.select(
        "id", "profile.*", F.monotonically_increasing_id().alias("node")
    )
    profiles, _ = write_scratch_table(
        profiles.withColumn("key", F.when(F.col("id").isNotNull(), F.col("key")))
    )
    groups, _ = write_scratch_table(group_exact_duplicates(profiles))

    sets = _build_shingle_sets(
        texts,
        groups.join(_find_isolated_groups(profiles, groups), "node", "anti"),
        rule,
    )
    edges = _build_prefix_edges(sets)
    points = sets.join(_assign_initial_regions(edges), "node")
    points = points.withColumn(
        "load", F.ceil(F.size("point") / _SHINGLES_PER_LOAD_UNIT)
    )
    matches = join_within_regions(
        points,
        partial(ShingleSets, rule.percent),
        rule.capacity,
        edges.toDF("node", "mark"),
    )

    labelled = assign_components(
        profiles.select("id", "key", "n_shingles"), groups, matches
    )
    return labelled.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, rule: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component, plus all unmatched rows. All columns are preserved.

    If several matched rows share that id (repeated rows, for example), keep the one with the lowest text hash.
    """
    id_counts = (
        jaccard_components(docs, rule)
        .filter(F.col("n_links") > 0)
        .groupBy("doc_id", "component_id")
        .count()
    )
    is_first = F.col("doc_id") == F.col("component_id")
    duplicate_ids = id_counts.filter(~is_first | (F.col("count") > 1)).select(
        "doc_id", is_first.alias("is_first")
    )
    metric_exprs = estimate_table_bytes(duplicate_ids.schema).alias(
        "bytes"
    ), F.count_if("is_first").alias("repeated")
    duplicate_ids, metrics = checkpoint_with_metrics(duplicate_ids, *metric_exprs)

    rows = pack_rows(docs, doc_id=F.col("doc_id"), text_hash=F.xxhash64("text"))
    rows = Lookup(duplicate_ids, metrics["bytes"]).join(rows, ["doc_id"])
    deduped = rows.filter(F.col("is_first").isNull()).select("row")
    if metrics["repeated"]:
        deduped = deduped.union(
            rows.filter("is_first")
            .groupBy("doc_id")
            .agg(F.min_by("row", "text_hash"))
            .drop("doc_id")
        )
    return deduped.select("row.*")


def _profile_shingles(rule: JaccardConfig, text: bytes) -> dict:
    """Return the shingle set's digest, size, prefix (``lowest`` hashes) and limit on unique prefix hashes.

    A set with more than ``may_be_unique`` unique prefix hashes cannot have a match. A matching set is missing at most
    ``size - least_shared`` hashes, so a prefix longer than that by a margin of ``m`` contains the first ``m`` shared
    hashes. The matching set's prefix also contains them, up to its own margin.
    """
    shingles = shingle_set(text, rule.width)
    min_overlap = rule.least_shared(len(shingles))
    prefix = shingles[: len(shingles) - min_overlap + _prefix_margin(len(shingles))]
    return {
        "key": xxh3_128_digest(shingles) if len(shingles) else None,
        "n_shingles": len(shingles),
        "lowest": prefix,
        "may_be_unique": len(prefix) - min(_prefix_margin(min_overlap), min_overlap),
    }


def _prefix_margin(size: int) -> int:
    return 2 + size // 25


def _find_isolated_groups(profiles: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the exact-duplicate groups with too many unique prefix hashes to match any other group.

    Frequent shingles are aggregated map-side, before the shuffle.
    """
    hashes = profiles.select("node", F.explode("lowest").alias("shingle"))
    shingle_stats = hashes.groupBy("shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("copies")
    )
    unique_counts = (
        shingle_stats.groupBy("node", "copies")
        .count()
        .join(groups, ["node", "copies"], "semi")
    )
    with_limits = unique_counts.join(profiles.select("node", "may_be_unique"), "node")
    return with_limits.filter(F.col("count") > F.col("may_be_unique")).select("node")


def _build_shingle_sets(
    texts: DataFrame, groups: DataFrame, rule: JaccardConfig
) -> DataFrame:
    """Materialise each group's shingle set with ``may_lack``, the number of its shingles that a match may omit."""

    def build_set_record(text: bytes) -> dict:
        shingles = shingle_set(text, rule.width)
        max_missing = len(shingles) - rule.least_shared(len(shingles))
        return {
            "key": xxh3_128_digest(shingles),
            "point": shingles,
            "may_lack": max_missing,
        }

    lookup = Lookup.measure(groups)
    joined = lookup.join(texts, ["id"], "inner").withColumn(
        "set", map_texts(build_set_record, F.col("text"), _SHINGLE_SET_TYPE)
    )
    is_member = (F.col("set.key") == F.col("key")).alias("is_member")
    sets, metrics = write_scratch_table(
        joined.select("node", "id", "copies", "set.point", "set.may_lack", is_member)
    )
    if metrics["rows"] > lookup.rows.count():
        # An id matched multiple rows. Keep any one that belongs to the group.
        sets, _ = write_scratch_table(sets.filter("is_member").dropDuplicates(["node"]))
    return sets


def _build_prefix_edges(sets: DataFrame) -> DataFrame:
    """Build an edge from each ``node`` to the smallest node (``first``) sharing each of its prefix shingles.

    With shingles ordered rarest first, matching sets share one among the first ``may_lack + 1`` of each, so they always
    have a common neighbour. Boilerplate sorts last, so it only connects documents that are mostly boilerplate.
    """
    entries = sets.select("node", F.explode("point").alias("shingle"))
    # Prefix filtering only needs a consistent global order, so hot shingles do not need exact counts.
    hot_keys = HotKeys.find(entries, ["shingle"])
    count = F.when(hot_keys.is_hot(), sys.maxsize).otherwise(
        F.count("*").over(Window.partitionBy("shingle", CHUNK_COLUMN))
    )
    shared = (
        hot_keys.salt(entries)
        .select("node", "shingle", count.alias("count"))
        .filter(F.col("count") > 1)
    )

    sizes = sets.select("node", "may_lack", F.size("point").alias("size"))
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    ranked = shared.join(sizes, "node").withColumn(
        "place", F.row_number().over(frequency_window)
    )
    prefixes = ranked.filter(
        F.col("size") - F.col("place") <= F.col("may_lack")
    ).select("node", "shingle")
    prefixes, _ = write_scratch_table(prefixes)

    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min("node").alias("first"), F.count("*").alias("holders")
    )
    first_node_lookup = Lookup.measure(
        shingle_stats.filter(F.col("holders") > 1).select("shingle", "first")
    )
    return first_node_lookup.join(prefixes, ["shingle"], "inner").select(
        "node", "first"
    )


def _assign_initial_regions(edges: DataFrame) -> DataFrame:
    """Set each candidate ``node``'s ``region`` to its connected component in the prefix graph."""
    members = connected_components(edges).select("node", F.col("root").alias("region"))
    return members.unionByName(
        members.select(F.col("region").alias("node"), "region").distinct()
    )


def _indicator_matrix(
    row_indices: np.ndarray, positions: np.ndarray, n_rows: int, start: int, stop: int
) -> np.ndarray:
    in_batch = (positions >= start) & (positions < stop)
    matrix = np.zeros((n_rows, stop - start), np.float32)
    matrix[row_indices[in_batch], positions[in_batch] - start] = 1
    return matrix
