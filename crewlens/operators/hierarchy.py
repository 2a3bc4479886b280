"""Aggregations over reporting hierarchies of any depth, including those with cycles.

Each node has at most one parent. Pointer jumping doubles the distance covered on every iteration, so a hierarchy of
depth d takes log2(d) iterations, each with one row per node. The transitive closure is never materialized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.operators.skew import salted_join
from crewlens.sources.scratch import write_scratch_table


def aggregate_hierarchy(nodes: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Sum ``weight_cols`` over the descendants of each node.

    ``nodes`` has a unique ``node``, its ``parent`` (null or another node) and integer weights. The result has
    ``node``, ``parent``, the counts of distinct ``ancestors`` and direct ``children``, and each weight summed
    over the node's descendants. Members of a cycle are descendants of one another, but not of themselves.
    """
    nodes, node_metrics = write_scratch_table(nodes)

    # Most nodes are leaves. Pre-aggregate them into their parents to exclude them from the iterations.
    child_totals = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("children"), *_sum_exprs(weight_cols)
    )
    branches, branch_metrics = write_scratch_table(
        nodes.select("node", "parent").join(child_totals, "node")
    )
    branches = _aggregate_branches(branches, branch_metrics["rows"], weight_cols)

    parent_lookup = branches.select(
        F.col("node").alias("parent"), (F.col("ancestors") + 1).alias("via_parent")
    )
    own_weights = nodes.withColumnsRenamed(
        {weight: f"own_{weight}" for weight in weight_cols}
    )
    joined = salted_join(
        own_weights, parent_lookup, ["parent"], "left", row_count=node_metrics["rows"]
    ).join(branches, "node", "left")
    in_cycle = F.col("cycle").isNotNull().cast("int")
    return joined.select(
        "node",
        "parent",
        F.coalesce("ancestors", "via_parent", F.lit(0)).alias("ancestors"),
        F.zeroifnull("children").alias("children"),
        *(
            (F.zeroifnull(weight) - in_cycle * F.col(f"own_{weight}")).alias(weight)
            for weight in weight_cols
        ),
    )


def _aggregate_branches(
    branches: DataFrame, row_count: int, weight_cols: Sequence[str]
) -> DataFrame:
    """Break cycles by making each member a root, aggregate the subtrees, then assign members their cycle's total."""
    members, member_count = _find_cycle_members(branches, row_count)
    cycle_lengths = members.groupBy("cycle").agg(F.count("*").alias("length"))
    members = salted_join(members, cycle_lengths, ["cycle"], row_count=member_count)
    forest = branches.join(members, "node", "left").select(
        "node",
        "children",
        "cycle",
        F.when(F.col("cycle").isNull(), F.col("parent")).alias("target"),
        F.coalesce(F.col("length") - 1, F.col("parent").isNotNull().cast("long")).alias(
            "ancestors"
        ),
        *weight_cols,
    )
    forest = _aggregate_subtrees(forest, weight_cols)
    cycle_nodes = forest.filter(F.col("cycle").isNotNull())
    cycle_totals = cycle_nodes.groupBy("cycle").agg(*_sum_exprs(weight_cols))
    cycle_nodes = salted_join(
        cycle_nodes.drop(*weight_cols), cycle_totals, ["cycle"], row_count=member_count
    )
    return forest.filter(F.col("cycle").isNull()).unionByName(cycle_nodes)


def _find_cycle_members(nodes: DataFrame, row_count: int) -> tuple[DataFrame, int]:
    """Return the nodes in cycles, each labeled with its cycle's smallest node as ``cycle``, and their count.

    A node is pruned once it has no incoming pointer or its own pointer moves past a root. When an iteration prunes
    no node and lowers no label, only cycles remain.
    """
    state = nodes.select(
        "node", F.col("parent").alias("target"), F.col("node").alias("cycle")
    )
    while True:
        referenced = state.join(
            state.select(F.col("target").alias("node")).distinct(), "node", "left_semi"
        )
        next_hops = state.select("node", "target", "cycle").toDF(
            "target", "next_target", "next_cycle"
        )
        next_state = salted_join(
            referenced, next_hops, ["target"], row_count=row_count
        ).select(
            "node",
            F.col("next_target").alias("target"),
            F.least("cycle", "next_cycle").alias("cycle"),
            (F.col("next_cycle") < F.col("cycle")).alias("lowered"),
        )
        state, metrics = write_scratch_table(
            next_state, F.count_if("lowered").alias("lowered")
        )
        if metrics["rows"] in (0, row_count) and not metrics["lowered"]:
            return state.select("node", "cycle"), metrics["rows"]
        row_count = metrics["rows"]


def _aggregate_subtrees(forest: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Sum ``weight_cols`` over each subtree, and ``ancestors`` along each path to the root.

    After k iterations ``target`` is the ancestor 2**k hops up, and both sums cover the nodes less than 2**k hops away.
    """
    while True:
        forest, metrics = write_scratch_table(
            forest, F.count("target").alias("climbing")
        )
        if not metrics["climbing"]:
            return forest.drop("target")
        active_nodes = forest.filter(F.col("target").isNotNull())
        next_hops = forest.select("node", "target", "ancestors").toDF(
            "target", "next_target", "further"
        )
        updated_nodes = salted_join(
            active_nodes, next_hops, ["target"], row_count=metrics["climbing"]
        ).withColumns(
            {
                "target": F.col("next_target"),
                "ancestors": F.col("ancestors") + F.col("further"),
            }
        )
        descendant_sums = active_nodes.groupBy(F.col("target").alias("node")).agg(
            F.struct(*_sum_exprs(weight_cols)).alias("deeper")
        )
        forest = (
            forest.filter(F.col("target").isNull())
            .unionByName(updated_nodes.select(forest.columns))
            .join(descendant_sums, "node", "left")
            .withColumns(
                {
                    weight: F.col(weight) + F.zeroifnull(F.col("deeper")[weight])
                    for weight in weight_cols
                }
            )
            .drop("deeper")
        )


def _sum_exprs(weight_cols: Sequence[str]) -> list:
    return [F.sum(weight).alias(weight) for weight in weight_cols]
