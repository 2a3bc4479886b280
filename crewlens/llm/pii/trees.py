"""Gradient-boosted trees trained with MLlib and evaluated as a column expression, so they can score array elements."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column
from pyspark.sql import functions as F

from crewlens.llm.columns import typed_literal

# A split goes to the next node if the feature is <= ``value``, and to ``right`` otherwise. A leaf has only ``value``.
_TREES_TYPE = "array<array<struct<feature: int, value: double, right: int>>>"
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored as preorder node lists, with leaf values premultiplied by the tree's weight."""

    trees: list[list[dict]]
    depth: int

    @classmethod
    def of_model(cls, model: GBTClassificationModel) -> "BoostedTrees":
        """Extract the trees from a fitted MLlib model. All features must be continuous."""
        trees = []
        for tree, weight in zip(model.trees, model.treeWeights, strict=True):
            trees.append([])
            _parse_subtree(
                _NODE_PATTERN.finditer(tree.toDebugString), weight, trees[-1]
            )
        return cls(trees, model.getMaxDepth())

    def probability(self, features: Column) -> Column:
        """Return the probability of class 1. The ``features`` array is evaluated repeatedly, so it should be cheap."""

        def predict_tree(tree: Column) -> Column:
            def descend(index: Column, _: Column) -> Column:
                node = tree[index]
                goes_left = features[node["feature"]] <= node["value"]
                return F.when(goes_left, index + 1).otherwise(
                    F.coalesce(node["right"], index)
                )

            return tree[
                F.aggregate(F.array_repeat(F.lit(0), self.depth), F.lit(0), descend)
            ]["value"]

        margin = F.aggregate(
            typed_literal(self.trees, _TREES_TYPE),
            F.lit(0.0),
            lambda acc, tree: acc + predict_tree(tree),
        )
        return 1 / (1 + F.exp(-2 * margin))


def _parse_subtree(
    matches: Iterator[re.Match], weight: float, nodes: list[dict]
) -> None:
    feature, threshold, prediction = next(matches).groups()
    if prediction is not None:
        nodes.append({"value": weight * float(prediction)})
        return
    split = {"feature": int(feature), "value": float(threshold)}
    nodes.append(split)
    _parse_subtree(matches, weight, nodes)
    split["right"] = len(nodes)
    _parse_subtree(matches, weight, nodes)
