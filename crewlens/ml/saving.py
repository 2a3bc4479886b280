"""Save histogram-based tree ensembles in MLlib's model format."""

import json
from collections.abc import Iterable, Sequence

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from crewlens.schemas import DOUBLE, INT, LONG, TEXT, schema
from crewlens.sources import files
from crewlens.sources.scratch import create_literal_df

_NODE_SCHEMA = schema(
    schema(
        treeID=INT,
        id=INT,
        prediction=DOUBLE,
        impurity=DOUBLE,
        impurityStats=ArrayType(DOUBLE),
        rawCount=LONG,
    ),
    schema(
        gain=DOUBLE, leftChild=INT, rightChild=INT, featureIndex=INT, threshold=DOUBLE
    ),
)


def save_ensemble(
    spark: SparkSession,
    path: str,
    estimator: GBTClassifier | RandomForestClassifier,
    class_names: tuple[str, str],
    num_features: int,
    weights: Sequence[float],
    nodes: Iterable[tuple],
) -> None:
    """Write tree ``weights`` and ``nodes`` to a new directory. ``class_names`` are the MLlib model and tree classes."""
    model_params = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }
    tree_params = {
        name: model_params[name] for name in ("maxDepth", "minInstancesPerNode", "seed")
    }
    model_class, tree_class = class_names

    def build_metadata(class_name: str, params: dict, **dimensions: int) -> str:
        header = {"class": f"org.apache.spark.ml.{class_name}", "uid": estimator.uid}
        body = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps(header | body | dimensions)

    dimensions = {
        "numFeatures": num_features,
        "numClasses": 2,
        "numTrees": len(weights),
    }
    files.write_text(
        spark,
        f"{path}/metadata/part-00000",
        build_metadata(model_class, model_params, **dimensions),
    )
    tree_metadata = [
        (tree_id, build_metadata(tree_class, tree_params), weight)
        for tree_id, weight in enumerate(weights)
    ]
    tree_metadata = create_literal_df(
        spark, tree_metadata, schema(treeID=INT, metadata=TEXT, weights=DOUBLE)
    )
    tree_metadata.coalesce(1).write.parquet(f"{path}/treesMetadata")

    thresholds = F.array_compact(F.array("threshold")).alias(
        "leftCategoriesOrThreshold"
    )
    split = F.struct(
        "featureIndex", thresholds, F.lit(-1).alias("numCategories")
    ).alias("split")
    node_cols = (
        "id",
        "prediction",
        "impurity",
        "impurityStats",
        "rawCount",
        "gain",
        "leftChild",
        "rightChild",
    )
    nodes_df = create_literal_df(spark, nodes, _NODE_SCHEMA).select(
        "treeID", F.struct(*node_cols, split).alias("nodeData")
    )
    nodes_df.coalesce(1).write.parquet(f"{path}/data")
