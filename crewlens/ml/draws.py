"""Random sampling for tree ensembles: split candidates, per-tree row samples and per-node feature subsets.

The samples match MLlib's for the same seed, so both implementations train the same model.
MLlib has no public API for them, so this module is tied to the minor version of Spark that the package pins.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LANE_DOUBLINGS = 6

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def split_candidates(
    df: DataFrame, estimator: GBTClassifier | RandomForestClassifier
) -> list[np.ndarray]:
    """Return the candidate split thresholds that ``estimator`` would use for each feature, in ascending order."""
    spark = df.sparkSession
    num_classes = spark._jvm.scala.Some(2)
    instances = _get_mllib_object(spark, "util.DatasetUtils").extractInstances(
        estimator._to_java(), df._jdf, num_classes
    )
    strategy = (
        spark._jvm.org.apache.spark.mllib.tree.configuration.Strategy.defaultStrategy(
            "Classification"
        )
    )
    strategy.setMaxBins(estimator.getMaxBins())
    metadata = _get_mllib_object(spark, "tree.impl.DecisionTreeMetadata").buildMetadata(
        instances, strategy
    )
    feature_splits = _get_mllib_object(spark, "tree.impl.RandomForest").findSplits(
        instances, metadata, estimator.getSeed()
    )
    return [
        np.array([split.threshold() for split in splits]) for splits in feature_splits
    ]


def bootstrap_counts(df: DataFrame, num_trees: int, seed: int) -> DataFrame:
    """Return each row's per-tree bootstrap ``counts`` as big-endian ints, preserving partitioning and row order."""
    spark = df.sparkSession
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    bagging = _get_mllib_object(spark, "tree.impl.BaggedPoint")
    placeholder_rdd = getattr(df.select(F.lit(True))._jdf, "as")(
        encoders.BOOLEAN()
    ).rdd()
    default_weight_fn = getattr(bagging, "convertToBaggedRDD$default$5")()
    bagged_rdd = bagging.convertToBaggedRDD(
        placeholder_rdd, 1.0, num_trees, True, default_weight_fn, seed
    )
    java_encoder = encoders.javaSerialization(
        spark._jvm.java.lang.Class.forName("java.io.Serializable")
    )
    serialized_df = DataFrame(
        spark._jsparkSession.createDataset(bagged_rdd, java_encoder), spark
    )
    # The serialized points differ only in the counts array, whose data follows its class descriptor and length.
    marker = b"xp" + num_trees.to_bytes(4)
    offset = serialized_df.first().value.index(marker) + len(marker)
    return serialized_df.select(
        F.substring("value", offset + 1, 4 * num_trees).alias("counts")
    )


def tree_order(spark: SparkSession, tree_ids: Iterable[int]) -> list[int]:
    """Return tree IDs in Scala map key order, the order in which child nodes are queued for feature sampling."""
    keys = (
        spark._jvm.PythonUtils.toScalaMap(dict.fromkeys(sorted(tree_ids), 0))
        .keysIterator()
        .mkString(" ")
    )
    return [int(key) for key in keys.split()]


def node_seeds(seed: int) -> Iterator[int]:
    """Yield one seed per node, reproducing ``java.util.Random.nextLong`` as unsigned values."""
    state = seed ^ 0x5DEECE66D
    while True:
        value = 0
        for _ in range(2):
            state = (state * 0x5DEECE66D + 11) % 2**48
            value = (value << 32) + (state >> 16) - (state >> 47 << 32)
        yield value % 2**64


def feature_subsets(
    seeds: np.ndarray, num_features: int, subset_size: int
) -> np.ndarray:
    """Return a reservoir sample of ``subset_size`` feature indices per seed, using an xorshift generator."""
    states = _init_rng_states(seeds)
    reservoirs = np.tile(np.arange(subset_size), (len(seeds), 1))
    for feature in range(subset_size, num_features):
        slots = (_next_doubles(states) * (feature + 1)).astype(int)
        reservoirs[slots < subset_size, slots[slots < subset_size]] = feature
    return reservoirs


def bernoulli_sample_mask(seed: int, num_rows: int, fraction: float) -> np.ndarray:
    """Return a boolean mask that selects each row with probability ``fraction``, using an xorshift generator.

    The generator is linear over GF(2), so it can jump ahead to vectorize sampling across many row ranges.
    """
    jump = np.uint64(1) << np.arange(64, dtype=np.uint64)
    _next_doubles(jump)
    for _ in range(_LANE_DOUBLINGS):
        jump = _jump_ahead(jump, jump)
    states = _init_rng_states(np.array([seed % 2**64], np.uint64))
    while len(states) << _LANE_DOUBLINGS < num_rows:
        states, jump = np.concatenate([states, _jump_ahead(states, jump)]), _jump_ahead(
            jump, jump
        )
    return np.column_stack(
        [_next_doubles(states) < fraction for _ in range(1 << _LANE_DOUBLINGS)]
    ).ravel()[:num_rows]


def _init_rng_states(seeds: np.ndarray) -> np.ndarray:
    words = seeds.astype(">u8").view("<u4").reshape(-1, 2).T
    low_bits = _murmur3(words, np.uint32(0x3C074A61))
    return _murmur3(words, low_bits).astype(np.uint64) << 32 | low_bits


def _next_doubles(states: np.ndarray) -> np.ndarray:
    """Return the next double in [0, 1) from each generator, advancing ``states`` in place."""
    mantissas = np.zeros_like(states)
    for bits in (26, 27):
        states ^= states << 21
        states ^= states >> 35
        states ^= states << 4
        mantissas = mantissas << bits | states & (2**bits - 1)
    return mantissas / 2**53


def _jump_ahead(states: np.ndarray, jump: np.ndarray) -> np.ndarray:
    """Return ``states`` advanced by ``jump``, a transition matrix stored as the resulting state of each input bit."""
    return np.bitwise_xor.reduce(
        (states[:, None] >> np.arange(64, dtype=np.uint64) & 1) * jump, axis=1
    )


def _get_mllib_object(spark: SparkSession, name: str) -> JavaObject:
    return getattr(getattr(spark._jvm, f"org.apache.spark.ml.{name}$"), "MODULE$")


def _murmur3(words: np.ndarray, digest: np.ndarray) -> np.ndarray:
    for word in words * 0xCC9E2D51:
        digest = digest ^ (word << 15 | word >> 17) * 0x1B873593
        digest = (digest << 13 | digest >> 19) * 5 + 0xE6546B64
    digest ^= 4 * len(words)
    digest = (digest ^ digest >> 16) * 0x85EBCA6B
    digest = (digest ^ digest >> 13) * 0xC2B2AE35
    return digest ^ digest >> 16
