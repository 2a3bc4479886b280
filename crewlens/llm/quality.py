"""Select high-quality documents by importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are fitted over hashed features, one on the target documents and one on the whole raw
corpus. A document's importance weight is the ratio of its likelihoods under the two. Adding Gumbel noise to the log
weights and taking the top ``k`` is equivalent to weighted sampling without replacement.

The text is scanned twice, for counting and for scoring; all later steps use only a few numbers per document.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.llm.columns import pack_rows, deterministic_uniform
from crewlens.llm.shingles import ngram_hashes, word_hashes
from crewlens.llm.workers import map_texts, ship_library, slice_bounds, to_utf8_bytes
from crewlens.operators.ranking import number_rows
from crewlens.operators.skew import Lookup
from crewlens.sources.scratch import write_scratch_table

# Matches words (treating any non-ASCII character as a letter) and runs of punctuation.
_TOKEN_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")
_REPEATED_TOKEN_HASH = word_hashes([b" ditto "])[0]
_BINS_PER_UNIT = 100


@dataclass(frozen=True)
class ResamplingConfig:
    """Configuration for importance resampling.

    ``buckets`` is the number of hashed features. Weights are normalized to a passage of ``passage_features`` n-grams
    to avoid length bias. A ``holdout`` fraction of the positively labelled documents is excluded from the target model
    and used to estimate how unseen high-quality documents score.
    """

    buckets: int = 10_000
    passage_features: int = 256
    holdout: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target to raw probability for each hashed unigram and bigram."""

    log_ratios: np.ndarray = field(repr=False)

    @classmethod
    def fit(cls, docs: DataFrame, is_target: Column, buckets: int) -> "ImportanceModel":
        """Fit the model by counting the n-grams in ``text``. Each task emits at most one row per bucket.

        The target model is smoothed towards the raw one, so without target documents all ratios are 1.
        """
        ship_library(docs.sparkSession)
        flagged_df = docs.select(
            "text", F.coalesce(is_target, F.lit(False)).alias("is_target")
        )
        counts_df = flagged_df.mapInArrow(
            partial(_count_features, buckets), "bucket long, raw long, target long"
        )
        totals = (
            counts_df.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect()
        )
        raw_counts, target_counts = np.zeros((2, buckets))
        for bucket, raw_count, target_count in totals:
            raw_counts[bucket], target_counts[bucket] = raw_count, target_count
        raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
        target_probs = (target_counts + buckets * raw_probs) / (
            target_counts.sum() + buckets
        )
        return cls(np.log(target_probs / raw_probs))

    def mean_log_ratio(self, text: Column) -> Column:
        """Return the mean log likelihood ratio over all n-grams in each text, or null if it has no tokens."""

        def score(content: bytes) -> float | None:
            features = hashed_features(content, len(self.log_ratios))
            return float(self.log_ratios[features].mean()) if len(features) else None

        return map_texts(score, text, pa.float64())


def hashed_features(text: bytes, buckets: int) -> np.ndarray:
    """Return the hash bucket of each unigram and bigram. A token that repeats the previous one becomes a sentinel."""
    tokens = word_hashes(_TOKEN_PATTERN.findall(text))
    tokens[1:][tokens[1:] == tokens[:-1]] = _REPEATED_TOKEN_HASH
    return (
        np.concatenate([tokens, ngram_hashes(tokens, 2)]) % np.uint64(buckets)
    ).astype(np.intp)


def resample(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return each document's ``doc_id``, ``log_weight``, ``rank`` by perturbed weight, and ``kept`` flag.

    ``labels`` assigns some ``doc_id``s a ``quality`` of 1 (target) or 0. Null labels are ignored, and conflicts resolve
    to the minimum. ``k`` defaults to the number of documents whose weights are comparable to those of the positives,
    or to all if the labels are insufficient. A document without tokens has a null weight and is never kept. Duplicate
    rows tie and may fall on both sides of the cutoff ``k``. Other columns are ignored, and empty input returns no rows.
    """
    return _rank_documents(docs, labels, k, config).select(
        "doc_id", "log_weight", "rank", "kept"
    )


def keep_selected(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Drop every row of ``docs`` whose ID and text match a row rejected by resampling. All columns are preserved."""
    rejected_df = (
        _rank_documents(docs, labels, k, config)
        .filter(~F.col("kept"))
        .select("identity")
        .distinct()
    )
    return (
        Lookup.measure(rejected_df)
        .join(pack_rows(docs, identity=_row_key()), ["identity"], "anti")
        .select("row.*")
    )


def _rank_documents(
    docs: DataFrame, labels: DataFrame, k: int | None, config: ResamplingConfig
) -> DataFrame:
    doc_labels = labels.groupBy("doc_id").agg(
        (F.min(F.col("quality").cast("int")) > 0).alias("good")
    )
    doc_labels = Lookup.measure(doc_labels.dropna())
    is_holdout = (
        deterministic_uniform("holdout", config.seed, "doc_id") < config.holdout
    )
    texts_df = docs.select("doc_id", "text")
    model = ImportanceModel.fit(
        doc_labels.join(texts_df, ["doc_id"]),
        F.col("good") & ~is_holdout,
        config.buckets,
    )

    log_weight = model.mean_log_ratio(F.col("text")) * config.passage_features
    weights, _ = write_scratch_table(
        texts_df.select(
            "doc_id", _row_key().alias("identity"), log_weight.alias("log_weight")
        )
    )
    if k is None:
        validation_label = F.when(is_holdout | ~F.col("good"), F.col("good"))
        k = _estimate_selection_size(
            doc_labels.join(weights, ["doc_id"]).withColumn("good", validation_label),
            config,
        )

    gumbel_noise = -F.log(
        -F.log(deterministic_uniform("gumbel", config.seed, "identity"))
    )
    ranked_df = number_rows(
        weights, "rank", [(F.col("log_weight") + gumbel_noise).desc(), "identity"]
    ).rows
    return ranked_df.withColumn(
        "kept", F.col("log_weight").isNotNull() & (F.col("rank") <= k)
    )


def _estimate_selection_size(weights: DataFrame, config: ResamplingConfig) -> int:
    """Count the documents above the weight threshold that best separates labelled negatives from held-out positives.

    Mean log ratios are bounded by the logarithm of the corpus size, so the histogram has at most a few thousand bins.
    """
    bin_index = F.floor(F.col("log_weight") / config.passage_features * _BINS_PER_UNIT)
    count_exprs = [F.count("*"), F.count_if(F.col("good")), F.count_if(~F.col("good"))]
    histogram = sorted(
        weights.filter(F.col("log_weight").isNotNull())
        .groupBy(bin_index)
        .agg(*count_exprs)
        .collect()
    )
    bins, doc_counts, positives, negatives = (
        np.array(histogram, np.int64).reshape(-1, 4).T
    )
    if not positives.any() or not negatives.any():
        return int(doc_counts.sum())
    thresholds = np.arange(bins[0], bins[-1] + 1)
    bins_below = np.searchsorted(bins, thresholds)
    false_negatives, true_negatives = (
        np.append(0, np.cumsum(counts))[bins_below] for counts in (positives, negatives)
    )
    errors = false_negatives / config.holdout - true_negatives
    best_thresholds = thresholds[errors == errors.min()]
    return int(
        doc_counts[bins >= best_thresholds[(len(best_thresholds) - 1) // 2]].sum()
    )


def _count_features(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * buckets, np.int64)
    for batch in batches:
        for rows in slice_bounds(batch["text"]):
            flagged_texts = zip(
                to_utf8_bytes(batch["text"][rows]),
                batch["is_target"][rows].to_pylist(),
                strict=True,
            )
            features = [
                hashed_features(text, buckets) + buckets * is_target
                for text, is_target in flagged_texts
            ]
            counts += np.bincount(np.concatenate(features), minlength=len(counts))
    non_target, target = counts.reshape(2, buckets)
    nonzero = np.flatnonzero(non_target + target)
    yield pa.record_batch(
        {
            "bucket": nonzero,
            "raw": (non_target + target)[nonzero],
            "target": target[nonzero],
        }
    )


def _row_key() -> Column:
    """Build a key from the ID and text hash, to distinguish rows even when IDs are null or duplicated."""
    return F.concat_ws(":", "doc_id", F.hex(F.xxhash64("text")))
