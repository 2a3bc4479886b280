"""Tests for importance resampling: scores against direct feature counts, and selection against held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crewlens.llm import quality, queries
from tests.helpers import assert_same_rows, create_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_spam(seed):
    """Generate synthetic spam: all caps, symbol-heavy, or a single repeated word."""
    words = generate_text(seed, 150).split()
    return ["!! ".join(words).upper(), " ### ".join(words), " ".join(words[:1] * 150)][
        seed % 3
    ]


def test_log_ratios_match_direct_feature_counts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 50) for seed in range(20)),
        generate_text(0, 200_000),
    ]
    docs, num_buckets = documents(spark, texts), 64
    model = quality.ImportanceModel.fit(
        docs, F.when(F.col("doc_id") > 3, F.col("doc_id") < 20), num_buckets
    )

    features = [
        quality.hashed_features((text or "").encode(), num_buckets) for text in texts
    ]
    raw_counts, target_counts = (
        np.bincount(np.concatenate(subset), minlength=num_buckets)
        for subset in (features, features[4:20])
    )
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    target_probs = (target_counts + num_buckets * raw_probs) / (
        target_counts + num_buckets * raw_probs
    ).sum()
    expected = [
        (
            np.log(target_probs[indices] / raw_probs[indices]).mean()
            if len(indices)
            else None
        )
        for indices in features
    ]
    scores = [
        score
        for _, score in collect_sorted(
            docs.select("doc_id", model.mean_log_ratio(F.col("text")))
        )
    ]
    assert scores == pytest.approx(expected)


def test_drops_unlabelled_spam_and_keeps_good_texts_of_any_length(spark, any_scale):
    texts = [
        generate_spam(n) if n % 5 == 0 else generate_text(n, 150) for n in range(300)
    ] + [None, generate_text(1, 12), generate_text(2, 20_000)]
    labels = [(n, int(n % 5 > 0)) for n in range(150)] + [
        (0, 1),
        (1, 1),
        (None, 1),
        (200, None),
        (999, 0),
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    selected = quality.keep_selected(
        docs, with_conflicting_columns(create_df(spark, LABELS_SCHEMA, labels))
    )
    assert selected.columns == docs.columns
    assert_same_rows(selected, docs.filter("doc_id % 5 > 0"))


def test_top_k_samples_in_proportion_to_weights(spark):
    docs = documents(spark, ["alpha", "beta"] * 5000)
    labels = create_df(
        spark, LABELS_SCHEMA, [(n, 1) for n in range(4000) if n % 2 == 0 or n % 6 == 1]
    )
    config = quality.ResamplingConfig(buckets=64, passage_features=1, holdout=0)
    rows = quality.resample(docs, labels, 600, config).collect()
    selected_ids = [row.doc_id for row in rows if row.kept]
    assert len(selected_ids) == 600 and sorted(row.rank for row in rows) == list(
        range(1, 10_001)
    )
    assert sum(doc_id % 2 == 0 for doc_id in selected_ids) / 600 == pytest.approx(
        0.75, abs=0.05
    )
    assert sorted(
        quality.resample(docs.repartition(5), labels, 600, config).collect()
    ) == sorted(rows)


def test_keeps_all_non_blank_texts_when_labels_are_empty(spark):
    docs = create_df(
        spark,
        "doc_id long, text string",
        [(1, "a b"), (1, "a b"), (None, "c"), (2, " "), (None, None)],
    )
    assert collect_sorted(
        quality.keep_selected(docs, create_df(spark, LABELS_SCHEMA, []))
    ) == [(1, "a b"), (1, "a b"), (None, "c")]


def test_empty_input_returns_no_rows(spark):
    assert (
        quality.resample(
            documents(spark, []), create_df(spark, LABELS_SCHEMA, [(1, 1)])
        ).collect()
        == []
    )


def test_predicts_held_out_labels_on_sample_data(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    predictions = quality.resample(docs, labels.filter("doc_id % 2 = 0")).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    selection_rates = dict(
        collect_sorted(
            predictions.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert selection_rates[1] >= 0.98 and selection_rates[0] <= 0.15


def test_query_returns_one_row_per_document(spark, sample_dir):
    ids = queries.read_table(spark, sample_dir, "documents").select("doc_id")
    assert_same_rows(queries.quality_selection(spark, sample_dir).select("doc_id"), ids)
