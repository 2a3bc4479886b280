"""Tests for preprocessing, stratified splits and class balancing."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crewlens.errors import TooFewExamples
from crewlens.ml import sampling
from crewlens.ml.encoding import Encoder, ScalerStats
from crewlens.ml.features import LABEL, FeatureSet
from crewlens.queries import attrition
from tests.helpers import create_df, collect_sorted


def make_employees(spark, num_stayers, num_leavers):
    label_col = (F.col("id") >= num_stayers).cast("int").alias(LABEL)
    return spark.range(num_stayers + num_leavers).select(
        F.format_string("E%05d", "id").alias("employee_id"), label_col
    )


def make_employees_with_features(spark, num_stayers, num_leavers):
    feature_cols = (
        F.pmod(F.xxhash64("employee_id", F.lit(axis)), F.lit(1000)) / 10
        for axis in range(3)
    )
    return make_employees(spark, num_stayers, num_leavers).withColumn(
        "features", F.array(*feature_cols)
    )


def test_reloaded_encoder_applies_fitted_parameters_to_unseen_rows(
    spark, tmp_path, any_scale
):
    ddl = "age double, salary double, year_hired int, city string"
    train_df = create_df(
        spark,
        ddl,
        [
            (age, 0.1, None, city)
            for age, city in zip([1, 2, 3, 4, None], [*"bacb", None])
        ],
    )
    Encoder.fit(train_df, FeatureSet(("age", "salary", "year_hired"), ("city",))).save(
        str(tmp_path / "encoder")
    )
    encoder = Encoder.load(spark, str(tmp_path / "encoder"))
    assert encoder.scales == {
        "age": ScalerStats(2.5, 2.5, 1),
        "salary": ScalerStats(0.1, 0.1, 1),
        "year_hired": ScalerStats(0, 0, 1),
    }
    assert encoder.typical == {"age": 0, "salary": 0, "year_hired": 0, "city": 2}

    unseen_df = create_df(
        spark, ddl, [(None, 0.1, 7, "a"), (4.5, 0.1, None, "z"), (5.5, 0.1, None, None)]
    )
    encoded_df = encoder.encode(unseen_df).select(*encoder.columns.values())
    assert collect_sorted(encoded_df) == [(0, 0, 7, 1), (2, 0, 0, -1), (3, 0, 0, 0)]


def test_encoder_supports_numeric_only_features(spark):
    df = create_df(spark, "age double", [(1.0,), (3.0,)])
    assert collect_sorted(Encoder.fit(df, FeatureSet(("age",), ())).encode(df)) == [
        (1, -1),
        (3, 1),
    ]


def test_holdout_split_is_exactly_stratified_uniform_and_independent_of_partitioning(
    spark, any_scale
):
    df = make_employees(spark, 8570, 383)
    split_rows = collect_sorted(sampling.with_holdout_split(df))
    expected_counts = {
        (0, "test"): 1714,
        (0, "train"): 6856,
        (1, "test"): 77,
        (1, "train"): 306,
    }
    assert Counter(row[1:] for row in split_rows) == expected_counts
    for start in range(0, 8000, 1000):
        assert (
            150
            <= sum(row[2] == "test" for row in split_rows[start : start + 1000])
            <= 250
        )
    assert collect_sorted(sampling.with_holdout_split(df.repartition(3))) == split_rows
    assert collect_sorted(sampling.with_holdout_split(df, seed=1)) != split_rows


def test_folds_differ_by_at_most_one_row_per_class(spark):
    sizes = Counter(
        row[1:]
        for row in collect_sorted(
            sampling.with_folds(make_employees(spark, 103, 11), 5)
        )
    )
    assert [[sizes[label, fold] for fold in range(1, 6)] for label in (0, 1)] == [
        [21, 21, 21, 20, 20],
        [3, 2, 2, 2, 2],
    ]


def assert_between_near_neighbours(synthetic_rows, original_rows):
    """Assert that each synthetic row interpolates between a minority sample and one of its five nearest neighbours.

    ``original_rows`` contains (id, label, features) tuples.
    """
    class_counts = Counter(label for _, label, _ in original_rows)
    minority_label = min(class_counts, key=class_counts.get)
    minority_vectors = {
        key: np.array(vector)
        for key, label, vector in original_rows
        if label == minority_label
    }
    points = np.array(list(minority_vectors.values()))
    assert [row[:2] for row in synthetic_rows] == [
        (i + 1, minority_label) for i in range(abs(class_counts[0] - class_counts[1]))
    ]
    for _, _, base_id, neighbour_id, weight, vector in synthetic_rows:
        delta = minority_vectors[neighbour_id] - minority_vectors[base_id]
        assert base_id != neighbour_id and 0 <= weight < 1
        assert (
            np.linalg.norm(delta)
            <= np.sort(np.linalg.norm(points - minority_vectors[base_id], axis=1))[5]
            + 1e-9
        )
        assert vector == pytest.approx(minority_vectors[base_id] + weight * delta)
    base_counts = Counter(row[2] for row in synthetic_rows)
    assert (
        max(base_counts.values()) - min(base_counts[key] for key in minority_vectors)
        <= 1
    )
    assert np.mean([row[4] for row in synthetic_rows]) == pytest.approx(0.5, abs=0.06)


def test_smote_oversamples_minority_class_regardless_of_label(spark, any_scale):
    df = make_employees_with_features(spark, 40, 500)
    synthetic_rows = collect_sorted(sampling.generate_smote_samples(df))
    assert_between_near_neighbours(synthetic_rows, collect_sorted(df))
    assert (
        collect_sorted(sampling.generate_smote_samples(df.repartition(3)))
        == synthetic_rows
    )


def test_balancing_requires_six_minority_rows_and_skips_balanced_input(spark):
    assert sampling.class_counts(
        sampling.balance_classes(make_employees_with_features(spark, 6, 6))
    ) == (6, 6)
    with pytest.raises(TooFewExamples, match="5 leavers"):
        sampling.balance_classes(make_employees_with_features(spark, 50, 5))


def test_oversample_leavers_interpolates_between_nearest_neighbours(spark, sample_dir):
    rows = collect_sorted(attrition.attrition_feature_matrix(spark, sample_dir))
    original_rows = [(key, label, vector) for key, label, *vector in rows]
    assert_between_near_neighbours(
        collect_sorted(attrition.oversample_leavers(spark, sample_dir)), original_rows
    )
