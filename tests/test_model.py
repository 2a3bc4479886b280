"""Tests for attrition model training, persistence and scoring.

Holdout performance is checked with the default forest. Tests of the surrounding pipeline use small ensembles.
"""

from dataclasses import replace
from datetime import date
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from crewlens.errors import SourceUnavailable, TooFewExamples
from crewlens.ml import sampling, training
from crewlens.ml.encoding import Encoder
from crewlens.ml.features import LABEL, FeatureSet, employee_snapshot
from crewlens.ml.learners import Boosting, Forest
from crewlens.ml.model import ModelStore
from crewlens.plans import attrition
from crewlens.queries import attrition as queries
from crewlens.sources.exports import Exports
from crewlens.sources.tables import Store
from tests.helpers import (
    SMALL_FOREST,
    TODAY,
    read_csv_records,
    create_df,
    table,
    collect_sorted,
)


def pairwise_auc(predictions):
    """Compute ROC AUC from (label, probability) tuples by comparing every positive with every negative."""
    positive_scores, negative_scores = (
        np.array([p for label, p in predictions if label == target])
        for target in (1, 0)
    )
    return (np.sign(positive_scores[:, None] - negative_scores[None]).mean() + 1) / 2


@pytest.fixture(scope="module")
def employees(spark, sample_dir):
    return Store(spark, sample_dir).read("employees")


@pytest.fixture(scope="module")
def features(employees):
    return attrition.build_features(employees, TODAY)


@pytest.fixture(scope="module")
def model(features):
    return training.train(features)


@pytest.fixture(scope="module")
def models(spark, model):
    store = ModelStore.scratch(spark)
    store.save(model)
    return store


def test_default_forest_meets_holdout_auc_threshold(model, features):
    test_df = training.holdout(features).where("split = 'test'")
    assert model.auc == pytest.approx(
        pairwise_auc(
            collect_sorted(model.predict(test_df).select(LABEL, "probability"))
        )
    )
    assert model.auc >= 0.85
    assert model.classifier.getNumTrees == 300


def test_feature_importances_sum_to_one_and_rank_tenure_in_top_three(model):
    rows = model.importance_table().orderBy("rank").collect()
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert [row.importance for row in rows] == sorted(
        (row.importance for row in rows), reverse=True
    )
    assert (
        tuple(row.feature for row in sorted(rows, key=lambda row: row.feature_no))
        == FeatureSet().names
    )
    top_factors = {row.display_name for row in rows if row.is_top_factor}
    assert (
        len(top_factors) == 3
        and "Length Of Hire" in top_factors
        and "Gender" not in top_factors
    )


def test_reloaded_model_produces_identical_scores(model, models, features):
    loaded = models.load()
    assert (loaded.name, loaded.auc) == (model.name, model.auc)
    assert collect_sorted(loaded.score(features)) == collect_sorted(
        model.score(features)
    )


def test_export_ranks_all_active_employees_without_retraining(
    spark, models, employees, monkeypatch
):
    monkeypatch.delattr(training, "train")
    exports = Exports.scratch(spark)
    result = attrition.export_risk(
        attrition.score_workforce(employees, models, TODAY), exports
    )
    pdf = result.rows.toPandas()
    assert sorted(zip(pdf.employee_id)) == collect_sorted(
        employees.where("termdate is null").select("employee_id")
    )
    assert (
        pdf.risk_score.between(0, 1).all()
        and (pdf.risk_score == pdf.risk_score.round(4)).all()
    )
    expected_tiers = np.select(
        [pdf.risk_score >= 0.65, pdf.risk_score >= 0.35], ["High", "Medium"], "Low"
    )
    assert (pdf.risk_label == expected_tiers).all()
    assert result.figures["low_risk"] == (pdf.risk_label == "Low").sum()
    exported_scores = [float(record[5]) for record in read_csv_records(result.path)]
    assert exported_scores == sorted(exported_scores, reverse=True)
    salary = pdf.salary.astype(float)
    assert (
        pdf.risk_score[salary < salary.median()].mean()
        > pdf.risk_score[salary > salary.median()].mean()
    )


def test_rescoring_only_affects_employees_with_changed_features(
    spark, models, employees
):
    new_hire_df = table(
        spark,
        "employees",
        [{"employee_id": "new", "hiredate": TODAY, "department": "Never Seen"}],
    )
    previous_df = attrition.rescore(employees, models, TODAY)
    changes_df = attrition.compare_scores(
        attrition.rescore(employees.unionByName(new_hire_df), models, TODAY),
        previous_df,
    )
    (changed_row,) = changes_df.where(
        "not (risk_score <=> previous_risk_score)"
    ).collect()
    assert (changed_row.employee_id, changed_row.newly_scored) == (
        "new",
        True,
    ) and 0 <= changed_row.risk_score <= 1


def test_scoring_without_saved_model_raises(spark, employees):
    with pytest.raises(SourceUnavailable, match="no saved model"):
        attrition.rescore(employees, ModelStore.scratch(spark), TODAY)


def test_failed_save_preserves_previous_model(model, models, monkeypatch):
    monkeypatch.delattr(Encoder, "save")
    with pytest.raises(AttributeError):
        models.save(replace(model, auc=0.5))
    assert models.load().auc == model.auc


def test_individual_risk_factors_match_single_feature_ablation(model, features):
    sample_df = features.where("termdate is null").orderBy("employee_id").limit(12)
    factors_pdf = model.explain(sample_df, count=len(FeatureSet().names)).toPandas()
    median_salary_df = sample_df.withColumn(
        "salary", F.lit(model.encoder.scales["salary"].median)
    )
    predictions = (
        model.predict(df).select("employee_id", "probability")
        for df in (sample_df, median_salary_df)
    )
    original, ablated = (dict(collect_sorted(df)) for df in predictions)
    assert set(factors_pdf.employee_id) == set(original)
    for employee_id, group in factors_pdf.sort_values("factor_rank").groupby(
        "employee_id"
    ):
        assert (
            sorted(group.feature) == sorted(FeatureSet().names)
            and group.contribution.is_monotonic_decreasing
        )
        assert group.contribution[group.feature == "salary"].item() == pytest.approx(
            original[employee_id] - ablated[employee_id], abs=1e-4
        )


def test_risk_factors_use_saved_model_and_flag_positive_contributions(
    spark, sample_dir, model, models, features
):
    factors_pdf = queries.individual_risk_factors(
        spark, sample_dir, models.versions.path.rpartition("/")[0]
    ).toPandas()
    top_factors_pdf = factors_pdf[factors_pdf.factor_rank == 1]
    expected_df = model.score(features).select("employee_id", "risk_score")
    assert sorted(
        zip(top_factors_pdf.employee_id, top_factors_pdf.risk_score)
    ) == collect_sorted(expected_df)
    assert (
        factors_pdf.raises_score == (factors_pdf.contribution > 0)
    ).all() and not factors_pdf.raises_score.all()


def test_scores_are_independent_of_parallelism(spark, features, monkeypatch):
    def score_with_parallelism(num_cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
        return collect_sorted(
            training.holdout_predictions(features.repartition(num_cores), SMALL_FOREST)
        )

    assert score_with_parallelism(1) == score_with_parallelism(5)


def test_max_fit_rows_preserves_class_ratio_and_scores_all_active_employees(
    spark, employees, features
):
    settings = attrition.ModelSettings(candidates=(SMALL_FOREST,), max_fit_rows=1000)
    with patch.object(training, "train", wraps=training.train) as train_spy:
        scores_df = attrition.score_workforce(
            employees, ModelStore.scratch(spark), TODAY, settings
        )
    num_active, num_terminated = sampling.class_counts(features)
    expected_terminated = round(1000 * num_terminated / (num_active + num_terminated))
    assert sampling.class_counts(train_spy.call_args.args[0]) == (
        1000 - expected_terminated,
        expected_terminated,
    )
    assert scores_df.count() == num_active
    assert sampling.class_counts(sampling.stratified_sample(features, 10**9)) == (
        num_active,
        num_terminated,
    )


def test_max_fit_rows_applies_to_each_cross_validation_fold(features):
    with patch.object(Forest, "fit", autospec=True, side_effect=Forest.fit) as fit_spy:
        scores_df = training.cross_validate(
            features, SMALL_FOREST, folds=2, max_fit_rows=500
        )
    assert [sum(call.args[1].counts) for call in fit_spy.call_args_list] == [500, 500]
    assert scores_df.count() == features.count()


def test_stratified_split_holds_out_20_percent_of_each_class(
    spark, sample_dir, features
):
    split_df = queries.stratified_holdout_split(spark, sample_dir)
    assert collect_sorted(split_df.select("employee_id", LABEL)) == collect_sorted(
        features.select("employee_id", LABEL)
    )
    test_counts = sampling.class_counts(split_df.where("split = 'test'"))
    assert test_counts == tuple(
        round(count / 5) for count in sampling.class_counts(features)
    )


def test_saved_encoder_reproduces_feature_matrix(spark, sample_dir, features, tmp_path):
    matrix_df = queries.attrition_feature_matrix(
        spark, sample_dir, str(tmp_path / "encoder")
    )
    reencoded_df = Encoder.load(spark, str(tmp_path / "encoder")).encode(features)
    assert collect_sorted(reencoded_df.select(matrix_df.columns)) == collect_sorted(
        matrix_df
    )


def test_default_forest_score_and_importance_queries(spark, sample_dir):
    test_df = queries.forest_attrition_scores(spark, sample_dir).where("split = 'test'")
    assert pairwise_auc(collect_sorted(test_df.select(LABEL, "probability"))) >= 0.85
    top_factors_df = (
        queries.attrition_feature_importances(spark, sample_dir)
        .where("is_top_factor")
        .select("feature")
    )
    assert ("length_of_hire",) in collect_sorted(top_factors_df) and (
        "gender",
    ) not in collect_sorted(top_factors_df)


def test_best_candidate_is_refitted_and_saved(spark, employees):
    models = ModelStore.scratch(spark)
    exports = Exports.scratch(spark)
    candidates = Forest(trees=2, depth=1), Boosting(trees=8, learning_rate=0.3)
    selection = attrition.select_and_save_model(
        employees, models, exports, TODAY, candidates
    )
    gbt, forest = selection.comparison.orderBy("model_name").collect()
    num_active, num_terminated = (
        employees.where(predicate).count()
        for predicate in ("termdate is null", "termdate is not null")
    )
    assert forest.test_rows == round(num_active / 5) + round(num_terminated / 5)
    assert forest.train_rows == num_active + num_terminated - forest.test_rows
    assert forest.resampled_rows == 2 * (num_active - round(num_active / 5))
    assert (gbt.selected, forest.selected, forest.refit_auc) == (True, False, None)
    assert min(gbt.auc, gbt.refit_auc) >= 0.85 > forest.auc
    assert len(read_csv_records(exports.path("model_reports"))) == 8

    saved_model = models.load()
    features_df = attrition.build_features(employees, TODAY)
    assert (saved_model.name, saved_model.auc, saved_model.selection_auc) == (
        "GBT",
        gbt.refit_auc,
        gbt.auc,
    )
    assert collect_sorted(saved_model.score(features_df)) == collect_sorted(
        selection.model.score(features_df)
    )


def test_constant_features_give_equal_importances_and_tie_break_selects_forest(spark):
    ddl = f"employee_id string, {LABEL} int, age int, city string"
    constant_df = create_df(spark, ddl, [(str(n), n % 2, 30, "A") for n in range(20)])
    feature_set = FeatureSet(("age",), ("city",))
    model = training.train(
        constant_df, (Forest(trees=2), Boosting(trees=2)), feature_set
    )
    assert (model.name, model.auc, model.importances) == (
        "RandomForest",
        0.5,
        {"age": 0.5, "city": 0.5},
    )
    scored_row = model.score(constant_df.withColumn("termdate", F.lit(None))).first()
    assert (
        scored_row.top_factor_1,
        scored_row.top_factor_2,
        scored_row.top_factor_3,
    ) == ("Age", "City", "")
    with pytest.raises(TooFewExamples, match="at least 6"):
        training.train(constant_df.limit(12), inputs=feature_set)


def test_holdout_predictions_cover_both_splits(features):
    rows = training.holdout_predictions(features, SMALL_FOREST).collect()
    assert len({row.employee_id for row in rows}) == len(rows) == features.count()
    assert all(row.predicted == (row.probability > 0.5) for row in rows)
    assert (
        pairwise_auc(
            [(row[LABEL], row.probability) for row in rows if row.split == "test"]
        )
        >= 0.85
    )


def test_cross_validation_reports_exact_auc_per_fold(features):
    rows = training.cross_validate(features, SMALL_FOREST, folds=3).collect()
    assert len({row.employee_id for row in rows}) == len(rows) == features.count()
    for fold in (1, 2, 3):
        (auc,) = {row.fold_auc for row in rows if row.fold == fold}
        assert auc == pytest.approx(
            pairwise_auc(
                [(row[LABEL], row.probability) for row in rows if row.fold == fold]
            )
        )
        assert auc >= 0.85


def test_employee_snapshot_computes_features_as_of_cutoff(spark):
    termdates = {
        "gone": date(2024, 4, 4),
        "soon": date(2024, 4, 5),
        "just": date(2025, 4, 4),
        "later": date(2025, 4, 5),
    }
    records = [
        {"employee_id": employee_id, "hiredate": date(2020, 4, 4), "termdate": termdate}
        for employee_id, termdate in termdates.items()
    ]
    records.append({"employee_id": "not yet", "hiredate": date(2024, 4, 5)})
    snapshot_df = employee_snapshot(
        table(spark, "employees", records), date(2024, 4, 4)
    )
    actual = collect_sorted(snapshot_df.select("employee_id", "length_of_hire", LABEL))
    assert actual == [("just", 4, 1), ("later", 4, 0), ("soon", 4, 1)]


def test_backtest_does_not_leak_future_terminations(employees):
    cutoffs = (date(2024, 4, 4), date(2025, 4, 4))
    feature_set = FeatureSet().without("gender", "age")
    censored_df = employees.withColumn(
        "termdate", F.when(F.col("termdate") <= cutoffs[1], F.col("termdate"))
    ).repartition(3)
    full_forecast_df, censored_forecast_df = (
        training.backtest(df, *cutoffs, SMALL_FOREST, feature_set)
        for df in (employees, censored_df)
    )
    assert collect_sorted(full_forecast_df.drop("left_within_year")) == collect_sorted(
        censored_forecast_df.drop("left_within_year")
    )
    with pytest.raises(ValueError, match="a year after"):
        training.backtest(employees, cutoffs[0], date(2025, 4, 3))


def test_default_forecast_outperforms_random_baseline(spark, sample_dir):
    forecast_df = queries.leak_free_attrition_forecast(spark, sample_dir)
    assert (
        pairwise_auc(
            collect_sorted(forecast_df.select("left_within_year", "probability"))
        )
        >= 0.6
    )
