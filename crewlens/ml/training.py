"""Train and validate attrition models. Imputation, scaling and encoding are always fitted on training data only."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.ml import metrics, sampling
from crewlens.ml.encoding import Encoder
from crewlens.ml.features import LABEL, FeatureSet, employee_snapshot
from crewlens.ml.learners import Boosting, Forest, Learner, TrainingSet
from crewlens.ml.model import AttritionModel
from crewlens.operators.ranking import union_by_name
from crewlens.schemas import DOUBLE, BOOLEAN, LONG, TEXT, schema
from crewlens.session import run_in_parallel
from crewlens.sources.scratch import checkpoint, create_literal_df, released_afterwards

log = logging.getLogger(__name__)

# Random forest training caches kilobytes per row and spills to disk once memory is full. Other fits run concurrently
# with it only if their combined row count is within this limit; a larger fit saturates the cores on its own.
SIDE_BY_SIDE_ROWS = 200_000

_CANDIDATE_SUMMARY_SCHEMA = schema(
    model_name=TEXT, train_rows=LONG, test_rows=LONG, resampled_rows=LONG, auc=DOUBLE
)


@dataclass(frozen=True)
class ModelSelection:
    """The selected model, one row of metrics per candidate, and each candidate's classification report."""

    model: AttritionModel
    comparison: DataFrame
    reports: DataFrame


def holdout(features: DataFrame, inputs: FeatureSet = FeatureSet()) -> DataFrame:
    """Select the training columns and add a stratified ``split`` column with values ``train`` and ``test``."""
    return sampling.with_holdout_split(
        features.select("employee_id", LABEL, *inputs.names)
    )


def fit(
    rows: DataFrame,
    learner: Learner = Forest(),
    inputs: FeatureSet = FeatureSet(),
    size: int | None = None,
    max_fit_rows: int | None = None,
) -> AttritionModel:
    """Fit the encoder and one classifier on ``rows``, taking a stratified sample if they exceed ``max_fit_rows``.

    Pass the row count as ``size``, if known, to avoid a count job.
    """
    size = size or rows.count()
    if max_fit_rows and size > max_fit_rows:
        rows = sampling.stratified_sample(rows, max_fit_rows)
        size = max_fit_rows
    encoder = Encoder.fit(rows, inputs)
    with released_afterwards(rows.sparkSession):
        return _fit_behind(
            encoder,
            learner,
            TrainingSet.of(encoder.as_points(rows, "employee_id", LABEL), size),
        )


def train(
    features: DataFrame,
    candidates: Sequence[Learner] = (Forest(),),
    inputs: FeatureSet = FeatureSet(),
) -> AttritionModel:
    """Train the model that :func:`select_model` would choose. A single candidate skips selection and is fitted once."""
    if len(candidates) > 1:
        return select_model(features, candidates, inputs).model
    train_df, test_df, class_counts = _split_and_validate(features, inputs)
    model = fit(train_df, candidates[0], inputs, sum(class_counts))
    return replace(
        model,
        auc=_auc_by_model(_score_test_set({model.name: model}, test_df))[model.name],
    )


def select_model(
    features: DataFrame,
    candidates: Sequence[Learner] = (Forest(), Boosting()),
    inputs: FeatureSet = FeatureSet(),
) -> ModelSelection:
    """Fit the candidates on class-balanced data, then refit the best by holdout AUC on the original training data.

    Ties go to the earlier candidate.
    """
    spark = features.sparkSession
    train_df, test_df, class_counts = _split_and_validate(features, inputs)
    encoder = Encoder.fit(train_df, inputs)
    encoded_df = checkpoint(encoder.as_points(train_df, "employee_id", LABEL))
    original = TrainingSet.of(encoded_df, sum(class_counts))
    resampled = TrainingSet.of(
        sampling.balance_classes(encoded_df), 2 * max(class_counts)
    )
    log.info(
        "Stayers and leavers in training: %s, after balancing %s",
        class_counts,
        resampled.counts,
    )

    # Boosting runs many short sequential jobs that leave most of the cluster idle, and it is usually selected. Refit
    # it speculatively alongside the candidates, since refitting afterwards would double the runtime.
    refit_jobs = {
        learner.name: partial(_fit_behind, encoder, learner, original)
        for learner in candidates
    }
    fit_jobs = {
        learner.name: partial(_fit_behind, encoder, learner, resampled)
        for learner in candidates
    }
    jobs = fit_jobs | (
        {"refit": refit_jobs[Boosting.name]} if Boosting.name in refit_jobs else {}
    )
    fitted = {}
    if Forest.name in jobs and len(jobs) * sum(resampled.counts) > SIDE_BY_SIDE_ROWS:
        # Fit a large forest separately, or it would evict the cached rows that boosting rereads at every tree level.
        fitted[Forest.name] = jobs.pop(Forest.name)()
    fitted |= run_in_parallel(spark, jobs)
    models = {name: fitted[name] for name in fit_jobs}
    boosted_refit = fitted.get("refit")

    predictions_df = _score_test_set(models, test_df)
    aucs = _auc_by_model(predictions_df)
    best_name = max(models, key=aucs.get)
    refit_model = (
        boosted_refit if best_name == Boosting.name else refit_jobs[best_name]()
    )
    refit_auc = _auc_by_model(_score_test_set({best_name: refit_model}, test_df))[
        best_name
    ]
    log.info("Hold-out AUCs: %s; %s refitted reaches %s", aucs, best_name, refit_auc)

    row_counts = sum(class_counts), test_df.count(), sum(resampled.counts)
    summary = [
        (
            name,
            *row_counts,
            aucs[name],
            name == best_name,
            refit_auc if name == best_name else None,
        )
        for name in models
    ]
    summary = create_literal_df(
        spark,
        summary,
        schema(_CANDIDATE_SUMMARY_SCHEMA, selected=BOOLEAN, refit_auc=DOUBLE),
    )
    reports = metrics.classification_report(predictions_df, "model_name")
    leaver_metrics = (
        F.col(name).alias(f"leaver_{name}") for name in ("precision", "recall", "f1")
    )
    comparison = summary.join(
        reports.filter(F.col("report_line") == "Terminated"), "model_name"
    ).select(
        *_CANDIDATE_SUMMARY_SCHEMA.names,
        "accuracy",
        *leaver_metrics,
        "selected",
        "refit_auc",
    )
    return ModelSelection(
        replace(refit_model, auc=refit_auc, selection_auc=aucs[best_name]),
        comparison,
        reports,
    )


def holdout_predictions(
    features: DataFrame,
    learner: Learner,
    inputs: FeatureSet = FeatureSet(),
    max_fit_rows: int | None = None,
) -> DataFrame:
    """Run :func:`fit` on the training split, without oversampling, and return predictions for both splits."""
    split_df = holdout(features, inputs)
    model = fit(
        split_df.filter(F.col("split") == "train"),
        learner,
        inputs,
        max_fit_rows=max_fit_rows,
    )
    predicted_label = (
        (F.col("probability") > metrics.DECISION_THRESHOLD)
        .cast("int")
        .alias("predicted")
    )
    return model.predict(split_df).select(
        "employee_id", LABEL, "split", "probability", predicted_label
    )


def cross_validate(
    features: DataFrame,
    learner: Learner = Forest(),
    folds: int = 5,
    inputs: FeatureSet = FeatureSet(),
    max_fit_rows: int | None = None,
) -> DataFrame:
    """Return the out-of-fold prediction for every employee, along with the AUC of their fold."""
    folds_df = sampling.with_folds(
        features.select("employee_id", LABEL, *inputs.names), folds
    )

    def predict_fold(fold: int) -> DataFrame:
        model = fit(
            folds_df.filter(F.col("fold") != fold),
            learner,
            inputs,
            max_fit_rows=max_fit_rows,
        )
        scored_df = model.predict(folds_df.filter(F.col("fold") == fold))
        return checkpoint(scored_df.select("employee_id", LABEL, "fold", "probability"))

    jobs = {fold: partial(predict_fold, fold) for fold in range(1, folds + 1)}
    train_size = folds_df.count() * (folds - 1) // folds
    rows_per_fit = max(1, min(train_size, max_fit_rows or train_size))
    predictions_df = union_by_name(
        run_in_parallel(
            folds_df.sparkSession, jobs, max(1, SIDE_BY_SIDE_ROWS // rows_per_fit)
        ).values()
    )
    fold_auc_df = metrics.roc_auc(predictions_df, "fold").select(
        "fold", F.col("auc").alias("fold_auc")
    )
    return predictions_df.join(F.broadcast(fold_auc_df), "fold").select(
        *predictions_df.columns, "fold_auc"
    )


def backtest(
    employees: DataFrame,
    train_date: date,
    forecast_date: date,
    learner: Learner = Forest(),
    inputs: FeatureSet = FeatureSet(),
    max_fit_rows: int | None = None,
) -> DataFrame:
    """Train on attrition in the year after ``train_date``, then predict one year ahead for staff on ``forecast_date``."""
    if (forecast_date.year - 1, forecast_date.month, forecast_date.day) < (
        train_date.year,
        train_date.month,
        train_date.day,
    ):
        raise ValueError(
            "The forecast must start at least a year after the training day, or the model sees the future"
        )
    train_df = checkpoint(
        employee_snapshot(employees, train_date).select(
            "employee_id", LABEL, *inputs.names
        )
    )
    model = fit(train_df, learner, inputs, max_fit_rows=max_fit_rows)
    forecast_df = model.predict(employee_snapshot(employees, forecast_date))
    return forecast_df.select(
        "employee_id", "length_of_hire", "left_within_year", "probability"
    )


def _fit_behind(
    encoder: Encoder, learner: Learner, data: TrainingSet
) -> AttritionModel:
    return AttritionModel(learner.name, encoder, learner.fit(data))


def _split_and_validate(
    features: DataFrame, inputs: FeatureSet
) -> tuple[DataFrame, DataFrame, tuple[int, int]]:
    split_df = holdout(features, inputs)
    train_df = split_df.filter(F.col("split") == "train")
    class_counts = sampling.class_counts(train_df)
    sampling.require_min_class_size(class_counts)
    return train_df, split_df.filter(F.col("split") == "test"), class_counts


def _score_test_set(
    models: Mapping[str, AttritionModel], test_df: DataFrame
) -> DataFrame:
    # Test rows sort first in each shuffled class, so most partitions are empty. Without the checkpoint, every
    # model would trigger the shuffle twice: once to count the partitions and once to predict.
    test_df = checkpoint(
        test_df.repartition(test_df.sparkSession.sparkContext.defaultParallelism)
    )
    predictions_df = union_by_name(
        model.predict(test_df).withColumn("model_name", F.lit(name))
        for name, model in models.items()
    )
    return checkpoint(predictions_df.select("model_name", LABEL, "probability"))


def _auc_by_model(predictions_df: DataFrame) -> dict[str, float]:
    return {
        row.model_name: row.auc
        for row in metrics.roc_auc(predictions_df, "model_name").collect()
    }
