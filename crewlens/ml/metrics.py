"""Binary classification metrics for attrition models.

The metric functions take ``predictions_df`` with the label and a ``probability`` column, and evaluate each value of
``group_col`` (such as a model or a fold) separately.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewlens.functions.numbers import ratio_or_zero
from crewlens.ml.features import LABEL, attrition_label

DECISION_THRESHOLD = 0.5
SCORE_BINS = 4096

_METRIC_NAMES = ("precision", "recall", "f1")


def stored_outcomes(risk_scores: DataFrame, employees: DataFrame) -> DataFrame:
    """Join the stored risk scores that have a model version to the employees' current attrition labels."""
    scored_df = risk_scores.filter(F.col("model_version").isNotNull()).join(
        employees, "employee_id"
    )
    return scored_df.select(
        "model_version", F.col("risk_score").alias("probability"), attrition_label()
    )


def roc_auc(predictions_df: DataFrame, group_col: str) -> DataFrame:
    """Compute the exact ROC AUC: the fraction of (leaver, stayer) pairs in which the leaver scores higher.

    Ties count as one half. Pairs are counted without being materialized, first within narrow score bins and then
    across bins, so no task sorts more than one bin.
    """
    binned_df = _counts_per_score(predictions_df, group_col).withColumn(
        "bin", F.floor(F.col("probability") * SCORE_BINS)
    )
    ties_df = binned_df.withColumn("wins", F.col("leavers") * 0.5 * F.col("active"))
    totals_df = _merge_concordant_pairs(
        _merge_concordant_pairs(ties_df, [group_col, "bin"], "probability"),
        [group_col],
        "bin",
    )
    pair_count = F.col("leavers").cast("double") * F.col("active")
    return totals_df.select(
        group_col, "leavers", "active", F.try_divide("wins", pair_count).alias("auc")
    )


def mark_best_model(auc_df: DataFrame, group_col: str) -> DataFrame:
    """Flag the row with the highest ``auc`` as ``selected``, breaking ties by ascending ``group_col``."""
    best_df = (
        auc_df.filter(F.col("auc").isNotNull())
        .orderBy(F.desc("auc"), group_col)
        .limit(1)
    )
    flagged_df = auc_df.join(
        F.broadcast(best_df.select(group_col, F.lit(True).alias("selected"))),
        group_col,
        "left",
    )
    return flagged_df.fillna({"selected": False})


def classification_report(
    predictions_df: DataFrame, group_col: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, their macro and weighted averages, and accuracy."""
    predicted_label = (F.col("probability") > threshold).cast("int")

    def compute_class_metrics(label: int) -> Column:
        actual = F.col(LABEL) == label
        predicted = predicted_label == label
        tp = F.count_if(actual & predicted)
        support = F.count_if(actual)
        num_predicted = F.count_if(predicted)
        metrics = (
            ratio_or_zero(tp, num_predicted),
            ratio_or_zero(tp, support),
            ratio_or_zero(2 * tp, num_predicted + support),
        )
        return F.struct(
            *(m.alias(name) for m, name in zip(metrics, _METRIC_NAMES)),
            support.alias("support")
        )

    stay, leave = F.col("stay"), F.col("leave")
    total = stay.support + leave.support

    def build_row(name: str, metrics: list[Column], support: Column) -> Column:
        metric_cols = (
            metric.alias(metric_name)
            for metric, metric_name in zip(metrics, _METRIC_NAMES)
        )
        return F.struct(
            F.lit(name).alias("report_line"), *metric_cols, support.alias("support")
        )

    report_rows = F.array(
        build_row("Active", [stay[m] for m in _METRIC_NAMES], stay.support),
        build_row("Terminated", [leave[m] for m in _METRIC_NAMES], leave.support),
        build_row(
            "macro avg", [(stay[m] + leave[m]) / 2 for m in _METRIC_NAMES], total
        ),
        build_row(
            "weighted avg",
            [
                (stay[m] * stay.support + leave[m] * leave.support) / total
                for m in _METRIC_NAMES
            ],
            total,
        ),
    )
    accuracy = (F.count_if(predicted_label == F.col(LABEL)) / F.count("*")).alias(
        "accuracy"
    )
    metrics_df = predictions_df.groupBy(group_col).agg(
        compute_class_metrics(0).alias("stay"),
        compute_class_metrics(1).alias("leave"),
        accuracy,
    )
    return metrics_df.select(group_col, F.inline_outer(report_rows), "accuracy")


def threshold_sweep(predictions_df: DataFrame, group_col: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves, using each distinct score as an inclusive threshold.

    Intended for scores rounded to four decimals, which limits each model's window to about 10,000 rows.
    """
    group_window = Window.partitionBy(group_col)
    cumulative_window = group_window.orderBy(F.desc("probability"))
    true_positives = F.sum("leavers").over(cumulative_window)
    false_positives = F.sum("active").over(cumulative_window)
    return _counts_per_score(predictions_df, group_col).select(
        group_col,
        F.col("probability").alias("threshold"),
        (true_positives + false_positives).alias("flagged"),
        true_positives.alias("flagged_leavers"),
        F.try_divide(true_positives, true_positives + false_positives).alias(
            "precision"
        ),
        F.try_divide(true_positives, F.sum("leavers").over(group_window)).alias(
            "recall"
        ),
        F.try_divide(false_positives, F.sum("active").over(group_window)).alias(
            "false_positive_rate"
        ),
    )


def _counts_per_score(predictions_df: DataFrame, group_col: str) -> DataFrame:
    is_leaver = F.col(LABEL) == 1
    return predictions_df.groupBy(group_col, "probability").agg(
        F.count_if(is_leaver).alias("leavers"), F.count_if(~is_leaver).alias("active")
    )


def _merge_concordant_pairs(
    ranges_df: DataFrame, keys: list[str], order_col: str
) -> DataFrame:
    """Sum concordant pairs over ordered score ranges, also pairing each range's leavers with lower ranges' stayers."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    concordant_pairs = F.col("wins") + F.col("leavers").cast("double") * F.zeroifnull(
        F.sum("active").over(preceding_window)
    )
    totals = (F.sum(name).alias(name) for name in ("leavers", "active", "wins"))
    return ranges_df.withColumn("wins", concordant_pairs).groupBy(*keys).agg(*totals)
