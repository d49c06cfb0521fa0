"""Jobs that evaluate classifiers from their logged predictions in ``triage_calls``."""

from pyspark.sql import DataFrame, SparkSession

from casewise.functions.expressions import to_aliased_columns
from casewise.operators.evaluation import metrics, roc
from casewise.operators.evaluation.uncertainty import (
    bootstrap_intervals,
    paired_comparison,
)
from casewise.sources.tables import read_table
from casewise.storage import materialize, resolve_output_folder

# The tools encode diseases as classes 0 to 9 and log one score per class.
TOOL_CLASSES = 10
BY_TOOL = ["tool_name"]


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fixed-shape confusion matrix of actual versus predicted classes for each tool."""
    matrix_df = metrics.wide_confusion(
        _compute_confusion_counts(spark, data_dir), TOOL_CLASSES, "called", BY_TOOL
    )
    return matrix_df.withColumnRenamed("actual", "confirmed_class")


def classification_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute five overall metrics per tool and flag the best by weighted F1. Writes ``metrics``."""
    metrics_df = materialize(
        metrics.summary_metrics(_compute_confusion_counts(spark, data_dir), BY_TOOL)
    )
    report_df = metrics.mark_best(metrics_df, "tool_name").withColumnRenamed(
        "cases", "judged_calls"
    )
    return (resolve_output_folder(spark, output_dir) / "metrics").write(report_df)


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 by tool and class, since averages can mask weak classes."""
    return metrics.class_metrics(
        _compute_confusion_counts(spark, data_dir), BY_TOOL
    ).selectExpr(
        "tool_name",
        "class_no",
        "actual_cases AS confirmed_calls",
        "predicted_cases AS predicted_calls",
        "right_cases AS right_calls",
        "class_precision",
        "class_recall",
        "class_f1",
    )


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reproducible 95% confidence intervals for each tool's accuracy and weighted F1."""
    intervals_df = bootstrap_intervals(
        _compute_confusion_counts(spark, data_dir), BY_TOOL
    )
    return intervals_df.withColumnRenamed("cases", "judged_calls")


def paired_classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of tools on shared visits, using each tool's latest labeled prediction."""
    call_struct = (
        "struct(called_at, call_id, confirmed_class = called_class AS is_right)"
    )
    latest_outcomes_df = (
        read_table(spark, data_dir, "triage_calls")
        .filter(
            "visit_id IS NOT NULL AND confirmed_class IS NOT NULL AND called_class IS NOT NULL"
        )
        .groupBy("visit_id", "tool_name")
        .agg(*to_aliased_columns(is_right=f"max({call_struct}).is_right"))
    )
    return paired_comparison(
        latest_outcomes_df, "visit_id", "tool_name"
    ).withColumnsRenamed({"a": "tool_a", "b": "tool_b", "shared": "shared_visits"})


def roc_auc_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tool's exact per-class ROC-AUC and its macro average."""
    auc_df = roc.one_vs_rest_auc(_compute_score_counts(spark, data_dir), BY_TOOL)
    return auc_df.selectExpr("*", "avg(auc) OVER (PARTITION BY tool_name) AS macro_auc")


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ROC curve per tool and class, for choosing an operating threshold."""
    return roc.curve_points(_compute_score_counts(spark, data_dir), BY_TOOL)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC per tool and class to within 0.003, for logs too large to sort."""
    calls_df = _read_scored_calls(spark, data_dir)
    return roc.estimated_auc(calls_df, "confirmed_class", "class_scores", BY_TOOL)


def _compute_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    calls_df = read_table(spark, data_dir, "triage_calls")
    return metrics.confusion_counts(
        calls_df, "confirmed_class", "called_class", BY_TOOL
    )


def _read_scored_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read calls with a confirmed class in the valid range and a finite score for every class."""
    return read_table(spark, data_dir, "triage_calls").filter(
        f"""confirmed_class BETWEEN 0 AND {TOOL_CLASSES - 1}
        AND array_size(class_scores) = {TOOL_CLASSES}
        AND forall(class_scores, score -> abs(score) < double('inf'))"""
    )


def _compute_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    calls_df = _read_scored_calls(spark, data_dir)
    return roc.score_counts(calls_df, "confirmed_class", "class_scores", BY_TOOL)
