"""Classification metrics.

Predictions are scanned once and aggregated into confusion counts: ``cases`` per group, ``actual``
and ``predicted`` class. All metrics are derived from that small table. Class labels can be any
integer.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.functions.expressions import (
    constant_array,
    name_at,
    to_aliased_columns,
    sums,
)
from casewise.operators.evaluation.roc import area_under_roc

METRICS = (
    "accuracy",
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
    "roc_auc",
)

# Metrics are rounded to this many decimals when picking the best result, so near-equal values tie.
BEST_DECIMALS = 9


def confusion_counts(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per group, actual class and predicted class, skipping null classes."""
    return (
        df.selectExpr(*by, f"{label_col} AS actual", f"{prediction_col} AS predicted")
        .filter("actual IS NOT NULL AND predicted IS NOT NULL")
        .groupBy(*by, "actual", "predicted")
        .agg(*to_aliased_columns(cases="count(*)"))
    )


def wide_confusion(
    counts_df: DataFrame, class_count: int, prefix: str, by: Sequence[str]
) -> DataFrame:
    """Pivot counts into a confusion matrix per group, with a row per zero-based ``actual`` class.

    The predicted class columns are always ``PREFIX_0``, ``PREFIX_1``, ..., ``PREFIX_other``,
    regardless of which classes appear in the data.
    """
    pivot_values = [f"{prefix}_{suffix}" for suffix in [*range(class_count), "other"]]
    pivot_col = F.coalesce(name_at(pivot_values, "predicted"), F.lit(pivot_values[-1]))
    # Replicate each count across all matrix rows so that classes with no cases still get a row.
    row_index = F.explode(constant_array(range(class_count), "int"))
    return (
        counts_df.filter(F.col("actual").between(0, class_count - 1))
        .select("*", pivot_col.alias("column"), row_index.alias("row"))
        .groupBy(*by, "row")
        .pivot("column", pivot_values)
        .agg(F.sum(F.when(F.col("actual") == F.col("row"), F.col("cases"))))
        .fillna(0, pivot_values)
        .withColumnRenamed("row", "actual")
    )


def class_metrics(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute counts, precision, recall and F1 for each actual or predicted ``class_no``.

    Ratios with a zero denominator default to 0. ``predicted_above_zero`` counts the cases that are
    predicted as the class and have an actual class greater than 0.
    """
    count_cols = (
        "actual_cases",
        "right_cases",
        "predicted_cases",
        "predicted_above_zero",
    )
    stack_sql = f"""stack(2,
        actual, cases, if(actual = predicted, cases, 0), 0L, 0L,
        predicted, 0L, 0L, cases, if(actual > 0, cases, 0)
    ) AS (class_no, {", ".join(count_cols)})"""
    return (
        counts_df.selectExpr(*by, stack_sql)
        .groupBy(*by, "class_no")
        .agg(*sums(*count_cols))
        .selectExpr(
            "*",
            "coalesce(try_divide(right_cases, predicted_cases), 0) AS class_precision",
            "coalesce(try_divide(right_cases, actual_cases), 0) AS class_recall",
            "2 * right_cases / (actual_cases + predicted_cases) AS class_f1",
        )
    )


def accuracy_and_f1(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``cases``, ``right_cases``, ``accuracy`` and ``weighted_f1`` per group."""
    return (
        class_metrics(counts_df, by)
        .groupBy(*by)
        .agg(
            *to_aliased_columns(
                cases="sum(actual_cases)",
                right_cases="sum(right_cases)",
                accuracy="sum(right_cases) / sum(actual_cases)",
                weighted_f1="sum(actual_cases * class_f1) / sum(actual_cases)",
            )
        )
    )


def summary_metrics(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``cases`` and all ``METRICS`` per group, weighting classes by their support.

    ``roc_auc`` uses the predicted class index as the score and treats every class above 0 as
    positive. This matches a binary evaluator given class indices and depends on the label encoding;
    prefer :func:`casewise.operators.evaluation.roc.one_vs_rest_auc` when real scores are available.
    """
    per_class_df = class_metrics(counts_df, by).selectExpr(
        *by,
        "class_no AS score",
        # Bucket 32-bit class labels into at most 65,536 ranges of at most 65,536 classes each.
        "shiftright(class_no, 16) AS range_no",
        "predicted_above_zero AS positives",
        "predicted_cases - predicted_above_zero AS negatives",
        "actual_cases AS cases",
        "right_cases",
        "actual_cases * class_precision AS precision_sum",
        "actual_cases * class_f1 AS f1_sum",
    )
    totals_df = area_under_roc(
        per_class_df, by, ["cases", "right_cases", "precision_sum", "f1_sum"]
    )
    return totals_df.selectExpr(
        *by,
        "cases",
        "right_cases / cases AS accuracy",
        "precision_sum / cases AS weighted_precision",
        "right_cases / cases AS weighted_recall",
        "f1_sum / cases AS weighted_f1",
        "auc AS roc_auc",
    )


def mark_best(
    results_df: DataFrame, name_col: str, metric: str = "weighted_f1"
) -> DataFrame:
    """Add an ``is_best`` flag for the name with the highest metric; ties go to the lowest name."""
    sort_key = F.struct(-F.round(metric, BEST_DECIMALS), name_col)
    best_df = results_df.select(F.min(sort_key)[name_col])
    return results_df.withColumn("is_best", F.col(name_col) == best_df.scalar())
