"""One-vs-rest ROC curves and AUC.

AUC is the probability that a positive scores higher than a negative, with ties counting as half.
Rows are pre-aggregated by distinct score so that tied scores cause no skew, and the sorted scores
are processed in range partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from casewise.functions.expressions import to_aliased_columns, sums
from casewise.operators.running_totals import (
    running_sum_sql,
    with_running_totals,
    with_range_ids,
)

# The AUC estimate summarises the positive and the negative scores with QUANTILES values each, at a
# relative rank error of 1 / SKETCH_ACCURACY. Each of the two sketches contributes an AUC error of
# at most 1 / (2 * QUANTILES) + 1 / SKETCH_ACCURACY.
QUANTILES = 500
SKETCH_ACCURACY = 2000


def score_counts(
    df: DataFrame, label_col: str, scores_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group, ``class_no`` and distinct ``score``.

    Element k of the ``scores_col`` array is the score for class k. A row is a positive for the
    class in ``label_col``.
    """
    return (
        _class_scores(df, label_col, scores_col, by)
        .groupBy(*by, "class_no", "score")
        .agg(
            *to_aliased_columns(
                positives="count_if(is_positive)", negatives="count_if(NOT is_positive)"
            )
        )
    )


def area_under_roc(
    counts_df: DataFrame, by: Sequence[str], extra_sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and ``auc`` (null if either count is 0) per group.

    ``counts_df`` must have one row per group and ``score``, and a ``range_no`` that is
    non-decreasing in the score. Concordant pairs (``wins``) are counted within each range first,
    then across ranges.
    """
    range_keys = [*by, "range_no"]
    sum_exprs = sums("positives", "negatives", "wins", *extra_sum_cols)
    running_negatives = running_sum_sql("negatives", range_keys, ["score"])
    preceding_negatives = (
        f"double({running_sum_sql('negatives', by, ['range_no'])} - negatives)"
    )
    return (
        counts_df.selectExpr(
            "*", f"positives * ({running_negatives} - negatives / 2) AS wins"
        )
        .groupBy(*range_keys)
        .agg(*sum_exprs)
        .selectExpr(
            "* EXCEPT (wins)", f"wins + positives * {preceding_negatives} AS wins"
        )
        .groupBy(*by)
        .agg(*sum_exprs)
        .selectExpr(
            "* EXCEPT (wins)", "try_divide(wins, double(positives) * negatives) AS auc"
        )
    )


def one_vs_rest_auc(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact AUC per class from the output of :func:`score_counts`."""
    curve_keys = [*by, "class_no"]
    return area_under_roc(with_range_ids(counts_df, [*curve_keys, "score"]), curve_keys)


def curve_points(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return a ROC point per distinct score in :func:`score_counts`, numbered from the highest."""
    curve_keys = [*by, "class_no"]
    sum_exprs = {"points": "1", "positives": "positives", "negatives": "negatives"}
    return with_running_totals(
        counts_df, ["-score"], sum_exprs, by=curve_keys
    ).selectExpr(
        *curve_keys,
        "running_points AS point_no",
        "score AS threshold",
        "running_positives AS true_positives",
        "running_negatives AS false_positives",
        "try_divide(running_positives, total_positives) AS true_positive_rate",
        "try_divide(running_negatives, total_negatives) AS false_positive_rate",
    )


def estimated_auc(
    df: DataFrame, label_col: str, scores_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact counts and ``auc_estimate`` per class in one pass, shuffling only sketches.

    Positives and negatives each get a quantile sketch. Sketches bound the rank error, so the AUC
    error bound of 0.003 holds regardless of score scale, ties, clustering or class imbalance.
    """
    curve_keys = [*by, "class_no"]
    probabilities = ", ".join(f"{(i + 0.5) / QUANTILES}D" for i in range(QUANTILES))
    quantiles_sql = (
        f"percentile_approx(score, array({probabilities}), {SKETCH_ACCURACY})"
    )
    quantiles_df = (
        _class_scores(df, label_col, scores_col, by)
        .groupBy(*curve_keys)
        .agg(
            *to_aliased_columns(
                positive_rows="count_if(is_positive)",
                negative_rows="count_if(NOT is_positive)",
                positive_scores=f"{quantiles_sql} FILTER (WHERE is_positive)",
                negative_scores=f"{quantiles_sql} FILTER (WHERE NOT is_positive)",
            )
        )
    )
    group_keys = [*curve_keys, "positive_rows", "negative_rows"]
    stack_sql = (
        "stack(2, true, positive_scores, false, negative_scores) AS (is_positive, side)"
    )
    counts_df = (
        quantiles_df.selectExpr(*group_keys, stack_sql)
        .selectExpr(*group_keys, "is_positive", "explode(side) AS score")
        .groupBy(*group_keys, "score")
        .agg(
            *to_aliased_columns(
                positives="count_if(is_positive)", negatives="count_if(NOT is_positive)"
            )
        )
    )
    return area_under_roc(
        counts_df.selectExpr("*", "0 AS range_no"), group_keys
    ).selectExpr(
        *curve_keys,
        "positive_rows AS positives",
        "negative_rows AS negatives",
        "auc AS auc_estimate",
    )


def _class_scores(
    df: DataFrame, label_col: str, scores_col: str, by: Sequence[str]
) -> DataFrame:
    exploded_df = df.selectExpr(
        *by, label_col, f"posexplode({scores_col}) AS (class_no, score)"
    )
    return exploded_df.selectExpr(
        *by, "class_no", "score", f"{label_col} = class_no AS is_positive"
    )
