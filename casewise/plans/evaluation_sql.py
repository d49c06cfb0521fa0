"""DuckDB reference queries for the evaluation jobs."""

from casewise.plans.inputs_sql import METRICS, build_query

_LABELED_PREDICTIONS = """
pairs AS (
    SELECT tool_name AS g, confirmed_class AS actual, called_class AS predicted
    FROM triage_calls WHERE confirmed_class IS NOT NULL AND called_class IS NOT NULL
)"""

_SCORED = """
scored AS (
    SELECT tool_name, k::INT AS class_no, class_scores[k + 1] AS score,
        confirmed_class = k AS positive
    FROM triage_calls, range(10) AS classes(k)
    WHERE confirmed_class BETWEEN 0 AND 9 AND len(class_scores) = 10
        AND len(list_filter(class_scores, lambda s: isfinite(s))) = 10
)"""

_PREDICTED_CLASS_COUNTS = ", ".join(
    f"count(*) FILTER (confirmed_class = k AND called_class = {index}) AS called_{index}"
    for index in range(10)
)

CONFUSION_MATRIX = f"""
SELECT tool_name, k::INT AS confirmed_class, {_PREDICTED_CLASS_COUNTS},
    count(*) FILTER (confirmed_class = k AND called_class NOT BETWEEN 0 AND 9) AS called_other
FROM triage_calls, range(10) AS classes(k)
WHERE confirmed_class BETWEEN 0 AND 9 AND called_class IS NOT NULL GROUP BY tool_name, k"""

CLASSIFICATION_METRICS = build_query(
    _LABELED_PREDICTIONS,
    METRICS,
    """
SELECT g AS tool_name, n AS judged_calls, accuracy, weighted_precision, weighted_recall,
    weighted_f1, roc_auc, row_number() OVER (ORDER BY round(weighted_f1, 9) DESC, g) = 1 AS is_best
FROM overall""",
)

PER_CLASS_METRICS = build_query(
    _LABELED_PREDICTIONS,
    METRICS,
    """
SELECT g AS tool_name, k AS class_no, actual_n AS confirmed_calls, predicted_n AS predicted_calls,
    right_n AS right_calls, class_precision, class_recall, class_f1
FROM by_class""",
)

PAIRED_CLASSIFIER_COMPARISON = build_query(
    """
latest AS (
    SELECT visit_id, tool_name, confirmed_class = called_class AS hit FROM triage_calls
    WHERE visit_id IS NOT NULL AND hit IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY visit_id, tool_name ORDER BY called_at DESC NULLS LAST, call_id DESC
    ) = 1
)""",
    """
SELECT a.tool_name AS tool_a, b.tool_name AS tool_b, count(*) AS shared_visits,
    count(*) FILTER (a.hit AND b.hit) AS both_right,
    count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
    count(*) FILTER (b.hit AND NOT a.hit) AS only_b_right,
    (only_a_right - only_b_right) / shared_visits AS accuracy_gap,
    (only_a_right - only_b_right) ** 2 / nullif(only_a_right + only_b_right, 0) AS mcnemar
FROM latest a JOIN latest b ON a.visit_id = b.visit_id AND a.tool_name < b.tool_name
GROUP BY a.tool_name, b.tool_name""",
)

ROC_AUC_ONE_VS_REST = build_query(
    _SCORED,
    """
mid_ranks AS (
    SELECT *, rank() OVER (PARTITION BY tool_name, class_no ORDER BY score)
        + (count(*) OVER (PARTITION BY tool_name, class_no, score) - 1) / 2 AS mid_rank
    FROM scored
),
areas AS (
    SELECT tool_name, class_no, count(*) FILTER (positive) AS positives,
        count(*) FILTER (NOT positive) AS negatives,
        (sum(mid_rank) FILTER (positive) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM mid_ranks GROUP BY tool_name, class_no
)""",
    "SELECT *, avg(auc) OVER (PARTITION BY tool_name) AS macro_auc FROM areas",
)

ROC_CURVE_POINTS = build_query(
    _SCORED,
    """
SELECT tool_name, class_no, row_number() OVER downwards AS point_no, score AS threshold,
    (sum(p) OVER downwards)::BIGINT AS true_positives,
    (sum(n) OVER downwards)::BIGINT AS false_positives,
    true_positives / nullif(sum(p) OVER curve, 0) AS true_positive_rate,
    false_positives / nullif(sum(n) OVER curve, 0) AS false_positive_rate
FROM (
    SELECT tool_name, class_no, score, count(*) FILTER (positive) AS p,
        count(*) FILTER (NOT positive) AS n
    FROM scored GROUP BY ALL
)
WINDOW curve AS (PARTITION BY tool_name, class_no),
    downwards AS (PARTITION BY tool_name, class_no ORDER BY score DESC)""",
)
