"""DuckDB reference queries for the naive Bayes job."""

from casewise.plans.inputs_sql import (
    CLASS_REPORT,
    LINES,
    METRICS,
    TOP_TEN_CLASSES,
    apply_naive_bayes_sql,
    fit_naive_bayes_sql,
    build_query,
)

NAIVE_BAYES_REPORT = build_query(
    LINES,
    TOP_TEN_CLASSES,
    fit_naive_bayes_sql(),
    apply_naive_bayes_sql(),
    CLASS_REPORT,
    "pairs AS (SELECT 0 AS g, c AS actual, predicted FROM test JOIN answers USING (id))",
    METRICS,
    """
SELECT report.*, accuracy, weighted_precision, weighted_recall, weighted_f1, roc_auc
FROM report LEFT JOIN overall ON true WHERE EXISTS (FROM train)""",
)

NAIVE_BAYES_CONFUSION = f"""
SELECT 'naive_bayes' AS model_name, class_index, disease, test_rows,
    {", ".join(f"predicted[{index + 1}] AS predicted_{index}" for index in range(10))}
FROM ({NAIVE_BAYES_REPORT})"""
