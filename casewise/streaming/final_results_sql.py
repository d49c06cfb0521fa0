"""DuckDB reference queries for the streaming jobs' results after all input is processed."""

from casewise.plans.inputs_sql import (
    ALL_CLASSES,
    LINES,
    METRICS,
    RECORDS,
    REPORTED,
    TOP_TEN_CLASSES,
    apply_naive_bayes_sql,
    fit_naive_bayes_sql,
    build_query,
)

FILE_LINE_COUNTS = build_query(
    LINES,
    """
SELECT file_name, count(*) AS data_lines, count(*) FILTER (verdict = 'ok') AS accepted_lines,
    count(*) FILTER (verdict <> 'ok') AS rejected_lines,
    coalesce(sum(n) FILTER (verdict = 'ok'), 0)::BIGINT AS present_symptoms
FROM judged LEFT JOIN (SELECT id, count(*) AS n FROM cells GROUP BY id) ON id = line_id
GROUP BY file_name""",
)

_INCOMING_CELLS = build_query(
    LINES,
    "SELECT line_id AS id, j, v FROM judged LEFT JOIN cells ON id = line_id WHERE has_features",
)

CASE_PREDICTIONS = build_query(
    f"arriving_cells AS ({_INCOMING_CELLS})",
    "arriving AS (SELECT DISTINCT id FROM arriving_cells)",
    RECORDS,
    TOP_TEN_CLASSES,
    fit_naive_bayes_sql("kept"),
    apply_naive_bayes_sql("arriving", "arriving_cells"),
    """
SELECT id AS line_id, disease AS predicted_disease, probability
FROM answers JOIN classes ON c = predicted""",
)

VISIT_PREDICTIONS = build_query(
    RECORDS,
    REPORTED,
    TOP_TEN_CLASSES,
    """
seen AS (
    SELECT visit_id AS id, max(reported_at)::DATE AS last_report_day
    FROM symptom_reports WHERE visit_id <> 0 GROUP BY visit_id
)""",
    fit_naive_bayes_sql("kept"),
    apply_naive_bayes_sql("seen", "reported"),
    """
SELECT id AS visit_id,
    (SELECT count(*)::INT FROM reported WHERE reported.id = seen.id) AS symptom_count,
    last_report_day, disease AS predicted_disease, probability
FROM seen JOIN answers USING (id) JOIN classes ON c = predicted""",
)

MODEL_PARAMETERS = build_query(
    RECORDS,
    ALL_CLASSES,
    fit_naive_bayes_sql("kept"),
    """
SELECT disease, name AS symptom_column, priors.n AS class_rows, total::BIGINT AS feature_sum,
    log_prior, log_likelihood
FROM likelihoods JOIN priors USING (c) JOIN classes USING (c) JOIN features USING (j)
WHERE total > 0""",
)

DAILY_METRICS = build_query(
    """
pairs AS (
    SELECT {'tool': tool_name, 'day': called_at::DATE} AS g, confirmed_class AS actual,
        called_class AS predicted
    FROM triage_calls
    WHERE confirmed_class IS NOT NULL AND called_class IS NOT NULL AND called_at IS NOT NULL
)""",
    METRICS,
    """
SELECT g.tool AS tool_name, g.day AS call_day, n AS judged_calls, right_n AS right_calls, accuracy,
    weighted_f1
FROM overall""",
)
