"""DuckDB reference queries for the visit jobs."""

from casewise.plans.inputs_sql import (
    ALL_CLASSES,
    CLASS_REPORT,
    RECORDS,
    REPORTED,
    TERM,
    TOP_TEN_CLASSES,
    apply_naive_bayes_sql,
    fit_naive_bayes_sql,
    build_query,
)

_CATALOG_FEATURES = """
features AS (
    SELECT symptom_column AS name,
        row_number() OVER (ORDER BY min(column_no), symptom_column) - 1 AS j
    FROM symptom_catalog WHERE symptom_column <> 'regurgitation_1' GROUP BY symptom_column
)"""

SYMPTOM_VOCABULARY = f"""
SELECT term, (row_number() OVER (ORDER BY visit_count DESC, term) - 1)::INT AS term_index,
    visit_count
FROM (
    SELECT {TERM} AS term, count(DISTINCT visit_id) AS visit_count
    FROM symptom_reports WHERE visit_id <> 0 AND term <> '' GROUP BY term
)
ORDER BY term_index LIMIT 376"""

ENCODE_SYMPTOM_REPORTS = build_query(
    _CATALOG_FEATURES,
    REPORTED,
    f"""
present AS (
    SELECT id AS visit_id, list(name ORDER BY j) AS names
    FROM reported JOIN features USING (j) GROUP BY id
),
unmatched AS (
    SELECT visit_id, count(DISTINCT report_id) AS n FROM symptom_reports
    ANTI JOIN symptom_catalog ON header_name = {TERM} AND symptom_column <> 'regurgitation_1'
    GROUP BY visit_id
)""",
    """
SELECT visit_id, disease, coalesce(names, []) AS present_symptoms,
    coalesce(n, 0) AS unmatched_reports
FROM visits LEFT JOIN present USING (visit_id) LEFT JOIN unmatched USING (visit_id)""",
)

TRAIN_FROM_REPORTS = build_query(
    _CATALOG_FEATURES,
    REPORTED,
    "cells AS (FROM reported)",
    "clean AS (SELECT visit_id AS id, disease FROM visits WHERE disease IS NOT NULL)",
    TOP_TEN_CLASSES,
    fit_naive_bayes_sql(),
    apply_naive_bayes_sql(),
    CLASS_REPORT,
    "SELECT * FROM report",
)

VALIDATE_ON_VISITS = build_query(
    RECORDS,
    REPORTED,
    TOP_TEN_CLASSES,
    "confirmed AS (SELECT visit_id AS id, * FROM visits JOIN classes USING (disease))",
    fit_naive_bayes_sql("kept"),
    apply_naive_bayes_sql("confirmed", "reported"),
    """
SELECT clinic, date_trunc('month', arrived_at)::DATE AS visit_month, count(*) AS visit_count,
    count(*) FILTER (predicted = c) AS correct_visits, correct_visits / visit_count AS accuracy
FROM confirmed JOIN answers USING (id) GROUP BY clinic, visit_month""",
)

SCORE_NEW_VISITS = build_query(
    RECORDS,
    REPORTED,
    ALL_CLASSES,
    "undiagnosed AS (SELECT visit_id AS id FROM visits WHERE disease IS NULL)",
    fit_naive_bayes_sql("kept"),
    apply_naive_bayes_sql("undiagnosed", "reported"),
    """
SELECT id AS visit_id,
    (row_number() OVER (PARTITION BY id ORDER BY round(score, 8) DESC, disease))::INT AS place_no,
    disease AS predicted_disease, probability
FROM posteriors JOIN classes USING (c) QUALIFY place_no <= 3""",
)
