"""DuckDB reference queries for the profiling jobs."""

from casewise.plans.inputs_sql import ALL_CLASSES, RECORDS, TOP_TEN_CLASSES, build_query

DATASET_PROFILE = build_query(
    RECORDS,
    TOP_TEN_CLASSES,
    """
SELECT (SELECT count(*) FROM case_records) AS raw_rows,
    (SELECT count(*)::INT FROM symptoms) AS raw_symptoms,
    (SELECT count(*)::INT FROM features) AS used_features,
    (SELECT count(DISTINCT disease) FROM case_records) AS raw_diseases,
    (SELECT count(*) FROM clean) AS clean_rows,
    (SELECT count(DISTINCT disease) FROM clean) AS clean_diseases,
    (SELECT count(*) FROM kept) AS kept_rows,
    (SELECT count(*) FROM classes) AS kept_diseases,
    (SELECT count(*) FROM clean JOIN cells USING (id)) / (SELECT nullif(count(*), 0) FROM clean)
        AS mean_symptoms""",
)

MISSING_VALUE_REPORT = build_query(
    RECORDS,
    """
odd_cells AS (
    FROM all_cells UNION ALL SELECT case_id, 'disease', NULL FROM case_records WHERE disease IS NULL
),
sole AS (
    SELECT any_value(name) AS name FROM odd_cells
    WHERE v IS NULL AND name <> 'regurgitation_1' GROUP BY id HAVING count(*) = 1
)""",
    """
SELECT name AS column_name, count(id) FILTER (v IS NULL) AS null_rows,
    null_rows / (SELECT nullif(count(*), 0) FROM case_records) AS null_share,
    count(id) FILTER (v < 0) AS negative_rows,
    (SELECT count(*) FROM sole WHERE sole.name = names.name) AS sole_cause_rows
FROM (SELECT name FROM symptoms UNION ALL SELECT 'disease') AS names
LEFT JOIN odd_cells USING (name) GROUP BY name""",
)

DISEASE_SYMPTOM_PROFILE = build_query(
    RECORDS,
    ALL_CLASSES,
    """
SELECT disease, name AS symptom_column, n AS disease_rows, count(*) AS present_rows,
    count(*) / n AS prevalence, avg(v) AS mean_severity,
    count(*) / n / (sum(count(*)) OVER (PARTITION BY name) / (SELECT count(*) FROM clean)) AS lift
FROM clean JOIN classes USING (disease) JOIN cells USING (id) JOIN features USING (j)
GROUP BY disease, name, n""",
)
