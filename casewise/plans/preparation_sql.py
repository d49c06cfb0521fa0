"""DuckDB reference queries for the preparation jobs."""

from casewise.plans.inputs_sql import (
    RECORDS,
    TOP_TEN_CLASSES,
    build_query,
    split_bucket_sql,
)

ASSEMBLE_FEATURE_VECTORS = build_query(
    RECORDS,
    """
SELECT case_id, disease, (SELECT count(*)::INT FROM features) AS vector_size,
    coalesce(list(j ORDER BY j) FILTER (j IS NOT NULL), []) AS feature_indices,
    coalesce(list(v::DOUBLE ORDER BY j) FILTER (j IS NOT NULL), []) AS feature_values
FROM case_records LEFT JOIN cells ON id = case_id
WHERE disease IS NOT NULL GROUP BY case_id, disease HAVING count(j) = count(v)""",
)

SYMPTOMS_LONG_FORM = build_query(
    RECORDS,
    """
SELECT id AS case_id, name AS symptom_column, v AS symptom_value
FROM cells JOIN features USING (j)""",
)

FILL_MISSING_SYMPTOMS = build_query(
    RECORDS,
    """
SELECT case_id, disease,
    coalesce(list(name ORDER BY j) FILTER (j IS NOT NULL AND v IS NULL), []) AS filled_columns,
    (count(*) FILTER (v > 0))::INT AS symptom_count, coalesce(sum(v), 0)::BIGINT AS value_sum
FROM case_records LEFT JOIN (cells JOIN features USING (j)) ON id = case_id
GROUP BY case_id, disease""",
)

LABEL_INDEX = """
SELECT disease, (row_number() OVER by_count - 1)::INT AS class_index, case_count,
    case_count / sum(case_count) OVER () AS case_share,
    sum(case_count) OVER by_count / sum(case_count) OVER () AS cumulative_share
FROM (SELECT disease, count(*) AS case_count FROM case_records GROUP BY disease)
WHERE disease IS NOT NULL
WINDOW by_count AS (ORDER BY case_count DESC, disease)"""

LABEL_INDEX_APPLY = f"""
SELECT visit_id, disease,
    CASE WHEN disease IS NULL THEN 'missing' WHEN class_index IS NULL THEN 'unseen' ELSE 'known' END
        AS label_status,
    class_index
FROM visits LEFT JOIN ({LABEL_INDEX}) USING (disease)"""

TRIM_TO_TOP_CLASSES = build_query(
    RECORDS,
    TOP_TEN_CLASSES,
    """
SELECT id AS case_id, disease, c AS class_index, n AS class_rows
FROM clean JOIN classes USING (disease)""",
)

KEYED_SPLIT = f"""
SELECT case_id, disease, ({split_bucket_sql("case_id")})::INT AS split_bucket,
    if(split_bucket < 80, 'train', 'test') AS split_name
FROM case_records"""
