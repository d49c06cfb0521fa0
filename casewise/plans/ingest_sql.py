"""DuckDB reference queries for the CSV ingestion jobs."""

from casewise.plans.inputs_sql import (
    DECIMAL,
    FIELDS,
    LINES,
    TOP_TEN_CLASSES,
    build_query,
)

CSV_SCHEMA_INFERENCE = build_query(
    FIELDS,
    f"""
header AS (
    SELECT unnest(range(len(fields)))::INT AS field_no, unnest(fields) AS header_name
    FROM (FROM split_lines WHERE line_no = 1 AND csv_text <> '' ORDER BY line_id LIMIT 1)
),
texts AS (
    SELECT field_no, nullif(text, '') AS text, count(*) AS n
    FROM (
        SELECT unnest(range(len(fields))) AS field_no, unnest(fields) AS text
        FROM split_lines WHERE line_no <> 1 AND len(fields) = (SELECT count(*) FROM header)
    )
    GROUP BY ALL
),
types AS (
    SELECT field_no, bool_and(regexp_full_match(text, ' *[+-]?[0-9]+ *')) AS whole,
        CASE WHEN whole AND bool_and(try_cast(trim(text) AS INT) IS NOT NULL) THEN 'int'
            WHEN whole AND bool_and(try_cast(trim(text) AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '{DECIMAL}| *NaN *')) THEN 'double' END AS kind
    FROM texts WHERE text IS NOT NULL GROUP BY field_no
)""",
    """
SELECT field_no, header_name, regexp_replace(header_name, '[^A-Za-z0-9]', '_', 'g') AS column_name,
    coalesce(n, 0) AS empty_cells, coalesce(kind, 'string') AS inferred_type,
    field_no > 0 AND kind IS NOT NULL AS is_numeric_feature
FROM header LEFT JOIN types USING (field_no)
LEFT JOIN (FROM texts WHERE text IS NULL) USING (field_no)""",
)

CSV_INGEST = build_query(
    LINES,
    """
SELECT line_id, file_name, line_no, verdict, if(verdict = 'ok', disease, NULL) AS disease,
    if(verdict = 'ok', count(v)::INT, NULL) AS symptom_count,
    if(verdict = 'ok', coalesce(sum(v), 0), NULL) AS value_sum
FROM judged LEFT JOIN cells ON id = line_id
GROUP BY line_id, file_name, line_no, verdict, judged.disease""",
)

PREPARED_CASES = build_query(
    LINES,
    TOP_TEN_CLASSES,
    """
SELECT id AS line_id, disease, c AS class_index, if(bucket < 80, 'train', 'test') AS split_name,
    coalesce(list(j ORDER BY j) FILTER (j IS NOT NULL), []) AS feature_indices,
    coalesce(list(v ORDER BY j) FILTER (j IS NOT NULL), []) AS feature_values
FROM kept LEFT JOIN cells USING (id) GROUP BY id, disease, c, bucket""",
)
