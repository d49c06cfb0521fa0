"""Common table expressions (CTEs) used to build the DuckDB reference queries for the jobs.

The queries favour clarity over performance and are meant for small test tables only. Each source
defines ``features(j, name)``, ``clean(id, disease)`` and ``cells(id, j, v)``, which holds the
non-zero values; downstream CTEs depend on those names.
"""


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by a final ``SELECT``."""
    return "WITH " + ",".join(parts[:-1]) + parts[-1]


def split_bucket_sql(key: str) -> str:
    return f"('0x' || left(md5('1234:' || {key}), 8))::BIGINT % 100"


TERM = "lower(trim(symptom_text, ' '))"

RECORDS = """
symptoms AS (
    SELECT column_name AS name, row_number() OVER () AS place
    FROM (DESCRIBE case_records) WHERE column_name NOT IN ('case_id', 'disease')
),
features AS (
    SELECT name, (row_number() OVER (ORDER BY place) - 1)::INT AS j
    FROM symptoms WHERE name <> 'regurgitation_1'
),
all_cells AS (
    SELECT case_id AS id, name, v
    FROM case_records UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(* EXCLUDE (case_id, disease))))
    WHERE v IS DISTINCT FROM 0
),
cells AS (SELECT id, j, v FROM all_cells JOIN features USING (name)),
clean AS (
    SELECT case_id AS id, disease FROM case_records
    WHERE disease IS NOT NULL AND case_id NOT IN (SELECT id FROM cells WHERE v IS NULL OR v < 0)
)"""

DECIMAL = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"

FIELDS = """
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || csv_text, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
    ) AS fields
    FROM case_lines
)"""

LINES = f"""{FIELDS},
features AS (SELECT range::INT AS j FROM range(376)),
line_cells AS (
    SELECT id, j, text, CASE WHEN regexp_full_match(text, '{DECIMAL}')
        THEN try_cast(trim(text) AS DOUBLE) END AS v
    FROM (
        SELECT line_id AS id, unnest(range(376))::INT AS j,
            unnest(fields[2:257] || fields[259:378]) AS text
        FROM split_lines WHERE line_no <> 1 AND len(fields) = 378
    )
    WHERE text <> '0'
),
faults AS (
    SELECT id, bool_or(text = '') AS has_empty FROM line_cells
    WHERE v IS NULL OR v < 0 OR NOT isfinite(v) GROUP BY id
),
judged AS (
    SELECT line_id, file_name, line_no, fields[1] AS disease,
        len(fields) = 378 AND faults.id IS NULL AS has_features,
        CASE WHEN len(fields) IS DISTINCT FROM 378 THEN 'malformed'
            WHEN fields[1] = '' THEN 'no_disease'
            WHEN has_empty THEN 'missing_value'
            WHEN NOT has_empty THEN 'bad_value'
            ELSE 'ok' END AS verdict
    FROM split_lines LEFT JOIN faults ON faults.id = line_id WHERE line_no <> 1
),
cells AS (SELECT id, j, v FROM line_cells WHERE v > 0),
clean AS (SELECT line_id AS id, disease FROM judged WHERE verdict = 'ok')"""

REPORTED = f"""
reported AS (
    SELECT DISTINCT visit_id AS id, j, 1 AS v
    FROM symptom_reports
    JOIN symptom_catalog ON header_name = {TERM}
    JOIN features ON name = symptom_column
)"""

_CLASSES = f"""
classes AS (
    SELECT disease, n, (row_number() OVER (ORDER BY n DESC, disease) - 1)::INT AS c
    FROM (SELECT disease, count(*) AS n FROM clean GROUP BY disease) ORDER BY c {{limit}}
),
kept AS (
    SELECT id, disease, c, {split_bucket_sql("id")} AS bucket FROM clean JOIN classes USING (disease)
),
train AS (FROM kept WHERE bucket < 80),
test AS (FROM kept WHERE bucket >= 80)"""

TOP_TEN_CLASSES = _CLASSES.format(limit="LIMIT 10")
ALL_CLASSES = _CLASSES.format(limit="")


def fit_naive_bayes_sql(
    train_table: str = "train", features: str = "features", smoothing: float = 1
) -> str:
    """Build the CTEs ``priors(c, n, log_prior)`` and ``likelihoods(c, j, total, log_likelihood)``."""
    return f"""
priors AS (
    SELECT c, n, ln((n + {smoothing}::DOUBLE) / sum(n + {smoothing}::DOUBLE) OVER ()) AS log_prior
    FROM (SELECT c, count(*) AS n FROM {train_table} GROUP BY c)
),
likelihoods AS (
    SELECT c, j, total, ln((total + {smoothing}::DOUBLE)
        / sum(total + {smoothing}::DOUBLE) OVER (PARTITION BY c)) AS log_likelihood
    FROM (
        SELECT c, j, coalesce(s, 0) AS total
        FROM (SELECT c, j FROM priors, {features})
        LEFT JOIN (SELECT c, j, sum(v) AS s FROM {train_table} JOIN cells USING (id) GROUP BY c, j)
        USING (c, j)
    )
)"""


def apply_naive_bayes_sql(input_table: str = "test", cells_table: str = "cells") -> str:
    """Build the naive Bayes scoring CTEs.

    Defines ``posteriors(id, c, score, probability)`` and ``answers(id, predicted, probability)``.
    """
    return f"""
scores AS (
    SELECT id, c, log_prior + coalesce(evidence, 0) AS score,
        score - max(score) OVER (PARTITION BY id) AS gap
    FROM (SELECT id, priors.c, log_prior FROM {input_table}, priors)
    LEFT JOIN (
        SELECT id, c, sum(v * log_likelihood) AS evidence
        FROM {cells_table} JOIN likelihoods USING (j) WHERE id IN (SELECT id FROM {input_table}) GROUP BY id, c
    ) USING (id, c)
),
posteriors AS (
    SELECT *, exp(gap) / sum(exp(gap)) OVER (PARTITION BY id) AS probability FROM scores
),
answers AS (
    SELECT id, min(c) AS predicted, arg_min(probability, c) AS probability
    FROM posteriors WHERE gap >= -1e-9 GROUP BY id
)"""


CLASS_REPORT = """
report AS (
    SELECT c AS class_index, disease,
        (SELECT count(*) FROM train WHERE train.c = classes.c) AS train_rows,
        (SELECT count(*) FROM test WHERE test.c = classes.c) AS test_rows,
        list((
            SELECT count(*) FROM test JOIN answers USING (id)
            WHERE test.c = classes.c AND answers.predicted = k
        ) ORDER BY k) AS predicted
    FROM classes, range(10) AS columns(k) GROUP BY c, disease
)"""

# Computes ``by_class`` and ``overall`` metrics per group ``g`` from ``pairs(g, actual, predicted)``.
METRICS = """
confusion AS (SELECT g, actual, predicted, count(*) AS n FROM pairs GROUP BY ALL),
by_class AS (
    SELECT g, k,
        sum(if(actual = k, n, 0))::BIGINT AS actual_n,
        sum(if(predicted = k, n, 0))::BIGINT AS predicted_n,
        sum(if(actual = k AND predicted = k, n, 0))::BIGINT AS right_n,
        if(predicted_n = 0, 0, right_n / predicted_n) AS class_precision,
        if(actual_n = 0, 0, right_n / actual_n) AS class_recall,
        2 * right_n / (actual_n + predicted_n) AS class_f1
    FROM (SELECT DISTINCT g, unnest([actual, predicted]) AS k FROM confusion)
    JOIN confusion USING (g) GROUP BY g, k
),
index_auc AS (
    SELECT g,
        sum(p.n * q.n * (sign(p.predicted::BIGINT - q.predicted) + 1) / 2) / sum(p.n * q.n) AS auc
    FROM confusion p JOIN confusion q USING (g) WHERE p.actual > 0 AND q.actual <= 0 GROUP BY g
),
overall AS (
    SELECT g, sum(actual_n)::BIGINT AS n, sum(right_n)::BIGINT AS right_n,
        sum(by_class.right_n) / sum(actual_n) AS accuracy,
        sum(actual_n * class_precision) / sum(actual_n) AS weighted_precision,
        sum(actual_n * class_recall) / sum(actual_n) AS weighted_recall,
        sum(actual_n * class_f1) / sum(actual_n) AS weighted_f1,
        any_value(auc) AS roc_auc
    FROM by_class LEFT JOIN index_auc USING (g) GROUP BY g
)"""
