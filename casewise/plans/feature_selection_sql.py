"""DuckDB reference queries for the feature selection jobs."""

from casewise.plans.inputs_sql import (
    RECORDS,
    TOP_TEN_CLASSES,
    apply_naive_bayes_sql,
    fit_naive_bayes_sql,
    build_query,
)


def _value_counts_cte(table_name: str) -> str:
    return f"""
value_counts AS (
    SELECT j, coalesce(v, 0) AS v, c, count(*) AS n
    FROM (SELECT id, c, j FROM {table_name}, features) LEFT JOIN cells USING (id, j) GROUP BY ALL
)"""


_CHI_SQUARE = """
expectations AS (
    SELECT j, v, c, by_value.n * by_class.n / by_feature.n AS expected
    FROM (SELECT j, v, sum(n) AS n FROM value_counts GROUP BY ALL) AS by_value
    JOIN (SELECT j, c, sum(n) AS n FROM value_counts GROUP BY ALL) AS by_class USING (j)
    JOIN (SELECT j, sum(n) AS n FROM value_counts GROUP BY ALL) AS by_feature USING (j)
),
ranked AS (
    SELECT *, (row_number() OVER (ORDER BY round(chi_square, 6) DESC, j))::INT AS feature_rank
    FROM (
        SELECT j, ((count(DISTINCT v) - 1) * (count(DISTINCT c) - 1))::INT AS freedom,
            if(freedom = 0, 0, sum((coalesce(n, 0) - expected) ** 2 / expected)) AS chi_square
        FROM expectations LEFT JOIN value_counts USING (j, v, c) GROUP BY j
    )
)"""

CHI_SQUARE_SELECTION = build_query(
    RECORDS,
    TOP_TEN_CLASSES,
    _value_counts_cte("kept"),
    _CHI_SQUARE,
    """
SELECT name AS symptom_column, chi_square, freedom AS degrees_of_freedom, feature_rank,
    feature_rank <= 50 AS is_selected
FROM ranked JOIN features USING (j)""",
)


def _build_subset_query(size: int) -> str:
    return build_query(
        f"chosen AS (SELECT j FROM ranked WHERE feature_rank <= {size})",
        fit_naive_bayes_sql(features="chosen"),
        apply_naive_bayes_sql(),
        """
SELECT (SELECT count(*)::INT FROM chosen) AS feature_count, count(*) AS test_rows,
    count(*) FILTER (predicted = c) AS correct_rows, correct_rows / test_rows AS accuracy
FROM test JOIN answers USING (id) HAVING count(*) > 0""",
    )


SELECTED_FEATURES_NAIVE_BAYES = build_query(
    RECORDS,
    TOP_TEN_CLASSES,
    _value_counts_cte("train"),
    _CHI_SQUARE,
    " UNION ".join(f"({_build_subset_query(size)})" for size in (10, 25, 50, 100, 376)),
)

GINI_SPLIT_GAINS = build_query(
    RECORDS,
    TOP_TEN_CLASSES,
    _value_counts_cte("kept"),
    """
sides AS (
    SELECT j, present, sum(n)::BIGINT AS size, 1 - sum(n * n) / sum(n) ** 2 AS impurity
    FROM (SELECT j, v > 0.5 AS present, c, sum(n) AS n FROM value_counts GROUP BY ALL)
    GROUP BY j, present
)""",
    """
SELECT name AS symptom_column, sum(if(present, 0, size))::BIGINT AS absent_rows,
    sum(if(present, size, 0))::BIGINT AS present_rows,
    sum(size * impurity) / sum(size) AS split_impurity,
    if(count(*) = 1, 0, (SELECT 1 - sum(n * n) / sum(n) ** 2 FROM classes) - split_impurity) AS gain
FROM sides JOIN features USING (j) GROUP BY name""",
)

REDUNDANT_SYMPTOM_COLUMNS = build_query(
    RECORDS,
    """
measured AS (
    SELECT case_id AS id FROM case_records
    WHERE case_id NOT IN (SELECT id FROM all_cells WHERE v IS NULL OR v < 0)
),
whole_columns AS (
    SELECT name, place, list(v ORDER BY id) AS content, min(v) = max(v) AS is_constant,
        var_samp(v) AS variance
    FROM (
        SELECT id, name, place, coalesce(v, 0) AS v
        FROM (FROM measured, symptoms) LEFT JOIN all_cells USING (id, name)
    )
    GROUP BY name, place
),
originals AS (
    SELECT *, arg_min(name, place) OVER (PARTITION BY content) AS original FROM whole_columns
)""",
    """
SELECT name AS symptom_column, if(is_constant, 0, variance) AS sample_variance,
    CASE WHEN is_constant THEN 'constant' WHEN original <> name THEN 'copy' ELSE 'keep' END
        AS verdict,
    if(verdict = 'copy', original, NULL) AS copy_of
FROM originals""",
)

SYMPTOM_CORRELATIONS = build_query(
    RECORDS,
    """
used AS (SELECT id, j, v::HUGEINT AS v FROM cells JOIN clean USING (id)),
varying AS (
    SELECT j, name, sum(v) AS total, n, n * sum(v * v) - sum(v) * sum(v) AS spread
    FROM used JOIN features USING (j), (SELECT count(*) AS n FROM clean) GROUP BY j, name, n
),
together AS (
    SELECT a.j AS ja, b.j AS jb, count(*) AS cases, sum(a.v * b.v) AS product
    FROM used a JOIN used b USING (id) GROUP BY ALL
)""",
    """
SELECT a.name AS symptom_a, b.name AS symptom_b, coalesce(cases, 0) AS both_present,
    (a.n * coalesce(product, 0) - a.total * b.total) / sqrt(a.spread) / sqrt(b.spread)
        AS correlation
FROM varying a JOIN varying b ON a.j < b.j LEFT JOIN together ON ja = a.j AND jb = b.j
WHERE a.spread > 0 AND b.spread > 0""",
)
