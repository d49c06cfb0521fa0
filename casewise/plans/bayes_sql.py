"""DuckDB reference queries for the naive Bayes jobs."""

from casewise.plans.inputs_sql import (
    ALL_CLASSES,
    RECORDS,
    TOP_TEN_CLASSES,
    apply_naive_bayes_sql,
    fit_naive_bayes_sql,
    build_query,
    split_bucket_sql,
)

NAIVE_BAYES_PARAMETERS = build_query(
    RECORDS,
    TOP_TEN_CLASSES,
    fit_naive_bayes_sql(),
    """
SELECT c AS class_index, name AS symptom_column, disease, priors.n AS train_rows,
    total::BIGINT AS feature_sum, log_prior, log_likelihood
FROM likelihoods JOIN priors USING (c) JOIN classes USING (c) JOIN features USING (j)""",
)

NAIVE_BAYES_PREDICTIONS = build_query(
    RECORDS,
    TOP_TEN_CLASSES,
    fit_naive_bayes_sql(),
    apply_naive_bayes_sql(),
    """
SELECT id AS case_id, test.c AS class_index, predicted AS predicted_index,
    classes.disease AS predicted_disease, answers.probability AS predicted_probability,
    coalesce(posteriors.probability, 0) AS true_probability
FROM test JOIN answers USING (id) LEFT JOIN posteriors USING (id, c)
JOIN classes ON classes.c = predicted""",
)

NAIVE_BAYES_CALIBRATION = build_query(
    RECORDS,
    TOP_TEN_CLASSES,
    f"""
tested AS (
    SELECT id, c AS actual FROM clean LEFT JOIN classes USING (disease)
    WHERE {split_bucket_sql("id")} >= 80
)""",
    fit_naive_bayes_sql(),
    apply_naive_bayes_sql("tested"),
    """
SELECT least(9, floor(10 * round(probability, 9)))::INT AS band_no, count(actual) AS kept_rows,
    avg(round(probability, 9)) FILTER (actual IS NOT NULL) AS mean_confidence,
    avg((actual = predicted)::DOUBLE) AS accuracy, count(*) - count(actual) AS other_rows
FROM tested JOIN answers USING (id) GROUP BY band_no""",
)

NAIVE_BAYES_CLASS_AUC = build_query(
    RECORDS,
    TOP_TEN_CLASSES,
    fit_naive_bayes_sql(),
    apply_naive_bayes_sql(),
    """
scored AS (
    SELECT c, positive, round(coalesce(probability, 0), 9) AS p
    FROM (SELECT id, classes.c, classes.c = test.c AS positive FROM test, classes)
    LEFT JOIN posteriors USING (id, c)
),
areas AS (
    SELECT c, avg((sign(a.p - b.p) + 1) / 2) AS auc
    FROM scored a JOIN scored b USING (c) WHERE a.positive AND NOT b.positive GROUP BY c
)""",
    """
SELECT c AS class_index, disease,
    (SELECT count(*) FROM test WHERE test.c = classes.c) AS positives,
    (SELECT count(*) FROM test WHERE test.c <> classes.c) AS negatives,
    auc, avg(auc) OVER () AS macro_auc
FROM classes LEFT JOIN areas USING (c)""",
)


def _build_fold_query(setting_no: int, smoothing: float, fold_no: int) -> str:
    return build_query(
        f"fitted AS (FROM kept WHERE bucket % 5 <> {fold_no})",
        f"held AS (FROM kept WHERE bucket % 5 = {fold_no})",
        fit_naive_bayes_sql("fitted", smoothing=smoothing),
        apply_naive_bayes_sql("held"),
        f"""
SELECT {setting_no} AS setting_no, {fold_no} AS fold_no, {smoothing}::DOUBLE AS smoothing,
    count(*) AS test_rows, count(*) FILTER (predicted = c) AS correct_rows
FROM held JOIN answers USING (id) HAVING count(*) > 0""",
    )


_ALL_FOLDS = " UNION ALL ".join(
    f"({_build_fold_query(setting_no, smoothing, fold_no)})"
    for setting_no, smoothing in enumerate((0.1, 1, 10), start=1)
    for fold_no in range(5)
)

NAIVE_BAYES_CROSS_VALIDATION = build_query(
    RECORDS,
    TOP_TEN_CLASSES,
    f"""
folds AS (
    SELECT *, correct_rows / test_rows AS accuracy,
        avg(accuracy) OVER (PARTITION BY setting_no) AS mean_accuracy
    FROM ({_ALL_FOLDS})
)""",
    """
SELECT *, setting_no = (
    SELECT setting_no FROM folds ORDER BY round(mean_accuracy, 9) DESC, setting_no LIMIT 1
) AS is_best
FROM folds""",
)

NAIVE_BAYES_ALL_DISEASES = build_query(
    RECORDS,
    ALL_CLASSES,
    fit_naive_bayes_sql(),
    apply_naive_bayes_sql(),
    """
outcomes AS (SELECT c, predicted FROM test JOIN answers USING (id)),
mistakes AS (
    SELECT outcomes.c, disease AS mistaken_for, count(*) AS n
    FROM outcomes JOIN classes ON classes.c = predicted WHERE predicted <> outcomes.c
    GROUP BY outcomes.c, predicted, disease
    QUALIFY row_number() OVER (PARTITION BY outcomes.c ORDER BY count(*) DESC, predicted) = 1
)""",
    """
SELECT disease, c AS class_index,
    (SELECT count(*) FROM train WHERE train.c = classes.c) AS train_rows,
    (SELECT count(*) FROM test WHERE test.c = classes.c) AS test_rows,
    (SELECT count(*) FROM outcomes o WHERE o.c = classes.c AND predicted = o.c) AS correct_rows,
    (SELECT count(*) FROM outcomes WHERE predicted = classes.c) AS predicted_rows,
    mistaken_for, coalesce(mistakes.n, 0) AS mistaken_rows
FROM classes LEFT JOIN mistakes USING (c) WHERE EXISTS (FROM train)""",
)
