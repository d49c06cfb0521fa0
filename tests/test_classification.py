"""Test the classification jobs end to end, from CSV lines to metrics."""

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from casewise.operators.evaluation.metrics import (
    METRICS,
    confusion_counts,
    summary_metrics,
)
from casewise.plans import classification, classification_sql
from casewise.recipe import Recipe
from tests.brute_force import (
    best_gini_gain,
    load_dense_lines,
    gini_gain,
    min_logistic_objective,
)
from tests.comparison import assert_matches_sql, assert_same_rows

JOBS = {
    "decision_tree": classification.decision_tree_job,
    "logistic_regression": classification.logistic_regression_job,
    "naive_bayes": classification.naive_bayes_job,
}


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("outputs")


@pytest.fixture(scope="module")
def reports(spark, odd, outputs):
    return {
        name: sorted(job(spark, odd, outputs / name).collect())
        for name, job in JOBS.items()
    }


def get_metric_values(row):
    return [row[name] for name in METRICS]


def expected_confusion_rows(reports, name):
    return [(name, *row[:2], row.test_rows, *row.predicted) for row in reports[name]]


@pytest.mark.parametrize("name", JOBS)
def test_train_and_test_splits_cover_all_retained_lines(reports, odd, name):
    lines = load_dense_lines(odd)

    for row in reports[name]:
        assert row.train_rows == (lines.side(train=True).y == row.class_index).sum()
        assert row.test_rows == (lines.side(train=False).y == row.class_index).sum()
        assert sum(row.predicted) == row.test_rows and len(row.predicted) == 10


@pytest.mark.parametrize("name", JOBS)
def test_metrics_match_mllib_evaluators(spark, reports, name):
    predictions = [
        (float(row.class_index), float(predicted))
        for row in reports[name]
        for predicted, count in enumerate(row.predicted)
        for _ in range(count)
    ]
    predictions_df = spark.createDataFrame(
        predictions, "label double, prediction double"
    )
    metric_names = ["accuracy", "weightedPrecision", "weightedRecall", "f1"]
    evaluators = [
        MulticlassClassificationEvaluator(metricName=metric) for metric in metric_names
    ]
    evaluators.append(BinaryClassificationEvaluator(rawPredictionCol="prediction"))

    expected = [evaluator.evaluate(predictions_df) for evaluator in evaluators]
    assert all(
        get_metric_values(row) == pytest.approx(expected) for row in reports[name]
    )


@pytest.mark.parametrize("name", JOBS)
def test_metrics_and_confusion_matrix_are_written(spark, reports, outputs, name):
    (metrics,) = spark.read.parquet(str(outputs / name / "metrics")).collect()
    matrix = spark.read.parquet(str(outputs / name / "confusion_matrix")).collect()

    assert metrics.model_name == name and get_metric_values(
        metrics
    ) == get_metric_values(reports[name][0])
    assert_same_rows(matrix, expected_confusion_rows(reports, name))


def test_logistic_regression_nearly_converges_in_ten_iterations(reports, odd):
    minimum = min_logistic_objective(
        load_dense_lines(odd).side(train=True), 10, 0.3, 0.8
    )
    assert reports["logistic_regression"][0].objective == pytest.approx(
        minimum, rel=1e-3
    )


def test_decision_stump_predictions_match_best_gini_split(spark, odd):
    report = classification.decision_tree_job(
        spark, odd, recipe=Recipe(max_depth=1)
    ).collect()
    train = load_dense_lines(odd).side(train=True)
    test = load_dense_lines(odd).side(train=False)

    gains = [gini_gain(train.y, column == 0) for column in train.x.T]
    split_feature = np.argmax(gains)
    assert max(gains) == best_gini_gain(train.x, train.y)
    expected = np.zeros((10, 10), int)
    for x, y in zip(test.x, test.y):
        leaf_labels = train.y[
            (train.x[:, split_feature] == 0) == (x[split_feature] == 0)
        ]
        expected[y, np.bincount(leaf_labels).argmax()] += 1
    assert [row.predicted for row in sorted(report)] == expected.tolist()


def test_comparison_matches_individual_jobs_and_flags_best_model(
    spark, odd, reports, tmp_path
):
    rows = classification.model_comparison_job(spark, odd, tmp_path).collect()

    best_model = max(sorted(reports), key=lambda name: reports[name][0].weighted_f1)
    assert sorted(row.model_name for row in rows) == list(JOBS)
    for row in rows:
        report = reports[row.model_name]
        assert get_metric_values(row) == pytest.approx(get_metric_values(report[0]))
        assert row.train_rows == sum(class_row.train_rows for class_row in report)
        assert row.test_rows == sum(class_row.test_rows for class_row in report)
        assert row.is_best == (row.model_name == best_model)
    assert_same_rows(spark.read.parquet(str(tmp_path / "comparison")).collect(), rows)


def test_confusion_matrices_match_individual_jobs_and_are_written(
    spark, odd, reports, tmp_path
):
    matrices_df = classification.model_confusion_matrices(spark, odd, tmp_path)

    bayes_df = matrices_df.filter("model_name = 'naive_bayes'")
    assert_matches_sql(bayes_df, classification_sql.NAIVE_BAYES_CONFUSION, odd)
    assert_same_rows(
        matrices_df.exceptAll(bayes_df).collect(),
        expected_confusion_rows(reports, "decision_tree"),
    )
    for name in ("naive_bayes", "decision_tree"):
        written_df = spark.read.parquet(str(tmp_path / name))
        assert_same_rows(written_df.collect(), expected_confusion_rows(reports, name))


def test_confusion_matrices_preserve_shape_without_test_rows(
    spark, untested, untrained
):
    rows = classification.model_confusion_matrices(spark, untested).collect()

    assert [row[3:] for row in rows] == [(0,) * 11] * 20
    assert classification.model_confusion_matrices(spark, untrained).collect() == []


def test_random_split_is_reproducible_and_shared_by_all_models(spark, odd, tmp_path):
    result = classification.random_split_job(spark, odd, tmp_path).collect()

    lines = load_dense_lines(odd)
    rows_by_key = {row.line_id: row for row in result}
    rows = [rows_by_key[key] for key in lines.keys]
    train_mask = np.array([row.split_name == "train" for row in rows])
    assert len(result) == len(rows) and [row.class_index for row in rows] == list(
        lines.y
    )
    assert abs(train_mask.sum() - 0.8 * len(rows)) <= 2 * len(rows) ** 0.5 + 1
    assert set(lines.keys[train_mask]) != set(lines.side(train=True).keys)
    assert all(
        row[4:].count(None) == 3 * is_train for row, is_train in zip(rows, train_mask)
    )

    one_hot_labels = np.eye(10)[lines.y[train_mask]]
    feature_sums = lines.x[train_mask].T @ one_hot_labels + 1
    scores = lines.x[~train_mask] @ np.log(
        feature_sums / feature_sums.sum(axis=0)
    ) + np.log(one_hot_labels.sum(axis=0) + 1)
    test_rows = [row for row in rows if row.split_name == "test"]
    assert [row.bayes_index for row in test_rows] == list(
        scores.round(9).argmax(axis=1)
    )
    written_df = spark.read.parquet(str(tmp_path / "metrics")).select(
        "model_name", "accuracy"
    )
    assert dict(written_df.collect()) == {
        name: pytest.approx(
            np.mean([row[column] == row.class_index for row in test_rows])
        )
        for name, column in classification.PREDICTION_COLUMNS.items()
    }
    assert_same_rows(classification.random_split_job(spark, odd).collect(), result)


def test_random_split_without_training_rows_has_no_predictions(spark, odd, empty):
    rows = classification.random_split_job(
        spark, odd, recipe=Recipe(train_percent=0)
    ).collect()

    assert {row[3:] for row in rows} == {("test", None, None, None)}
    assert classification.random_split_job(spark, empty).collect() == []


def test_config_controls_class_limit_and_split_ratio(spark, odd):
    config = Recipe(class_limit=3, train_percent=50, seed=1)

    rows = classification.naive_bayes_job(spark, odd, recipe=config).collect()

    train_count = sum(row.train_rows for row in rows)
    test_count = sum(row.test_rows for row in rows)
    assert [len(row.predicted) for row in rows] == [3, 3, 3]
    assert train_count / (train_count + test_count) == pytest.approx(0.5, abs=0.15)


@pytest.mark.parametrize("name", ["decision_tree", "logistic_regression"])
def test_empty_split_returns_no_rows_or_null_metrics(spark, untrained, untested, name):
    assert JOBS[name](spark, untrained).collect() == []
    assert [
        get_metric_values(row) for row in JOBS[name](spark, untested).collect()
    ] == [[None] * 5] * 10


@pytest.mark.parametrize("tables", ["empty", "untrained", "untested"], indirect=True)
def test_comparison_is_empty_if_either_split_is_empty(spark, tables):
    assert classification.model_comparison_job(spark, tables).collect() == []


def test_predicted_class_with_zero_support_has_no_weight(spark):
    pairs = [(0, 0), (0, 7), (1, 1), (1, 1), (2, 0), (2, 7)]
    predictions_df = spark.createDataFrame(pairs, "y int, p int")

    (row,) = summary_metrics(
        confusion_counts(predictions_df, "y", "p"), by=[]
    ).collect()

    assert get_metric_values(row) == pytest.approx([0.5] * 5)
