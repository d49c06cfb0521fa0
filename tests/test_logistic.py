import numpy as np
import pytest

from casewise.operators.models import logistic
from casewise.operators.models.stock_models import fit_stock_model
from casewise.plans import regression
from casewise.plans.inputs import kept_cases
from casewise.recipe import DEFAULT_CONFIG, Recipe
from tests import made_up
from tests.brute_force import (
    load_dense_records,
    fit_logistic_regression,
    min_logistic_objective,
    logistic_objective,
    softmax,
)


@pytest.mark.parametrize("tables", ["sample", "odd"], indirect=True)
def test_coefficients_minimize_objective(spark, tables):
    rows = regression.logistic_coefficients(spark, tables).collect()
    train = load_dense_records(tables).side(train=True)

    intercepts = np.full(10, -np.inf)
    weights = np.zeros((len(train.features), 10))
    for row in rows:
        if row.term == "(intercept)":
            intercepts[row.class_index] = row.coefficient
        else:
            weights[train.features.index(row.term), row.class_index] = row.coefficient
    assert len(rows) == len(set(train.y)) * (len(train.features) + 1)
    assert intercepts[np.unique(train.y)].sum() == pytest.approx(0, abs=1e-9)
    assert not weights[train.x.std(axis=0) == 0].any()
    objective = logistic_objective(train, intercepts, weights, 0.3, 0.8)
    assert objective == pytest.approx(
        min_logistic_objective(train, 10, 0.3, 0.8), abs=1e-4
    )


@pytest.mark.parametrize("tables", ["sample", "odd"], indirect=True)
def test_probabilities_match_reference_solver(spark, tables):
    rows = sorted(regression.logistic_predictions(spark, tables).collect())
    cases = load_dense_records(tables)
    test = cases.side(train=False)
    intercepts, weights = fit_logistic_regression(cases.side(train=True), 10, 0.01, 0)

    probabilities = np.array([row.probabilities for row in rows])
    assert [(row.case_id, row.class_index) for row in rows] == list(
        zip(test.keys, test.y)
    )
    assert probabilities == pytest.approx(
        softmax(test.x @ weights + intercepts), abs=0.005
    )
    assert [row.predicted_index for row in rows] == list(probabilities.argmax(axis=1))


def test_coefficients_match_mllib(spark, odd):
    config = Recipe(class_limit=4, strength=0.05, l1_share=0.0, max_iterations=100)
    prepared = kept_cases(spark, odd, config)

    model = (
        logistic.LogisticTrainer(prepared)
        .fit(logistic.Penalty.of(config), tolerance=1e-9)
        .model
    )
    mllib_model = fit_stock_model(prepared, "logistic_regression", config).stages[1]

    assert model.weights == pytest.approx(
        mllib_model.coefficientMatrix.toArray().T, abs=1e-3
    )
    assert model.intercepts == pytest.approx(
        mllib_model.interceptVector.toArray(), abs=1e-3
    )


def test_objective_after_few_iterations_is_no_worse_than_mllib(spark, sample):
    prepared = kept_cases(spark, sample)

    fit = logistic.LogisticTrainer(prepared).fit(
        logistic.Penalty.of(DEFAULT_CONFIG), max_iterations=10
    )
    mllib_model = fit_stock_model(prepared, "logistic_regression").stages[1]

    mllib_params = (
        mllib_model.interceptVector.toArray(),
        mllib_model.coefficientMatrix.toArray().T,
    )
    train = load_dense_records(sample).side(train=True)
    assert fit.objective <= logistic_objective(train, *mllib_params, 0.3, 0.8) + 1e-5


@pytest.mark.parametrize("tables", ["sample", "odd"], indirect=True)
def test_regularization_path_converges_at_each_step(spark, tables):
    rows = regression.logistic_regularization_path(spark, tables).collect()
    train = load_dense_records(tables).side(train=True)

    assert [row[:2] for row in rows] == [(1, 0.3), (2, 0.1), (3, 0.03), (4, 0.01)]
    for row in rows:
        assert row.objective == pytest.approx(
            min_logistic_objective(train, 10, row.strength, 0.8), 1e-3
        )
    assert rows[0].nonzero_coefficients < rows[-1].nonzero_coefficients
    assert rows[0].test_accuracy < rows[-1].test_accuracy


def test_training_history_objective_decreases_towards_minimum(spark, odd):
    rows = regression.logistic_training_history(spark, odd).collect()
    minimum = min_logistic_objective(
        load_dense_records(odd).side(train=True), 10, 0.3, 0.8
    )

    objectives = [row.objective for row in rows]
    assert [row.iteration_no for row in rows] == list(range(11))
    assert objectives == sorted(objectives, reverse=True)
    assert rows[0].nonzero_coefficients == 0 < rows[-1].nonzero_coefficients
    for row in rows:
        assert row.objective_gap == pytest.approx(row.objective - minimum, abs=1e-4)


@pytest.mark.parametrize("tables", ["sample", "odd"], indirect=True)
def test_all_diseases_model_is_close_to_reference_solver(spark, tables):
    (row,) = regression.logistic_all_diseases(spark, tables).collect()
    cases = load_dense_records(tables, class_limit=None)
    train = cases.side(train=True)
    test = cases.side(train=False)
    intercepts, weights = fit_logistic_regression(train, cases.y.max() + 1, 0.01, 0)

    accuracy = ((test.x @ weights + intercepts).argmax(axis=1) == test.y).mean()
    minimum = logistic_objective(train, intercepts, weights, 0.01, 0)
    assert row[:3] == (len(set(train.y)), len(train.y), len(test.y))
    assert row.objective == pytest.approx(minimum, rel=0.005)
    assert row.accuracy == pytest.approx(accuracy, abs=0.03)


def test_merging_heavily_duplicated_rows_preserves_objective(spark, tmp_path):
    patterns = (
        [("a", 1, 0)] * 90 + [("b", 0, 1)] * 7 + [("a", 0, 1), ("b", 1, 3), ("b", 0, 0)]
    )
    rows = [
        [key, *pattern] + [0] * 14
        for key, pattern in zip(made_up.keys(train=True), patterns)
    ]
    data_dir = made_up.write_tables(tmp_path, {"case_records": rows})

    fit = logistic.LogisticTrainer(kept_cases(spark, data_dir)).fit(
        logistic.Penalty(0.1, 0.5)
    )

    train = load_dense_records(data_dir)
    model = fit.model
    objective = logistic_objective(train, model.intercepts, model.weights, 0.1, 0.5)
    assert fit.objective == pytest.approx(objective, abs=1e-9)
    assert fit.objective == pytest.approx(
        min_logistic_objective(train, 2, 0.1, 0.5), abs=1e-4
    )


@pytest.mark.parametrize(
    ("diseases", "share"), [(["a"], 1.0), (["a", "a", "a", "b"], 0.75)]
)
def test_predicts_class_priors_when_features_are_constant(
    spark, tmp_path, diseases, share
):
    rows = [
        [key, name] + [1] * 16 for key, name in zip(made_up.keys(train=True), diseases)
    ]
    rows.append([next(made_up.keys(train=False)), "a"] + [2] * 16)
    data_dir = made_up.write_tables(tmp_path, {"case_records": rows})

    (row,) = regression.logistic_predictions(spark, data_dir).collect()

    assert row.probabilities == pytest.approx([share, 1 - share] + [0] * 8, abs=0.005)


def test_coefficient_limit_counts_only_training_classes_and_non_constant_features(
    spark, odd
):
    train = load_dense_records(odd, class_limit=None).side(train=True)
    num_coefficients = len(set(train.y)) * (np.count_nonzero(train.x.std(axis=0)) + 1)

    result = regression.logistic_all_diseases(
        spark, odd, Recipe(max_coefficients=num_coefficients)
    )

    assert result.count() == 1 and num_coefficients < len(made_up.DISEASES) * len(
        train.features
    )
    with pytest.raises(ValueError, match=f"needs {num_coefficients} coefficients"):
        regression.logistic_all_diseases(
            spark, odd, Recipe(max_coefficients=num_coefficients - 1)
        )


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (regression.logistic_coefficients, "empty"),
        (regression.logistic_predictions, "untrained"),
        (regression.logistic_training_history, "untrained"),
        (regression.logistic_regularization_path, "untested"),
        (regression.logistic_all_diseases, "untested"),
    ],
    indirect=["tables"],
)
def test_returns_no_rows_when_required_split_is_empty(spark, job, tables):
    assert job(spark, tables).collect() == []
