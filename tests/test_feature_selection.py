import numpy as np
import pytest

from casewise.plans import feature_selection
from tests import made_up
from tests.brute_force import load_dense_records, gini


def grouped_impurity(presence_mask: np.ndarray, y: np.ndarray) -> tuple[int, float]:
    _, group_ids = np.unique(presence_mask, axis=0, return_inverse=True)
    groups = [y[group_ids == i] for i in range(group_ids.max() + 1)]
    return len(groups), sum(len(labels) * gini(labels) for labels in groups) / len(y)


def test_greedy_selection_matches_brute_force(spark, odd):
    rows = feature_selection.greedy_symptom_selection(spark, odd).collect()
    cases = load_dense_records(odd)

    selected = []
    assert [row.round_no for row in rows] == list(range(1, 11))
    for row in rows:
        candidates = (i for i in range(len(cases.features)) if i not in selected)
        trials = {
            i: grouped_impurity(cases.x[:, [*selected, i]] > 0, cases.y)
            for i in candidates
        }
        min_impurity = min(impurity for _, impurity in trials.values())
        selected.append(
            next(i for i, trial in trials.items() if trial[1] <= min_impurity + 1e-9)
        )
        assert row.symptom_column == cases.features[selected[-1]]
        assert (row.group_count, row.impurity) == pytest.approx(trials[selected[-1]])


@pytest.mark.parametrize("tables", ["sample", "odd"], indirect=True)
def test_principal_components_are_leading_eigenvectors(spark, tables, tmp_path):
    rows = feature_selection.principal_components(spark, tables, tmp_path).collect()
    cases = load_dense_records(tables, class_limit=None)

    covariance = np.cov(cases.x.T)
    variances = np.linalg.eigvalsh(covariance)[::-1][:20]
    loadings = np.array([row.loadings for row in rows]).T
    assert [row.explained_variance for row in rows] == pytest.approx(variances)
    assert [row.variance_share for row in rows] == pytest.approx(
        variances / covariance.trace()
    )
    assert np.allclose(covariance @ loadings, loadings * variances)
    assert np.allclose(loadings.T @ loadings, np.eye(len(rows)))

    projected_rows = sorted(spark.read.parquet(str(tmp_path / "coordinates")).collect())
    assert [row.case_id for row in projected_rows] == list(cases.keys)
    expected = (cases.x - cases.x.mean(axis=0)) @ loadings
    assert np.allclose([row.coordinates for row in projected_rows], expected)


def test_correlation_is_numerically_stable_for_large_low_variance_values(
    spark, tmp_path
):
    base = 2_000_000_000
    rows = [[i, "a", base + i % 2, base - i % 2, base] + [0] * 13 for i in range(101)]
    data_dir = made_up.write_tables(tmp_path, {"case_records": rows})

    (pair,) = feature_selection.symptom_correlations(spark, data_dir).collect()

    assert pair == ("sign_0", "sign_1", 101, pytest.approx(-1))


def test_pca_returns_no_components_for_constant_features(spark, tmp_path):
    rows = [[i, "a"] + [3] * 16 for i in range(7)]
    data_dir = made_up.write_tables(tmp_path, {"case_records": rows})

    assert feature_selection.principal_components(spark, data_dir).collect() == []


@pytest.mark.parametrize(
    "job",
    [
        feature_selection.greedy_symptom_selection,
        feature_selection.principal_components,
    ],
)
def test_returns_no_rows_for_empty_input(spark, empty, job):
    assert job(spark, empty).collect() == []
