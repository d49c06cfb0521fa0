"""Test approximate and randomized jobs against exact results, within their error bounds."""

import math
import random

import numpy as np
import pytest

from casewise.plans import evaluation, evaluation_sql, preparation, profiling, visits
from tests import made_up
from tests.brute_force import load_dense_records
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def varied(tmp_path_factory):
    """Write tables whose cardinality far exceeds the sketch capacity, each with one hot key."""
    rng = random.Random(5)
    records = [
        [i, rng.choice(["hot", f"disease {i % 7}"]), *rng.choices(range(2), k=16)]
        for i in range(60_000)
    ]
    terms = (
        ["Hot"] * 20_000
        + ["just enough"] * 300
        + ["too few"] * 239
        + [" middle "] * 1461
    )
    terms += [f"typo {i}" for i in range(38_000)]
    rng.shuffle(terms)
    reports = [(i, 1, term, None) for i, term in enumerate(terms)]
    calls = []
    for i in range(15_000):
        (actual,) = rng.choices([0, 1, 2, 3], [600, 300, 99, 1])
        scores = [rng.random() ** (20 if k == actual else 60) for k in range(10)]
        scores[1] = round(scores[1], 1)
        calls.append((i, i, "tool", None, actual, actual, scores))
    tables = {
        "case_records": records,
        "symptom_reports": reports,
        "triage_calls": calls,
    }
    return made_up.write_tables(tmp_path_factory.mktemp("varied"), tables)


@pytest.mark.parametrize("tables", ["odd", "varied", "empty"], indirect=True)
def test_approx_pattern_counts_are_within_five_percent(spark, tables):
    rows = profiling.approx_pattern_counts(spark, tables).collect()
    cases = load_dense_records(tables, class_limit=None)

    assert len(rows) == len(set(cases.y))
    for k, row in enumerate(
        sorted(rows, key=lambda row: (-row.case_count, row.disease.encode()))
    ):
        class_rows = cases.x[cases.y == k]
        assert 1 <= row.pattern_estimate <= row.case_count == len(class_rows)
        assert row.pattern_estimate == pytest.approx(
            len(np.unique(class_rows, axis=0)), rel=0.05
        )


@pytest.mark.parametrize("tables", ["odd", "varied", "empty"], indirect=True)
def test_finds_all_frequent_terms_with_bounded_count_error(spark, tables):
    estimates = dict(visits.approx_frequent_symptoms(spark, tables).collect())
    statement = """SELECT lower(trim(symptom_text, ' ')) AS term, count(*)
        FROM symptom_reports WHERE term <> '' GROUP BY term"""
    exact = dict(run_sql(statement, tables)[1])

    total = sum(exact.values())
    assert {term for term, count in exact.items() if count >= 0.005 * total} <= set(
        estimates
    )
    for term, estimate in estimates.items():
        assert exact[term] >= 0.004 * total
        assert abs(estimate - exact[term]) <= 0.001 * total


@pytest.mark.parametrize("tables", ["sample", "odd", "varied", "empty"], indirect=True)
def test_approx_auc_is_within_error_bound(spark, tables):
    rows = sorted(evaluation.approx_roc_auc(spark, tables).collect())
    exact = sorted(run_sql(evaluation_sql.ROC_AUC_ONE_VS_REST, tables)[1])

    assert [row[:4] for row in rows] == [row[:4] for row in exact]
    assert [row.auc_estimate for row in rows] == pytest.approx(
        [row[4] for row in exact], abs=0.003
    )


def accuracy_and_f1(pairs: np.ndarray) -> dict[str, float]:
    actual, predicted = pairs.T
    f1 = 0.0
    for k in set(actual):
        support = (actual == k).sum()
        true_positives = ((actual == k) & (predicted == k)).sum()
        f1 += (
            support
            / len(pairs)
            * 2
            * true_positives
            / (support + (predicted == k).sum())
        )
    return {"accuracy": (actual == predicted).mean(), "weighted_f1": f1}


def test_bootstrap_intervals_match_numpy_resampling(spark, odd):
    rows = evaluation.bootstrap_metric_intervals(spark, odd).collect()
    statement = """SELECT tool_name, list([confirmed_class, called_class] ORDER BY call_id)
        FROM triage_calls WHERE confirmed_class IS NOT NULL AND called_class IS NOT NULL
        GROUP BY tool_name"""
    pairs_by_tool = {
        tool: np.array(pairs) for tool, pairs in run_sql(statement, odd)[1]
    }

    rng = np.random.default_rng(0)
    assert len(rows) == 2 * len(pairs_by_tool)
    for row in rows:
        pairs = pairs_by_tool[row.tool_name]
        assert row.judged_calls == len(pairs)
        assert row.metric_value == pytest.approx(
            accuracy_and_f1(pairs)[row.metric_name]
        )
        assert 0 <= row.lower_bound <= row.upper_bound <= 1
        if len(pairs) >= 30:
            resamples = rng.choice(pairs, (2000, len(pairs)))
            values = [
                accuracy_and_f1(resample)[row.metric_name] for resample in resamples
            ]
            bounds = np.percentile(values, [2.5, 97.5])
            tolerance = np.std(values) / 2
            assert [row.lower_bound, row.upper_bound] == pytest.approx(
                bounds, abs=tolerance
            )


def test_bootstrap_intervals_are_independent_of_row_order(spark, odd, tmp_path):
    calls = made_up.make_edge_case_tables()["triage_calls"]
    reversed_dir = made_up.write_tables(tmp_path, {"triage_calls": calls[::-1]})

    original_df = evaluation.bootstrap_metric_intervals(spark, odd)
    reversed_df = evaluation.bootstrap_metric_intervals(spark, reversed_dir)

    assert sorted(original_df.collect()) == sorted(reversed_df.collect())


def test_random_split_is_complete_unbiased_and_deterministic(spark, varied):
    rows = sorted(preparation.random_split(spark, varied).collect())

    assert [row.case_id for row in rows] == list(range(60_000))
    assert {row.split_name for row in rows} == {"train", "test"}
    for group in (rows, rows[:30_000], [row for row in rows if row.disease == "hot"]):
        train_count = sum(row.split_name == "train" for row in group)
        assert abs(train_count - 0.8 * len(group)) <= 2 * math.sqrt(len(group))
    assert sorted(preparation.random_split(spark, varied).collect()) == rows
