"""Tests for job output tables, read back without Spark."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from casewise.plans import (
    bayes,
    evaluation,
    feature_selection,
    ingest,
    preparation,
    visits,
)
from casewise.plans.regression import logistic_coefficients
from tests.brute_force import load_dense_lines, load_dense_records
from tests.comparison import assert_same_rows


def read(path, sort_key):
    return pq.read_table(path).sort_by(sort_key).to_pandas()


@pytest.mark.parametrize("tables", ["sample", "odd"], indirect=True)
def test_fill_missing_symptoms_only_replaces_nulls(spark, tables, tmp_path):
    preparation.fill_missing_symptoms(spark, tables, tmp_path)

    filled = read(tmp_path / "filled_cases", "case_id")
    source = read(f"{tables}/case_records.parquet", "case_id").drop(
        columns="regurgitation_1"
    )
    assert list(filled.columns) == list(source.columns)
    assert filled.iloc[:, :2].equals(source.iloc[:, :2])
    assert np.array_equal(filled.iloc[:, 2:], source.iloc[:, 2:].fillna(0))


@pytest.mark.parametrize("tables", ["sample", "odd"], indirect=True)
def test_trim_to_top_classes_preserves_all_features(spark, tables, tmp_path):
    preparation.trim_to_top_classes(spark, tables, tmp_path)

    actual = read(tmp_path / "kept_cases", "case_id")
    expected = load_dense_records(tables)
    assert list(actual.columns) == ["case_id", "disease", *expected.features]
    assert np.array_equal(actual.case_id, expected.keys)
    assert np.array_equal(actual[expected.features], expected.x)


def test_trim_to_top_classes_is_idempotent(spark, odd, tmp_path):
    first_result = preparation.trim_to_top_classes(spark, odd, tmp_path).collect()
    (tmp_path / "case_records.parquet").symlink_to(tmp_path / "kept_cases")

    assert_same_rows(
        preparation.trim_to_top_classes(spark, tmp_path).collect(), first_result
    )


def test_selected_cases_contain_top_50_features(spark, sample, tmp_path):
    scores = feature_selection.chi_square_selection(spark, sample, tmp_path).collect()

    actual = read(tmp_path / "selected_cases", "case_id")
    cases = load_dense_records(sample)
    selected_indices = sorted(
        cases.features.index(row.symptom_column) for row in scores if row.is_selected
    )
    assert len(selected_indices) == 50
    assert list(actual.columns[3:]) == [cases.features[i] for i in selected_indices]
    assert np.array_equal(actual.class_index, cases.y)
    assert np.array_equal(actual.iloc[:, 3:], cases.x[:, selected_indices])


def test_every_data_line_is_either_accepted_or_rejected(spark, odd, tmp_path):
    results = ingest.csv_ingest(spark, odd, tmp_path).orderBy("line_id").toPandas()

    valid = results[results.verdict == "ok"]
    invalid = results[results.verdict != "ok"]
    accepted = read(tmp_path / "accepted", "line_id").set_index("line_id")
    assert list(accepted.disease.items()) == list(zip(valid.line_id, valid.disease))
    assert list(accepted.columns[1:]) == [
        f"sign_{i}" for i in range(1, 378) if i != 257
    ]
    assert (accepted.dtypes[1:] == "float64").all()
    expected = load_dense_lines(odd)
    assert np.array_equal(accepted.loc[expected.keys].iloc[:, 1:], expected.x)

    rejected = read(tmp_path / "rejected", "line_id").set_index("line_id")
    lines = read(f"{odd}/case_lines.parquet", "line_id").set_index("line_id")
    assert list(rejected.reason.items()) == list(zip(invalid.line_id, invalid.verdict))
    assert rejected.csv_text.equals(lines.csv_text[rejected.index])


def test_prepare_cases_writes_feature_vectors_and_index_tables(spark, odd, tmp_path):
    prepared = ingest.prepare_cases_job(spark, odd, tmp_path).collect()

    for split in ("train", "test"):
        expected = load_dense_lines(odd).side(train=split == "train")
        rows = {
            row.line_id: row
            for row in spark.read.parquet(str(tmp_path / split)).collect()
        }
        assert sorted(rows) == sorted(expected.keys)
        assert np.array_equal(
            [rows[key].features.toArray() for key in expected.keys], expected.x
        )
        assert np.array_equal(
            [rows[key].class_index for key in expected.keys], expected.y
        )
    diseases = read(tmp_path / "class_index", "class_index").disease
    assert all(diseases[row.class_index] == row.disease for row in prepared)
    feature_names = read(tmp_path / "feature_order", "feature_no").symptom_column
    assert list(feature_names) == [f"sign_{i}" for i in range(1, 378) if i != 257]


def test_encoded_visits_have_an_indicator_for_each_symptom(spark, sample, tmp_path):
    visit_rows = sorted(
        visits.encode_symptom_reports(spark, sample, tmp_path).collect()
    )

    wide = read(tmp_path / "encoded_visits", "visit_id")
    symptom_cols = wide.columns[2:]
    assert len(symptom_cols) == 376 and list(wide.visit_id) == [
        row.visit_id for row in visit_rows
    ]
    assert np.array_equal(
        wide[symptom_cols],
        [symptom_cols.isin(row.present_symptoms) for row in visit_rows],
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (bayes.naive_bayes_parameters, "parameters"),
        (logistic_coefficients, "coefficients"),
        (evaluation.classification_metrics, "metrics"),
        (visits.score_new_visits, "predictions"),
    ],
)
def test_output_table_matches_returned_rows(spark, odd, tmp_path, job, table):
    result = job(spark, odd, tmp_path).collect()

    written = pq.read_table(tmp_path / table).to_pylist()
    assert result
    assert_same_rows([list(row.values()) for row in written], result)


def test_existing_output_table_is_not_overwritten(spark, odd, empty, tmp_path):
    initial_count = evaluation.classification_metrics(spark, odd, tmp_path).count()

    with pytest.raises(AnalysisException, match="already exists"):
        evaluation.classification_metrics(spark, empty, tmp_path)
    assert pq.read_table(tmp_path / "metrics").num_rows == initial_count
