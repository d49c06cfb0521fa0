"""Tests for exporting MLlib models."""

import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from casewise.plans import bayes, deployment, trees
from casewise.plans.inputs import kept_cases
from casewise.recipe import Recipe
from tests.brute_force import load_dense_records


def test_exported_naive_bayes_matches_aggregation_based_model(spark, odd, tmp_path):
    predictions = deployment.export_mllib_model(spark, odd, tmp_path).collect()

    custom_df = bayes.naive_bayes_predictions(spark, odd).select(
        "case_id", "predicted_disease"
    )
    assert {row.case_id: row.predicted_disease for row in predictions} == dict(
        custom_df.collect()
    )

    _, classifier, label_decoder = PipelineModel.load(str(tmp_path / "model")).stages
    diseases = label_decoder.getLabels()
    priors = classifier.pi
    likelihoods = classifier.theta
    features = load_dense_records(odd).features
    for row in bayes.naive_bayes_parameters(spark, odd).collect():
        class_index = diseases.index(row.disease)
        feature_index = features.index(row.symptom_column)
        assert row.log_prior == pytest.approx(priors[class_index])
        assert row.log_likelihood == pytest.approx(
            likelihoods[class_index, feature_index]
        )


def test_exported_tree_matches_tree_trained_on_merged_duplicates(spark, odd):
    actual = deployment.export_mllib_model(
        spark, odd, model_name="decision_tree"
    ).collect()

    diseases = kept_cases(spark, odd).diseases
    expected = (
        trees.decision_tree_predictions(spark, odd)
        .select("case_id", "predicted_index")
        .collect()
    )
    assert {
        row.case_id: diseases.index(row.predicted_disease) for row in actual
    } == dict(expected)


def test_exported_logistic_model_meets_test_accuracy_threshold(spark, odd):
    options = {
        "model_name": "logistic_regression",
        "recipe": Recipe(class_limit=4, strength=0.01),
    }

    rows = deployment.export_mllib_model(spark, odd, **options).collect()

    assert len(rows) == len(load_dense_records(odd, class_limit=4).side(train=False).y)
    assert sum(row.disease == row.predicted_disease for row in rows) > 0.85 * len(rows)


def test_excludes_numeric_label_and_text_columns_from_features(spark, tmp_path):
    lines = [
        "code,dry cough,remark,regurgitation.1,x.1",
        *["7,1,ok,,0", "8,0,ok,1,2.5"] * 30,
    ]
    (tmp_path / "cases.csv").write_text("\n".join([*lines, ",1,ok,1,1", "7,,ok,1,1"]))

    predictions_df = deployment.export_model_from_csv(
        spark, tmp_path / "cases.csv", tmp_path / "out"
    )

    assembler = PipelineModel.load(str(tmp_path / "out" / "model")).stages[0]
    assert assembler.getInputCols() == ["dry_cough", "x_1"]
    assert {row[1:] for row in predictions_df.collect()} == {("7", "7"), ("8", "8")}


def test_non_numeric_value_drops_row_but_keeps_column(spark, tmp_path):
    lines = [
        "disease,cough,ward no,fever",
        *["flu,1,east,1", "cold,1,3,0"] * 5,
        "flu,yes,3,1",
    ]
    (tmp_path / "cases.csv").write_text("\n".join(lines))
    options = {"recipe": Recipe(train_percent=100), "ignored_columns": ["ward no"]}

    deployment.export_model_from_csv(
        spark, tmp_path / "cases.csv", tmp_path / "out", **options
    )

    assembler, classifier, _ = PipelineModel.load(
        str(tmp_path / "out" / "model")
    ).stages
    assert assembler.getInputCols() == ["cough", "fever"]
    assert classifier.pi[0] == classifier.pi[1]


def test_export_from_dirty_csv_keeps_all_symptom_columns(spark, sample, tmp_path):
    lines = (
        pq.read_table(f"{sample}/case_lines.parquet")
        .sort_by("line_id")
        .to_pandas()
        .dropna()
    )
    csv_lines = [
        lines.csv_text[lines.line_no == 1].iloc[0],
        *lines.csv_text[lines.line_no > 1],
    ]
    (tmp_path / "cases.csv").write_text("\n".join(csv_lines))

    deployment.export_model_from_csv(spark, tmp_path / "cases.csv", tmp_path / "out")

    assembler = PipelineModel.load(str(tmp_path / "out" / "model")).stages[0]
    assert assembler.getInputCols() == load_dense_records(sample).features


def test_skips_export_without_training_rows(spark, untrained, tmp_path):
    assert deployment.export_mllib_model(spark, untrained, tmp_path).collect() == []
    assert not (tmp_path / "model").exists()
