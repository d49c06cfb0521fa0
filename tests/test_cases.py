"""Test conversion of wide tables with any numeric column types to sparse cases."""

import math
import random

import pytest

from casewise.operators.evaluation.metrics import confusion_counts, summary_metrics
from casewise.operators.models import naive_bayes
from casewise.operators.models.scoring import count_correct, with_prediction
from casewise.operators.preparation.cases import Cases, CaseSource
from casewise.operators.preparation.cleaning import cast_to_double
from casewise.operators.preparation.trimming import prepare_cases


@pytest.mark.parametrize(
    ("kind", "number"), [("int", int), ("tinyint", int), ("double", float)]
)
def test_wide_to_sparse_round_trip_preserves_schema_and_rows(spark, kind, number):
    rng = random.Random(2)
    feature_names = ["x.1", "back`tick", "dense", *(f"sign {i}" for i in range(27))]
    values = [number(0)] * 30 + [number(1), number(3), number(-1), None]
    rows = [(i, "flu", *rng.choices(values, k=30)) for i in range(200)]
    rows += [(200 + i, None, *[value] * 30) for i, value in enumerate(values[-5:])]
    schema = ", ".join(
        ["id int", "disease string", *(f"c{i} {kind}" for i in range(30))]
    )
    df = spark.createDataFrame(rows, schema).toDF("id", "disease", *feature_names)

    round_trip_df = Cases.from_wide(df, "id", feature_names).to_wide("id", "disease")

    assert round_trip_df.dtypes == df.dtypes
    assert sorted(round_trip_df.collect()) == rows


def test_clean_keeps_only_finite_non_negative_values(spark):
    texts = ["0", "2.5", "-0.0", "-1", str(math.nan), str(math.inf), "yes", None]
    rows = [(i, "flu", text) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "id int, disease string, fever string")

    clean_cases = Cases.from_wide(
        cast_to_double(df, ["fever"]), "id", ["fever"]
    ).clean()

    assert dict(clean_cases.rows.select("id", "feature_values").collect()) == {
        0: [],
        1: [2.5],
        2: [],
    }


def test_operators_classify_table_with_mixed_column_types(spark):
    templates = [("cold", 1, 0.0, 0), ("flu", 1, 2.5, 0), ("measles", 0, 0.5, 3)]
    rows = [(i, *templates[i % 3]) for i in range(90)]
    schema = "case_id int, disease string, cough int, fever double, rash bigint"
    df = spark.createDataFrame(rows, schema)

    cases = prepare_cases(
        CaseSource.from_wide(df, "case_id", ["cough", "fever", "rash"])
    )
    model = naive_bayes.fit(cases)
    counts_df = confusion_counts(
        with_prediction(cases.test, model), "class_index", "predicted_index"
    )

    assert summary_metrics(counts_df, by=[]).first().accuracy == 1
    assert count_correct(cases.test, [model]).first().correct_rows == cases.test_rows
