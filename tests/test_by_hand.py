"""Test jobs on small tables against hand-computed results."""

import math
from datetime import date, datetime

import pytest

from casewise.plans import bayes, evaluation, feature_selection, profiling
from casewise.recipe import Recipe
from casewise.streaming import arrivals, monitoring, prediction, training
from tests import made_up
from tests.comparison import assert_same_rows

MONDAY = datetime(2024, 1, 1, 9)
TUESDAY = datetime(2024, 1, 2, 9)

# Naive Bayes priors (and cough, sneeze likelihoods): flu 3/5 (3/4, 1/4), cold 2/5 (1/3, 2/3).
FLU_AND_COLD = [("flu", 1, 0), ("flu", 1, 0), ("cold", 0, 1)]
FLU_GIVEN_COUGH = (3 / 5 * 3 / 4) / (3 / 5 * 3 / 4 + 2 / 5 * 1 / 3)
COLD_GIVEN_SNEEZE = (2 / 5 * 2 / 3) / (3 / 5 * 1 / 4 + 2 / 5 * 2 / 3)


@pytest.fixture
def write(tmp_path):
    """Return a table writer that builds ``case_records`` from training and test cases."""

    def write_tables(
        train=(), test=(), symptoms=("cough", "sneeze"), dtype="int32", **tables
    ):
        keyed_cases = [
            *zip(made_up.keys(train=True), train),
            *zip(made_up.keys(train=False), test),
        ]
        columns = {"case_id": "int64", "disease": "string"} | dict.fromkeys(
            symptoms, dtype
        )
        tables["case_records"] = [(key, *case) for key, case in keyed_cases]
        schemas = made_up.SCHEMAS | {"case_records": columns}
        return made_up.write_tables(tmp_path, tables, schemas=schemas)

    return write_tables


def test_gini_gains_binarize_values_at_one_half(spark, write):
    cases = [("flu", 0.4, 1), ("flu", 0.3, 0.6), ("cold", 0, 3), ("cold", 0, 0.5)]

    gains_df = feature_selection.gini_split_gains(spark, write(cases, dtype="float64"))

    assert_same_rows(
        gains_df.collect(), [("cough", 4, 0, 0.5, 0.0), ("sneeze", 1, 3, 1 / 3, 1 / 6)]
    )


def test_float_columns_are_constant_only_with_one_distinct_value(spark, write):
    cases = [
        (None, level, 0.1, level, 0, 2 * (level > 0)) for level in (0.4, 0.3, 0, 0)
    ]
    data_dir = write(
        cases, symptoms=["level", "steady", "twin", "never", "flag"], dtype="float64"
    )

    assert_same_rows(
        feature_selection.redundant_symptom_columns(spark, data_dir).collect(),
        [
            ("level", 0.0425, "keep", None),
            ("steady", 0.0, "constant", None),
            ("twin", 0.0425, "copy", "level"),
            ("never", 0.0, "constant", None),
            ("flag", 4 / 3, "keep", None),
        ],
    )


def test_null_is_sole_cause_only_if_no_other_checked_column_is_null(spark, write):
    cases = [
        ("flu", None, 0, None),
        (None, None, -1, 0),
        (None, 1, 0, 0),
        ("", 0, 0, None),
    ]
    data_dir = write(cases, symptoms=["cough", "sneeze", "regurgitation_1"])

    assert_same_rows(
        profiling.missing_value_report(spark, data_dir).collect(),
        [
            ("disease", 2, 0.5, 0, 1),
            ("cough", 2, 0.5, 0, 1),
            ("sneeze", 0, 0.0, 1, 0),
            ("regurgitation_1", 2, 0.5, 0, 0),
        ],
    )


def test_paired_comparison_uses_latest_call_per_tool_and_shared_visit(spark, write):
    predictions = [(visit_id, "a", MONDAY, 1) for visit_id in (1, 2, 3, 4, 5)] + [
        (4, "a", TUESDAY, 0)
    ]
    predictions += [
        (1, "b", MONDAY, 1),
        (2, "b", MONDAY, 0),
        (3, "b", MONDAY, 0),
        (3, "b", None, 1),
    ]
    predictions += [(4, "b", MONDAY, 0), (4, "b", MONDAY, 1)]
    calls = [(i, *call[:3], 1, call[3], None) for i, call in enumerate(predictions)]

    pairs_df = evaluation.paired_classifier_comparison(spark, write(triage_calls=calls))

    assert_same_rows(pairs_df.collect(), [("a", "b", 4, 1, 2, 1, 0.25, 1 / 3)])


def test_tied_scores_produce_single_roc_point(spark, write):
    labelled_scores = [(0, 0.9), (0, 0.5), (1, 0.5), (1, 0.1), (1, 0.1)]
    calls = [
        (i, i, "a", None, y, y, [score] + [0.0] * 9)
        for i, (y, score) in enumerate(labelled_scores)
    ]

    roc_df = evaluation.roc_curve_points(spark, write(triage_calls=calls))

    assert_same_rows(
        roc_df.filter("class_no IN (0, 2)").drop("tool_name").collect(),
        [
            (0, 1, 0.9, 1, 0, 0.5, 0.0),
            (0, 2, 0.5, 2, 1, 1.0, 1 / 3),
            (0, 3, 0.1, 2, 3, 1.0, 1.0),
            (2, 1, 0.0, 0, 5, None, 1.0),
        ],
    )


def test_class_auc_gives_ties_half_credit(spark, write):
    test_cases = [("flu", 1, 0), ("flu", 0, 0), ("cold", 0, 0), ("cold", 0, 1)]

    auc_df = bayes.naive_bayes_class_auc(spark, write(FLU_AND_COLD, test_cases))

    expected = [(0, "flu", 2, 2, 3.5 / 4, 3.5 / 4), (1, "cold", 2, 2, 3.5 / 4, 3.5 / 4)]
    assert_same_rows(auc_df.collect(), expected)


def test_calibration_accuracy_excludes_diseases_beyond_class_limit(spark, write):
    test_cases = [("flu", 1, 0), ("cold", 1, 0), ("rare", 0, 1)]
    data_dir = write(FLU_AND_COLD, test_cases)

    bins_df = bayes.naive_bayes_calibration(spark, data_dir, Recipe(class_limit=2))

    assert_same_rows(
        bins_df.collect(), [(7, 2, FLU_GIVEN_COUGH, 0.5, 0), (6, 0, None, None, 1)]
    )


def test_streaming_ingest_counts_lines_per_file(spark, write):
    texts = [
        made_up.make_csv_line("flu", {1: "1", 2: "0.5", 257: "1"}),
        made_up.make_csv_line("", {}),
        None,
    ]
    lines = [
        (i, "a.csv", i, text) for i, text in enumerate(["header", *texts], start=1)
    ]
    lines += [(8, "b.csv", 2, "short"), (9, "c.csv", 1, "header")]

    counts_df = arrivals.stream_csv_ingest(spark, write(case_lines=lines))

    assert_same_rows(
        counts_df.collect(), [("a.csv", 3, 1, 2, 2), ("b.csv", 1, 0, 1, 0)]
    )


def test_streaming_case_scoring_ignores_disease_label(spark, write):
    cases = [(*case, *[0] * 374) for case in FLU_AND_COLD]
    texts = [
        made_up.make_csv_line("", {1: "1"}),
        made_up.make_csv_line("flu", {2: "1"}),
        "short",
    ]
    lines = [(i, "a.csv", i, text) for i, text in enumerate(texts, start=2)]
    data_dir = write(
        cases, symptoms=[f"sign_{i}" for i in range(376)], case_lines=lines
    )

    predictions_df = prediction.stream_score_cases(spark, data_dir)

    flu, cold = 3 / 5 / 378, 2 / 5 / 377
    expected = [
        (2, "flu", 3 * flu / (3 * flu + cold)),
        (3, "cold", 2 * cold / (flu + 2 * cold)),
    ]
    assert_same_rows(predictions_df.collect(), expected)


def test_streaming_visit_scoring_deduplicates_symptoms(spark, write):
    mentions = [
        (1, " Cough", TUESDAY),
        (1, "cough", MONDAY),
        (2, "sneeze", None),
        (3, "?", MONDAY),
    ]
    reports = [
        (i, *mention) for i, mention in enumerate([*mentions, (0, "cough", MONDAY)])
    ]
    catalog = [("cough", "cough", 1), ("sneeze", "sneeze", 2)]
    data_dir = write(FLU_AND_COLD, symptom_reports=reports, symptom_catalog=catalog)

    assert_same_rows(
        prediction.stream_score_visits(spark, data_dir).collect(),
        [
            (1, 1, date(2024, 1, 2), "flu", FLU_GIVEN_COUGH),
            (2, 1, None, "cold", COLD_GIVEN_SNEEZE),
            (3, 0, date(2024, 1, 1), "flu", 3 / 5),
        ],
    )


def test_streaming_model_has_smoothed_priors_and_likelihoods(spark, write):
    assert_same_rows(
        training.stream_naive_bayes_update(spark, write(FLU_AND_COLD)).collect(),
        [
            ("flu", "cough", 2, 2, math.log(3 / 5), math.log(3 / 4)),
            ("cold", "sneeze", 1, 1, math.log(2 / 5), math.log(2 / 3)),
        ],
    )


def test_streaming_metrics_group_calls_by_event_date(spark, write):
    labelled_calls = [
        (MONDAY, 0, 0),
        (TUESDAY, 1, 0),
        (MONDAY, 0, 0),
        (MONDAY, 0, 1),
        (MONDAY, 1, 1),
    ]
    calls = [
        (i, 1, "a", *call, None)
        for i, call in enumerate([*labelled_calls, (None, 0, 0)])
    ]

    assert_same_rows(
        monitoring.stream_daily_metrics(spark, write(triage_calls=calls)).collect(),
        [
            ("a", date(2024, 1, 1), 4, 3, 0.75, 3 / 4 * 4 / 5 + 1 / 4 * 2 / 3),
            ("a", date(2024, 1, 2), 1, 0, 0.0, 0.0),
        ],
    )
