"""Test every job that can be expressed in SQL against its DuckDB reference query."""

import pytest

from casewise.plans import (
    bayes,
    bayes_sql,
    classification,
    classification_sql,
    evaluation,
    evaluation_sql,
    feature_selection,
    feature_selection_sql,
    ingest,
    ingest_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    visits,
    visits_sql,
)
from casewise.streaming import (
    arrivals,
    final_results_sql,
    monitoring,
    prediction,
    training,
)
from tests.comparison import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    profiling.dataset_profile: profiling_sql.DATASET_PROFILE,
    profiling.missing_value_report: profiling_sql.MISSING_VALUE_REPORT,
    profiling.disease_symptom_profile: profiling_sql.DISEASE_SYMPTOM_PROFILE,
    preparation.assemble_feature_vectors: preparation_sql.ASSEMBLE_FEATURE_VECTORS,
    preparation.symptoms_long_form: preparation_sql.SYMPTOMS_LONG_FORM,
    preparation.fill_missing_symptoms: preparation_sql.FILL_MISSING_SYMPTOMS,
    preparation.label_index: preparation_sql.LABEL_INDEX,
    preparation.label_index_apply: preparation_sql.LABEL_INDEX_APPLY,
    preparation.trim_to_top_classes: preparation_sql.TRIM_TO_TOP_CLASSES,
    preparation.keyed_split: preparation_sql.KEYED_SPLIT,
    ingest.csv_schema_inference: ingest_sql.CSV_SCHEMA_INFERENCE,
    ingest.csv_ingest: ingest_sql.CSV_INGEST,
    ingest.prepare_cases_job: ingest_sql.PREPARED_CASES,
    classification.naive_bayes_job: classification_sql.NAIVE_BAYES_REPORT,
    bayes.naive_bayes_parameters: bayes_sql.NAIVE_BAYES_PARAMETERS,
    bayes.naive_bayes_predictions: bayes_sql.NAIVE_BAYES_PREDICTIONS,
    bayes.naive_bayes_class_auc: bayes_sql.NAIVE_BAYES_CLASS_AUC,
    bayes.naive_bayes_calibration: bayes_sql.NAIVE_BAYES_CALIBRATION,
    bayes.naive_bayes_cross_validation: bayes_sql.NAIVE_BAYES_CROSS_VALIDATION,
    bayes.naive_bayes_all_diseases: bayes_sql.NAIVE_BAYES_ALL_DISEASES,
    feature_selection.chi_square_selection: feature_selection_sql.CHI_SQUARE_SELECTION,
    feature_selection.selected_features_naive_bayes: (
        feature_selection_sql.SELECTED_FEATURES_NAIVE_BAYES
    ),
    feature_selection.gini_split_gains: feature_selection_sql.GINI_SPLIT_GAINS,
    feature_selection.redundant_symptom_columns: feature_selection_sql.REDUNDANT_SYMPTOM_COLUMNS,
    feature_selection.symptom_correlations: feature_selection_sql.SYMPTOM_CORRELATIONS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.per_class_metrics: evaluation_sql.PER_CLASS_METRICS,
    evaluation.paired_classifier_comparison: evaluation_sql.PAIRED_CLASSIFIER_COMPARISON,
    evaluation.roc_auc_one_vs_rest: evaluation_sql.ROC_AUC_ONE_VS_REST,
    evaluation.roc_curve_points: evaluation_sql.ROC_CURVE_POINTS,
    visits.symptom_vocabulary: visits_sql.SYMPTOM_VOCABULARY,
    visits.encode_symptom_reports: visits_sql.ENCODE_SYMPTOM_REPORTS,
    visits.train_from_reports: visits_sql.TRAIN_FROM_REPORTS,
    visits.validate_on_visits: visits_sql.VALIDATE_ON_VISITS,
    visits.score_new_visits: visits_sql.SCORE_NEW_VISITS,
    arrivals.stream_csv_ingest: final_results_sql.FILE_LINE_COUNTS,
    prediction.stream_score_cases: final_results_sql.CASE_PREDICTIONS,
    prediction.stream_score_visits: final_results_sql.VISIT_PREDICTIONS,
    training.stream_naive_bayes_update: final_results_sql.MODEL_PARAMETERS,
    monitoring.stream_daily_metrics: final_results_sql.DAILY_METRICS,
}

JOBS_THAT_SPLIT = [
    classification.naive_bayes_job,
    bayes.naive_bayes_parameters,
    bayes.naive_bayes_predictions,
    bayes.naive_bayes_class_auc,
    bayes.naive_bayes_calibration,
    bayes.naive_bayes_all_diseases,
    feature_selection.selected_features_naive_bayes,
    visits.train_from_reports,
]


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"], indirect=True)
@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_sql(spark, job, tables, odd, odd_full_width):
    if job is prediction.stream_score_cases and tables == odd:
        # A model trained on the typed case records can only score lines with the same columns.
        tables = odd_full_width
    assert_matches_sql(job(spark, tables), REFERENCE_SQL_BY_JOB[job], tables)


@pytest.mark.parametrize("tables", ["untrained", "untested"], indirect=True)
@pytest.mark.parametrize("job", JOBS_THAT_SPLIT)
def test_job_matches_sql_with_empty_train_or_test_split(spark, job, tables):
    assert_matches_sql(job(spark, tables), REFERENCE_SQL_BY_JOB[job], tables)
