"""Jobs that fit, evaluate and tune naive Bayes on the typed case table."""

from dataclasses import replace
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.functions.expressions import name_at
from casewise.operators.evaluation import roc
from casewise.operators.evaluation.holdout import (
    confidence_bands,
    summarise_disease_predictions,
)
from casewise.operators.evaluation.metrics import mark_best
from casewise.operators.features.totals import ClassSums, disease_totals, top_class_sums
from casewise.operators.models import naive_bayes
from casewise.operators.models.ranking import predict_top_classes
from casewise.operators.models.scoring import with_probabilities
from casewise.operators.preparation.classes import get_top_classes, build_class_index
from casewise.operators.preparation.splitting import IS_TEST, IS_TRAIN
from casewise.operators.preparation.trimming import PreparedCases
from casewise.plans.inputs import load_clean_cases, kept_cases
from casewise.recipe import DEFAULT_CONFIG, Recipe
from casewise.sources.records import read_record_source
from casewise.storage import (
    collect_summary,
    create_local_dataframe,
    materialize,
    resolve_output_folder,
)

FOLDS = 5
SMOOTHING_GRID = (0.1, 1.0, 10.0)

# Probabilities equal to this many decimal places are treated as ties.
SCORE_DECIMALS = 9


def naive_bayes_parameters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recipe: Recipe = DEFAULT_CONFIG,
) -> DataFrame:
    """Fit the model and return its priors and likelihoods, also writing them to ``parameters``."""
    source = read_record_source(spark, data_dir).then(lambda cases: cases.split(recipe))
    diseases, totals = top_class_sums(source, recipe.class_limit, trains=IS_TRAIN)
    model = naive_bayes.fit_from_sums(totals, recipe.smoothing)
    rows = [
        (
            idx,
            name,
            disease,
            int(totals.rows[idx]),
            int(feature_sum),
            model.intercepts[idx],
            weight,
        )
        for idx, disease in enumerate(diseases)
        if totals.rows[idx]
        for name, feature_sum, weight in zip(
            source.features, totals.sums[:, idx], model.weights[:, idx], strict=True
        )
    ]
    parameters_df = create_local_dataframe(
        spark,
        rows,
        "class_index int, symptom_column string, disease string, train_rows bigint, "
        "feature_sum bigint, log_prior double, log_likelihood double",
    )
    return (resolve_output_folder(spark, output_dir) / "parameters").write(
        parameters_df
    )


def naive_bayes_predictions(
    spark: SparkSession, data_dir: str, recipe: Recipe = DEFAULT_CONFIG
) -> DataFrame:
    """Predict each test case's disease, with the predicted and true class probabilities."""
    cases = kept_cases(spark, data_dir, recipe)
    return _compute_test_posteriors(cases, recipe).select(
        "case_id",
        "class_index",
        "predicted_index",
        name_at(cases.diseases, "predicted_index").alias("predicted_disease"),
        F.get("probabilities", "predicted_index").alias("predicted_probability"),
        F.get("probabilities", "class_index").alias("true_probability"),
    )


def naive_bayes_class_auc(
    spark: SparkSession, data_dir: str, recipe: Recipe = DEFAULT_CONFIG
) -> DataFrame:
    """Compute one-vs-rest ROC-AUC for each disease from its predicted probabilities."""
    cases = kept_cases(spark, data_dir, recipe)
    if cases.train_rows:
        # Scaling to integers gives the same order as ``round`` without its slow decimal arithmetic.
        scores = F.transform(
            "probabilities", lambda p: F.floor(p * 10**SCORE_DECIMALS + 0.5)
        )
        scored_df = _compute_test_posteriors(cases, recipe).withColumn("scores", scores)
    else:
        scored_df = cases.test.withColumn(
            "scores", F.array_repeat(F.lit(0.0), len(cases.classes))
        )
    auc_df = roc.one_vs_rest_auc(roc.score_counts(scored_df, "class_index", "scores"))
    auc_by_class = {
        row.class_no: row.auc for row in collect_summary(auc_df) if row.auc is not None
    }
    macro_auc = fmean(auc_by_class.values()) if auc_by_class else None
    rows = [
        (
            idx,
            c.disease,
            c.test_rows,
            cases.test_rows - c.test_rows,
            auc_by_class.get(idx),
            macro_auc,
        )
        for idx, c in enumerate(cases.classes)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "class_index int, disease string, positives bigint, negatives bigint, auc double, "
        "macro_auc double",
    )


def naive_bayes_calibration(
    spark: SparkSession, data_dir: str, recipe: Recipe = DEFAULT_CONFIG
) -> DataFrame:
    """Evaluate probability calibration by measuring accuracy in ten confidence bins.

    ``other_rows`` counts test cases whose disease is outside the selected classes. These are always
    misclassified, and their bins show how confident the model is in those predictions.
    """
    cases = load_clean_cases(spark, data_dir).split(recipe).materialized()
    top_classes = get_top_classes(
        disease_totals(cases.rows, trains=IS_TRAIN), recipe.class_limit
    )
    totals = ClassSums.from_totals(
        enumerate(top_classes), len(top_classes), len(cases.features)
    )
    test_df = cases.rows.filter(IS_TEST) if totals.rows.any() else cases.rows.limit(0)
    predictions_df = with_probabilities(
        test_df, naive_bayes.fit_from_sums(totals, recipe.smoothing)
    )
    return confidence_bands(
        predictions_df, [row.disease for row in top_classes], SCORE_DECIMALS
    )


def naive_bayes_cross_validation(
    spark: SparkSession,
    data_dir: str,
    folds: int = FOLDS,
    recipe: Recipe = DEFAULT_CONFIG,
) -> DataFrame:
    """Tune the smoothing parameter with k-fold cross-validation rather than a single split."""
    cases = kept_cases(spark, data_dir, recipe)
    counts_df = materialize(naive_bayes.cross_validate(cases, SMOOTHING_GRID, folds))
    accuracy = F.col("correct_rows") / F.col("test_rows")
    mean_accuracy = F.avg(accuracy).over(Window.partitionBy("setting_no"))
    results_df = counts_df.withColumns(
        {"accuracy": accuracy, "mean_accuracy": mean_accuracy}
    )
    return mark_best(results_df, "setting_no", "mean_accuracy")


def naive_bayes_all_diseases(
    spark: SparkSession, data_dir: str, recipe: Recipe = DEFAULT_CONFIG
) -> DataFrame:
    """Train on all diseases and report each one's results and most common misclassification.

    This scales to many diseases because the class index, model and counts all remain DataFrames.
    """
    cases = load_clean_cases(spark, data_dir).split(recipe).materialized()
    classes_df = materialize(
        build_class_index(disease_totals(cases.rows, trains=IS_TRAIN))
    )
    model_df = naive_bayes.build_model_table(
        classes_df, len(cases.features), recipe.smoothing
    )
    test_cases = replace(cases, rows=cases.rows.filter(IS_TEST))
    predictions_df = predict_top_classes(
        test_cases, model_df, tie_order="class_index", keep=["disease"]
    )
    report_df = (
        classes_df.selectExpr(
            "disease",
            "class_index",
            "train_rows",
            "case_count - train_rows AS test_rows",
        )
        .join(summarise_disease_predictions(predictions_df), "disease", "left")
        .fillna(0, ["correct_rows", "predicted_rows", "mistaken_rows"])
    )
    return report_df.limit(0) if model_df.isEmpty() else report_df


def _compute_test_posteriors(cases: PreparedCases, recipe: Recipe) -> DataFrame:
    """Fit the model and score the test set. Return no rows if the training set is empty."""
    test_df = cases.test if cases.train_rows else cases.test.limit(0)
    return with_probabilities(test_df, naive_bayes.fit(cases, recipe.smoothing))
