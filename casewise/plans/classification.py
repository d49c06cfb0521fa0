"""End-to-end jobs that train and evaluate classifiers of the most frequent diseases in a CSV export.

All jobs share the same preprocessing: drop the ignored column, reject invalid lines, filter to the
top classes, index the labels and split into train and test sets. Models are fitted on training rows
only, and the label is never used as a feature.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.operators.evaluation.holdout import (
    class_report,
    confusion_tables,
    compute_confusion_matrix,
)
from casewise.operators.evaluation.metrics import METRICS, mark_best, summary_metrics
from casewise.operators.models import naive_bayes
from casewise.operators.models.logistic import LogisticTrainer, Penalty
from casewise.operators.models.scoring import with_prediction
from casewise.operators.models.tree import fit_tree
from casewise.operators.preparation.trimming import PreparedCases, prepare_cases
from casewise.recipe import DEFAULT_CONFIG, Recipe
from casewise.session import run_concurrently
from casewise.sources.exports import Export, read_export_files, read_export_table
from casewise.storage import (
    Folder,
    create_local_dataframe,
    materialize,
    resolve_output_folder,
)


def naive_bayes_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recipe: Recipe = DEFAULT_CONFIG,
) -> DataFrame:
    """Train and evaluate multinomial naive Bayes on ``case_lines``."""
    export = read_export_table(spark, data_dir, header_names=False)
    return classify_export(
        export, "naive_bayes", resolve_output_folder(spark, output_dir), recipe
    )


def decision_tree_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recipe: Recipe = DEFAULT_CONFIG,
) -> DataFrame:
    """Train and evaluate a Gini decision tree on ``case_lines``."""
    export = read_export_table(spark, data_dir, header_names=False)
    return classify_export(
        export, "decision_tree", resolve_output_folder(spark, output_dir), recipe
    )


def logistic_regression_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recipe: Recipe = DEFAULT_CONFIG,
) -> DataFrame:
    """Train elastic-net logistic regression on ``case_lines`` for a few iterations and evaluate it."""
    export = read_export_table(spark, data_dir, header_names=False)
    return classify_export(
        export, "logistic_regression", resolve_output_folder(spark, output_dir), recipe
    )


def model_comparison_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recipe: Recipe = DEFAULT_CONFIG,
) -> DataFrame:
    """Train all three classifiers on the same split of ``case_lines`` and flag the best."""
    export = read_export_table(spark, data_dir, header_names=False)
    return compare_on_export(export, resolve_output_folder(spark, output_dir), recipe)


def model_confusion_matrices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recipe: Recipe = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute confusion matrices for naive Bayes and the decision tree on ``case_lines``.

    Each matrix has one column per predicted class and is written under its model's name. Returns
    no rows if the training set is empty.
    """
    prepared = prepare_cases(
        read_export_table(spark, data_dir, header_names=False).source(), recipe
    )
    model_names = ["naive_bayes", "decision_tree"]
    trials = _evaluate_classifiers(
        model_names if prepared.train_rows else [], prepared, recipe
    )
    matrices_df = confusion_tables(
        prepared, _build_confusion_counts(prepared, trials), recipe.class_limit
    )
    resolve_output_folder(spark, output_dir).write_all(
        **{
            name: matrices_df.filter(F.col("model_name") == name)
            for name in model_names
        }
    )
    return matrices_df


def random_split_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recipe: Recipe = DEFAULT_CONFIG,
) -> DataFrame:
    """Train all three classifiers on a random split of ``case_lines`` and predict on the test set."""
    export = read_export_table(spark, data_dir, header_names=False)
    return predict_on_export(
        export,
        resolve_output_folder(spark, output_dir),
        replace(recipe, split="random"),
    )


def random_split_csv_files(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    recipe: Recipe = DEFAULT_CONFIG,
) -> DataFrame:
    """Train all three classifiers on a random split of CSV files and predict on the test set."""
    export = read_export_files(spark, path)
    return predict_on_export(
        export,
        resolve_output_folder(spark, output_dir),
        replace(recipe, split="random"),
    )


def classify_csv_files(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    model_name: str = "naive_bayes",
    recipe: Recipe = DEFAULT_CONFIG,
) -> DataFrame:
    """Train and evaluate one of the ``CLASSIFIERS`` on CSV files with a header."""
    export = read_export_files(spark, path)
    return classify_export(
        export, model_name, resolve_output_folder(spark, output_dir), recipe
    )


def compare_csv_files(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    recipe: Recipe = DEFAULT_CONFIG,
) -> DataFrame:
    """Train all three classifiers on the same split of CSV files with a header and flag the best."""
    export = read_export_files(spark, path)
    return compare_on_export(export, resolve_output_folder(spark, output_dir), recipe)


@dataclass(frozen=True)
class Trial:
    """A trained classifier and its test results. ``predict`` adds a ``predicted_index`` column."""

    predict: Callable[[DataFrame], DataFrame]
    confusion: np.ndarray
    objective: float | None = None

    @classmethod
    def of(
        cls, predict: Callable[[DataFrame], DataFrame], prepared: PreparedCases
    ) -> "Trial":
        return cls(predict, compute_confusion_matrix(prepared, predict(prepared.test)))


def _evaluate_naive_bayes(prepared: PreparedCases, recipe: Recipe) -> Trial:
    model = naive_bayes.fit(prepared, recipe.smoothing)
    return Trial.of(partial(with_prediction, model=model), prepared)


def _evaluate_decision_tree(prepared: PreparedCases, recipe: Recipe) -> Trial:
    return Trial.of(fit_tree(prepared, recipe).predict, prepared)


def _evaluate_logistic_regression(prepared: PreparedCases, recipe: Recipe) -> Trial:
    fit_result = LogisticTrainer(prepared, recipe).fit(
        Penalty.of(recipe), recipe.max_iterations
    )
    trial = Trial.of(partial(with_prediction, model=fit_result.model), prepared)
    return replace(trial, objective=fit_result.objective)


CLASSIFIERS: dict[str, Callable[[PreparedCases, Recipe], Trial]] = {
    "naive_bayes": _evaluate_naive_bayes,
    "decision_tree": _evaluate_decision_tree,
    "logistic_regression": _evaluate_logistic_regression,
}

PREDICTION_COLUMNS = {
    "naive_bayes": "bayes_index",
    "decision_tree": "tree_index",
    "logistic_regression": "logistic_index",
}


def classify_export(
    export: Export, model_name: str, output: Folder, recipe: Recipe = DEFAULT_CONFIG
) -> DataFrame:
    """Train a classifier and return each selected disease's confusion matrix row with overall metrics.

    Logistic regression also reports its final ``objective``. Returns no rows if the training set is
    empty. Writes ``metrics``, and ``confusion_matrix`` with one column per predicted class.
    """
    train_and_evaluate = CLASSIFIERS[model_name]
    prepared = prepare_cases(export.source(), recipe)
    trials, objective = {}, None
    if prepared.train_rows:
        trials[model_name] = trial = train_and_evaluate(prepared, recipe)
        report_df = class_report(prepared, trial.confusion, recipe.class_limit)
        objective = trial.objective
    else:
        report_df = class_report(
            prepared, compute_confusion_matrix(prepared, None), recipe.class_limit
        ).limit(0)

    counts_df = _build_confusion_counts(prepared, trials)
    metrics_row = output.write_all(
        confusion_matrix=confusion_tables(prepared, counts_df, recipe.class_limit),
        metrics=_compute_metrics(prepared, counts_df),
    )["metrics"].first()
    overall_metrics = {
        name: metrics_row[name] if metrics_row else None for name in METRICS
    }
    if model_name == "logistic_regression":
        overall_metrics["objective"] = objective
    return report_df.withColumns(
        {name: F.lit(value).cast("double") for name, value in overall_metrics.items()}
    )


def compare_on_export(
    export: Export, output: Folder, recipe: Recipe = DEFAULT_CONFIG
) -> DataFrame:
    """Return test metrics per classifier, flagging the best by weighted F1. Writes ``comparison``."""
    prepared = prepare_cases(export.source(), recipe)
    trials = _evaluate_classifiers(
        list(CLASSIFIERS) if prepared.has_both_sides else [], prepared, recipe
    )
    metrics_df = materialize(
        _compute_metrics(prepared, _build_confusion_counts(prepared, trials))
    )
    return (output / "comparison").write(mark_best(metrics_df, "model_name"))


def predict_on_export(
    export: Export, output: Folder, recipe: Recipe = DEFAULT_CONFIG
) -> DataFrame:
    """Return every prepared row with its split and, for test rows, each classifier's prediction.

    The split is materialized before fitting, so all models use the same train and test sets even
    with a random split. Writes ``metrics``.
    """
    prepared = prepare_cases(export.source(), recipe)
    trials = _evaluate_classifiers(
        list(CLASSIFIERS) if prepared.has_both_sides else [], prepared, recipe
    )
    (output / "metrics").write(
        _compute_metrics(prepared, _build_confusion_counts(prepared, trials))
    )

    null_predictions = dict.fromkeys(
        PREDICTION_COLUMNS.values(), F.lit(None).cast("int")
    )
    test_df = prepared.test.withColumns(null_predictions)
    for name, trial in trials.items():
        predictions_df = trial.predict(test_df).withColumn(
            PREDICTION_COLUMNS[name], F.col("predicted_index")
        )
        test_df = predictions_df.select(test_df.columns)
    combined_df = prepared.train.withColumns(null_predictions).unionByName(test_df)
    return combined_df.select(
        prepared.key, "disease", "class_index", "split_name", *null_predictions
    )


def _evaluate_classifiers(
    names: Sequence[str], prepared: PreparedCases, recipe: Recipe
) -> dict[str, Trial]:
    tasks = [partial(CLASSIFIERS[name], prepared, recipe) for name in names]
    return dict(
        zip(names, run_concurrently(prepared.rows.sparkSession, *tasks), strict=True)
    )


def _build_confusion_counts(
    prepared: PreparedCases, trials: Mapping[str, Trial]
) -> DataFrame:
    rows = [
        (name, actual, predicted, count)
        for name, trial in trials.items()
        for (actual, predicted), count in np.ndenumerate(trial.confusion)
        if count or actual == predicted
    ]
    schema = "model_name string, actual int, predicted int, cases bigint"
    return create_local_dataframe(prepared.rows.sparkSession, rows, schema)


def _compute_metrics(prepared: PreparedCases, cells: DataFrame) -> DataFrame:
    return summary_metrics(cells.filter("cases > 0"), ["model_name"]).selectExpr(
        "model_name",
        f"{prepared.train_rows}L AS train_rows",
        "cases AS test_rows",
        *METRICS,
    )
