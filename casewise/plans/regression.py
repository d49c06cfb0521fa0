"""Jobs that fit, inspect and tune multinomial logistic regression on the typed table of cases."""

from pyspark.sql import DataFrame, SparkSession

from casewise.operators.models.logistic import LogisticTrainer, Penalty
from casewise.operators.models.scoring import count_correct, with_probabilities
from casewise.operators.preparation.trimming import prepare_untrimmed
from casewise.plans.inputs import kept_cases
from casewise.recipe import DEFAULT_CONFIG, Recipe
from casewise.sources.records import read_record_source
from casewise.storage import (
    collect_summary,
    create_local_dataframe,
    resolve_output_folder,
)

# The default penalty shrinks almost all coefficients to zero; this one gives a usable classifier.
WEAK_PENALTY = Penalty(strength=0.01, l1_share=0.0)

REGULARIZATION_STRENGTHS = (0.3, 0.1, 0.03, 0.01)

# Comparing model accuracy needs less precision, and so fewer passes, than publishing a model.
COMPARISON_TOLERANCE = 1e-4

# With hundreds of classes each pass is expensive, and the last 0.1% of the objective changes few
# predictions.
MANY_CLASSES_TOLERANCE = 1e-3


def logistic_coefficients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recipe: Recipe = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the converged elastic-net coefficients, showing which symptoms have non-zero weights.

    Writes the table as ``coefficients``.
    """
    cases = kept_cases(spark, data_dir, recipe)
    rows = []
    if cases.train_rows:
        model = LogisticTrainer(cases, recipe).fit(Penalty.of(recipe)).model
        terms = ["(intercept)", *cases.features]
        rows = [
            (class_index, term, class_info.disease, coefficient)
            for class_index, class_info in enumerate(cases.classes)
            if class_info.train_rows
            for term, coefficient in zip(
                terms,
                [model.intercepts[class_index], *model.weights[:, class_index]],
                strict=True,
            )
        ]
    schema = "class_index int, term string, disease string, coefficient double"
    output_folder = resolve_output_folder(spark, output_dir)
    return (output_folder / "coefficients").write(
        create_local_dataframe(spark, rows, schema)
    )


def logistic_predictions(
    spark: SparkSession, data_dir: str, recipe: Recipe = DEFAULT_CONFIG
) -> DataFrame:
    """Predict class probabilities for each test case with a weakly regularized model."""
    cases = kept_cases(spark, data_dir, recipe)
    if not cases.train_rows:
        prediction_schema = "probabilities array<double>, predicted_index int"
        return create_local_dataframe(
            spark, [], f"case_id bigint, class_index int, {prediction_schema}"
        )

    model = LogisticTrainer(cases, recipe).fit(WEAK_PENALTY).model
    zero_padding = f"array_repeat(0D, {recipe.class_limit - len(cases.classes)})"
    return with_probabilities(cases.test, model).selectExpr(
        "case_id",
        "class_index",
        f"concat(probabilities, {zero_padding}) AS probabilities",
        "int(array_position(probabilities, array_max(probabilities))) - 1 AS predicted_index",
    )


def logistic_training_history(
    spark: SparkSession, data_dir: str, recipe: Recipe = DEFAULT_CONFIG
) -> DataFrame:
    """Return the training state per iteration, to check whether ``max_iterations`` is enough.

    Iteration 0 is the initial model, based only on class priors. ``objective_gap`` is the distance
    to the objective at convergence. Iterations after convergence repeat the final state.
    """
    cases = kept_cases(spark, data_dir, recipe)
    rows = []
    if cases.train_rows:
        fit = LogisticTrainer(cases, recipe).fit(Penalty.of(recipe))
        for iteration in range(recipe.max_iterations + 1):
            state = fit.history[min(iteration, len(fit.history) - 1)]
            objective_gap = state.objective - fit.objective
            rows.append(
                (iteration, state.objective, state.nonzero_coefficients, objective_gap)
            )
    schema = "iteration_no int, objective double, nonzero_coefficients int, objective_gap double"
    return create_local_dataframe(spark, rows, schema)


def logistic_regularization_path(
    spark: SparkSession, data_dir: str, recipe: Recipe = DEFAULT_CONFIG
) -> DataFrame:
    """Report non-zero coefficient counts and test accuracy as regularization strength decreases."""
    cases = kept_cases(spark, data_dir, recipe)
    rows = []
    if cases.has_both_sides:
        penalties = [
            Penalty(strength, recipe.l1_share) for strength in REGULARIZATION_STRENGTHS
        ]
        fits = LogisticTrainer(cases, recipe).fit_all(penalties, COMPARISON_TOLERANCE)
        counts_df = count_correct(cases.test, [fit.model for fit in fits])
        for i, test_count, correct_count in sorted(collect_summary(counts_df)):
            metrics = (
                fits[i].objective,
                fits[i].nonzero_coefficients,
                correct_count / test_count,
            )
            rows.append((i + 1, REGULARIZATION_STRENGTHS[i], test_count, *metrics))
    return create_local_dataframe(
        spark,
        rows,
        "setting_no int, strength double, test_rows bigint, objective double, "
        "nonzero_coefficients int, test_accuracy double",
    )


def logistic_all_diseases(
    spark: SparkSession, data_dir: str, recipe: Recipe = DEFAULT_CONFIG
) -> DataFrame:
    """Fit a weakly regularized model on all diseases and report its test accuracy.

    Cases of diseases without training rows count as misclassified.
    """
    cases = prepare_untrimmed(read_record_source(spark, data_dir), recipe)
    rows = []
    if cases.has_both_sides:
        fit = LogisticTrainer(cases, recipe).fit(
            WEAK_PENALTY, tolerance=MANY_CLASSES_TOLERANCE
        )
        _, test_count, correct_count = count_correct(cases.test, [fit.model]).first()
        class_count = len(cases.class_train_rows)
        rows = [
            (
                class_count,
                cases.train_rows,
                test_count,
                fit.objective,
                correct_count / test_count,
            )
        ]
    return create_local_dataframe(
        spark,
        rows,
        "class_count int, train_rows bigint, test_rows bigint, objective double, accuracy double",
    )
