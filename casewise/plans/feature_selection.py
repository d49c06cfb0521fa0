"""Feature selection and dimensionality reduction jobs for symptom features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.operators.features.covariance import (
    compute_correlations,
    compute_feature_moments,
    compute_principal_components,
)
from casewise.operators.features.redundancy import find_redundant_columns
from casewise.operators.features.selection import (
    gini_gains,
    rank_by_chi_square,
    greedy_forward_select,
)
from casewise.operators.features.totals import training_sums
from casewise.operators.models import naive_bayes
from casewise.operators.models.scoring import count_correct
from casewise.plans.inputs import load_clean_cases, kept_cases
from casewise.recipe import DEFAULT_CONFIG, Recipe
from casewise.sources.records import read_records, read_record_source
from casewise.storage import (
    collect_summary,
    create_local_dataframe,
    resolve_output_folder,
)

SELECTED_FEATURES = 50
GREEDY_FEATURES = 10
COMPONENTS = 20
SUBSET_SIZES = (10, 25, 50, 100)


def chi_square_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top: int = SELECTED_FEATURES,
    recipe: Recipe = DEFAULT_CONFIG,
) -> DataFrame:
    """Rank symptoms by chi-square against the most frequent diseases and select the top features.

    Writes ``selected_cases``: the cases of those diseases with only the selected features.
    """
    prepared = kept_cases(spark, data_dir, recipe)
    class_counts = [class_info.rows for class_info in prepared.classes]
    ranked = (
        rank_by_chi_square(prepared.rows, class_counts, len(prepared.features))
        if class_counts
        else []
    )

    selected_indices = sorted(score.feature_no for score in ranked[:top])
    selected_df = prepared.to_wide(
        "case_id", "disease", "class_index", positions=selected_indices
    )
    (resolve_output_folder(spark, output_dir) / "selected_cases").write(selected_df)
    rows = [
        (
            prepared.features[score.feature_no],
            score.statistic,
            score.degrees_of_freedom,
            rank,
        )
        for rank, score in enumerate(ranked, start=1)
    ]
    schema = "symptom_column string, chi_square double, degrees_of_freedom int, feature_rank int"
    return create_local_dataframe(spark, rows, schema).withColumn(
        "is_selected", F.col("feature_rank") <= top
    )


def selected_features_naive_bayes(
    spark: SparkSession, data_dir: str, recipe: Recipe = DEFAULT_CONFIG
) -> DataFrame:
    """Compare naive Bayes test accuracy using the top 10, 25, 50, 100 and all symptoms.

    Symptoms are ranked on the training set only. All models are evaluated in a single pass.
    """
    prepared = kept_cases(spark, data_dir, recipe)
    schema = "feature_count int, test_rows bigint, correct_rows bigint, accuracy double"
    if not prepared.has_both_sides:
        return create_local_dataframe(spark, [], schema)

    class_counts = [class_info.train_rows for class_info in prepared.classes]
    ranked = rank_by_chi_square(prepared.train, class_counts, len(prepared.features))
    ranked_indices = [score.feature_no for score in ranked]
    sizes = [*(size for size in SUBSET_SIZES if size < len(ranked)), len(ranked)]
    feature_sums = training_sums(prepared)
    models = [
        naive_bayes.fit_from_sums(feature_sums, recipe.smoothing, ranked_indices[:size])
        for size in sizes
    ]
    counts = sorted(collect_summary(count_correct(prepared.test, models)))
    rows = [
        (sizes[model_index], total, correct, correct / total)
        for model_index, total, correct in counts
    ]
    return create_local_dataframe(spark, rows, schema)


def gini_split_gains(
    spark: SparkSession, data_dir: str, recipe: Recipe = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the Gini gain of splitting on each symptom's presence, for the most frequent diseases."""
    return create_local_dataframe(
        spark,
        gini_gains(read_record_source(spark, data_dir), recipe.class_limit),
        "symptom_column string, absent_rows bigint, present_rows bigint, split_impurity double, "
        "gain double",
    )


def greedy_symptom_selection(
    spark: SparkSession,
    data_dir: str,
    top: int = GREEDY_FEATURES,
    recipe: Recipe = DEFAULT_CONFIG,
) -> DataFrame:
    """Use greedy forward selection to find the symptoms that jointly best separate the diseases."""
    prepared = kept_cases(spark, data_dir, recipe)
    steps = greedy_forward_select(prepared, top) if prepared.classes else []
    rows = [
        (round_no, prepared.features[step.feature_no], step.group_count, step.impurity)
        for round_no, step in enumerate(steps, start=1)
    ]
    schema = "round_no int, symptom_column string, group_count int, impurity double"
    return create_local_dataframe(spark, rows, schema)


def redundant_symptom_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect constant columns and duplicates of earlier columns, without a hard-coded drop list.

    Checks all symptom columns, using only cases with no null or negative symptom values.
    """
    cases = read_records(spark, data_dir, keep_stray=True).measured()
    schema = (
        "symptom_column string, sample_variance double, verdict string, copy_of string"
    )
    return create_local_dataframe(spark, find_redundant_columns(cases), schema)


def symptom_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlation and co-occurrence count for each pair of non-constant symptoms."""
    return compute_correlations(load_clean_cases(spark, data_dir))


def principal_components(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top: int = COMPONENTS,
) -> DataFrame:
    """Run PCA on the clean cases and return the top components with their explained variance.

    Writes ``coordinates``: each mean-centered case projected onto those components.
    """
    cases = load_clean_cases(spark, data_dir).materialized()
    moments = compute_feature_moments(cases)
    components = compute_principal_components(moments, top)
    coordinates = components.coordinates().alias("coordinates")
    output = resolve_output_folder(spark, output_dir)
    (output / "coordinates").write(cases.rows.select("case_id", "disease", coordinates))

    total_variance = moments.covariance.trace()
    rows = [
        (
            index + 1,
            variance,
            variance / total_variance,
            components.projection.weights[:, index].tolist(),
        )
        for index, variance in enumerate(components.variances)
        if total_variance > 0
    ]
    return create_local_dataframe(
        spark,
        rows,
        "component_no int, explained_variance double, variance_share double, "
        "loadings array<double>",
    )
