"""Jobs that train and explain decision trees for the most frequent diseases."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from casewise.operators.joins import lookup_join
from casewise.operators.models.tree import fit_tree
from casewise.plans.inputs import kept_cases
from casewise.recipe import DEFAULT_CONFIG, Recipe
from casewise.storage import create_local_dataframe

SWEEP_DEPTHS = (5, 10, 15, 20)


def decision_tree_nodes(
    spark: SparkSession, data_dir: str, recipe: Recipe = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row per tree node. Node i routes values <= its threshold to 2i, others to 2i+1."""
    cases = kept_cases(spark, data_dir, recipe)
    nodes = fit_tree(cases, recipe).nodes.values() if cases.train_rows else []
    rows = [
        (
            node.node_id,
            None if node.is_leaf else cases.features[node.feature_no],
            node.threshold,
            node.rows,
            node.impurity,
            node.predicted_index,
        )
        for node in nodes
    ]
    return create_local_dataframe(
        spark,
        sorted(rows),
        "node_id int, symptom_column string, threshold double, train_rows bigint, "
        "impurity double, predicted_index int",
    )


def decision_tree_predictions(
    spark: SparkSession, data_dir: str, recipe: Recipe = DEFAULT_CONFIG
) -> DataFrame:
    """Return the predicted class and decision path for each test case.

    ``confidence`` is the predicted class's share of the training rows in the same leaf.
    """
    cases = kept_cases(spark, data_dir, recipe)
    explanation_schema = (
        "conditions array<string>, predicted_index int, confidence double"
    )
    if not cases.has_both_sides:
        return create_local_dataframe(
            spark, [], f"case_id bigint, class_index int, {explanation_schema}"
        )

    tree = fit_tree(cases, recipe)
    leaf_rows = [
        (
            leaf_index,
            tree.conditions(leaf, cases.features),
            leaf.predicted_index,
            leaf.confidence,
        )
        for leaf_index, leaf in enumerate(tree.leaves)
    ]
    explanations_df = create_local_dataframe(
        spark, leaf_rows, f"leaf_no int, {explanation_schema}"
    )
    predictions_df = tree.predict(cases.test).select(
        "case_id", "class_index", "leaf_no"
    )
    return lookup_join(
        predictions_df, explanations_df, "leaf_no", spread_by="case_id"
    ).drop("leaf_no")


def decision_tree_importances(
    spark: SparkSession, data_dir: str, recipe: Recipe = DEFAULT_CONFIG
) -> DataFrame:
    """Return each symptom's feature importance, its share of the total impurity reduction."""
    cases = kept_cases(spark, data_dir, recipe)
    rows = []
    if cases.train_rows:
        importances = fit_tree(cases, recipe).importances()
        rows = [
            (name, *stats)
            for name, stats in zip(cases.features, importances, strict=True)
        ]
    return create_local_dataframe(
        spark, rows, "symptom_column string, split_count int, importance double"
    )


def tree_depth_sweep(
    spark: SparkSession, data_dir: str, recipe: Recipe = DEFAULT_CONFIG
) -> DataFrame:
    """Compare accuracy at maximum depths 5, 10, 15 and 20.

    Only the deepest tree is trained and scored; the others are derived by truncating it.
    """
    cases = kept_cases(spark, data_dir, recipe)
    rows = []
    if cases.has_both_sides:
        deepest_tree = fit_tree(cases, replace(recipe, max_depth=max(SWEEP_DEPTHS)))
        rows = deepest_tree.try_depths(cases.test, SWEEP_DEPTHS)
    return create_local_dataframe(
        spark,
        rows,
        "max_depth int, train_rows bigint, test_rows bigint, leaf_count int, "
        "train_accuracy double, test_accuracy double",
    )
