"""Scoring for linear classifiers, shared by naive Bayes and logistic regression.

A single model over the retained classes is embedded in the query plan as a literal, so scoring is a
projection that stays in the JVM. With many models or hundreds of classes, a numpy matrix product
is faster.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.functions.batches import matrix_to_lists, slice_batch
from casewise.functions.expressions import with_pushdown_barrier, constant_array
from casewise.operators.models.linear import TIE_TOLERANCE, LinearModel, best_class


def with_prediction(rows: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``predicted_index``."""
    return with_pushdown_barrier(
        rows.withColumn(
            "predicted_index", _first_best_index(_shifted_log_scores(model))
        )
    )


def with_probabilities(rows: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``predicted_index`` and ``probabilities``, the posterior of every class."""
    total = F.aggregate("odds", F.lit(0.0), lambda acc, odds: acc + odds)
    totals = F.array_repeat(total, len(model.intercepts))
    return with_pushdown_barrier(
        rows.withColumn("gaps", _shifted_log_scores(model))
        .withColumn("odds", F.transform("gaps", F.exp))
        .select(
            *rows.columns,
            _first_best_index(F.col("gaps")).alias("predicted_index"),
            F.zip_with("odds", totals, lambda odds, total: odds / total).alias(
                "probabilities"
            ),
        )
    )


def count_correct(
    rows: DataFrame, models: Sequence[LinearModel], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``test_rows`` and ``correct_rows`` per ``model_no`` and group in one pass."""
    return _count_correct_predictions(
        rows, _predicted_classes([models], F.lit(0)), group_cols
    )


def count_correct_by_fold(
    rows: DataFrame, models: Sequence[Sequence[LinearModel]]
) -> DataFrame:
    """Compute ``test_rows`` and ``correct_rows`` per ``model_no`` and ``fold_no``.

    Rows are scored only by their own fold's models. All folds must have the same number of models.
    """
    return _count_correct_predictions(
        rows, _predicted_classes(models, F.col("fold_no")), ["fold_no"]
    )


def _count_correct_predictions(
    rows: DataFrame, predictions: Column, group_cols: Sequence[str]
) -> DataFrame:
    exploded_predictions = F.posexplode(predictions).alias("model_no", "answer")
    return (
        rows.select(*group_cols, "class_index", exploded_predictions)
        .groupBy("model_no", *group_cols)
        .agg(
            F.count("*").alias("test_rows"),
            F.count_if(F.col("answer") == F.col("class_index")).alias("correct_rows"),
        )
    )


def _shifted_log_scores(model: LinearModel) -> Column:
    """Return each class's log score minus the maximum log score."""
    intercepts = constant_array(model.intercepts.tolist(), "double")
    weights = constant_array(model.weights.tolist(), "array<double>")

    def add_feature(scores: Column, entry: Column) -> Column:
        feature_weights = F.get(weights, entry["feature_indices"])
        value = entry["feature_values"]
        return F.zip_with(
            scores, feature_weights, lambda score, weight: score + weight * value
        )

    def subtract_max(scores: Column) -> Column:
        max_scores = F.array_repeat(F.array_max(scores), len(model.intercepts))
        return F.zip_with(
            scores, max_scores, lambda score, max_score: score - max_score
        )

    entries = F.arrays_zip("feature_indices", "feature_values")
    return F.aggregate(entries, intercepts, add_feature, subtract_max)


def _first_best_index(shifted_scores: Column) -> Column:
    is_best = F.transform(shifted_scores, lambda score: score >= -TIE_TOLERANCE)
    return F.array_position(is_best, True).cast("int") - 1


def _predicted_classes(
    model_sets: Sequence[Sequence[LinearModel]], set_index: Column
) -> Column:
    """Return an array of predicted classes, one per model in the set selected by ``set_index``."""
    model_count = len(model_sets[0])
    stacked_models = [
        LinearModel(
            np.concatenate([model.intercepts for model in models]),
            np.hstack([model.weights for model in models]),
        )
        for models in model_sets
    ]

    def classify_slice(cases: pa.RecordBatch) -> np.ndarray:
        predictions = np.empty((len(cases), model_count), np.int32)
        set_indices = cases["set_no"].to_numpy()
        for i in np.unique(set_indices):
            rows = np.flatnonzero(set_indices == i)
            scores = stacked_models[i].scores(cases.take(rows))
            predictions[rows] = best_class(scores.reshape(len(rows), model_count, -1))
        return predictions

    @F.arrow_udf("array<int>")
    def classify(cases: pa.Array) -> pa.Array:
        chunks = slice_batch(
            pa.RecordBatch.from_struct_array(cases), len(stacked_models[0].intercepts)
        )
        return matrix_to_lists(
            np.concatenate([classify_slice(chunk) for chunk in chunks])
        )

    return classify(
        F.struct("feature_indices", "feature_values", set_index.alias("set_no"))
    )
