"""Summaries of a model's predictions on held-out cases."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.functions.expressions import constant_array, name_at, to_aliased_columns
from casewise.operators.evaluation.metrics import confusion_counts, wide_confusion
from casewise.operators.preparation.trimming import PreparedCases
from casewise.storage import collect_summary, create_local_dataframe


def compute_confusion_matrix(
    prepared: PreparedCases, predictions_df: DataFrame | None
) -> np.ndarray:
    """Return the ``class_index`` by ``predicted_index`` matrix, all zeros without predictions."""
    matrix = np.zeros((len(prepared.classes), len(prepared.classes)), np.int64)
    if predictions_df is not None:
        for cell in collect_summary(
            confusion_counts(predictions_df, "class_index", "predicted_index")
        ):
            matrix[cell.actual, cell.predicted] = cell.cases
    return matrix


def class_report(prepared: PreparedCases, matrix: np.ndarray, width: int) -> DataFrame:
    """Return each class with its row counts and its confusion matrix row as ``predicted``.

    ``predicted`` is zero-padded to ``width`` entries if the data has fewer classes.
    """
    matrix = np.pad(matrix, [(0, 0), (0, width - len(matrix))])
    rows = [
        (
            i,
            class_info.disease,
            class_info.train_rows,
            class_info.test_rows,
            matrix[i].tolist(),
        )
        for i, class_info in enumerate(prepared.classes)
    ]
    return create_local_dataframe(
        prepared.rows.sparkSession,
        rows,
        "class_index int, disease string, train_rows bigint, test_rows bigint, "
        "predicted array<bigint>",
    )


def confusion_tables(
    prepared: PreparedCases, counts_df: DataFrame, width: int
) -> DataFrame:
    """Pivot confusion counts to ``width`` columns, with a row per model and retained class."""
    matrices_df = wide_confusion(counts_df, width, "predicted", ["model_name"])
    test_rows = constant_array(
        (class_info.test_rows for class_info in prepared.classes), "bigint"
    )
    return matrices_df.filter(F.col("actual") < len(prepared.classes)).select(
        "model_name",
        F.col("actual").alias("class_index"),
        name_at(prepared.diseases, "actual").alias("disease"),
        F.get(test_rows, "actual").alias("test_rows"),
        *(f"predicted_{i}" for i in range(width)),
    )


def confidence_bands(
    predictions_df: DataFrame,
    diseases: Sequence[str],
    decimals: int,
    num_bands: int = 10,
) -> DataFrame:
    """Bin predictions into equal-width bands by the rounded probability of the predicted class.

    Confidence and accuracy cover only cases in ``diseases``; other cases are counted separately.
    """
    confidence = F.col("confidence")
    is_known_class = F.col("disease").isin(*diseases)
    is_correct = F.col("disease") == name_at(diseases, "predicted_index")
    band = F.least(F.floor(num_bands * confidence), F.lit(num_bands - 1)).cast("int")
    probability = F.get("probabilities", "predicted_index")
    return (
        predictions_df.withColumn("confidence", F.round(probability, decimals))
        .groupBy(band.alias("band_no"))
        .agg(
            F.count_if(is_known_class).alias("kept_rows"),
            F.avg(F.when(is_known_class, confidence)).alias("mean_confidence"),
            F.avg(F.when(is_known_class, is_correct.cast("double"))).alias("accuracy"),
            F.count_if(~is_known_class).alias("other_rows"),
        )
    )


def summarise_disease_predictions(predictions_df: DataFrame) -> DataFrame:
    """Return prediction counts and the most frequent misclassification for each disease.

    Supports any number of diseases. ``predictions_df`` needs ``disease``, ``predicted_disease`` and
    ``tie_order``; tied misclassifications go to the lowest ``tie_order``. Zero counts are null.
    """
    # Count each confusion cell once for the actual disease and once for the predicted one.
    unpivoted_df = (
        predictions_df.groupBy("disease", "predicted_disease", "tie_order")
        .agg(*to_aliased_columns(cases="count(*)"))
        .selectExpr(
            "* EXCEPT (disease)",
            "disease = predicted_disease AS is_right",
            "stack(2, disease, true, predicted_disease, false) AS (disease, is_true_side)",
        )
    )
    summary_df = unpivoted_df.groupBy("disease").agg(
        *to_aliased_columns(
            correct_rows="sum(cases) FILTER (WHERE is_true_side AND is_right)",
            predicted_rows="sum(cases) FILTER (WHERE NOT is_true_side)",
            mistake="""max(struct(cases, -tie_order, predicted_disease))
                FILTER (WHERE is_true_side AND NOT is_right)""",
        )
    )
    return summary_df.selectExpr(
        "* EXCEPT (mistake)",
        "mistake.predicted_disease AS mistaken_for",
        "mistake.cases AS mistaken_rows",
    )
