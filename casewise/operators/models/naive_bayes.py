"""Multinomial naive Bayes from class totals.

The totals are sufficient statistics, so one aggregation yields the models for all folds, feature
subsets and smoothing values. The parameters match those of MLlib's ``NaiveBayes``.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.functions.expressions import constant_array, name_at
from casewise.operators.features.totals import ClassSums, fold_sums, training_sums
from casewise.operators.models.linear import LinearModel
from casewise.operators.models.scoring import count_correct_by_fold
from casewise.operators.preparation.splitting import BUCKETS
from casewise.operators.preparation.trimming import PreparedCases
from casewise.recipe import DEFAULT_CONFIG


def fit(
    prepared: PreparedCases, smoothing: float = DEFAULT_CONFIG.smoothing
) -> LinearModel:
    """Fit a naive Bayes model on the training rows."""
    return fit_from_sums(training_sums(prepared), smoothing)


def fit_from_sums(
    totals: ClassSums, smoothing: float, feature_indices: Sequence[int] | None = None
) -> LinearModel:
    """Fit a model over the non-empty classes, optionally restricted to ``feature_indices``."""
    if (totals.sums < 0).any():
        raise ValueError("multinomial naive Bayes needs non-negative features")
    has_rows = totals.rows > 0
    counts = totals.rows[has_rows] + smoothing
    log_priors = np.full(len(totals.rows), -np.inf)
    log_priors[has_rows] = np.log(counts / counts.sum())

    selected = slice(None) if feature_indices is None else list(feature_indices)
    smoothed_sums = totals.sums[selected] + smoothing
    log_likelihoods = np.zeros_like(totals.sums)
    log_likelihoods[selected] = np.log(smoothed_sums / smoothed_sums.sum(axis=0))
    return LinearModel(log_priors, log_likelihoods)


def cross_validate(
    prepared: PreparedCases, smoothings: Sequence[float], fold_count: int
) -> DataFrame:
    """Return test and correct row counts per ``setting_no`` and ``fold_no``.

    ``setting_no`` is the 1-based index into ``smoothings``. One pass trains all the models and one
    evaluates them. Folds with an empty training or test set are omitted.
    """
    if fold_count < 2 or BUCKETS % fold_count:
        raise ValueError(f"the number of folds must be above 1 and divide {BUCKETS}")
    folds_df = prepared.rows.withColumn("fold_no", F.col("split_bucket") % fold_count)
    train_totals = fold_sums(prepared, folds_df, fold_count)
    models = [
        [fit_from_sums(totals, smoothing) for smoothing in smoothings]
        for totals in train_totals
    ]

    trained_folds = [
        fold_no for fold_no, totals in enumerate(train_totals) if totals.rows.any()
    ]
    test_df = folds_df.filter(F.col("fold_no").isin(trained_folds))
    return count_correct_by_fold(test_df, models).select(
        (F.col("model_no") + 1).alias("setting_no"),
        "fold_no",
        F.get(constant_array(smoothings, "double"), "model_no").alias("smoothing"),
        "test_rows",
        "correct_rows",
    )


def build_model_table(
    totals: DataFrame, feature_count: int, smoothing: float = DEFAULT_CONFIG.smoothing
) -> DataFrame:
    """Add ``intercept`` and ``weights`` to the class totals. Scales to any number of classes."""
    weights = F.transform(
        F.array_repeat("smoothed_total", feature_count),
        lambda total, i: F.ln(
            (F.coalesce(F.col("sums")[i], F.lit(0)) + smoothing) / total
        ),
    )
    return _with_normalisers(totals, feature_count, smoothing).select(
        *totals.columns, F.col("log_prior").alias("intercept"), weights.alias("weights")
    )


def build_parameter_table(
    totals: DataFrame,
    features: Sequence[str],
    smoothing: float = DEFAULT_CONFIG.smoothing,
) -> DataFrame:
    """Return one row of model parameters per observed (disease, feature) pair."""
    likelihood = (F.col("feature_sum") + smoothing) / F.col("smoothed_total")
    return (
        _with_normalisers(totals, len(features), smoothing)
        .select("*", F.explode("sums").alias("feature_no", "feature_sum"))
        .select(
            "disease",
            name_at(features, "feature_no").alias("symptom_column"),
            F.col("train_rows").alias("class_rows"),
            "feature_sum",
            "log_prior",
            F.ln(likelihood).alias("log_likelihood"),
        )
    )


def _with_normalisers(
    totals: DataFrame, feature_count: int, smoothing: float
) -> DataFrame:
    trained_classes = totals.filter("train_rows > 0")
    smoothed_rows = F.col("train_rows") + smoothing
    total_smoothed_rows = trained_classes.agg(F.sum(smoothed_rows)).scalar()
    class_sum = F.aggregate(F.map_values("sums"), F.lit(0.0), lambda acc, x: acc + x)
    return trained_classes.withColumns(
        {
            "log_prior": F.ln(smoothed_rows / total_smoothed_rows),
            "smoothed_total": class_sum + smoothing * feature_count,
        }
    )
