"""Confidence intervals for classifier metrics and significance tests between classifiers."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.functions.batches import matrix_to_lists
from casewise.functions.expressions import to_aliased_columns
from casewise.operators.evaluation.metrics import accuracy_and_f1
from casewise.recipe import DEFAULT_CONFIG

# Keeps the Monte Carlo error of each bound to about an eighth of the metric's standard deviation.
RESAMPLES = 500

# Round away floating-point differences caused by non-deterministic summation order.
STABLE_DECIMALS = 12


def bootstrap_intervals(
    counts_df: DataFrame,
    by: Sequence[str],
    resamples: int = RESAMPLES,
    seed: int = DEFAULT_CONFIG.seed,
) -> DataFrame:
    """Compute 95% Poisson bootstrap intervals for accuracy and weighted F1 from confusion counts.

    Weighting each case by Poisson(1) is equivalent to drawing Poisson(n) for a confusion matrix
    cell of n cases. Resampling cells instead of cases keeps the cost independent of the prediction
    log's size. Each cell has its own seed, so the result does not depend on partitioning.
    """

    @F.arrow_udf("array<bigint>")
    def resample_counts(case_counts: pa.Array, seeds: pa.Array) -> pa.Array:
        observed_counts = case_counts.to_numpy()
        resampled_counts = [
            np.random.default_rng(cell_seed).poisson(count, resamples)
            for count, cell_seed in zip(
                observed_counts, seeds.to_numpy().view(np.uint64), strict=True
            )
        ]
        return matrix_to_lists(np.column_stack([observed_counts, resampled_counts]))

    cell_keys = [*by, "actual", "predicted"]
    samples = resample_counts("cases", F.xxhash64(*cell_keys, F.lit(seed)))
    resampled_df = counts_df.select(
        *cell_keys, F.posexplode(samples).alias("resample_no", "cases")
    )
    metrics_df = accuracy_and_f1(
        resampled_df.filter("cases > 0"), [*by, "resample_no"]
    ).unpivot(
        [*by, "resample_no", "cases"],
        ["accuracy", "weighted_f1"],
        "metric_name",
        "value",
    )
    observed_filter = "FILTER (WHERE resample_no = 0)"
    resampled_filter = "FILTER (WHERE resample_no > 0)"
    return metrics_df.groupBy(*by, "metric_name").agg(
        *to_aliased_columns(
            cases=f"max(cases) {observed_filter}",
            metric_value=f"round(max(value) {observed_filter}, {STABLE_DECIMALS})",
            lower_bound=f"round(percentile(value, 0.025) {resampled_filter}, {STABLE_DECIMALS})",
            upper_bound=f"round(percentile(value, 0.975) {resampled_filter}, {STABLE_DECIMALS})",
        )
    )


def paired_comparison(
    predictions_df: DataFrame, case_col: str, classifier_col: str
) -> DataFrame:
    """Compute McNemar's statistic for each classifier pair ``a`` < ``b`` on their shared cases.

    ``predictions_df`` has one row per case and classifier, with an ``is_right`` flag. To avoid a
    self-join, each case is reduced to an outcome, a sorted list of (classifier, is_right). Identical
    outcomes are counted, and only the few distinct ones are exploded into classifier pairs.
    """
    outcomes_df = (
        predictions_df.groupBy(case_col)
        .agg(
            *to_aliased_columns(
                outcome=f"sort_array(collect_list(struct({classifier_col} AS name, is_right)))"
            )
        )
        .filter("size(outcome) > 1")
        .groupBy("outcome")
        .agg(*to_aliased_columns(cases="count(*)"))
    )
    only_a = F.col("only_a_right")
    only_b = F.col("only_b_right")
    return (
        outcomes_df.selectExpr("*", "posexplode(outcome) AS (place, first)")
        .selectExpr(
            "cases",
            "first",
            "explode(slice(outcome, place + 2, size(outcome))) AS second",
        )
        .groupBy(*to_aliased_columns(a="first.name", b="second.name"))
        .agg(
            *to_aliased_columns(
                shared="sum(cases)",
                both_right="sum(if(first.is_right AND second.is_right, cases, 0))",
                only_a_right="sum(if(first.is_right AND NOT second.is_right, cases, 0))",
                only_b_right="sum(if(second.is_right AND NOT first.is_right, cases, 0))",
            )
        )
        .withColumn("accuracy_gap", (only_a - only_b) / F.col("shared"))
        .withColumn("mcnemar", F.try_divide((only_a - only_b) ** 2, only_a + only_b))
    )
