"""Feature scoring and selection.

Only non-zero entries are aggregated. Counts for the zeros, which make up nearly all entries, are
derived by subtracting from the class totals.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.functions.expressions import to_aliased_columns, sums
from casewise.functions.sparse import CASE_MARKER, explode_features
from casewise.operators.features.totals import top_class_sums
from casewise.operators.preparation.cases import CaseSource
from casewise.operators.preparation.trimming import PreparedCases
from casewise.storage import collect_summary, materialize

# Scores that match at this precision are tied, and ties go to the lowest feature index.
CHI_SQUARE_DECIMALS = 6
IMPURITY_TOLERANCE = 1e-9

# Binarises a symptom as present or absent, matching a decision tree's split on integer values.
PRESENCE_THRESHOLD = 0.5

# Step k of the greedy search collects up to 2^(k-1) counts per feature and class.
MAX_GREEDY_STEPS = 12


class ChiSquare(NamedTuple):
    feature_no: int
    statistic: float = 0.0
    degrees_of_freedom: int = 0


def rank_by_chi_square(
    df: DataFrame, class_counts: Sequence[int], feature_count: int
) -> list[ChiSquare]:
    """Rank features by Pearson's chi-square statistic of value against class, highest first.

    ``class_counts`` holds the row count of ``df`` per ``class_index``. Features can have any
    cardinality: the per-value terms are summed in Spark, and only one row per feature is collected.
    """
    totals = {f"class_{i}": count for i, count in enumerate(class_counts) if count}
    priors = {name: count / sum(class_counts) for name, count in totals.items()}
    observed_exprs = {
        f"class_{i}": f"count_if(class_index = {i})" for i in range(len(class_counts))
    }
    terms_sql = " + ".join(
        f"pow({name} - cases * {prior}D, 2) / (cases * {prior}D)"
        for name, prior in priors.items()
    )
    per_feature_df = (
        df.select("class_index", explode_features())
        .groupBy("feature_no", "feature_value")
        .agg(*to_aliased_columns(cases="count(*)", **observed_exprs))
        .groupBy("feature_no")
        .agg(
            *to_aliased_columns(value_count="count(*)", statistic=f"sum({terms_sql})"),
            *sums(*totals),
        )
    )

    scores = [ChiSquare(feature_no) for feature_no in range(feature_count)]
    for row in collect_summary(per_feature_df):
        statistic = row.statistic
        value_count = row.value_count
        zero_counts = np.array([count - row[name] for name, count in totals.items()])
        if zero_counts.any():
            expected = zero_counts.sum() * np.array(list(priors.values()))
            statistic += float(((zero_counts - expected) ** 2 / expected).sum())
            value_count += 1
        if dof := (value_count - 1) * (len(totals) - 1):
            scores[row.feature_no] = ChiSquare(row.feature_no, statistic, dof)
    return sorted(
        scores, key=lambda score: -round(score.statistic, CHI_SQUARE_DECIMALS)
    )


def weighted_gini_impurity(class_counts: np.ndarray) -> np.ndarray:
    """Return row count times Gini impurity for class counts along the last axis, or 0 if empty."""
    row_counts = class_counts.sum(axis=-1)
    return row_counts - (class_counts**2).sum(axis=-1) / np.maximum(row_counts, 1)


class SplitGain(NamedTuple):
    feature: str
    absent_rows: int
    present_rows: int
    split_impurity: float
    gain: float


def gini_gains(source: CaseSource, class_limit: int) -> list[SplitGain]:
    """Compute each feature's Gini gain on the clean cases of the most frequent diseases."""
    thresholded_source = source.then(
        lambda cases: cases.clean().above(PRESENCE_THRESHOLD)
    )
    diseases, totals = top_class_sums(thresholded_source, class_limit)
    if not diseases:
        return []

    gains, row_count = [], totals.rows.sum()
    for name, present in zip(source.features, totals.sums, strict=True):
        absent = totals.rows - present
        split_impurity = (
            weighted_gini_impurity(absent) + weighted_gini_impurity(present)
        ) / row_count
        gain = 0.0
        if absent.any() and present.any():
            # Compute the impurity decrease as a sum of squares so rounding cannot make it negative.
            prob_diff = absent / absent.sum() - present / present.sum()
            gain = absent.sum() * present.sum() / row_count**2 * (prob_diff @ prob_diff)
        gains.append(
            SplitGain(name, int(absent.sum()), int(present.sum()), split_impurity, gain)
        )
    return gains


class GreedyStep(NamedTuple):
    feature_no: int
    group_count: int
    impurity: float


def greedy_forward_select(prepared: PreparedCases, max_steps: int) -> list[GreedyStep]:
    """Select features by greedy forward search, minimising Gini impurity.

    Each step adds the feature whose presence best splits the groups formed by the features already
    selected. A single aggregation over the distinct presence patterns scores all its candidates.
    """
    if max_steps > MAX_GREEDY_STEPS:
        raise ValueError(f"the greedy search takes at most {MAX_GREEDY_STEPS} steps")
    patterns_df = materialize(
        prepared.rows.groupBy("class_index", "feature_indices").agg(
            *to_aliased_columns(cases="count(*)")
        )
    )
    steps: list[GreedyStep] = []
    for _ in range(min(max_steps, len(prepared.features))):
        selected = [step.feature_no for step in steps]
        total_counts, present_counts = _presence_by_group(
            patterns_df, selected, prepared
        )
        split_counts = np.concatenate([present_counts, total_counts - present_counts])
        impurity = weighted_gini_impurity(split_counts).sum(axis=0) / total_counts.sum()
        impurity[selected] = np.inf
        best_feature = int(np.argmax(impurity <= impurity.min() + IMPURITY_TOLERANCE))
        group_count = int(split_counts[:, best_feature].any(axis=-1).sum())
        steps.append(
            GreedyStep(best_feature, group_count, float(impurity[best_feature]))
        )
    return steps


def _presence_by_group(
    patterns_df: DataFrame, selected: Sequence[int], prepared: PreparedCases
) -> tuple[np.ndarray, np.ndarray]:
    """Return total and feature-present case counts, indexed by group, feature and class."""
    group_bitmask = F.lit(0)
    for bit, index in enumerate(selected):
        group_bitmask += F.when(
            F.array_contains("feature_indices", index), 1 << bit
        ).otherwise(0)
    table = (
        patterns_df.withColumn("group_no", group_bitmask)
        .withColumn(
            "feature_no", F.explode(F.array_prepend("feature_indices", CASE_MARKER))
        )
        .groupBy("group_no", "feature_no", "class_index")
        .agg(*sums("cases"))
        .toArrow()
    )
    group_no, feature_no, class_index, case_counts = (
        column.to_numpy() for column in table.columns
    )
    counts = np.zeros(
        (1 << len(selected), len(prepared.features) + 1, len(prepared.classes))
    )
    counts[group_no, feature_no - CASE_MARKER, class_index] = case_counts
    return counts[:, :1], counts[:, 1:]
