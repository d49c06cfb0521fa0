"""Per-class case counts and feature sums.

Map-side partial aggregation keeps a dominant disease from causing skew. The totals can be added and
subtracted, so a single pass yields the totals for every cross-validation fold.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row

from casewise.functions.expressions import to_aliased_columns
from casewise.functions.sparse import CASE_MARKER, explode_features_with_marker
from casewise.operators.preparation.cases import CaseSource
from casewise.operators.preparation.classes import get_top_classes
from casewise.operators.preparation.trimming import PreparedCases, iter_candidate_sets
from casewise.storage import collect_summary


def feature_sums(df: DataFrame, by: Sequence[str], trains: str = "true") -> DataFrame:
    """Compute the entry count (``cells``) and ``feature_sum`` per group and ``feature_no``.

    ``cells`` covers all rows, while ``feature_sum`` covers only the training rows selected by the
    SQL predicate ``trains``. The ``CASE_MARKER`` row holds the group's case count. Also supports
    streaming DataFrames.
    """
    return (
        df.select(
            *by, *to_aliased_columns(trains=trains), explode_features_with_marker()
        )
        .groupBy(*by, "feature_no")
        .agg(
            *to_aliased_columns(
                cells="count(*)", feature_sum="sum(if(trains, feature_value, 0))"
            )
        )
    )


def class_totals(sums_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate feature sums into ``case_count``, ``train_rows`` and a ``sums`` map per group."""
    is_marker = f"feature_no = {CASE_MARKER}"
    return sums_df.groupBy(*by).agg(
        *to_aliased_columns(
            case_count=f"sum(cells) FILTER (WHERE {is_marker})",
            train_rows=f"bigint(sum(feature_sum) FILTER (WHERE {is_marker}))",
            sums=f"""map_from_entries(
                collect_list(struct(feature_no, feature_sum)) FILTER (WHERE NOT {is_marker})
            )""",
        )
    )


def disease_totals(df: DataFrame, trains: str = "true") -> DataFrame:
    """Compute :func:`class_totals` per disease."""
    return class_totals(feature_sums(df, ["disease"], trains), ["disease"])


@dataclass(frozen=True)
class ClassSums:
    """Row counts ``rows[c]`` and feature sums ``sums[feature, c]`` for a bounded set of classes."""

    rows: np.ndarray
    sums: np.ndarray

    @classmethod
    def from_totals(
        cls, totals: Iterable[tuple[int, Row]], class_count: int, feature_count: int
    ) -> ClassSums:
        row_counts = np.zeros(class_count)
        sums = np.zeros((feature_count, class_count))
        for class_index, row in totals:
            row_counts[class_index] = row.train_rows
            sums[list(row.sums), class_index] = list(row.sums.values())
        return cls(row_counts, sums)

    def __sub__(self, other: ClassSums) -> ClassSums:
        return ClassSums(self.rows - other.rows, self.sums - other.sums)


def training_sums(prepared: PreparedCases) -> ClassSums:
    """Compute per-class totals for the training set."""
    totals_df = class_totals(
        feature_sums(prepared.train, ["class_index"]), ["class_index"]
    )
    indexed_totals = ((row.class_index, row) for row in collect_summary(totals_df))
    return ClassSums.from_totals(
        indexed_totals, len(prepared.classes), len(prepared.features)
    )


def fold_sums(
    prepared: PreparedCases, folds_df: DataFrame, fold_count: int
) -> list[ClassSums]:
    """Return training totals for each ``fold_no`` in ``folds_df``, summed over all other folds."""
    by = ["fold_no", "class_index"]
    totals = collect_summary(class_totals(feature_sums(folds_df, by), by))
    per_fold = [
        ClassSums.from_totals(
            ((row.class_index, row) for row in totals if row.fold_no == fold_no),
            len(prepared.classes),
            len(prepared.features),
        )
        for fold_no in range(fold_count)
    ]
    overall = ClassSums(
        sum(fold.rows for fold in per_fold), sum(fold.sums for fold in per_fold)
    )
    return [overall - fold for fold in per_fold]


def top_class_sums(
    source: CaseSource, limit: int, trains: str = "true"
) -> tuple[list[str], ClassSums]:
    """Return the top diseases by clean case count and their totals, without materializing cases."""
    for candidates in iter_candidate_sets(source, limit):
        totals = get_top_classes(disease_totals(candidates.clean.rows, trains), limit)
        if candidates.confirms(totals, limit):
            break
    sums = ClassSums.from_totals(enumerate(totals), len(totals), len(source.features))
    return [row.disease for row in totals], sums
