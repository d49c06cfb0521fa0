"""Disease counts and frequency-ordered class indexing.

Diseases are matched by exact string comparison. Ties in count are broken by the name's byte order,
so the indices are deterministic regardless of partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from casewise.functions.expressions import constant_array, to_aliased_columns
from casewise.operators.joins import lookup_join
from casewise.operators.running_totals import with_running_totals
from casewise.storage import collect_summary, materialize


def count_by_class(df: DataFrame, **extra_aggs: str) -> DataFrame:
    """Compute ``case_count`` and any extra named SQL aggregates for each non-null disease."""
    labelled_df = df.filter("disease IS NOT NULL")
    return labelled_df.groupBy("disease").agg(
        *to_aliased_columns(case_count="count(*)", **extra_aggs)
    )


def get_top_classes(counts: DataFrame, limit: int) -> list[Row]:
    """Collect the top ``limit`` diseases by ``case_count``, in class index order."""
    return collect_summary(counts.orderBy(F.desc("case_count"), "disease").limit(limit))


def build_class_index(counts: DataFrame) -> DataFrame:
    """Add ``class_index``, ``running_cases`` and ``total_cases`` for any number of diseases."""
    sum_exprs = {"classes": "1", "cases": "case_count"}
    return with_running_totals(
        counts, ["-case_count", "disease"], sum_exprs
    ).selectExpr(
        *counts.columns,
        "int(running_classes - 1) AS class_index",
        "running_cases",
        "total_cases"
    )


def apply_class_index(df: DataFrame, index_df: DataFrame, key: str) -> DataFrame:
    """Add ``class_index`` and a ``label_status`` of 'known', 'unseen' or 'missing'."""
    lookup_df = materialize(index_df.select("disease", "class_index"))
    status = (
        F.when(F.col("disease").isNull(), "missing")
        .when(F.col("class_index").isNull(), "unseen")
        .otherwise("known")
    )
    return lookup_join(df, lookup_df, "disease", spread_by=key).withColumn(
        "label_status", status
    )


def filter_to_classes(df: DataFrame, diseases: Sequence[str]) -> DataFrame:
    """Filter to the given diseases, adding each one's 0-based list position as ``class_index``."""
    position = F.array_position(constant_array(diseases, "string"), F.col("disease"))
    return df.withColumn("class_index", position.cast("int") - 1).filter(
        "class_index >= 0"
    )
