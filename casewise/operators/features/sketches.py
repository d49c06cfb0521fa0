"""Approximate aggregations using fixed-size, mergeable sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.functions.expressions import to_aliased_columns, sums
from casewise.operators.preparation.cases import Cases
from casewise.operators.preparation.classes import count_by_class
from casewise.storage import materialize

# 2^14 registers give a relative standard error of 0.8%.
HLL_PRECISION = 14

# A frequent-items sketch that tracks k items miscounts or omits at most 7 / k of its rows.
FREQUENT_ITEMS_ERROR = 7

# Per-task sketches are merged in this many groups so that no single task has to merge them all.
MERGE_GROUPS = 256


def estimate_distinct_patterns(cases: Cases) -> DataFrame:
    """Return the exact ``case_count`` and approximate distinct feature vector count per disease."""
    sketch_sql = (
        f"hll_sketch_agg(xxhash64(feature_indices, feature_values), {HLL_PRECISION})"
    )
    return count_by_class(
        cases.rows,
        pattern_estimate=f"least(count(*), hll_sketch_estimate({sketch_sql}))",
    )


def frequent_items(
    df: DataFrame, item_col: str, min_support: float, relative_error: float
) -> DataFrame:
    """Find the values of a non-null string column that occur in at least ``min_support`` of rows.

    Each ``count_estimate`` is accurate to within ``relative_error`` times the row count, and no
    value with support below ``min_support - relative_error`` is returned.
    """
    max_items = math.ceil(FREQUENT_ITEMS_ERROR / (relative_error / 2))
    partials_df = materialize(
        df.select(
            item_col, (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            *to_aliased_columns(
                items=f"approx_top_k({item_col}, {max_items}, {max_items})",
                group_rows="count(*)",
            )
        )
    )
    total_rows = partials_df.agg(F.sum("group_rows")).scalar()
    return (
        partials_df.select(F.inline("items").alias(item_col, "count_estimate"))
        .groupBy(item_col)
        .agg(*sums("count_estimate"))
        .filter(
            F.col("count_estimate") >= total_rows * (min_support - relative_error / 2)
        )
    )
