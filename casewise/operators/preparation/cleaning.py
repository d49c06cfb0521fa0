"""Data quality checks and cleaning steps that prepare a feature table for training."""

from collections.abc import Callable, Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from casewise.functions.expressions import name_at, quoted
from casewise.functions.sparse import CASE_MARKER, explode_features_with_marker
from casewise.functions.text import make_unique_column_names
from casewise.operators.preparation.cases import Cases
from casewise.storage import collect_summary, create_local_dataframe


def with_plain_names(df: DataFrame) -> DataFrame:
    """Sanitize column names so that dots and spaces are not parsed as syntax."""
    return df.toDF(*make_unique_column_names(df.columns))


def get_numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return numeric columns in schema order. Exclude the label by name, as it may be numeric."""
    numeric_columns = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_columns if name not in exclude]


def cast_to_double(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Cast the columns to double in a single projection. Non-numeric values become null."""
    casts = {
        name: f"try_cast({quoted(name)} AS double) AS {quoted(name)}"
        for name in columns
    }
    return df.selectExpr(*(casts.get(name, quoted(name)) for name in df.columns))


def find_all_null_columns(df: DataFrame) -> list[str]:
    """Return the columns that are null in every row, or an empty list if there are no rows."""
    non_null_counts = (F.count(quoted(name)) for name in df.columns)
    row_count, *counts = df.select(F.count("*"), *non_null_counts).first()
    return [
        name
        for name, count in zip(df.columns, counts, strict=True)
        if row_count and not count
    ]


def fill_missing(cases: Cases) -> Cases:
    """Treat null features as absent and list their names in ``filled_columns``, in schema order."""
    filled_columns = F.transform(
        _filter_feature_indices(F.isnull), lambda idx: name_at(cases.features, idx)
    )
    filled_df = cases.rows.select(
        cases.key,
        "disease",
        filled_columns.alias("filled_columns"),
        _filter_feature_indices(F.isnotnull).alias("feature_indices"),
        F.array_compact("feature_values").alias("feature_values"),
    )
    return replace(cases, rows=filled_df)


def profile_missing_values(cases: Cases, ignored: Collection[str]) -> DataFrame:
    """Count null and negative values in ``disease`` and each feature, in a single scan.

    ``sole_cause_rows`` counts the cases whose only null, excluding ``ignored`` features, is in
    that column. Dropping the column would recover these cases.
    """
    # Every case has one marker entry, which represents the disease column.
    column_names = {CASE_MARKER: "disease", **dict(enumerate(cases.features))}
    ignored_indices = [idx for idx, name in column_names.items() if name in ignored]
    column_stats = {
        idx: counts
        for idx, *counts in collect_summary(
            _count_cells_by_feature(cases.rows, ignored_indices)
        )
    }

    case_count = column_stats.get(CASE_MARKER, [0])[0]
    profile_rows = []
    for idx, name in column_names.items():
        _, null_count, negative_count, sole_cause_count = column_stats.get(
            idx, [0, 0, 0, 0]
        )
        null_ratio = null_count / case_count if case_count else None
        profile_rows.append(
            (name, null_count, null_ratio, negative_count, sole_cause_count)
        )
    return create_local_dataframe(
        cases.rows.sparkSession,
        profile_rows,
        "column_name string, null_rows bigint, null_share double, negative_rows bigint, "
        "sole_cause_rows bigint",
    )


def _count_cells_by_feature(df: DataFrame, ignored_indices: list[int]) -> DataFrame:
    """Per ``feature_no``, count stored values, nulls, negatives and cases null only there."""
    null_indices = F.filter(
        _filter_feature_indices(F.isnull), lambda idx: ~idx.isin(ignored_indices)
    )
    case_nulls = F.size(null_indices) + F.isnull("disease").cast("int")
    is_marker = F.col("feature_no") == CASE_MARKER
    is_null = F.when(is_marker, F.isnull("disease")).otherwise(
        F.isnull("feature_value")
    )
    is_sole_cause = (
        is_null
        & (F.col("case_nulls") == 1)
        & ~F.col("feature_no").isin(ignored_indices)
    )
    return (
        df.withColumn("case_nulls", case_nulls)
        .select("disease", "case_nulls", explode_features_with_marker())
        .groupBy("feature_no")
        .agg(
            F.count("*"),
            F.count_if(is_null),
            F.count_if(F.col("feature_value") < 0),
            F.count_if(is_sole_cause),
        )
    )


def _filter_feature_indices(predicate: Callable[[Column], Column]) -> Column:
    """Return the indices of a case's stored features whose values satisfy ``predicate``."""
    return F.filter(
        "feature_indices", lambda _, pos: predicate(F.get("feature_values", pos))
    )
