"""Expressions for the sparse representation of a case.

A case has hundreds of features, but only a few are nonzero. The jobs therefore store it as two
short arrays: zero-based, ascending ``feature_indices`` and the matching ``feature_values``.
Expressions over all features are built as a single SQL string and sent to the JVM in one call.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from casewise.functions.expressions import with_pushdown_barrier, quoted

CASE_MARKER = -1

# Most chunks of this many adjacent columns are all zero and are skipped after one cheap check.
CELLS_PER_RUN = 12


def to_sparse(
    df: DataFrame, leading_cols: Sequence[str], feature_cols: Sequence[str]
) -> DataFrame:
    """Select ``leading_cols`` and pack nonzero features, including nulls, into sparse arrays."""
    types = {field.name: field.dataType for field in df.schema}
    indices, values = [], []
    for start in range(0, len(feature_cols), CELLS_PER_RUN):
        names = feature_cols[start : start + CELLS_PER_RUN]
        cols = [quoted(name) for name in names]
        if all(isinstance(types[name], IntegralType) for name in names):
            all_zero = f"({' | '.join(cols)}) = 0"
        else:
            all_zero = " AND ".join(f"{col} = 0" for col in cols)
        index_exprs = [
            f"if({col} = 0, -1, {index})" for index, col in enumerate(cols, start)
        ]
        indices.append(
            f"if({all_zero}, array(), array_remove(array({', '.join(index_exprs)}), -1))"
        )
        values.append(
            f"if({all_zero}, array(), array_remove(array({', '.join(cols)}), 0Y))"
        )
    sparse_df = df.selectExpr(
        *map(quoted, leading_cols),
        f"concat({', '.join(indices)}) AS feature_indices",
        f"concat({', '.join(values)}) AS feature_values",
    )
    return with_pushdown_barrier(sparse_df)


def to_wide(
    df: DataFrame, leading_cols: Sequence[str], names: Mapping[int, str]
) -> DataFrame:
    """Select ``leading_cols`` and one column per named feature, filling absent entries with 0."""
    zero = F.lit(0).cast(df.schema["feature_values"].dataType.elementType)

    def pad_entry(feature_no: Column, position: Column) -> Column:
        """Return the zeros that fill the gap before a sparse entry, followed by its value."""
        previous_no = F.coalesce(F.get("feature_indices", position - 1), F.lit(-1))
        zeros = F.array_repeat(zero, feature_no - previous_no - 1)
        return F.array(zeros, F.array(F.get("feature_values", position)))

    indices_with_sentinel = F.array_append("feature_indices", max(names, default=0) + 1)
    dense = F.flatten(F.flatten(F.transform(indices_with_sentinel, pad_entry)))
    feature_exprs = [
        f"get(dense, {index}) AS {quoted(name)}" for index, name in names.items()
    ]
    quoted_cols = [quoted(name) for name in leading_cols]
    return df.select(*quoted_cols, dense.alias("dense")).selectExpr(
        *quoted_cols, *feature_exprs
    )


def explode_features() -> Column:
    """Explode the sparse arrays into one ``(feature_no, feature_value)`` row per entry."""
    return F.expr(
        "inline(arrays_zip(feature_indices, feature_values)) AS (feature_no, feature_value)"
    )


def explode_features_with_marker() -> Column:
    """Explode like :func:`explode_features`, adding one ``(CASE_MARKER, 1)`` row per case.

    The marker row lets a single aggregation count both cases and features.
    """
    return F.expr(f"""inline(arrays_zip(
            array_prepend(feature_indices, {CASE_MARKER}), array_prepend(feature_values, 1)
        )) AS (feature_no, feature_value)""")


def sparse_vector_struct(size: int) -> Column:
    """Wrap the sparse arrays in the struct Spark uses to store an MLlib sparse vector."""
    return F.expr(f"""named_struct(
            'type', 0Y,
            'size', {size},
            'indices', feature_indices,
            'values', cast(feature_values AS array<double>)
        )""")


def ml_vector(size: int) -> Column:
    """Convert the sparse arrays to an MLlib vector via JSON, as only a reader can do so in the JVM."""
    vector_json = F.to_json(F.struct(sparse_vector_struct(size).alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
