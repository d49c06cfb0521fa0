"""General-purpose helpers for building column expressions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def name_at(names: Iterable[str], index: Column | str) -> Column:
    """Return the name at a zero-based index, or null if the index is out of bounds."""
    return F.get(constant_array(names, "string"), index)


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown so downstream filters do not recompute columns.

    Spark pushes a filter below a projection by inlining the projected expressions, so expensive
    ones are evaluated repeatedly. Filters on generator output are not pushed down.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``agg`` and ``select``."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return to_aliased_columns(**{name: f"sum({name})" for name in columns})
