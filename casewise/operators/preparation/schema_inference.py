"""Infer CSV column types from all values, without sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.functions.expressions import to_aliased_columns
from casewise.functions.text import plain_name
from casewise.operators.preparation.csv_parsing import (
    DECIMAL,
    INTEGER_ZEROS_PATTERN,
    with_fields,
)
from casewise.storage import collect_summary, create_local_dataframe

# From narrowest to widest. A column takes the widest type among its values.
TYPES = ("int", "bigint", "double", "string")

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"

# A digit from 1 to 9 that is either the entire field or its entire integer part.
_SINGLE_DIGIT_PATTERN = r"[1-9](?<=,.)(?=[,.])"

_TYPE_INDEX_EXPR = f"""CASE
    WHEN text = '' THEN NULL
    WHEN text RLIKE r'{_INTEGER_PATTERN}' AND try_cast(text AS int) IS NOT NULL THEN 0
    WHEN text RLIKE r'{_INTEGER_PATTERN}' AND try_cast(text AS bigint) IS NOT NULL THEN 1
    WHEN text RLIKE r'{DECIMAL}' OR trim(text) = 'NaN' THEN 2
    ELSE 3
END"""


def infer_columns(lines_df: DataFrame, header: Sequence[str]) -> DataFrame:
    """Infer the schema of CSV data lines, returning one row per header field.

    Only lines with as many fields as the header are used. Field 0 is the label and is never a
    feature, regardless of its type.
    """
    # Replacing single digits with 0 preserves types and makes most lines identical, so they can be
    # deduplicated before parsing.
    normalized_text = F.regexp_replace("csv_text", _SINGLE_DIGIT_PATTERN, "0").alias(
        "csv_text"
    )
    deduplicated_df = lines_df.groupBy(normalized_text).agg(
        *to_aliased_columns(lines="count(*)")
    )
    stats_df = (
        with_fields(deduplicated_df, len(header), INTEGER_ZEROS_PATTERN)
        .selectExpr(
            "lines",
            "inline(if(fits, arrays_zip(field_nos, texts), NULL)) AS (no, text)",
        )
        .groupBy("no", "text")
        .agg(*to_aliased_columns(cells="sum(lines)"))
        .groupBy("no")
        .agg(
            *to_aliased_columns(
                cells="sum(cells)",
                empty="sum(if(text = '', cells, 0))",
                type_no=f"max({_TYPE_INDEX_EXPR})",
            )
        )
    )
    stats_by_field = (
        {row.no: row[1:] for row in collect_summary(stats_df)} if header else {}
    )
    line_count = stats_by_field.get(0, (0,))[0]

    columns = []
    for idx, name in enumerate(header):
        cell_count, empty_count, type_idx = stats_by_field.get(idx, (0, 0, None))
        if type_idx is not None:
            dtype = TYPES[type_idx]
        else:
            has_integer_zeros = cell_count < line_count
            dtype = "int" if has_integer_zeros else "string"
        columns.append(
            (
                idx,
                name,
                plain_name(name),
                empty_count,
                dtype,
                idx > 0 and dtype != "string",
            )
        )
    return create_local_dataframe(
        lines_df.sparkSession,
        columns,
        "field_no int, header_name string, column_name string, empty_cells bigint, "
        "inferred_type string, is_numeric_feature boolean",
    )
