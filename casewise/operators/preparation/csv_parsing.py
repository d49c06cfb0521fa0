"""Parse and validate raw CSV lines of labelled cases.

Nearly every field is zero. A single regular expression extracts the other fields and skips the
runs of zeros between them, so downstream work scales with the number of symptoms in a case rather
than the number of columns. Unlike ``from_csv``, this also distinguishes a short line from empty
trailing fields, and an empty field from an unparseable one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.functions.expressions import with_pushdown_barrier
from casewise.functions.text import make_unique_column_names
from casewise.operators.preparation.cases import Cases, CaseSource

LINE_COLUMNS = ("line_id", "file_name", "line_no")

# A decimal number with an optional exponent and optional surrounding spaces.
DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

# A field that starts with a quote. Captures the quoted text, then anything up to the next comma.
# An unterminated quote consumes the rest of the line.
_QUOTED_FIELD = r'"((?:[^"]++|"")*+)"?([^,]*+)'

# Runs of "0" fields; the second pattern also accepts "0.0". Long runs match eight fields at a time.
INTEGER_ZEROS_PATTERN = r"(?:0,0,0,0,0,0,0,0,)*+(?:0,)*+"
ALL_ZEROS_PATTERN = rf"{INTEGER_ZEROS_PATTERN}(?:(?:0\.0,)++{INTEGER_ZEROS_PATTERN})*+"


@dataclass(frozen=True)
class CsvLayout:
    """Field layout of a CSV line: the disease is field 0 and ``symptoms`` start at field 1."""

    symptoms: tuple[str, ...]
    ignored_fields: tuple[int, ...] = ()

    @classmethod
    def from_header(
        cls, header: str, ignored_columns: Collection[str] = ()
    ) -> CsvLayout:
        names = make_unique_column_names(
            parse_header(header)[1:], (*LINE_COLUMNS, "disease")
        )
        ignored_fields = (
            idx for idx, name in enumerate(names, start=1) if name in ignored_columns
        )
        return cls(tuple(names), tuple(ignored_fields))

    @property
    def features(self) -> tuple[str, ...]:
        indexed_symptoms = enumerate(self.symptoms, start=1)
        return tuple(
            name for idx, name in indexed_symptoms if idx not in self.ignored_fields
        )


def parse_header(header: str) -> list[str]:
    """Split any string into unquoted fields, using the same rules as for data lines."""
    fields = re.findall(r',(?:"((?:[^"]|"")*)"?)?([^,]*)', f",{header}")
    return [quoted_text.replace('""', '"') + suffix for quoted_text, suffix in fields]


def drop_header_lines(lines_df: DataFrame) -> DataFrame:
    """Filter out the header line of each file."""
    return lines_df.filter("line_no <> 1")


def first_field(text: Column) -> Column:
    """Extract and unquote the first CSV field of ``text``."""
    quoted_text, suffix = (
        F.regexp_extract(text, _QUOTED_FIELD, group) for group in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
    return F.when(text.startswith('"'), unquoted).otherwise(
        F.substring_index(text, ",", 1)
    )


def with_fields(lines_df: DataFrame, field_count: int, zeros_pattern: str) -> DataFrame:
    """Add each line's unquoted field values (``texts``) and zero-based indices (``field_nos``).

    After the first field, zeros matching ``zeros_pattern`` (``INTEGER_ZEROS_PATTERN`` or
    ``ALL_ZEROS_PATTERN``) are omitted. ``fits`` is true if the line has ``field_count`` fields;
    the two arrays are only valid in that case.
    """
    # A piece is one regex match: a field, its delimiter and any zeros that follow it.
    piece = rf"(?!\z)(?:{_QUOTED_FIELD}|[^,]*+),?{zeros_pattern}"
    all_pieces = F.regexp_extract_all(F.concat("csv_text", F.lit(",")), F.lit(piece), 0)
    # A line with more pieces than expected fields is malformed, so skip parsing its pieces.
    pieces = F.when(F.array_size("pieces") <= field_count, F.col("pieces"))
    return (
        lines_df.withColumn("pieces", all_pieces)
        .select(
            *lines_df.columns,
            F.transform(pieces, first_field).alias("texts"),
            F.aggregate(pieces, F.array(F.lit(0)), _append_start_offset).alias(
                "starts"
            ),
        )
        .select(
            *lines_df.columns,
            "texts",
            F.slice("starts", 1, F.array_size("texts")).alias("field_nos"),
            F.element_at("starts", -1).eqNullSafe(field_count).alias("fits"),
        )
    )


def _append_start_offset(starts: Column, piece: Column) -> Column:
    """Append the field index at which the next piece begins to ``starts``."""
    quoted_field = F.regexp_extract(piece, _QUOTED_FIELD, 0)
    field = F.when(piece.startswith('"'), quoted_field).otherwise(
        F.substring_index(piece, ",", 1)
    )
    # With ".0" removed, each zero after the field takes two bytes, including its delimiter.
    piece_bytes, field_bytes = (
        F.octet_length(F.replace(x, F.lit(".0"))) for x in (piece, field)
    )
    zero_count = F.shiftright(piece_bytes - field_bytes, 1)
    return F.array_append(starts, F.element_at(starts, -1) + 1 + zero_count)


def validate_lines(
    lines_df: DataFrame, layout: CsvLayout, need_disease: bool = True
) -> DataFrame:
    """Drop the headers from numbered lines and apply :func:`validate_csv_text` to the rest."""
    return validate_csv_text(
        drop_header_lines(lines_df).select(*LINE_COLUMNS, "csv_text"),
        layout,
        need_disease,
    )


def validate_csv_text(
    lines_df: DataFrame, layout: CsvLayout, need_disease: bool = True
) -> DataFrame:
    """Validate each ``csv_text`` and parse valid lines into a disease and sparse features.

    The added ``verdict`` is the first that applies of 'malformed' (no text or the wrong number of
    fields), 'no_disease', 'missing_value' (an empty feature), 'bad_value' (a feature that is not a
    finite, non-negative decimal number) and 'ok'. Ignored fields are not validated. Only rejected
    lines retain their ``csv_text``. Other columns are passed through.
    """

    def parse_value(field_idx: Column, text: Column) -> Column:
        """Parse a feature value: null if empty, -1 if non-numeric, 0 for non-feature fields."""
        return (
            F.when(field_idx.isin(0, *layout.ignored_fields), 0.0)
            .when(text == "1", 1.0)
            .when(text.rlike(DECIMAL), text.cast("double"))
            .when(text != "", -1.0)
        )

    def to_feature_index(field_idx: Column, value: Column) -> Column:
        offset = sum(
            ((field_idx > idx).cast("int") for idx in layout.ignored_fields), start=1
        )
        return F.when(value == 0, -1).otherwise(field_idx - offset)

    parsed_df = with_fields(lines_df, len(layout.symptoms) + 1, ALL_ZEROS_PATTERN)
    out_of_range = (F.array_min("numbers") < 0) | (F.array_max("numbers") == math.inf)
    validation_status = (
        F.when(~F.col("fits"), "malformed")
        .when(F.lit(need_disease) & (F.get("texts", 0) == ""), "no_disease")
        .when(F.exists("numbers", F.isnull), "missing_value")
        .when(out_of_range, "bad_value")
        .otherwise("ok")
    )
    is_valid = F.col("verdict") == "ok"
    indices = F.array_remove(F.zip_with("field_nos", "numbers", to_feature_index), -1)
    return with_pushdown_barrier(
        parsed_df.withColumn("numbers", F.zip_with("field_nos", "texts", parse_value))
        .withColumn("verdict", validation_status)
        .select(
            *lines_df.drop("csv_text", "disease").columns,
            "verdict",
            F.when(~is_valid, F.col("csv_text")).alias("csv_text"),
            F.when(is_valid, F.get("texts", 0)).alias("disease"),
            F.when(is_valid, indices).alias("feature_indices"),
            F.when(is_valid, F.array_remove("numbers", 0.0)).alias("feature_values"),
        )
    )


def get_accepted_cases(validated_df: DataFrame, layout: CsvLayout) -> Cases:
    """Return the lines that passed validation as cases keyed by ``line_id``."""
    accepted_df = validated_df.filter("verdict = 'ok'")
    accepted_df = accepted_df.select(
        "line_id", "disease", "feature_indices", "feature_values"
    )
    return Cases(accepted_df, "line_id", layout.features)


def build_line_source(lines_df: DataFrame, layout: CsvLayout) -> CaseSource:
    """Build a source that parses only the disease of each data line until cases are requested."""
    labelled_df = drop_header_lines(lines_df).withColumn(
        "disease", first_field(F.col("csv_text"))
    )
    return CaseSource(
        labelled_df,
        layout.features,
        lambda df: get_accepted_cases(validate_lines(df, layout), layout),
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and rejection reason."""
    rejected_df = validated_df.filter("verdict <> 'ok'")
    return rejected_df.selectExpr(*LINE_COLUMNS, "csv_text", "verdict AS reason")
