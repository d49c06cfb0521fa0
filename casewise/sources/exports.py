"""Readers for CSV exports of labelled cases, from files or from the ``case_lines`` table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casewise.functions.expressions import to_aliased_columns
from casewise.operators.preparation.cases import Cases, CaseSource
from casewise.operators.preparation.cleaning import with_plain_names
from casewise.operators.preparation.csv_parsing import (
    CsvLayout,
    get_accepted_cases,
    drop_header_lines,
    first_field,
    validate_lines,
    validate_csv_text,
    build_line_source,
)
from casewise.operators.running_totals import with_running_totals
from casewise.sources.tables import IGNORED_COLUMN, read_table
from casewise.storage import materialize

# Each ``case_lines`` line holds the disease and 377 symptoms; the 257th is a duplicate column.
EXPORT_SYMPTOM_COUNT = 377
IGNORED_FIELD_INDEX = 257


@dataclass(frozen=True)
class TableExport:
    """A table of CSV lines (``line_id``, ``file_name``, ``line_no``, ``csv_text``) and its layout."""

    lines: DataFrame
    layout: CsvLayout

    def judged(self) -> DataFrame:
        """Return the data lines with their validation status."""
        return validate_lines(self.lines, self.layout)

    def source(self) -> CaseSource:
        """Return the valid lines as a case source keyed by ``line_id``."""
        return build_line_source(self.lines, self.layout)


@dataclass(frozen=True)
class FileExport:
    """File-based counterpart of :class:`TableExport`, for lines that are not yet numbered.

    ``line_id`` is sequential across files, ordered by path. It does not depend on how Spark
    splits the files into blocks, and neither does a train/test split keyed on it. Lines are parsed
    before they are numbered, so the text of valid lines is never materialized or shuffled.
    """

    scan: DataFrame
    header: str
    header_file: str

    @property
    def layout(self) -> CsvLayout:
        return CsvLayout.from_header(self.header, [IGNORED_COLUMN])

    @property
    def lines(self) -> DataFrame:
        """All lines with their line numbers and raw text. This materializes the text."""
        return self._numbered(self.scan)

    def texts(self) -> DataFrame:
        """Return the ``csv_text`` of all non-header lines, without line numbers."""
        self._checked_blocks(self.scan)
        return self.scan.filter("NOT is_header").select("csv_text")

    def judged(self) -> DataFrame:
        return self._judged(self.scan)

    def source(self) -> CaseSource:
        def to_cases(scan_df: DataFrame) -> Cases:
            return get_accepted_cases(self._judged(scan_df), self.layout)

        labelled_df = self.scan.withColumn("disease", first_field(F.col("csv_text")))
        return _UnnumberedSource(labelled_df, self.layout.features, to_cases)

    def _judged(self, scan_df: DataFrame) -> DataFrame:
        return drop_header_lines(
            self._numbered(validate_csv_text(scan_df, self.layout))
        )

    def _checked_blocks(self, all_lines_df: DataFrame) -> DataFrame:
        """Return per-block line counts and their running total. Raise if file headers differ."""
        blocks_df = all_lines_df.groupBy("block").agg(
            *to_aliased_columns(
                lines="count(*)",
                first_position="min(position)",
                has_header="min_by(is_header, position)",
            )
        )
        sort_columns = ["block.file_path", "block.file_block_start"]
        blocks_df = with_running_totals(blocks_df, sort_columns, {"lines": "lines"})
        if mismatch := blocks_df.filter(
            "block.file_block_start = 0 AND NOT has_header"
        ).first():
            files = sorted([self.header_file, mismatch.block.file_path])
            raise ValueError(f"the header differs in {' and '.join(files)}")
        return blocks_df

    def _numbered(self, all_lines_df: DataFrame) -> DataFrame:
        """Replace each line's block and position with ``line_id`` and ``line_no``."""
        # A rescan could split the files differently, so materialize positions before counting.
        materialized_df = materialize(all_lines_df)
        offsets_df = self._checked_blocks(materialized_df).selectExpr(
            "block",
            "running_lines - lines + 1 - first_position AS id_offset",
            "min(running_lines - lines) OVER (PARTITION BY block.file_path) AS before_file",
        )
        return materialized_df.join(materialize(offsets_df), "block").selectExpr(
            "position + id_offset AS line_id",
            "file_name",
            "position + id_offset - before_file AS line_no",
            *materialized_df.drop(
                "file_name", "block", "position", "is_header"
            ).columns,
        )


Export = TableExport | FileExport


class _UnnumberedSource(CaseSource):
    """A source that nulls the text of excluded diseases, keeping their rows for line numbering."""

    def of_diseases(self, diseases: Sequence[str]) -> CaseSource:
        masked_text = F.when(F.col("disease").isin(*diseases), F.col("csv_text"))
        return replace(self, raw=self.raw.withColumn("csv_text", masked_text))


def find_first_header(lines_df: DataFrame) -> str | None:
    """Return the non-empty header line with the lowest ``line_id``, if any."""
    header_row = (
        lines_df.filter("line_no = 1 AND csv_text <> ''").orderBy("line_id").first()
    )
    return header_row.csv_text if header_row else None


def resolve_export_layout(header: str | None = None) -> CsvLayout:
    """Return the export layout, with header names if their count matches, else positional names."""
    names = CsvLayout.from_header(header).symptoms if header else ()
    if len(names) != EXPORT_SYMPTOM_COUNT:
        names = tuple(f"symptom_{i}" for i in range(1, EXPORT_SYMPTOM_COUNT + 1))
    return CsvLayout(names, (IGNORED_FIELD_INDEX,))


def read_export_table(
    spark: SparkSession, data_dir: str, header_names: bool = True
) -> TableExport:
    """Read the ``case_lines`` table. Jobs that output no feature names can skip the header lookup."""
    lines_df = read_table(spark, data_dir, "case_lines")
    return TableExport(
        lines_df,
        resolve_export_layout(find_first_header(lines_df) if header_names else None),
    )


def read_export_files(spark: SparkSession, path: str) -> FileExport:
    """Read CSV files with one record per line from a path or glob pattern.

    The header defines the layout: the label first, then any symptoms. A file whose header differs
    from the others fails the job rather than being read into the wrong columns. Large files are
    split and read in parallel.
    """
    text_df = spark.read.text(str(path)).select(
        F.col("value").alias("csv_text"),
        "_metadata.file_name",
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("block"),
    )
    header_row = text_df.filter("block.file_block_start = 0").first()
    if not header_row:
        raise ValueError(f"no CSV header under {path}")
    is_header = F.col("csv_text") == header_row.csv_text
    scan_df = text_df.withColumns(
        {"position": F.monotonically_increasing_id(), "is_header": is_header}
    )
    return FileExport(scan_df, header_row.csv_text, header_row.block.file_path)


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    infer: bool = True,
) -> DataFrame:
    """Read CSV files into a wide table with sanitized column names, using Spark's CSV reader.

    Without a schema, types are inferred in an extra pass, or all are strings if ``infer`` is false.
    Unlike :func:`read_export_files`, this provides neither line numbers nor rejection reasons.
    """
    df = spark.read.csv(str(path), schema, header=True, escape='"', inferSchema=infer)
    return with_plain_names(df)
