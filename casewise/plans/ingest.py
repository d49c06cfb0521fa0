"""Jobs that ingest raw CSV exports.

The ``*_export`` functions process any :class:`~casewise.sources.exports.Export`. The others are
entry points that read from the ``case_lines`` table or from CSV files.
"""

from pyspark.sql import DataFrame, SparkSession

from casewise.functions.sparse import ml_vector
from casewise.operators.preparation.csv_parsing import (
    LINE_COLUMNS,
    get_accepted_cases,
    drop_header_lines,
    parse_header,
    get_rejected_lines,
)
from casewise.operators.preparation.schema_inference import infer_columns
from casewise.operators.preparation.trimming import prepare_cases
from casewise.recipe import DEFAULT_CONFIG, Recipe
from casewise.sources.exports import (
    Export,
    find_first_header,
    read_export_files,
    read_export_table,
)
from casewise.sources.models import feature_order
from casewise.sources.tables import read_table
from casewise.storage import (
    Folder,
    create_local_dataframe,
    materialize,
    resolve_output_folder,
)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the CSV schema of ``case_lines`` from all lines and flag the numeric features."""
    lines_df = read_table(spark, data_dir, "case_lines")
    header = find_first_header(lines_df)
    return infer_columns(
        drop_header_lines(lines_df), parse_header(header) if header else []
    )


def infer_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Infer the schema of CSV files from all lines and flag the numeric features."""
    export = read_export_files(spark, path)
    return infer_columns(export.texts(), parse_header(export.header))


def csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse ``case_lines`` into typed rows and reject invalid lines with a reason."""
    return ingest_export(
        read_export_table(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def ingest_csv_files(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Parse CSV files with a header into typed rows and reject invalid lines with a reason."""
    return ingest_export(
        read_export_files(spark, path), resolve_output_folder(spark, output_dir)
    )


def prepare_cases_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recipe: Recipe = DEFAULT_CONFIG,
) -> DataFrame:
    """Clean, filter, index and split ``case_lines`` into train and test feature vectors."""
    export = read_export_table(spark, data_dir)
    return prepare_export(export, resolve_output_folder(spark, output_dir), recipe)


def prepare_csv_files(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    recipe: Recipe = DEFAULT_CONFIG,
) -> DataFrame:
    """Clean, filter, index and split CSV files with a header into train and test feature vectors."""
    return prepare_export(
        read_export_files(spark, path), resolve_output_folder(spark, output_dir), recipe
    )


def ingest_export(export: Export, output: Folder) -> DataFrame:
    """Return each data line's validation status. Writes ``accepted`` (wide format) and ``rejected``."""
    validated_df = materialize(export.judged())
    output.write_all(
        accepted=get_accepted_cases(validated_df, export.layout).to_wide(
            "line_id", "disease"
        ),
        rejected=get_rejected_lines(validated_df),
    )
    return validated_df.selectExpr(
        *LINE_COLUMNS,
        "verdict",
        "disease",
        "array_size(feature_indices) AS symptom_count",
        "aggregate(feature_values, 0D, (total, value) -> total + value) AS value_sum",
    )


def prepare_export(
    export: Export, output: Folder, recipe: Recipe = DEFAULT_CONFIG
) -> DataFrame:
    """Return valid rows of the top diseases (ten by default) with class index, split and features.

    Writes ``train`` and ``test`` with MLlib vectors, plus ``class_index`` and ``feature_order``.
    """
    prepared = prepare_cases(export.source(), recipe)
    base_cols = ["line_id", "disease", "class_index"]
    features_col = ml_vector(len(prepared.features)).alias("features")
    indexed_classes = enumerate(prepared.diseases)
    output.write_all(
        train=prepared.train.select(*base_cols, features_col),
        test=prepared.test.select(*base_cols, features_col),
        class_index=create_local_dataframe(
            output.spark, indexed_classes, "class_index int, disease string"
        ),
        feature_order=feature_order(output.spark, prepared.features),
    )
    return prepared.rows.select(
        *base_cols, "split_name", "feature_indices", "feature_values"
    )
