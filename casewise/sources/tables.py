"""Input table readers. Each table is a ``NAME.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The export duplicates one symptom column under a second name. The duplicate is not a feature.
IGNORED_COLUMN = "regurgitation_1"

# ``case_records`` has one column per symptom, so its schema is inferred from its files.
SCHEMAS = {
    "case_lines": "line_id bigint, file_name string, line_no bigint, csv_text string",
    "symptom_catalog": "header_name string, symptom_column string, column_no int",
    "visits": "visit_id bigint, clinic string, arrived_at timestamp_ntz, disease string",
    "symptom_reports": (
        "report_id bigint, visit_id bigint, symptom_text string, reported_at timestamp_ntz"
    ),
    "triage_calls": (
        "call_id bigint, visit_id bigint, tool_name string, called_at timestamp_ntz, "
        "confirmed_class int, called_class int, class_scores array<double>"
    ),
}

FILES_PER_BATCH = 1000


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table with the given schema, falling back to ``SCHEMAS``, then to schema inference."""
    schema = schema or SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table as a file stream with the given schema, falling back to ``SCHEMAS``."""
    reader = spark.readStream.schema(schema or SCHEMAS[name])
    # The file source requires a directory or a glob; a glob also matches a single file.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    return reader.option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(path_glob)
