"""Read the wide ``case_records`` table (one column per symptom) into sparse cases."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from casewise.operators.preparation.cases import Cases, CaseSource
from casewise.sources.tables import IGNORED_COLUMN, read_table

_NON_FEATURE_COLUMNS = ("case_id", "disease")


def get_symptom_columns(records_df: DataFrame) -> list[str]:
    """Return all symptom column names in schema order."""
    return [name for name in records_df.columns if name not in _NON_FEATURE_COLUMNS]


def read_record_source(
    spark: SparkSession,
    data_dir: str,
    keep_stray: bool = False,
    reader: Callable[..., DataFrame] = read_table,
) -> CaseSource:
    """Read the table, deferring sparse conversion. Pass ``reader=stream_table`` to stream it."""
    records_df = read_table(spark, data_dir, "case_records")
    schema = records_df.schema
    features = [
        name
        for name in get_symptom_columns(records_df)
        if keep_stray or name != IGNORED_COLUMN
    ]
    if any(schema[name].dataType != IntegerType() for name in features):
        wide_df = reader(spark, data_dir, "case_records", schema)
        return CaseSource.from_wide(wide_df, "case_id", features)

    # Reading ints as longs makes the Parquet reader decode each column in one loop instead of
    # doing a dictionary lookup per value, which cuts scan time by a third.
    widened_fields = [schema[name] for name in _NON_FEATURE_COLUMNS] + [
        StructField(n, LongType()) for n in features
    ]
    wide_df = reader(spark, data_dir, "case_records", StructType(widened_fields))
    return CaseSource.from_wide(wide_df, "case_id", features).then(
        _downcast_feature_values
    )


def read_records(spark: SparkSession, data_dir: str, keep_stray: bool = False) -> Cases:
    """Read all cases, including invalid ones."""
    return read_record_source(spark, data_dir, keep_stray).cases()


def _downcast_feature_values(cases: Cases) -> Cases:
    values = F.col("feature_values").cast("array<int>")
    return replace(cases, rows=cases.rows.withColumn("feature_values", values))
