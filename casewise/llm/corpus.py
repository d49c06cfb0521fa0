"""Shared corpus utilities: table readers, text helpers, row keys and label sampling."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from casewise.sources.tables import read_table
from casewise.storage import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
}

WHITE_SPACE = " \t\n\v\f\r"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents`` or ``labels`` with its declared schema, or all columns of another table."""
    schema = StructType.fromDDL(SCHEMAS[name]) if name in SCHEMAS else None
    return read_table(spark, data_dir, name, schema)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_key(*extra_cols: str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same ``doc_id``."""
    # Match the type of persisted keys. A cast inside the join would cause an extra shuffle.
    stored_type = "struct<doc_id: bigint, content: bigint>"
    return (
        F.struct("doc_id", F.xxhash64("text", *extra_cols))
        .cast(stored_type)
        .alias("row_key")
    )


def to_keyed_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``row_key`` and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key(*extra_cols), F.struct("*").alias("row"))


def in_fold(fold: int, folds: int) -> Column:
    """Check whether ``crc32(str(doc_id)) % folds`` equals ``fold``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def make_text_udf(
    func: Callable[[Any], Any], return_type: str
) -> Callable[[Column], Column]:
    """Wrap a per-text function in a UDF that transfers texts to Python in Arrow batches."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (func(text.as_py()) for text in texts), arrow_type, size=len(texts)
        )

    return F.arrow_udf(process_batch, spark_type)


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows by key hash, keeping all rows if they fit within the limit."""
    bucket = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(max(df.count(), 1)))
    return df.where(bucket < 2 * limit).orderBy(bucket, key).limit(limit)


def sample_training_labels(labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` ``(doc_id, label)`` rows so the result can be broadcast.

    Rows with a null id or a label other than 0 or 1 are dropped. Conflicting labels resolve to 1.
    """
    valid_labels = labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    deduplicated = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    return materialize(bounded_sample(deduplicated, "doc_id", limit))
