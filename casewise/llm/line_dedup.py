"""Deduplicate boilerplate lines across documents, such as menus, footers and cookie notices."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.llm.corpus import WHITE_SPACE, to_keyed_rows, row_key
from casewise.llm.spreading import salted_join
from casewise.storage import materialize


def deduplicate_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, original ``n_lines`` and ``n_dropped`` per row.

    Texts are split on line feeds; a null or empty text counts as one empty line. The deduplication
    key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key has at least
    ``min_length`` code points and appears in at least ``min_documents`` documents, its lines are
    dropped from all but the one with the largest id. Other lines keep their order and content.

    Rows with the same id count as one document, and a null id sorts lowest.
    """
    deduplicated = _rebuild_documents(docs, min_length, min_documents)
    return deduplicated.select("row.doc_id", "text", "n_lines", "n_dropped")


def drop_duplicate_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`deduplicate_lines`, preserving all rows and columns.

    A text with no dropped lines is unchanged, even if null. If all are dropped, it becomes empty.
    """
    text = F.when(F.col("n_dropped") > 0, F.col("text")).otherwise(F.col("row.text"))
    deduplicated = _rebuild_documents(docs, min_length, min_documents)
    return deduplicated.select(
        F.col("row").withField("text", text).alias("row")
    ).select("row.*")


def _rebuild_documents(
    docs: DataFrame, min_length: int, min_documents: int
) -> DataFrame:
    """Rebuild the text of each ``row`` from its retained lines. Only this join shuffles text."""
    drop_positions = _positions_to_drop(_hash_lines(docs, min_length), min_documents)
    split_docs = (
        to_keyed_rows(docs)
        .join(drop_positions, "row_key", "left")
        .select(
            "row",
            _lines(F.col("row.text")).alias("lines"),
            F.coalesce("dropped", F.array()).alias("dropped"),
        )
    )
    keep_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    return split_docs.select(
        "row",
        F.array_join(
            F.transform(keep_positions, lambda i: F.get("lines", i)), "\n"
        ).alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size("dropped").cast("bigint").alias("n_dropped"),
    )


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the ``position`` and 128-bit ``line_hash`` of each line that meets ``min_length``."""
    lines = docs.select(row_key(), "text").select(
        "row_key", F.posexplode(_lines(F.col("text"))).alias("position", "line")
    )
    stripped = F.btrim("line", F.lit(WHITE_SPACE))
    line_hash = F.unhex(F.md5(_lower_ascii(stripped))).alias("line_hash")
    long_lines = lines.filter(F.length(stripped) >= min_length)
    return materialize(long_lines.select("row_key", "position", line_hash))


def _lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII input uses ``lower``, which is equivalent and much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def _positions_to_drop(lines: DataFrame, min_documents: int) -> DataFrame:
    """Collect the line positions to remove into a ``dropped`` array per affected ``row_key``."""
    doc_id = F.col("row_key.doc_id")
    doc_line_counts = lines.groupBy("line_hash", doc_id.alias("doc_id")).count()
    line_stats = doc_line_counts.groupBy("line_hash").agg(
        F.count("*").alias("n_documents"),
        F.sum("count").alias("n_rows"),
        F.max("doc_id").alias("keeper"),
    )
    duplicate_lines = materialize(
        line_stats.filter(F.col("n_documents") >= min_documents)
    )
    return (
        salted_join(lines, duplicate_lines, "line_hash", spread_by="row_key")
        .filter(~doc_id.eqNullSafe(F.col("keeper")))
        .groupBy("row_key")
        .agg(F.collect_set("position").alias("dropped"))
    )
