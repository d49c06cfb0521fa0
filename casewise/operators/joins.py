"""Lookup joins against tables of unknown size, on join keys that may be heavily skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 << 20
ROW_OVERHEAD_BYTES = 64
SALTS = 64


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    broadcast_threshold_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which must have unique keys and be cheap to scan twice.

    Uses a broadcast join if the lookup table's estimated size is within the threshold. Otherwise
    uses a salted sort-merge join: ``df`` is salted by a hash of its ``spread_by`` column, and each
    lookup row is replicated ``SALTS`` times.
    """
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + ROW_OVERHEAD_BYTES
    (estimated_bytes,) = lookup_df.select(F.sum(row_bytes)).first()
    if (estimated_bytes or 0) <= broadcast_threshold_bytes:
        return df.join(F.broadcast(lookup_df), join_key, "left")
    salted_df = df.withColumn("salt", hash_salt(SALTS, spread_by))
    replicated_df = lookup_df.withColumn("salt", explode_salts(SALTS))
    return salted_df.join(replicated_df.hint("merge"), [join_key, "salt"], "left").drop(
        "salt"
    )


def hash_salt(salt_count: int, source_col: str) -> Column:
    """Hash a column to a salt in ``[0, salt_count)`` that is deterministic across task retries."""
    return F.pmod(F.xxhash64(source_col), F.lit(salt_count)).cast("int")


def explode_salts(salt_count: int) -> Column:
    """Replicate each row once per salt in ``[0, salt_count)``."""
    return F.explode(F.sequence(F.lit(0), F.lit(salt_count - 1)))
