"""Utilities for distributing rows evenly across tasks, even with heavily skewed keys."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

# Python processing costs more per byte than the session's shuffle partitions are sized for.
TASKS_PER_PARTITION = 4

# With this many candidate keys per bucket, the chance of missing a given bucket is 1 in 9 million.
TRIES_PER_BUCKET = 16


def num_parts_for(total: int, max_per_part: int) -> int:
    """Return the number of parts needed to hold ``total`` items, with a minimum of one."""
    return max(1, -(-total // max_per_part))


def hash_to_part(num_parts: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a deterministic part number that is stable across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_parts))


def explode_parts(num_parts: Column | int) -> Column:
    """Replicate each row once per part number."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_parts) - 1))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def group_by_part(df: DataFrame, part_col: str, num_parts: int) -> GroupedData:
    """Group rows by a part number below ``num_parts``, assigning parts evenly to tasks.

    The parts are equally expensive, so hash partitioning would skew tasks through collisions.
    """
    num_tasks = min(num_parts, TASKS_PER_PARTITION * get_shuffle_partitions(df))
    return (
        df.withColumn(part_col, F.col(part_col).cast("int"))
        .repartitionById(num_tasks, part_col)
        .groupBy(part_col)
    )


def num_buckets_for(df: DataFrame, num_parts: int) -> int:
    """Return the bucket count: one per :func:`group_by_part` task, capped at Spark's limit."""
    max_buckets = int(
        df.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")
    )
    return min(num_parts, TASKS_PER_PARTITION * get_shuffle_partitions(df), max_buckets)


def bucket_key(part: Column, num_buckets: int) -> Column:
    """Return a unique key per part number that hashes to bucket ``part % num_buckets``.

    Spark assigns buckets by hash, so bucketing on the raw part numbers would cause collisions.
    """
    num_candidates = TRIES_PER_BUCKET * num_buckets
    first_key = part.cast("bigint") * num_candidates
    matching_keys = F.filter(
        F.sequence(first_key, first_key + num_candidates - 1),
        lambda key: F.pmod(F.hash(key), F.lit(num_buckets)) == part % num_buckets,
    )
    return F.coalesce(F.get(matching_keys, 0), first_key)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Inner-join ``df`` to a materialised ``lookup_df`` with unique keys, salting only hot keys.

    The lookup's ``n_rows`` column holds each key's row count in ``df``. A key with more rows than
    an average partition is replicated once per partition it would fill. There are fewer hot keys
    than partitions, so they are safe to broadcast.
    """
    (total_rows,) = lookup_df.select(F.sum("n_rows")).first()
    num_salts = F.ceil(
        F.col("n_rows") / num_parts_for(total_rows or 0, get_shuffle_partitions(df))
    )
    hot_keys_df = lookup_df.select(join_key, num_salts.alias("copies")).filter(
        "copies > 1"
    )
    salt = hash_to_part(F.coalesce("copies", F.lit(1)), spread_by)
    salted_df = df.join(F.broadcast(hot_keys_df), join_key, "left").withColumn(
        "salt", salt
    )
    replicated_df = lookup_df.withColumn("salt", explode_parts(num_salts))
    return salted_df.join(replicated_df, [join_key, "salt"]).drop("salt", "copies")


@dataclass(frozen=True)
class ShardLayout:
    """Maps consecutive buckets to shards of ``capacity`` rows.

    Adjacent small buckets share a shard, while a large bucket spans as many shards as it needs.
    """

    starts: np.ndarray
    sizes: np.ndarray
    capacity: int

    @classmethod
    def of(cls, sizes: np.ndarray, largest_shard: int) -> "ShardLayout":
        total = int(sizes.sum())
        capacity = num_parts_for(total, num_parts_for(total, largest_shard))
        return cls(np.cumsum(sizes) - sizes, sizes, capacity)

    @property
    def shards(self) -> int:
        return num_parts_for(int(self.sizes.sum()), self.capacity)

    def shard_of(self, buckets: np.ndarray, row_hashes: np.ndarray) -> np.ndarray:
        """Return each row's shard, using its hash to pick an offset within its bucket."""
        return (
            self.starts[buckets] + row_hashes % self.sizes[buckets]
        ) // self.capacity

    def shards_holding(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first shard and the shard count of each non-empty bucket."""
        first_shard = self.starts[buckets] // self.capacity
        last_shard = (self.starts[buckets] + self.sizes[buckets] - 1) // self.capacity
        return first_shard, last_shard - first_shard + 1
