"""Split rows into training and test sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.functions.expressions import quoted
from casewise.recipe import DEFAULT_CONFIG, Recipe

# Each bucket holds one percent of the keys.
BUCKETS = 100

IS_TRAIN = "split_name = 'train'"
IS_TEST = "split_name = 'test'"


def split_rows(
    df: DataFrame, key_column: str, config: Recipe = DEFAULT_CONFIG
) -> DataFrame:
    """Add ``split_bucket`` and ``split_name`` using the configured split strategy."""
    if config.split == "random":
        return split_at_random(df, config)
    return split_by_key(df, key_column, config)


def split_by_key(
    df: DataFrame, key_column: str, config: Recipe = DEFAULT_CONFIG
) -> DataFrame:
    """Add ``split_bucket`` (0 to 99) and ``split_name`` from a deterministic hash of the key.

    A row stays in the same split regardless of file layout or table growth. Buckets use MD5 so
    that other tools can reproduce them.
    """
    digest = F.md5(
        F.concat(F.lit(f"{config.seed}:"), F.col(quoted(key_column)).cast("string"))
    )
    return _with_split_columns(
        df, F.conv(digest.substr(1, 8), 16, 10).cast("bigint") % BUCKETS, config
    )


def split_at_random(df: DataFrame, config: Recipe = DEFAULT_CONFIG) -> DataFrame:
    """Assign each row a random ``split_bucket`` and ``split_name``, for tables without a key.

    Unlike sampling each split separately, a single pass cannot drop a row or assign it to both
    splits. The random values depend on row order within a partition, so apply this directly to a
    file scan, whose order is stable across task retries.
    """
    return _with_split_columns(df, F.floor(F.rand(config.seed) * BUCKETS), config)


def _with_split_columns(df: DataFrame, bucket: Column, config: Recipe) -> DataFrame:
    split_name = F.when(
        F.col("split_bucket") < config.train_percent, "train"
    ).otherwise("test")
    return df.withColumn("split_bucket", bucket.cast("int")).withColumn(
        "split_name", split_name
    )
