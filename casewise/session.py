"""Spark session settings tuned for wide, highly compressed tables, and a concurrency helper."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

WIDE_TABLE_SETTINGS = {
    # Rows are read across hundreds of column vectors; small batches fit in the CPU cache.
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    # Sparse tables compress about 50x, so even a few megabytes should be split across tasks.
    "spark.sql.files.openCostInBytes": "256k",
}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Generated code for a wide table takes seconds to warm up, so keep it cached for later jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    **WIDE_TABLE_SETTINGS,
}

MAX_CONCURRENT_ACTIONS = 4

Result = TypeVar("Result")


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and resources come from ``spark-submit``."""
    merged_settings = {**SESSION_DEFAULTS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently to reduce executor idle time."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
