"""Storage utilities for output and intermediate tables.

All tables are written to storage shared by the executors, so losing an executor only requires
retrying its running tasks. Tables are never overwritten: writing to an existing one is an error.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casewise.session import WIDE_TABLE_SETTINGS, default_settings, run_concurrently

# For tables with hundreds of mostly zero columns, disabling dictionary encoding and size
# statistics makes writes a third faster without increasing file size.
WIDE_FILE_COLUMNS = 100
WIDE_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.size.statistics.enabled": "false",
}

# For temporary tables about as large as the input, where a single row can be several megabytes.
BULK_TABLE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    # Shuffle files otherwise stay on the executors' disks until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

BUCKETED_TABLE_SETTINGS = {
    **WIDE_TABLE_SETTINGS,
    **BULK_TABLE_SETTINGS,
    # Allowing a second concurrent writer skips the sort in tasks that write a single bucket.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Folder:
    """A directory on any file system accessible to Spark. It may hold one Parquet table."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def write(self, frame: DataFrame) -> DataFrame:
        """Write a new table to this directory and read it back to truncate its lineage."""
        options = WIDE_FILE_OPTIONS if len(frame.columns) > WIDE_FILE_COLUMNS else {}
        with default_settings(frame.sparkSession, WIDE_TABLE_SETTINGS):
            frame.write.options(**options).parquet(self.path)
        return self.read(frame.schema)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write tables concurrently with :meth:`write`, each to a subdirectory named after it."""
        write_fns = [
            partial((self / name).write, frame) for name, frame in tables.items()
        ]
        with default_settings(self.spark, WIDE_TABLE_SETTINGS):
            return dict(
                zip(tables, run_concurrently(self.spark, *write_fns), strict=True)
            )

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read
        return (reader.schema(schema) if schema else reader).parquet(self.path)

    def exists(self) -> bool:
        return self._file_system().exists(self._hadoop_path())

    def child_names(self) -> list[str]:
        if not self.exists():
            return []
        statuses = self._file_system().listStatus(self._hadoop_path())
        return [status.getPath().getName() for status in statuses]

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory."""
        return self._file_system().getContentSummary(self._hadoop_path()).getLength()

    def remove(self) -> None:
        """Delete the directory recursively. Only use this if the caller wrote it in this run."""
        self._file_system().delete(self._hadoop_path(), True)

    def new_child(self, prefix: str) -> Folder:
        """Return a subdirectory whose name is unique across runs."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def publish_as(self, target: Folder) -> None:
        """Publish a fully written directory atomically by renaming it to ``target``."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system().rename(self._hadoop_path(), target._hadoop_path()):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    def _file_system(self):
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="casewise-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the job's output directory, defaulting to a new one in shared storage."""
    if output_dir is None:
        output_dir = get_shared_folder(spark).new_child("output").path
    log.info("writing tables to %s", output_dir)
    return Folder(spark, str(output_dir))


def create_temp_folder(spark: SparkSession) -> Folder:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    folder = get_shared_folder(spark).new_child("scratch")
    file_system = folder._file_system()
    path = folder._hadoop_path()
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a temporary table so that repeated reads do not recompute it."""
    return (create_temp_folder(frame.sparkSession) / "rows").write(frame)


def materialize_bulk(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but save disk with higher compression and eager shuffle cleanup."""
    with default_settings(frame.sparkSession, BULK_TABLE_SETTINGS):
        return materialize(frame)


def materialize_bucketed(frame: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Like :func:`materialize_bulk`, but bucketed so that grouping by ``key`` avoids a shuffle.

    Each task writes one file per bucket in its partition, so repartition by bucket first.
    """
    spark = frame.sparkSession
    table_name = f"spark_catalog.default.casewise_scratch_{uuid.uuid4().hex}"
    folder = create_temp_folder(spark) / "rows"
    try:
        with default_settings(spark, BUCKETED_TABLE_SETTINGS):
            frame.write.bucketBy(num_buckets, key).saveAsTable(
                table_name, "parquet", path=folder.path
            )
        return spark.table(table_name)
    finally:
        # Bucketing requires a catalog table. The DataFrame and its files stay valid after the drop.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def cached(frame: DataFrame) -> Iterator[None]:
    """Cache a DataFrame until its outermost ``cached`` block exits."""
    if frame.is_cached:
        yield
        return
    frame.persist()
    try:
        yield
    finally:
        frame.unpersist()


def collect_summary(summary_df: DataFrame) -> list[Row]:
    """Collect a summary whose size is bounded by the number of features or selected classes."""
    with default_settings(summary_df.sparkSession, WIDE_TABLE_SETTINGS):
        return summary_df.collect()


def ensure_min_partitions(stored_df: DataFrame) -> DataFrame:
    """Ensure a stored table has at least one partition per core. Only small tables are shuffled."""
    num_cores = stored_df.sparkSession.sparkContext.defaultParallelism
    return (
        stored_df.repartition(num_cores)
        if stored_df.rdd.getNumPartitions() < num_cores
        else stored_df
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small single-partition DataFrame from tuples without starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)
