"""Exactly-once ``foreachBatch`` sinks backed by plain Parquet.

Each batch is written to a hidden staging directory and committed atomically by renaming it.
If Spark replays a batch that is already committed, the write is skipped.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from casewise.session import WIDE_TABLE_SETTINGS, default_settings
from casewise.storage import Folder

# Use RocksDB so that state that is never evicted can grow beyond the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Number of batches to retain a superseded directory, so that in-flight reads can finish.
RETENTION_BATCHES = 16


def run_stream(
    writer: DataStreamWriter,
    output: Folder,
    every: str | None,
    large_state: bool = False,
) -> None:
    """Process all available input, resuming from the checkpoint in ``output``.

    If ``every`` is a trigger interval such as ``"5 minutes"``, run until the query is stopped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option("checkpointLocation", (output / "checkpoint").path)
    settings = {
        **WIDE_TABLE_SETTINGS,
        **(ROCKSDB_STATE_SETTINGS if large_state else {}),
    }
    # The file source rereads the session config for each batch, so keep it set for the whole query.
    with default_settings(output.spark, settings):
        query = writer.trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def create_if_absent(
    parent: Folder, name: str, write_fn: Callable[[Folder], object]
) -> bool:
    """Create ``parent / name`` with ``write_fn`` unless it exists. Return whether it was created."""
    if (parent / name).exists():
        return False
    staging = parent.new_child("_staging")
    write_fn(staging)
    staging.publish_as(parent / name)
    return True


def consume_batch(batch_df: DataFrame) -> None:
    """Write a replayed batch to the noop sink so that the query's state is still updated."""
    batch_df.write.format("noop").mode("append").save()


def list_batch_ids(folder: Folder, prefix: str) -> list[int]:
    """Return the batch IDs of subdirectories named ``prefix=N``, in ascending order."""
    parts = (name.partition("=") for name in folder.child_names())
    return sorted(int(batch_id) for name, _, batch_id in parts if name == prefix)


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table with one ``batch=N`` partition per batch."""

    folder: Folder

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        create_if_absent(
            self.folder, f"batch={batch_id}", lambda staging: staging.write(batch_df)
        )

    def read(self, schema: str) -> DataFrame:
        paths = [self.folder.path] if self.folder.exists() else []
        return self.folder.spark.read.schema(schema).parquet(*paths).drop("batch")


@dataclass
class RetentionPolicy:
    """Deletes directories ``keep_batches`` batches after they are superseded.

    Only directories written by the current run are deleted. Earlier runs need manual cleanup.
    """

    keep_batches: int = RETENTION_BATCHES
    _written: set[Folder] = field(default_factory=set, init=False)
    _superseded_in: dict[Folder, int] = field(default_factory=dict, init=False)

    def record(
        self, batch_id: int, written: Folder, superseded: Iterable[Folder]
    ) -> None:
        self._superseded_in |= dict.fromkeys(
            self._written.intersection(superseded), batch_id
        )
        self._written.add(written)
        for folder, superseded_at in list(self._superseded_in.items()):
            if batch_id - superseded_at >= self.keep_batches:
                folder.remove()
                self._written.remove(folder)
                del self._superseded_in[folder]


class _ChangeSet(NamedTuple):
    """Identifies the rows changed by batches ``first`` through ``last``, inclusive."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"from={self.first}_through={self.last}"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one current row per non-null key.

    Each batch writes its changed rows to a new delta directory. A delta is compacted with newer
    ones only once their combined size reaches its own. Reads therefore open few directories, and
    unchanged rows are rewritten based on the volume of changes rather than the number of batches.
    """

    folder: Folder
    columns: str
    key: Sequence[str]
    retention: RetentionPolicy = field(default_factory=RetentionPolicy)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. ``batch_df`` must have at most one row per key."""
        deltas = self._live_layers()
        if deltas and deltas[-1].last >= batch_id:
            consume_batch(batch_df)
            return
        sizes = [(self.folder / delta.name).size() for delta in deltas]
        compactable_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        to_compact = deltas[next(compactable_indices, len(deltas)) :]
        name = _ChangeSet(
            to_compact[0].first if to_compact else batch_id, batch_id
        ).name
        merged_df = self._newest([*map(self._rows_of, to_compact), batch_df])
        if create_if_absent(
            self.folder, name, lambda staging: staging.write(merged_df)
        ):
            superseded_folders = [self.folder / delta.name for delta in to_compact]
            self.retention.record(batch_id, self.folder / name, superseded_folders)

    def read(self) -> DataFrame:
        return self._newest([self._rows_of(delta) for delta in self._live_layers()])

    def superseded(self) -> list[Folder]:
        """Return directories that new readers no longer need, including those from earlier runs."""
        superseded_deltas = set(self._layers()) - set(self._live_layers())
        return [self.folder / delta.name for delta in sorted(superseded_deltas)]

    def _layers(self) -> list[_ChangeSet]:
        matches = (
            re.fullmatch(r"from=(\d+)_through=(\d+)", n)
            for n in self.folder.child_names()
        )
        return [_ChangeSet(*map(int, match.groups())) for match in matches if match]

    def _live_layers(self) -> list[_ChangeSet]:
        """Return the deltas that have not been compacted into a newer one, oldest first."""
        live_deltas = []
        for delta in sorted(self._layers(), key=lambda delta: -delta.last):
            if not live_deltas or delta.last < live_deltas[0].first:
                live_deltas.insert(0, delta)
        return live_deltas

    def _rows_of(self, delta: _ChangeSet) -> DataFrame:
        return (self.folder / delta.name).read(self.columns)

    def _newest(self, versions: Sequence[DataFrame]) -> DataFrame:
        if not versions:
            return self.folder.spark.read.schema(self.columns).parquet()
        if len(versions) == 1:
            return versions[0]
        versioned_dfs = (
            df.withColumn("version", F.lit(i)) for i, df in enumerate(versions)
        )
        dedup_window = Window.partitionBy(*self.key).orderBy(F.desc("version"))
        return (
            reduce(DataFrame.unionByName, versioned_dfs)
            .withColumn("place", F.row_number().over(dedup_window))
            .filter("place = 1")
            .drop("version", "place")
        )
