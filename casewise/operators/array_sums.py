"""Tree aggregation of fixed-shape arrays, such as gradients, across partitions."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Limits on the partial sums that a task or the driver receives from the previous tree level.
FAN_IN = 64
FAN_IN_BYTES = 128 << 20

_SCHEMA = "total binary"


def sum_over_batches(
    df: DataFrame,
    add_batch: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple[int, ...],
    fan_in: int = FAN_IN,
) -> np.ndarray:
    """Accumulate all rows into one array by calling ``add_batch(batch, total)`` on each batch.

    Each task computes a partial sum. These are merged by tree reduction, so each task and the
    driver receive a bounded number of arrays regardless of the partition count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            add_batch(batch, total)
        yield _serialize_total(total)

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _serialize_total(_sum_partials(batches, shape))

    fan_in = max(2, min(fan_in, FAN_IN_BYTES // (8 * math.prod(shape))))
    partials_df = df.mapInArrow(sum_partition, _SCHEMA)
    num_tasks = df.rdd.getNumPartitions()
    while num_tasks > fan_in:
        num_tasks = math.ceil(num_tasks / fan_in)
        partials_df = partials_df.repartition(num_tasks).mapInArrow(
            merge_partials, _SCHEMA
        )
    return _sum_partials(partials_df.toArrow().to_batches(), shape)


def _serialize_total(total: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"total": [total.tobytes()]})


def _sum_partials(
    batches: Iterator[pa.RecordBatch], shape: tuple[int, ...]
) -> np.ndarray:
    total = np.zeros(shape)
    for batch in batches:
        for partial in batch["total"]:
            total += np.frombuffer(partial.as_buffer()).reshape(shape)
    return total
