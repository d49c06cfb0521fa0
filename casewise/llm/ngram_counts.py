"""Corpus-wide n-gram counts for blocks of documents.

Avoids building and joining a global n-gram table. Each block emits its distinct n-grams and local
counts as requests, range-partitioned by hash. Each key range aggregates the counts and returns the
totals to every block in request order. A key is therefore shuffled at most once per block, which
prevents hot keys, and responses do not need to include the keys.
"""

from collections.abc import Iterator
from enum import IntEnum
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.functions.expressions import constant_array
from casewise.llm.arrays import (
    to_list_array,
    combine_hashes,
    run_length_encode,
    flatten_lists,
    hash_words,
)
from casewise.llm.spreading import (
    bucket_key,
    num_buckets_for,
    group_by_part,
    hash_to_part,
    num_parts_for,
)
from casewise.session import default_settings
from casewise.storage import materialize_bucketed, materialize_bulk

# Sentinel word hashes for the start-of-text and end-of-text tokens.
START, END = np.uint64(1), np.uint64(2)

# Per-document overhead added to the text size, which caps the number of documents in a block.
ROW_BYTES = 32

# A scan without a join needs no task per bucket, and fewer tasks write larger shuffle blocks.
_DISABLE_BUCKETING_CONF = {"spark.sql.sources.bucketing.enabled": "false"}

_REQUEST_SCHEMA = (
    "block bigint, role int, key_range bigint, keys array<bigint>, counts array<int>"
)
_RESPONSE_SCHEMA = (
    "block bigint, role int, key_range int, pooled array<bigint>, retained array<bigint>, "
    "block_tokens bigint, range_vocabulary bigint"
)


class DocumentRole(IntEnum):
    """How a document is used in model training."""

    RETAINED = 0
    DELETED = 1
    UNSEEN = 2


class Tokens:
    """Concatenated tokens for a batch of texts: each text's words followed by an end token."""

    def __init__(self, texts: pa.Array):
        hashes, word_counts = hash_words(texts)
        self.hashes = np.insert(hashes, np.cumsum(word_counts), END)
        self.lengths = word_counts + 1
        self.starts = np.cumsum(self.lengths) - self.lengths

    def ngrams(self, order: int) -> np.ndarray:
        """Return a 64-bit key for the n-gram ending at each token. N-grams never span texts."""
        keys = self.hashes
        for _ in range(order - 1):
            contexts = np.roll(keys, 1)
            contexts[self.starts] = START
            keys = combine_hashes(contexts, self.hashes)
        return keys

    def counts(self, order: int, responses: pa.Table, column: str) -> np.ndarray:
        """Look up the count of the n-gram ending at each token in this block's responses."""
        order_responses = responses.filter(pc.field("order") == order).sort_by(
            "key_range"
        )
        _, key_indices = np.unique(self.ngrams(order), return_inverse=True)
        return flatten_lists(order_responses[column])[key_indices]

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)


def write_document_blocks(texts: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Write ``doc_id``, ``text`` and ``role`` as one row per ``block``; return the table and count.

    A block holds about ``block_bytes`` of ``documents`` with the same role. The table is bucketed
    by block, so later joins shuffle only the count responses and never the texts.
    """
    total_bytes = F.sum(F.octet_length("text") + ROW_BYTES)
    bytes_by_role = dict(texts.groupBy("role").agg(total_bytes).collect())
    block_counts = [
        num_parts_for(bytes_by_role.get(role, 0), block_bytes) for role in DocumentRole
    ]
    first_block = F.get(
        constant_array(accumulate(block_counts, initial=0), "bigint"), "role"
    )
    block = first_block + hash_to_part(
        F.get(constant_array(block_counts, "bigint"), "role"), "doc_id", "text"
    )
    num_buckets = num_buckets_for(texts, sum(block_counts))
    blocks = group_by_part(
        texts.withColumn("block", block), "block", sum(block_counts)
    ).agg(
        F.first("role").alias("role"),
        F.collect_list(F.struct("doc_id", "text")).alias("documents"),
    )
    keyed_blocks = blocks.withColumn("block", bucket_key(F.col("block"), num_buckets))
    return materialize_bucketed(keyed_blocks, "block", num_buckets), sum(block_counts)


def count_ngrams(blocks: DataFrame, order: int, key_ranges: int) -> DataFrame:
    """Return corpus counts for each block's distinct n-grams, per ``key_range`` and in key order.

    ``pooled`` holds the counts over retained and deleted documents. Deleted blocks also get
    ``retained``, the counts over retained documents only. ``block_tokens`` is the number of the
    block's tokens that the row covers, and ``range_vocabulary`` is the number of keys in the range
    with a nonzero pooled count.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, role, texts in zip(*batch.columns, strict=True):
                keys, counts = run_length_encode(
                    np.sort(Tokens(texts.values).ngrams(order))
                )
                range_ids, lengths = run_length_encode((keys >> 32) * key_ranges >> 32)
                yield pa.record_batch(
                    {
                        "block": pa.repeat(block, len(range_ids)),
                        "role": pa.repeat(role, len(range_ids)),
                        "key_range": range_ids.view(np.int64),
                        "keys": to_list_array(keys.view(np.int64), lengths),
                        "counts": to_list_array(counts.astype(np.int32), lengths),
                    }
                )

    requests = blocks.select("block", "role", "documents.text").mapInArrow(
        build_requests, _REQUEST_SCHEMA
    )
    responses = group_by_part(requests, "key_range", key_ranges).applyInArrow(
        _answer_count_requests, _RESPONSE_SCHEMA
    )
    with default_settings(blocks.sparkSession, _DISABLE_BUCKETING_CONF):
        return materialize_bulk(responses).withColumn("order", F.lit(order))


def _answer_count_requests(requests: pa.Table) -> pa.Table:
    lengths = pc.list_value_length(requests["keys"]).to_numpy()
    row_roles = requests["role"].to_numpy()
    counts = flatten_lists(requests["counts"])
    roles = np.repeat(row_roles, lengths)
    _, key_indices = np.unique(flatten_lists(requests["keys"]), return_inverse=True)
    pooled = np.bincount(key_indices, counts * (roles != DocumentRole.UNSEEN)).astype(
        np.int64
    )
    retained = np.bincount(
        key_indices, counts * (roles == DocumentRole.RETAINED)
    ).astype(np.int64)
    return pa.table(
        {
            "block": requests["block"],
            "role": requests["role"],
            "key_range": requests["key_range"],
            "pooled": to_list_array(pooled[key_indices], lengths),
            "retained": to_list_array(
                retained[key_indices[roles == DocumentRole.DELETED]],
                lengths * (row_roles == DocumentRole.DELETED),
            ),
            "block_tokens": np.add.reduceat(
                counts, np.cumsum(lengths) - lengths, dtype=np.int64
            ),
            "range_vocabulary": np.full(len(requests), np.count_nonzero(pooled)),
        }
    )
