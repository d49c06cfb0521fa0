"""Near-duplicate detection using SimHash fingerprints and Golay-code blocking keys."""

from collections.abc import Iterator
from functools import partial
from itertools import count, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from casewise.llm import golay
from casewise.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from casewise.llm.corpus import to_keyed_rows, make_text_udf, row_key, text_or_empty
from casewise.llm.spreading import (
    group_by_part,
    explode_parts,
    hash_to_part,
    salted_join,
    num_parts_for,
)
from casewise.operators.joins import lookup_join
from casewise.storage import materialize

SHINGLE_SEED = 42
SHINGLE_BATCH_SIZE = 65_535

# Buckets larger than this are split into slices, and each pair of slices is compared in its own tile.
SLICE_SIZE = 1024
KEYS_PER_TASK = 250_000


class _DuplicateGroups(NamedTuple):
    """Materialized tables that map ``row_key`` to ``fingerprint`` to ``root`` to ``first_key``."""

    rows: DataFrame
    fingerprints: DataFrame
    groups: DataFrame


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. A text
    shorter than one shingle counts as a single shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SHINGLE_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and the ``component_id`` of its group.

    Fingerprints are linked if their Hamming distance is at most ``max_distance`` (up to 3), with no
    false negatives. A group is a connected component; its id is its smallest ``doc_id``, or null if
    all its ids are null. Null, empty and blank texts all have fingerprint 0.
    """
    tables = _find_groups(docs, shingle_words, max_distance)
    component_ids = salted_join(
        tables.fingerprints, tables.groups, "root", spread_by="fingerprint"
    ).select(
        "fingerprint",
        F.col("first_key.doc_id").alias("component_id"),
        F.col("n_documents").alias("n_rows"),
    )
    doc_components = salted_join(
        tables.rows, materialize(component_ids), "fingerprint", spread_by="row_key"
    )
    return doc_components.select("row_key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per :func:`find_near_duplicate_groups` group."""
    groups = _find_groups(docs, shingle_words, max_distance).groups
    canonical_rows = to_keyed_rows(docs).join(
        groups.select(F.col("first_key").alias("row_key")), "row_key"
    )
    return canonical_rows.dropDuplicates(["row_key"]).select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Return edges with the same connected components as all distinct pairs within ``max_distance``."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {golay.MAX_DISTANCE}")
    keys = fingerprints.select("fingerprint").mapInArrow(
        _generate_fuzzy_keys, "key bigint, fingerprint bigint"
    )
    num_slices = F.ceil(F.count("*") / slice_size).alias("slices")
    hot_keys = materialize(keys.groupBy("key").agg(num_slices).filter("slices > 1"))

    sliced_keys = lookup_join(keys, hot_keys, "key", spread_by="fingerprint").fillna(
        {"slices": 1}
    )
    own_slice = hash_to_part(F.col("slices"), "fingerprint")
    other_slice = F.col("other")
    tiles = sliced_keys.withColumn("other", explode_parts(F.col("slices"))).select(
        F.xxhash64(
            "key", F.least(own_slice, other_slice), F.greatest(own_slice, other_slice)
        ).alias("tile"),
        "fingerprint",
    )

    def verify_candidates(partition: pa.Table) -> pa.Table:
        return _link_within_tiles(partition, max_distance)

    num_partitions = num_parts_for(fingerprints.count() * golay.MAX_KEYS, KEYS_PER_TASK)
    partitioned_tiles = tiles.withColumn("part", hash_to_part(num_partitions, "tile"))
    return group_by_part(partitioned_tiles, "part", num_partitions).applyInArrow(
        verify_candidates, EDGE_SCHEMA
    )


def _find_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> _DuplicateGroups:
    """Group near-duplicates, deduplicating fingerprints first so exact copies need no comparisons."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    simhash_udf = make_text_udf(
        partial(fingerprint, shingle_words=shingle_words), "bigint"
    )
    rows = materialize(
        docs.select(
            row_key(), simhash_udf(text_or_empty().cast("binary")).alias("fingerprint")
        )
    )
    nulls_last_key = F.struct(F.isnull("row_key.doc_id").alias("lacks_id"), "row_key")
    distinct_fingerprints = materialize(
        rows.groupBy("fingerprint").agg(
            F.min(nulls_last_key).alias("first"), F.count("*").alias("n_rows")
        )
    )
    roots = connected_components(link_fingerprints(distinct_fingerprints, max_distance))
    fingerprint_roots = materialize(
        distinct_fingerprints.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .withColumn("root", F.coalesce("root", "fingerprint"))
        .withColumnRenamed("n_rows", "n_documents")
    )
    groups = fingerprint_roots.groupBy("root").agg(
        F.min("first")["row_key"].alias("first_key"), F.count("*").alias("n_rows")
    )
    return _DuplicateGroups(rows, fingerprint_roots, materialize(groups))


def _generate_fuzzy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        row_indices, keys = golay.fuzzy_keys(fingerprints)
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[row_indices]})


def _link_within_tiles(partition: pa.Table, max_distance: int) -> pa.Table:
    """Compare fingerprints within each tile and return a spanning forest of the matching pairs."""
    partition = partition.sort_by("tile")
    tiles = partition["tile"].to_numpy()
    fingerprints = partition["fingerprint"].to_numpy()
    bits = fingerprints.view(np.uint64)
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    union_find = UnionFind(fingerprints)
    rows = np.arange(len(partition))
    for offset in count(1):
        rows = rows[rows + offset < tile_ends[rows]]
        if not len(rows):
            return union_find.links()
        matches = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        union_find.link(matches, matches + offset)
