"""Pack topically related documents into training sequences.

A first pass computes corpus-wide term statistics. Documents are then partitioned by MinHash term
into shards of bounded size, so documents that share more terms are more likely to be co-located.
Each shard builds a BM25 index. A sequence starts with a seed document and is filled with the seed's
highest-scoring unused neighbours. A document that overflows is split and its remainder seeds the
next sequence, so only a shard's last sequence needs padding.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.functions.batches import lengths_to_offsets
from casewise.functions.expressions import sums
from casewise.llm import bm25
from casewise.llm.arrays import hash_words_in_chunks
from casewise.llm.corpus import text_or_empty
from casewise.llm.spreading import ShardLayout, group_by_part
from casewise.llm.tokenization import broadcast_encoder

SHARD_BYTES = 8 << 20

# Per-document overhead added to the text size, which caps the number of documents in a shard.
ROW_BYTES = 256

# A sequence id is the shard id followed by this many bits for the index within the shard.
SEQUENCE_BITS = 32

COUNTER_BATCH_SIZE = 1 << 16

PIECE_SCHEMA = (
    "doc_id bigint, copy_no bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, token_ids binary"
)


@dataclass(frozen=True)
class CorpusStatistics:
    """Global statistics shared by all shards. Their size is independent of the corpus size."""

    slot_weights: np.ndarray
    mean_length: float
    bytes_per_topic: np.ndarray


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    window: int = 2048,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Split documents into pieces and pack them into sequences of at most ``window`` tokens.

    A document is encoded as its token ids followed by ``eos_id``, ``doc_tokens`` in total; a null or
    empty text is just ``eos_id``. A piece holds ``length`` tokens from position ``start`` as
    ``token_ids`` (little-endian uint32) and is placed at ``offset`` in ``sequence_id``.

    Score ties are broken by ascending id, nulls last. Duplicate rows (same id and text) are all
    packed, distinguished by ``copy_no``, and kept apart as long as other documents remain.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    encode = broadcast_encoder(docs.sparkSession, tokenizer_file)
    statistics = compute_corpus_statistics(texts)
    layout = ShardLayout.of(statistics.bytes_per_topic, shard_bytes)
    slot_weights = statistics.slot_weights
    mean_length = statistics.mean_length

    @F.arrow_udf("bigint")
    def assign_shard(text: pa.Array, row_hash: pa.Array) -> pa.Array:
        topics = np.concatenate(
            [_assign_topics(*chunk) for chunk in hash_words_in_chunks(text)]
        )
        return pa.array(layout.shard_of(topics, row_hash.to_numpy()))

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("row_hash", "ascending")])
        index = bm25.ShardIndex(shard["text"], slot_weights, mean_length)
        tokens = [
            np.append(encode(text.as_py()), np.uint32(eos_id)) for text in shard["text"]
        ]
        doc_lengths = np.array([len(token_ids) for token_ids in tokens])
        copy_numbers = _copy_numbers(shard["row_hash"].to_numpy())
        pieces = list(fill_windows(doc_lengths, copy_numbers, index.scores, window))
        token_ids = _serialize_token_ids(
            [tokens[row][start : start + length] for row, start, length in pieces]
        )
        rows, starts, lengths = np.array(pieces).T.copy()
        sequence_indices, offsets = np.divmod(np.cumsum(lengths) - lengths, window)
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(rows),
                "copy_no": copy_numbers[rows],
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[rows],
                "sequence_id": sequence_indices + (key[0].as_py() << SEQUENCE_BITS),
                "offset": offsets,
                "token_ids": token_ids,
            }
        )

    hashed_texts = texts.withColumn("row_hash", F.xxhash64("doc_id", "text"))
    sharded_texts = hashed_texts.withColumn("shard", assign_shard("text", "row_hash"))
    return group_by_part(sharded_texts, "shard", layout.shards).applyInArrow(
        pack_shard, PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``n_tokens`` and ``token_ids``.

    Sequences are padded to ``window`` unless their token count is a power of two.
    """
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))[
        "token_ids"
    ]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").cast("int").alias("n_tokens"), sorted_parts.alias("parts")
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        window - F.col("n_tokens")
    )
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    token_ids = F.aggregate("parts", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return sequences.select(
        "sequence_id", "n_tokens", F.concat(token_ids, padding).alias("token_ids")
    )


def compute_corpus_statistics(texts: DataFrame) -> CorpusStatistics:
    """Compute the IDF of each term slot, the mean document length and the bytes per topic."""
    # Counter layout: document frequency per slot, bytes per topic, document count, word count.
    split_indices = [bm25.SLOTS, 2 * bm25.SLOTS]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(split_indices[-1] + 2, np.int64)
        for batch in batches:
            _add_counts(batch["text"], *np.split(totals, split_indices))
        nonzero = np.flatnonzero(totals).astype(np.int32)
        yield from pa.table({"counter": nonzero, "total": totals[nonzero]}).to_batches(
            COUNTER_BATCH_SIZE
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "counter int, total bigint"
    )
    global_counts = partial_counts.groupBy("counter").agg(*sums("total")).toArrow()
    totals = np.zeros(split_indices[-1] + 2, np.int64)
    totals[global_counts["counter"].to_numpy()] = global_counts["total"].to_numpy()
    doc_freqs, topic_bytes, (num_docs, num_words) = np.split(totals, split_indices)
    mean_length = max(num_words, 1) / max(num_docs, 1)
    return CorpusStatistics(
        bm25.compute_idf(doc_freqs, num_docs), mean_length, topic_bytes
    )


def fill_windows(
    doc_lengths: np.ndarray,
    copy_numbers: np.ndarray,
    score_fn: Callable[[int], np.ndarray],
    window: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield the row, start and length of each piece in a shard, in sequence order."""
    # Added to the scores so that first copies rank above duplicates and used rows are excluded.
    score_bias = -1e9 * copy_numbers
    seed_row, scores, filled = None, None, 0
    for _ in doc_lengths:
        if filled and scores is None:
            scores = score_fn(seed_row)
        row = int(np.argmax(score_bias + scores if filled else score_bias))
        score_bias[row] = -np.inf
        start, doc_length = 0, int(doc_lengths[row])
        while start < doc_length:
            if not filled:
                seed_row, scores = row, None
            length = min(doc_length - start, window - filled)
            yield row, start, length
            start = start + length
            filled = (filled + length) % window


def _add_counts(
    texts: pa.Array,
    doc_freqs: np.ndarray,
    topic_bytes: np.ndarray,
    corpus_totals: np.ndarray,
) -> None:
    topics = []
    for hashes, lengths in hash_words_in_chunks(texts):
        terms, _, _ = bm25.build_postings(hashes, lengths)
        np.add.at(doc_freqs, bm25.get_term_slots(terms), 1)
        topics.append(_assign_topics(hashes, lengths))
        corpus_totals += len(lengths), len(hashes)
    np.add.at(
        topic_bytes,
        np.concatenate(topics),
        pc.binary_length(texts).to_numpy() + ROW_BYTES,
    )


def _serialize_token_ids(token_arrays: list[np.ndarray]) -> pa.Array:
    """Serialize each array of token ids as little-endian uint32 bytes."""
    data = np.concatenate(token_arrays, dtype="<u4")
    offsets = pa.array(
        data.itemsize * lengths_to_offsets([len(ids) for ids in token_arrays]),
        pa.int32(),
    )
    buffers = [None, offsets.buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(token_arrays), buffers)


def _assign_topics(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each text's topic: the low bits of its minimum word hash, or 0 if it has no words."""
    topics = np.zeros(len(lengths), np.int64)
    has_words = lengths > 0
    starts = (np.cumsum(lengths) - lengths)[has_words]
    topics[has_words] = np.minimum.reduceat(hashes, starts) % bm25.SLOTS
    return topics


def _copy_numbers(row_hashes: np.ndarray) -> np.ndarray:
    """Return each row's 0-based index within its run of consecutive duplicates."""
    rows = np.arange(len(row_hashes))
    is_first = np.append(True, row_hashes[1:] != row_hashes[:-1])
    return rows - np.maximum.accumulate(np.where(is_first, rows, 0))
