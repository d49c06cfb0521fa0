"""Executor-side NumPy helpers for ragged arrays and vectorized word hashing."""

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casewise.functions.batches import lengths_to_offsets, ragged_range
from casewise.llm.corpus import WHITE_SPACE

# Texts are hashed in chunks of about this size so temporary arrays fit in the CPU cache.
RUN_BYTES = 1 << 18

_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + WHITE_SPACE).encode(),
    (string.ascii_lowercase + " " * len(WHITE_SPACE)).encode(),
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def run_length_encode(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_first)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit values."""
    return splitmix64(left * _GOLDEN_RATIO + right)


def hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per word and a word count per text. Requires at least one text.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    hashes, counts = zip(*hash_words_in_chunks(texts), strict=True)
    return np.concatenate(hashes), np.concatenate(counts)


def hash_words_in_chunks(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the output of :func:`hash_words` in chunks, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy() + 1
    _, texts_per_chunk = run_length_encode(lengths_to_offsets(sizes)[:-1] // RUN_BYTES)
    encoded = texts.cast(pa.large_binary())
    for start, end in pairwise(lengths_to_offsets(texts_per_chunk)):
        joined = b" ".join([b"", *encoded[start:end].to_pylist(), b" " * 8]).translate(
            _NORMALIZATION_TABLE
        )
        in_word = np.frombuffer(joined, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        word_starts = boundaries[::2].copy()
        word_ends = boundaries[1::2].copy()
        counts = np.diff(
            np.searchsorted(word_starts, lengths_to_offsets(sizes[start:end]))
        )
        yield _hash_spans(joined, word_starts, word_ends), counts


def _hash_spans(padded: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte lanes, mixing each lane with its distance from the span's end."""
    lanes = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    def hash_lanes(offsets: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
        remaining = (span_ends - offsets).view(np.uint64)
        return combine_hashes(
            remaining, lanes[offsets] << (64 - 8 * np.minimum(remaining, 8))
        )

    hashes = hash_lanes(starts, ends)
    long_spans = np.flatnonzero(ends - starts > 8)
    extra_lane_counts = (ends[long_spans] - starts[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_lane_counts)
    lane_indices = ragged_range(np.ones_like(long_spans), extra_lane_counts)
    np.add.at(
        hashes,
        span_ids,
        hash_lanes(starts[span_ids] + 8 * lane_indices, ends[span_ids]),
    )
    return hashes
