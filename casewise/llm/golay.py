"""Fuzzy keys for 64-bit fingerprints: any two within Hamming distance 3 share a key.

The binary Golay code is perfect: every 23-bit word is within distance 3 of exactly one of its
4,096 codewords. Two words within distance 2 are therefore both within distance 4 of the codeword
of an intermediate word. Each word has either one or six codewords within distance 4, and their
12-bit indices are its fuzzy hashes.

A 12-bit key alone would put 1/4,096 of the corpus in each bucket. Each key therefore concatenates
one segment's fuzzy hash with the exact bits of the preceding segment, giving at least 33 bits:

* The fingerprint is partitioned into three segments in four ways, and any two bits share a segment
  in at least one of these partitions.
* In that partition, three bit errors affect at most two segments. By the pigeonhole principle one
  segment is error-free, and some such segment is followed, cyclically, by one with at most two
  errors.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

WORD_BITS = 23
INDEX_BITS = 12
CHECK_BITS = WORD_BITS - INDEX_BITS
MAX_NEARBY_CODEWORDS = 6

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR = 0b110001110101

# Bits are assigned round-robin to a 3 x 3 grid, then partitioned by row, column or either diagonal.
BIT_PARTITIONS = [
    [
        [
            bit
            for bit in range(64)
            if (col_coeff * bit + row_coeff * (bit // 3)) % 3 == segment
        ]
        for segment in range(3)
    ]
    for col_coeff, row_coeff in [(0, 1), (1, 0), (1, 1), (1, 2)]
]

MAX_KEYS = 3 * len(BIT_PARTITIONS) * MAX_NEARBY_CODEWORDS


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each 23-bit word modulo the generator polynomial. Codewords have syndrome 0."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR << bit - CHECK_BITS)
    return words


def _build_error_table() -> np.ndarray:
    """Build a lookup table from syndrome to error patterns of weight at most 4, padded with -1."""
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(WORD_BITS), weight)
    ]
    table = [[] for _ in range(1 << CHECK_BITS)]
    for pattern, syndrome in zip(
        patterns, compute_syndromes(np.array(patterns)).tolist(), strict=True
    ):
        table[syndrome].append(pattern)
    return np.array(
        [row + [-1] * (MAX_NEARBY_CODEWORDS - len(row)) for row in table], np.int32
    )


_ERROR_PATTERNS = _build_error_table()


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return word and codeword indices for all codewords within distance 4 of each word."""
    errors = _ERROR_PATTERNS[compute_syndromes(words)]
    word_indices, slots = np.nonzero(errors >= 0)
    return (
        word_indices,
        (words[word_indices] ^ errors[word_indices, slots]) >> CHECK_BITS,
    )


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Generate all keys for signed 64-bit fingerprints, returning fingerprint indices and keys."""
    all_row_indices, all_keys = [], []
    for partition_no, partition in enumerate(BIT_PARTITIONS):
        segments = [
            sum(
                (fingerprints >> bit & 1) << position
                for position, bit in enumerate(bits)
            )
            for bits in partition
        ]
        for segment_no, segment in enumerate(segments):
            row_indices, codeword_indices = find_nearby_codewords(segment)
            prefixes = (3 * partition_no + segment_no) << WORD_BITS | segments[
                segment_no - 1
            ]
            all_row_indices.append(row_indices)
            all_keys.append(prefixes[row_indices] << INDEX_BITS | codeword_indices)
    return np.concatenate(all_row_indices), np.concatenate(all_keys)
