"""BM25 inverted index for one corpus shard, using whole documents as queries."""

import numpy as np
import pyarrow as pa

from casewise.functions.batches import lengths_to_offsets, ragged_range
from casewise.llm.arrays import run_length_encode, hash_words

BM25_K1 = 1.2
BM25_B = 0.75

# A posting is packed into one integer: 40 term hash bits, then the document's index in the shard.
DOCUMENT_BITS = 24

# Corpus-wide statistics are bucketed by the high bits of the term hash, so their size is fixed.
SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS

# Terms in more than this fraction of a shard's documents are faster to sum as dense rows.
COMMON_SHARE = 1 / 16


def build_postings(
    hashes: np.ndarray, doc_lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return terms, document indices and term frequencies, sorted by term and then document."""
    token_docs = np.repeat(np.arange(len(doc_lengths), dtype=np.uint64), doc_lengths)
    postings, term_freqs = run_length_encode(
        np.sort(hashes >> DOCUMENT_BITS << DOCUMENT_BITS | token_docs)
    )
    doc_indices = (postings & (1 << DOCUMENT_BITS) - 1).view(np.int64)
    return (postings >> DOCUMENT_BITS).view(np.int64), doc_indices, term_freqs


def get_term_slots(terms: np.ndarray) -> np.ndarray:
    return terms >> 64 - DOCUMENT_BITS - SLOT_BITS


def compute_idf(documents_per_slot: np.ndarray, document_count: int) -> np.ndarray:
    """Compute the non-negative variant of BM25's inverse document frequency for each slot."""
    doc_freqs = np.minimum(documents_per_slot, document_count)
    return np.log1p((document_count - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(
        np.float32
    )


class ShardIndex:
    """Inverted index that stores a precomputed BM25 impact score for each posting."""

    def __init__(
        self, texts: pa.ChunkedArray, slot_idf: np.ndarray, avg_doc_length: float
    ):
        self._size = len(texts)
        hashes, doc_lengths = hash_words(texts)
        terms, self._documents, term_freqs = build_postings(hashes, doc_lengths)
        length_norms = BM25_K1 * (1 - BM25_B + BM25_B * doc_lengths / avg_doc_length)
        self._impacts = term_freqs / (term_freqs + length_norms[self._documents])
        self._impacts *= (BM25_K1 + 1) * slot_idf[get_term_slots(terms)]

        _, self._list_lengths = run_length_encode(terms)
        self._list_starts = lengths_to_offsets(self._list_lengths)
        term_ids = np.repeat(np.arange(len(self._list_lengths)), self._list_lengths)
        self._lists_by_document = np.sort(self._documents << 32 | term_ids).astype(
            np.int32
        )
        self._document_starts = lengths_to_offsets(
            np.bincount(self._documents, minlength=self._size)
        )

        self._is_common = self._list_lengths > COMMON_SHARE * self._size
        self._row_of = np.cumsum(self._is_common) - 1
        self._rows = np.zeros((self._is_common.sum(), self._size), np.float32)
        common = np.flatnonzero(self._is_common[term_ids])
        self._rows[self._row_of[term_ids[common]], self._documents[common]] = (
            self._impacts[common]
        )

    def scores(self, query_index: int) -> np.ndarray:
        """Score every document in the shard against the query document's distinct terms."""
        start, end = self._document_starts[query_index : query_index + 2]
        term_ids = self._lists_by_document[start:end]
        is_common = self._is_common[term_ids]
        rare_term_ids = term_ids[~is_common]
        postings = ragged_range(
            self._list_starts[rare_term_ids], self._list_lengths[rare_term_ids]
        )
        rare_scores = np.bincount(
            self._documents[postings], self._impacts[postings], self._size
        )
        return rare_scores + self._rows[self._row_of[term_ids[is_common]]].sum(axis=0)
