"""Score documents with an n-gram language model smoothed by deleted interpolation.

Following Jelinek and Mercer (1980), token probabilities are defined recursively, with the uniform
distribution as the base case::

    P[n](word | context) = weight * count(context, word) / count(context) + (1 - weight) * P[n - 1]

The weight depends on the n-gram order and the bucket of ``count(context)``, with one bucket per
power of two. Weights are fitted by holding out ("deleting") some training documents and maximising
their likelihood with expectation-maximisation (EM). Scoring then uses the pooled counts of all
training documents. Counts are never pruned or collected into a single process.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.llm.corpus import text_or_empty
from casewise.llm.ngram_counts import (
    DocumentRole,
    Tokens,
    count_ngrams,
    write_document_blocks,
)
from casewise.llm.spreading import hash_to_part

BLOCK_BYTES = 6 << 20
BUCKETS = 64
EM_ITERATIONS = 200

# A held-out token affects the weights only through its bucket and the ratio of its higher-order to
# its lower-order estimate. Ratios are binned to within about 1% to bound the histogram size.
STEPS_PER_DOUBLING = 32
MIN_RATIO = 2.0**-40


class NgramEstimates(NamedTuple):
    """Per-token n-gram counts, context buckets and maximum-likelihood estimates for one order."""

    counts: np.ndarray
    buckets: np.ndarray
    likelihoods: np.ndarray

    def mixed_into(
        self, lower_order: np.ndarray | float, weights: np.ndarray
    ) -> np.ndarray:
        weight = weights[self.buckets]
        return weight * self.likelihoods + (1 - weight) * lower_order


@dataclass(frozen=True)
class CountedBlocks:
    """Stored document ``blocks``, bucketed by block, with their n-gram counts in ``answers``."""

    blocks: DataFrame
    answers: DataFrame

    def apply(
        self, func: Callable[[pa.Array, Tokens, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the document ids, tokens and n-gram counts of each block."""

        def process_block(block: pa.Table, ngram_counts: pa.Table) -> pa.Table:
            doc_ids, texts = block["documents"][0].values.flatten()
            return func(doc_ids, Tokens(texts), ngram_counts)

        blocks = self.blocks.groupBy("block")
        ngram_counts = self.answers.groupBy("block")
        return blocks.cogroup(ngram_counts).applyInArrow(process_block, schema)


@dataclass(frozen=True)
class CorpusModel:
    """A fitted language model and the corpus it can score.

    ``weights`` holds the per-bucket interpolation weights for each order, starting at 1. ``tokens``
    and ``vocabulary`` are the total and distinct training token counts, including the end token.
    """

    corpus: CountedBlocks
    tokens: int
    vocabulary: int
    weights: Sequence[np.ndarray]

    def scores(self) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities per document.

        ``score`` comes from the interpolated model; ``unigram_score`` is an add-one smoothed
        unigram baseline. ``n_known`` counts tokens seen in training. All out-of-vocabulary tokens
        are treated as a single unknown word.
        """
        total_tokens = self.tokens
        vocab_size = self.vocabulary
        weights = self.weights

        def score_block(
            doc_ids: pa.Array, tokens: Tokens, ngram_counts: pa.Table
        ) -> pa.Table:
            estimates = _iter_estimates(tokens, ngram_counts, "pooled", total_tokens)
            unigrams = next(estimates)
            add_one_probs = (unigrams.counts + 1) / (total_tokens + vocab_size + 1)
            columns = {
                "doc_id": doc_ids,
                "n_tokens": tokens.lengths,
                "n_known": tokens.sum_per_text(np.sign(unigrams.counts)),
                "unigram_score": tokens.sum_per_text(np.log10(add_one_probs)),
            }
            probabilities = unigrams.mixed_into(1 / (vocab_size + 1), weights[0])
            for order_weights in weights[1:]:
                probabilities = next(estimates).mixed_into(probabilities, order_weights)
            return pa.table(
                columns | {"score": tokens.sum_per_text(np.log10(probabilities))}
            )

        count_fields = "doc_id bigint, n_tokens bigint, n_known bigint"
        schema = f"{count_fields}, unigram_score double, score double"
        return self.corpus.apply(score_block, schema)


def fit_language_model(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    holdout_one_in: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> CorpusModel:
    """Fit a model on the documents where ``is_training`` is true, ready to score all of ``docs``.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. A null or
    empty text yields only the end token. N-grams are identified by a 64-bit hash. Duplicate rows
    are each counted. If there is no training text, every token has probability 1.
    """
    if order < 1 or holdout_one_in < 2:
        raise ValueError("order must be at least 1, and deleted_one_in at least 2")
    role = (
        F.when(~is_training.eqNullSafe(True), DocumentRole.UNSEEN.value)
        .when(
            hash_to_part(holdout_one_in, "doc_id", F.lit("deleted")) == 0,
            DocumentRole.DELETED.value,
        )
        .otherwise(DocumentRole.RETAINED.value)
    )
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        text_or_empty().alias("text"),
        role.alias("role"),
    )
    blocks, block_count = write_document_blocks(texts, block_bytes)
    ngram_counts = count_ngrams(blocks, 1, key_ranges=block_count)
    n_retained, n_held_out, vocab_size = _count_training_tokens(ngram_counts)

    is_held_out = F.col("role") == DocumentRole.DELETED.value
    weights = []
    for n in range(1, order + 1):
        if n > 1:
            ngram_counts = ngram_counts.unionByName(
                count_ngrams(blocks, n, key_ranges=block_count)
            )
        held_out = CountedBlocks(
            blocks.filter(is_held_out), ngram_counts.filter(is_held_out).drop("pooled")
        )
        histogram = _count_deleted_tokens(held_out, n_retained, vocab_size, weights)
        weights.append(fit_interpolation_weights(*histogram))
    corpus = CountedBlocks(blocks, ngram_counts.drop("retained"))
    return CorpusModel(corpus, n_retained + n_held_out, vocab_size, weights)


def fit_interpolation_weights(
    buckets: np.ndarray, ratios: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit per-bucket weights by EM from token counts binned by bucket and likelihood ratio.

    A pseudocount of one per mixture component keeps weights strictly between 0 and 1. Weights for
    empty buckets are interpolated from their neighbours. Bucket 0 (unseen contexts) has weight 0.
    """
    weights = np.full(BUCKETS, 0.5)
    totals = np.bincount(buckets, token_counts, BUCKETS)
    for _ in range(EM_ITERATIONS):
        weighted_ratios = weights[buckets] * ratios
        expected_counts = (
            token_counts * weighted_ratios / (weighted_ratios + 1 - weights[buckets])
        )
        weights = (np.bincount(buckets, expected_counts, BUCKETS) + 1) / (totals + 2)
    if len(nonempty_buckets := np.flatnonzero(totals[1:]) + 1):
        weights = np.interp(
            np.arange(BUCKETS), nonempty_buckets, weights[nonempty_buckets]
        )
    weights[0] = 0
    return weights


def _iter_estimates(
    tokens: Tokens, ngram_counts: pa.Table, count_col: str, total_tokens: int
) -> Iterator[NgramEstimates]:
    """Yield estimates for orders 1 and up. A context is the (n-1)-gram at the previous token."""
    order = 1
    context_counts = np.full(len(tokens.hashes), total_tokens)
    counts = tokens.counts(order, ngram_counts, count_col)
    # Every text has one end token, so its count is also the start-of-text context count.
    start_count = counts[-1]
    while True:
        yield NgramEstimates(
            counts, np.frexp(context_counts)[1], counts / np.maximum(context_counts, 1)
        )
        order = order + 1
        context_counts = np.roll(counts, 1)
        context_counts[tokens.starts] = start_count
        counts = tokens.counts(order, ngram_counts, count_col)


def _count_training_tokens(unigram_counts: DataFrame) -> tuple[int, int, int]:
    """Return the retained and held-out token counts, and their combined vocabulary size."""
    role_totals = [
        F.sum(F.when(F.col("role") == role.value, F.col("block_tokens"))).alias(
            role.name
        )
        for role in (DocumentRole.RETAINED, DocumentRole.DELETED)
    ]
    range_stats = unigram_counts.groupBy("key_range").agg(
        *role_totals, F.max("range_vocabulary")
    )
    n_retained, n_held_out, vocab_size = (
        range_stats.drop("key_range").groupBy().sum().first()
    )
    return n_retained or 0, n_held_out or 0, vocab_size or 0


def _count_deleted_tokens(
    held_out: CountedBlocks,
    total_tokens: int,
    vocab_size: int,
    weights: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count held-out tokens by bucket and likelihood ratio for the lowest unfitted order."""

    def build_block_histogram(
        _: pa.Array, tokens: Tokens, ngram_counts: pa.Table
    ) -> pa.Table:
        estimates = _iter_estimates(tokens, ngram_counts, "retained", total_tokens)
        lower_order = 1 / (vocab_size + 1)
        for order_weights in weights:
            lower_order = next(estimates).mixed_into(lower_order, order_weights)
        _, buckets, likelihoods = next(estimates)
        ratios = np.maximum(likelihoods / lower_order, MIN_RATIO)
        ratio_bins = np.rint(STEPS_PER_DOUBLING * np.log2(ratios)).astype(np.int64)
        cells, counts = np.unique(ratio_bins * BUCKETS + buckets, return_counts=True)
        return pa.table({"cell": cells, "tokens": counts})

    block_histograms = held_out.apply(
        build_block_histogram, "cell bigint, tokens bigint"
    )
    histogram = block_histograms.groupBy("cell").sum("tokens").toArrow().sort_by("cell")
    ratio_bins, buckets = np.divmod(histogram[0].to_numpy(), BUCKETS)
    return buckets, np.exp2(ratio_bins / STEPS_PER_DOUBLING), histogram[1].to_numpy()
