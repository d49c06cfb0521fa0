import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from casewise.llm import jobs
from casewise.llm.language_model import fit_language_model, fit_interpolation_weights
from casewise.llm.ngram_counts import DocumentRole
from tests.comparison import assert_same_rows
from tests.llm import brute_force, made_up

START, END = ("start",), ("end",)


class ReferenceTrigramModel:
    """In-memory reference implementation of an interpolated trigram model."""

    def __init__(self, texts):
        grams = [
            gram[-order:]
            for text in texts
            for gram in trigrams(text)
            for order in (1, 2, 3)
        ]
        self.grams = Counter(grams)
        self.contexts = Counter(gram[:-1] for gram in grams)
        self.vocabulary = sum(len(gram) == 1 for gram in self.grams)

    def probability(self, gram, weights, vocab_size=None):
        probability = 1 / ((vocab_size or self.vocabulary) + 1)
        for order, order_weights in enumerate(weights, start=1):
            if context_count := self.contexts[gram[-order:-1]]:
                weight = order_weights[context_count.bit_length()]
                probability = (
                    weight * self.grams[gram[-order:]] / context_count
                    + (1 - weight) * probability
                )
        return probability

    def baseline(self, text):
        counts = [self.grams[gram[-1:]] for gram in trigrams(text)]
        total = self.contexts[()] + self.vocabulary + 1
        n_known = sum(count > 0 for count in counts)
        return (
            len(counts),
            n_known,
            sum(math.log10((count + 1) / total) for count in counts),
        )

    def scores(self, rows, weights):
        def score(text):
            return sum(
                math.log10(self.probability(gram, weights)) for gram in trigrams(text)
            )

        return [(doc_id, *self.baseline(text), score(text)) for doc_id, text in rows]


def trigrams(text):
    tokens = [START, START, *brute_force.tokenize(text), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def make_markov_text(rng):
    """Generate text from a Markov chain where each word largely determines the next."""
    word_ids = [rng.randrange(40)]
    for _ in range(rng.randint(5, 40)):
        word_ids.append(
            (word_ids[-1] * 7 + rng.choice([1, 1, 1, 2, rng.randrange(40)])) % 40
        )
    return " ".join(f"Word{word_id}" for word_id in word_ids)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    return [
        (i, make_markov_text(rng)) for i in range(300)
    ] + made_up.make_edge_case_rows()


@pytest.fixture(scope="module")
def model(spark, rows):
    is_training = F.col("doc_id") % 4 != 3
    return fit_language_model(
        made_up.documents(spark, rows), is_training, block_bytes=15_000
    )


def test_edge_case_scores_match_brute_force_across_blocks(model, rows):
    reference = ReferenceTrigramModel(
        text for doc_id, text in rows if doc_id is not None and doc_id % 4 != 3
    )

    def score(text):
        return sum(
            math.log10(reference.probability(gram, model.weights))
            for gram in trigrams(text)
        )

    assert (model.tokens, model.vocabulary) == (
        reference.contexts[()],
        reference.vocabulary,
    )
    expected = [
        (doc_id, *reference.baseline(text), score(text)) for doc_id, text in rows
    ]
    assert_same_rows(model.scores().collect(), expected)
    words = [*(gram[0] for gram in reference.grams if len(gram) == 1), "unknown"]
    for context in [
        (START, START),
        ("word1", "word8"),
        ("never", "word8"),
        ("never", "seen"),
    ]:
        total = sum(
            reference.probability((*context, word), model.weights) for word in words
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_deleted_interpolation_weights_maximize_likelihood(model, order):
    texts = {role: [] for role in DocumentRole}
    for block in model.corpus.blocks.collect():
        texts[block.role] += [document.text for document in block.documents]
    retained = ReferenceTrigramModel(texts[DocumentRole.RETAINED])
    deleted = [gram for text in texts[DocumentRole.DELETED] for gram in trigrams(text)]

    context_counts = np.array([retained.contexts[gram[-order:-1]] for gram in deleted])
    p_higher = np.array(
        [retained.grams[gram[-order:]] for gram in deleted]
    ) / np.maximum(context_counts, 1)
    lower_weights = model.weights[: order - 1]
    p_lower = np.array(
        [retained.probability(g, lower_weights, model.vocabulary) for g in deleted]
    )
    buckets = np.frexp(context_counts)[1]
    grid = np.linspace(0.001, 0.999, 999)[:, None]
    assert len(deleted) > 200
    for bucket in set(buckets) - {0}:
        mixture = (
            grid * p_higher[buckets == bucket] + (1 - grid) * p_lower[buckets == bucket]
        )
        best_weight = grid[
            np.log(np.hstack([mixture, grid, 1 - grid])).sum(axis=1).argmax(), 0
        ]
        assert model.weights[order - 1][bucket] == pytest.approx(best_weight, abs=0.01)


def test_model_outperforms_unigram_baseline_on_held_out_text(model):
    held_out_df = model.scores().filter("doc_id % 4 = 3 AND doc_id < 300")
    score, baseline = held_out_df.select(F.sum("score"), F.sum("unigram_score")).first()
    assert 0.7 * baseline < score < 0


def test_scoring_shuffles_lookup_results_but_not_texts(model, capsys):
    model.scores().explain()

    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert "Bucketed: true" in plan.partition("Exchange")[0]


@pytest.mark.parametrize("block_bytes", [40, 10_000])
def test_counts_every_null_empty_and_duplicate_row(spark, block_bytes):
    rows = [
        (None, "a b c"),
        (None, None),
        (1, ""),
        (2, "a b d"),
        (3, "e"),
        (3, "e f g h"),
    ]
    rows += [(4, "p q r s")] * 2 + [(5, None)] * 2
    reference = ReferenceTrigramModel(
        text for doc_id, text in rows if doc_id is not None
    )

    docs_df = made_up.documents(spark, rows)
    model = fit_language_model(docs_df, F.col("doc_id") > 0, block_bytes=block_bytes)

    assert_same_rows(model.scores().collect(), reference.scores(rows, model.weights))


def test_empty_bucket_weights_are_interpolated_from_neighbours():
    weights = fit_interpolation_weights(
        np.array([2, 4]), np.array([1e-9, 1e9]), np.array([98, 98])
    )
    assert weights[:7] == pytest.approx([0, 0.01, 0.01, 0.5, 0.99, 0.99, 0.99])


def test_empty_training_set_gives_zero_log_probability(spark):
    docs_df = made_up.documents(spark, [(1, "two words"), (2, None)])
    scores_df = fit_language_model(docs_df, F.lit(False), order=2).scores()
    assert_same_rows(scores_df.collect(), [(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)])


def test_report_matches_brute_force(spark, sample):
    texts = dict(brute_force.read_rows(sample, "documents", "doc_id", "text"))
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    reference = ReferenceTrigramModel(
        text for doc_id, text in texts.items() if not held_out[doc_id]
    )

    report_df = jobs.language_model_scores(spark, sample)

    columns = [
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
    ]
    expected = [
        (doc_id, held_out[doc_id], reference.contexts[()], *reference.baseline(text))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(report_df.select(columns).collect(), expected)
