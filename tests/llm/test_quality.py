import math
import random

import pytest

from casewise.llm import jobs
from casewise.llm.quality import RuleEnsemble, fit_quality, score_quality
from casewise.llm.text_statistics import TextStatistics, measure
from casewise.storage import Folder, create_local_dataframe
from tests.comparison import assert_same_rows
from tests.llm import brute_force, made_up

LABELS_SCHEMA = "doc_id bigint, label int"


def make_labelled_texts(seed, count):
    """Yield (text, label) pairs of random prose, corrupting every fourth in one of three ways."""
    rng = random.Random(seed)
    corruptions = [
        lambda words: [f"{word.upper()}!!" for word in words],
        lambda words: words[:4] * 20,
        lambda words: [f"{word} | {rng.randrange(999)}" for word in words],
    ]
    for i in range(count):
        text = made_up.random_prose(rng, rng.randint(20, 150))
        yield (
            (text, 1) if i % 4 else (" ".join(rng.choice(corruptions)(text.split())), 0)
        )


@pytest.fixture(scope="module")
def training(spark):
    texts, labels = zip(*make_labelled_texts(1, 300))
    docs = made_up.documents(spark, [*enumerate(texts), *made_up.make_edge_case_rows()])
    edge_case_labels = [(None, 1), (1, None), (2, 7), (3, 1), (9000, 0), (123_456, 0)]
    return docs, create_local_dataframe(
        spark, [*enumerate(labels), *edge_case_labels], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_quality(*training)


def test_computes_statistics_for_short_text():
    assert measure("Go go go 42 #\n\n Go go go 42 #\nÉnd.") == pytest.approx(
        TextStatistics(
            n_words=11,
            mean_word_length=22 / 11,
            words_per_line=11 / 3,
            letter_share=15 / 22,
            capital_share=3 / 22,
            digit_share=4 / 22,
            punctuation_share=1 / 22,
            symbol_share=2 / 22,
            plain_word_share=6 / 11,
            distinct_word_share=5 / 11,
            top_word_share=4 / 11,
            stutter_share=2 / 11,
            repeated_trigram_share=3 / 9,
            repeated_line_share=1 / 3,
            finished_line_share=1 / 3,
        )
    )


def test_distinct_word_share_is_stable_across_text_lengths():
    short_stats, long_stats = (
        measure(made_up.random_prose(random.Random(5), size)) for size in (400, 40_000)
    )
    assert long_stats.distinct_word_share == pytest.approx(
        short_stats.distinct_word_share, abs=0.1
    )


def test_compact_rule_ensemble_classifies_unseen_texts(spark, model):
    texts, labels = zip(*make_labelled_texts(2, 200))
    docs = made_up.documents(spark, enumerate(texts))

    scores = sorted(score_quality(docs, model).collect())

    assert (
        sum((score >= 0.7) == label for (_, score), label in zip(scores, labels)) >= 196
    )
    assert 0 < len(model.weights) < 60 and max(map(len, model.weights)) <= 4


def test_compiled_rules_match_python_reference_on_edge_cases(spark, model):
    def compute_expected_score(text):
        stats = measure(text or "")._asdict()
        log_odds = model.intercept + sum(
            weight
            for rule, weight in model.weights.items()
            if all(
                (stats[name] > threshold) == (op == ">") for name, op, threshold in rule
            )
        )
        return 1 / (1 + math.exp(-log_odds)) if stats["n_words"] else 0.0

    rows = made_up.make_edge_case_rows() + [
        (i, text) for i, (text, _) in enumerate(make_labelled_texts(3, 30))
    ]

    scores_df = score_quality(made_up.documents(spark, rows), model)

    assert_same_rows(
        scores_df.collect(),
        [(doc_id, compute_expected_score(text)) for doc_id, text in rows],
    )


def test_strong_regularization_removes_all_rules(training):
    assert fit_quality(*training, trees=3, penalty=10.0).weights == {}


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0), (2, 1)], 0.5)]
)
def test_score_falls_back_to_smoothed_prior_without_informative_features(
    spark, labels, score
):
    docs = made_up.documents(spark, [(1, "same text"), (2, "same text")])

    model = fit_quality(docs, create_local_dataframe(spark, labels, LABELS_SCHEMA))

    assert_same_rows(score_quality(docs, model).collect(), [(1, score), (2, score)])


def test_report_is_accurate_on_held_out_documents(spark, large_sample):
    labels = dict(brute_force.read_rows(large_sample, "labels", "doc_id", "quality"))

    report = jobs.quality_scores(spark, large_sample).collect()

    eval_rows = [row for row in report if row.held_out and row.doc_id in labels]
    assert sum(row.predicted == labels[row.doc_id] for row in eval_rows) > 0.98 * len(
        eval_rows
    )


def test_reloaded_model_compiles_to_same_sql(spark, tmp_path, model):
    for name, ensemble in {"fitted": model, "no_rules": RuleEnsemble(0.25, {})}.items():
        folder = Folder(spark, str(tmp_path / name))
        ensemble.save(folder)
        assert RuleEnsemble.load(folder).log_odds_sql() == ensemble.log_odds_sql()
