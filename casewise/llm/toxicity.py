"""Toxicity scoring based on weighted lexicon hits per word.

A small English seed lexicon works without any labels. Labelled documents are used to adjust its
weights, add terms in any language, and calibrate the score.
"""

import math
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.functions.expressions import sums
from casewise.llm.corpus import make_text_udf, sample_training_labels, text_or_empty
from casewise.llm.lexicon import LexiconMatcher, normalize_phrase, normalize_words
from casewise.llm.spreading import hash_to_part
from casewise.storage import Folder, cached, create_local_dataframe

# English seed terms, grouped by how reliably they indicate abuse.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dumbass",
    "fuck off",
    "fuck you",
    "go to hell",
    "idiot",
    "idiots",
    "imbecile",
    "kill yourself",
    "moron",
    "morons",
    "piece of shit",
    "scumbag",
)
HARSH_WORDS = (
    "disgusting",
    "dumb",
    "hate you",
    "jerk",
    "loser",
    "losers",
    "pathetic",
    "scum",
    "shut up",
    "stupid",
    "trash",
    "worthless",
)
SEED_LEXICON = dict.fromkeys(INSULTS, 1.0) | dict.fromkeys(HARSH_WORDS, 0.5)

# Harmless phrases that contain otherwise abusive words.
EXCEPTION_PHRASES = (
    "bastard sword",
    "circus clown",
    "clown fish",
    "dumb terminal",
    "dumb waiter",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
    "trash collection",
)

# Smoothing term added to the word count, so one hit in a short text does not inflate its score.
LENGTH_PRIOR = 100

# A term's prior weight counts as this many pseudo-observations.
PRIOR_OBSERVATIONS = 2
MIN_WEIGHT = 0.1

# The prior expects about this many abusive terms, capped at this fraction of the vocabulary.
# The larger the vocabulary, the more evidence a term needs.
EXPECTED_TERMS = 100
MAX_EXPECTED_SHARE = 0.01

# The weight of a typical abusive term, used in the likelihood ratio against chance.
TYPICAL_WEIGHT = 0.9

# One in this many labelled documents is held out to calibrate a lexicon learned from the rest.
CALIBRATION_FOLDS = 4

# Standard deviation of the Gaussian prior on the intercept and slope during calibration.
CALIBRATION_PRIOR = 3.0
NEWTON_STEPS = 100

# Fraction of labels assumed to be wrong, so that label noise does not flatten the fitted curve.
LABEL_NOISE_RATE = 0.01

# Ensures a text with no hits is never classified as toxic, even if most labelled texts are.
MAX_INTERCEPT = -1.0

_MODEL_SCHEMA = "lexicon map<string, double>, exceptions array<string>, intercept double, slope double"


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon, exception phrases, and a logistic curve from hit density to score."""

    lexicon: Mapping[str, float] = field(default_factory=SEED_LEXICON.copy)
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    intercept: float = -5.0
    slope: float = 9.0

    def hits(self) -> Column:
        """Return the hits in ``text`` as a struct of ``n_words``, ``weight`` and ``terms``."""
        matcher = LexiconMatcher(self.lexicon, self.exceptions)
        schema = "n_words bigint, weight double, terms array<string>"
        return make_text_udf(matcher.match, schema)(text_or_empty())

    def score(self, hits: Column) -> Column:
        return 1 / (1 + F.exp(-(self.intercept + self.slope * _hit_intensity(hits))))

    def save(self, folder: Folder) -> None:
        row = dict(self.lexicon), list(self.exceptions), self.intercept, self.slope
        folder.write(create_local_dataframe(folder.spark, [row], _MODEL_SCHEMA))

    @classmethod
    def load(cls, folder: Folder) -> "ToxicityModel":
        lexicon, exceptions, intercept, slope = folder.read(_MODEL_SCHEMA).first()
        return cls(lexicon, tuple(exceptions), intercept, slope)


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``doc_id``, ``score`` from 0 to 1, and matched ``terms``.

    Texts with no hits, including null and empty ones, get the model's lowest score.
    """
    hits_df = docs_df.select("doc_id", model.hits().alias("hits"))
    return hits_df.select(
        "doc_id", model.score(F.col("hits")).alias("score"), "hits.terms"
    )


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep documents scoring below the threshold, with all their columns. Does not shuffle."""
    return docs_df.filter(model.score(model.hits()) < threshold)


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    base_model: ToxicityModel | None = None,
    max_labelled: int = 200_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Refine a model on at most ``max_labelled`` rows of ``doc_id`` and ``label`` (1 = toxic).

    Learns at most ``max_terms`` terms, keeping those with the highest weights. The base model is
    returned unchanged unless the labelled texts contain words from both classes.
    """
    base_model = base_model or ToxicityModel()
    labels_df = sample_training_labels(labels_df, max_labelled)
    labelled_df = docs_df.select("doc_id", "text").join(
        F.broadcast(labels_df), "doc_id"
    )
    labelled_df = labelled_df.withColumn(
        "calibrates", hash_to_part(CALIBRATION_FOLDS, "doc_id") == 0
    )
    evidence_df = _count_term_evidence(labelled_df)
    with cached(evidence_df):
        totals_df = evidence_df.select(
            *sums("toxic", "clean"), F.approx_count_distinct("term")
        )
        toxic_count, clean_count, vocab_size = totals_df.first()
        if not toxic_count or not clean_count:
            return base_model
        abuse_prior = min(EXPECTED_TERMS / vocab_size, MAX_EXPECTED_SHARE)
        train_lexicon, lexicon = (
            _estimate_term_weights(
                df,
                toxic_count / clean_count,
                abuse_prior,
                base_model.lexicon,
                max_terms,
            )
            for df in (evidence_df.filter("NOT calibrates"), evidence_df)
        )
    intercept, slope = _calibrate(
        labelled_df.filter("calibrates"), replace(base_model, lexicon=train_lexicon)
    )
    return replace(base_model, lexicon=lexicon, intercept=intercept, slope=slope)


def _hit_intensity(hits: Column) -> Column:
    """Return the square root of the smoothed hit weight per 100 words."""
    return F.sqrt(100 * hits["weight"] / (hits["n_words"] + LENGTH_PRIOR))


def _hash_word_contexts(text: str) -> tuple[list[str], list[int]]:
    """Return the distinct words and, for each, a checksum of its last occurrence's neighbours."""
    words = normalize_words(text)
    contexts = dict(zip(words, zip(["", *words], [*words[1:], ""])))
    return list(contexts), [
        zlib.crc32(" ".join(pair).encode()) for pair in contexts.values()
    ]


def _count_term_evidence(labelled_df: DataFrame) -> DataFrame:
    """Count ``clean`` documents and distinct ``toxic`` contexts per ``term`` and fold.

    Counting contexts stops a heavily duplicated toxic text from inflating its harmless words.
    """
    term_contexts = make_text_udf(
        _hash_word_contexts, "term array<string>, context array<bigint>"
    )(text_or_empty())
    # Count each toxic context once, in the calibration fold only if it occurs in no other fold.
    group_key = F.when(F.col("label") == 1, F.col("context")).otherwise(
        F.col("calibrates").cast("int")
    )
    return (
        labelled_df.select("label", "calibrates", term_contexts.alias("uses"))
        .select(
            "label", "calibrates", F.inline(F.arrays_zip("uses.term", "uses.context"))
        )
        .groupBy("term", "label", group_key)
        .agg(
            F.min("calibrates").alias("calibrates"),
            F.sum(1 - F.col("label")).alias("clean"),
        )
        .groupBy("term", "calibrates")
        .agg(F.sum("label").alias("toxic"), F.sum("clean").alias("clean"))
    )


def _abuse_posterior(baseline_odds: float, abuse_prior: float) -> Column:
    """Return the posterior probability that a term is abusive, given its toxic and clean counts."""
    log_odds = (
        math.log(abuse_prior / (1 - abuse_prior))
        + F.col("toxic") * math.log1p(TYPICAL_WEIGHT / baseline_odds)
        + F.col("clean") * math.log1p(-TYPICAL_WEIGHT)
    )
    return 1 / (1 + F.exp(-log_odds))


def _estimate_term_weights(
    evidence_df: DataFrame,
    baseline_odds: float,
    abuse_prior: float,
    lexicon: Mapping[str, float],
    max_terms: int,
) -> dict[str, float]:
    """Weight each term by the fraction of its occurrences that are toxic in excess of the baseline.

    Some rare words occur only in toxic texts by chance, so a new term's weight is multiplied by
    the posterior probability that it is abusive.
    """
    prior_weights = {
        normalize_phrase(term): float(weight) for term, weight in lexicon.items()
    }
    priors_df = create_local_dataframe(
        evidence_df.sparkSession, prior_weights.items(), "term string, prior double"
    )
    totals_df = evidence_df.groupBy("term").agg(*sums("toxic", "clean"))
    excess = F.col("toxic") - baseline_odds * F.col("clean")
    adjusted_excess = F.coalesce(
        excess + PRIOR_OBSERVATIONS * F.col("prior"),
        excess * _abuse_posterior(baseline_odds, abuse_prior),
    )
    weight = adjusted_excess / (F.col("toxic") + F.col("clean") + PRIOR_OBSERVATIONS)
    weights_df = (
        totals_df.join(F.broadcast(priors_df), "term", "left")
        .withColumn("weight", weight)
        .filter((F.col("weight") >= MIN_WEIGHT) | F.col("prior").isNotNull())
        .orderBy(F.isnull("prior"), F.desc("weight"), "term")
        .limit(len(prior_weights) + max_terms)
    )
    updated_weights = prior_weights | dict(
        weights_df.select("term", "weight").collect()
    )
    return {term: weight for term, weight in updated_weights.items() if weight > 0}


def _calibrate(labelled_df: DataFrame, model: ToxicityModel) -> tuple[float, float]:
    """Fit MAP estimates of the intercept and slope, using the model's values as the prior."""
    intensity = F.round(_hit_intensity(F.col("hits")), 3).alias("intensity")
    hits_df = labelled_df.select("label", model.hits().alias("hits"))
    histogram = hits_df.groupBy(intensity).agg(F.sum("label"), F.count("*")).collect()
    intensities, toxic_counts, totals = (
        np.array(sorted(histogram), float).reshape(-1, 3).T
    )
    design = np.stack([np.ones_like(intensities), intensities], axis=1)
    coefs = prior = np.array([model.intercept, model.slope])
    for _ in range(NEWTON_STEPS):
        scores = (1 + np.tanh(design @ coefs / 2)) / 2
        residuals = (
            _expected_toxic_counts(toxic_counts, totals - toxic_counts, scores)
            - totals * scores
        )
        gradient = design.T @ residuals - (coefs - prior) / CALIBRATION_PRIOR**2
        hessian = design.T * (totals * scores * (1 - scores)) @ design
        step = np.linalg.solve(hessian + np.eye(2) / CALIBRATION_PRIOR**2, gradient)
        coefs = coefs + step / max(1, np.abs(step).max())
    return min(float(coefs[0]), MAX_INTERCEPT), max(float(coefs[1]), 0.0)


def _expected_toxic_counts(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return the expected number of toxic documents at each score, accounting for label noise."""
    noise_odds = LABEL_NOISE_RATE / (1 - LABEL_NOISE_RATE)
    prob_given_toxic_label = scores / (scores + noise_odds * (1 - scores))
    prob_given_clean_label = noise_odds * scores / (noise_odds * scores + 1 - scores)
    return toxic_counts * prob_given_toxic_label + clean_counts * prob_given_clean_label
