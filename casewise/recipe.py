"""Experiment configuration shared by every job that filters classes, splits data or trains."""

from dataclasses import dataclass, field

SPLIT_STRATEGIES = ("key", "random")

# MLlib squares the number of bins as a 32-bit integer.
MAX_BINS_LIMIT = 46_340


def _config_field(default: float | str, help_text: str):
    return field(default=default, metadata={"help": help_text})


@dataclass(frozen=True)
class Recipe:
    """Experiment parameters. The default experiment uses ten diseases, an 80/20 split and three models."""

    class_limit: int = _config_field(10, "how many of the commonest diseases to keep")
    train_percent: int = _config_field(
        80, "the share of cases that train; the others test"
    )
    split: str = _config_field(
        "key", "'key' keeps a case on its side for good; 'random' needs no key"
    )
    seed: int = _config_field(1234, "the seed of the split")
    smoothing: float = _config_field(
        1.0, "naive Bayes: added to class counts and feature sums"
    )
    max_depth: int = _config_field(
        5, "decision tree: the most questions asked about a case"
    )
    max_bins: int = _config_field(
        MAX_BINS_LIMIT,
        "decision tree: a feature with more distinct values fails the job, and beyond the square of"
        " this many training rows, thresholds come from a sample, with a warning",
    )
    strength: float = _config_field(
        0.3, "logistic regression: the strength of the elastic net"
    )
    l1_share: float = _config_field(
        0.8, "logistic regression: the L1 share of the elastic net"
    )
    max_iterations: int = _config_field(
        10, "logistic regression: the iterations of a short fit"
    )
    max_coefficients: int = _config_field(
        10_000_000,
        "logistic regression: a model that fits more fails the job; each takes about 320 bytes in"
        " the submitting process and 50 in every task",
    )

    def __post_init__(self) -> None:
        if self.class_limit < 1 or self.smoothing <= 0:
            raise ValueError("class_limit and smoothing must be positive")
        if min(self.max_depth, self.strength, self.max_iterations) < 0:
            raise ValueError(
                "max_depth, strength and max_iterations must not be negative"
            )
        if not (0 <= self.train_percent <= 100 and 0 <= self.l1_share <= 1):
            raise ValueError(
                "train_percent must lie between 0 and 100, l1_share between 0 and 1"
            )
        if not 2 <= self.max_bins <= MAX_BINS_LIMIT:
            raise ValueError(f"max_bins must lie between 2 and {MAX_BINS_LIMIT}")
        if self.split not in SPLIT_STRATEGIES:
            raise ValueError(f"split must be one of {SPLIT_STRATEGIES}")


DEFAULT_CONFIG = Recipe()
