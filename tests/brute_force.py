"""Dense, single-machine reference implementations for verifying the jobs on small tables."""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow.parquet as pq

from casewise.plans.ingest_sql import PREPARED_CASES
from tests.comparison import run_sql
from tests.made_up import is_train_key


@dataclass
class Dense:
    keys: np.ndarray
    x: np.ndarray
    y: np.ndarray
    features: list[str]

    def side(self, train: bool) -> "Dense":
        mask = np.array([is_train_key(int(key)) == train for key in self.keys], bool)
        return Dense(self.keys[mask], self.x[mask], self.y[mask], self.features)


def load_dense_records(data_dir: str, class_limit: int | None = 10) -> Dense:
    """Load the valid cases for the most frequent diseases, ordered by key."""
    records_pdf = (
        pq.read_table(f"{data_dir}/case_records.parquet").sort_by("case_id").to_pandas()
    )
    records_pdf = records_pdf.drop(columns="regurgitation_1").dropna()
    features = list(records_pdf.columns[2:])
    records_pdf = records_pdf[(records_pdf[features] >= 0).all(axis=1)]
    counts = Counter(records_pdf.disease)
    top_diseases = sorted(counts, key=lambda name: (-counts[name], name.encode()))[
        :class_limit
    ]
    records_pdf = records_pdf[records_pdf.disease.isin(top_diseases)]
    y = np.array([top_diseases.index(name) for name in records_pdf.disease])
    return Dense(
        records_pdf.case_id.to_numpy(),
        records_pdf[features].to_numpy(float),
        y,
        features,
    )


def load_dense_lines(data_dir: str) -> Dense:
    """Load the valid CSV lines for the ten most frequent diseases."""
    _, rows = run_sql(PREPARED_CASES, data_dir)
    x = np.zeros((len(rows), 376))
    for i, (*_, indices, values) in enumerate(rows):
        x[i, indices] = values
    return Dense(
        np.array([row[0] for row in rows]), x, np.array([row[2] for row in rows]), []
    )


def gini(y: np.ndarray) -> float:
    return 1 - ((np.bincount(y) / len(y)) ** 2).sum() if len(y) else 0.0


def gini_gain(y: np.ndarray, left_mask: np.ndarray) -> float:
    left_fraction = left_mask.mean()
    return (
        gini(y)
        - left_fraction * gini(y[left_mask])
        - (1 - left_fraction) * gini(y[~left_mask])
    )


def best_gini_gain(x: np.ndarray, y: np.ndarray) -> float:
    splits = (
        column <= threshold for column in x.T for threshold in np.unique(column)[:-1]
    )
    return max((gini_gain(y, split) for split in splits), default=0.0)


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def logistic_objective(train: Dense, intercepts, weights, reg_param, l1_ratio) -> float:
    label_probs = softmax(train.x @ weights + intercepts)[
        np.arange(len(train.y)), train.y
    ]
    scaled_weights = weights * train.x.std(axis=0, ddof=1)[:, None]
    penalty = (
        l1_ratio * np.abs(scaled_weights).sum()
        + (1 - l1_ratio) / 2 * (scaled_weights**2).sum()
    )
    return -np.log(label_probs).mean() + reg_param * penalty


def fit_logistic_regression(
    train: Dense, class_count: int, reg_param: float, l1_ratio: float
):
    """Fit intercepts and weights using accelerated proximal gradient descent."""
    stddevs = train.x.std(axis=0, ddof=1)
    has_variance = stddevs > 0
    train_classes = np.unique(train.y)
    means = train.x[:, has_variance].mean(axis=0)
    z = np.column_stack(
        [
            np.ones(len(train.y)),
            (train.x[:, has_variance] - means) / stddevs[has_variance],
        ]
    )
    y_one_hot = train.y[:, None] == train_classes
    step_size = 1 / (np.linalg.norm(z, 2) ** 2 / len(z) / 2)

    coefs = np.zeros((z.shape[1], len(train_classes)))
    coefs[0] = np.log(y_one_hot.mean(axis=0))
    lookahead = coefs
    for iteration in range(3000):
        next_coefs = lookahead - step_size * z.T @ (
            softmax(z @ lookahead) - y_one_hot
        ) / len(z)
        soft_thresholded = np.maximum(
            np.abs(next_coefs[1:]) - step_size * reg_param * l1_ratio, 0
        )
        next_coefs[1:] = (
            np.sign(next_coefs[1:])
            * soft_thresholded
            / (1 + step_size * reg_param * (1 - l1_ratio))
        )
        coefs, lookahead = next_coefs, next_coefs + iteration / (iteration + 3) * (
            next_coefs - coefs
        )

    intercepts = np.full(class_count, -np.inf)
    weights = np.zeros((len(has_variance), class_count))
    weights[np.ix_(has_variance, train_classes)] = (
        coefs[1:] / stddevs[has_variance, None]
    )
    intercepts[train_classes] = (
        coefs[0] - means @ weights[np.ix_(has_variance, train_classes)]
    )
    return intercepts, weights


def min_logistic_objective(
    train: Dense, class_count: int, reg_param: float, l1_ratio: float
) -> float:
    best_params = fit_logistic_regression(train, class_count, reg_param, l1_ratio)
    return logistic_objective(train, *best_params, reg_param, l1_ratio)
