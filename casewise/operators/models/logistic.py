"""Multinomial logistic regression with an elastic-net penalty.

Each iteration is one Spark pass over the deduplicated training cases, in which every task sums the
loss and its derivatives. Tasks return only model-sized arrays.

The objective matches MLlib's ``LogisticRegression``. MLlib's optimiser is not used because, under a
strong L1 penalty, it oscillates between a good and a worse model for hundreds of passes and
returns whichever came last. It also does not expose intermediate models.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from casewise.functions.batches import SparseColumn, to_sparse_columns, slice_batch
from casewise.functions.sparse import explode_features
from casewise.operators.array_sums import sum_over_batches
from casewise.operators.models.descent import Loss, minimise_objective
from casewise.operators.models.linear import LinearModel
from casewise.operators.models.training_set import deduplicate_with_weights
from casewise.operators.preparation.trimming import IndexedCases
from casewise.recipe import DEFAULT_CONFIG, Recipe
from casewise.session import run_concurrently
from casewise.storage import cached, collect_summary, materialize

# Class scores per task and pass. Below this, task overhead outweighs the extra parallelism.
SCORES_PER_TASK = 250_000

# At or above this tolerance, single precision is accurate enough and nearly halves the pass time.
SINGLE_PRECISION_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Penalty:
    """Elastic-net penalty: ``strength * (l1_share * sum|w| + (1 - l1_share) / 2 * sum(w^2))``.

    ``w`` is a coefficient times its feature's sample standard deviation in the training rows.
    """

    strength: float
    l1_share: float

    @classmethod
    def of(cls, recipe: Recipe) -> Penalty:
        return cls(recipe.strength, recipe.l1_share)


@dataclass(frozen=True)
class FitState:
    """The objective (mean training log loss plus penalty) and nonzero count, excluding intercepts."""

    objective: float
    nonzero_coefficients: int


@dataclass(frozen=True)
class LogisticFit:
    """A model on the original feature scale, with the initial and per-iteration training state."""

    model: LinearModel
    history: tuple[FitState, ...]

    @property
    def objective(self) -> float:
        return self.history[-1].objective

    @property
    def nonzero_coefficients(self) -> int:
        return self.history[-1].nonzero_coefficients


class LogisticTrainer:
    """Fits any number of models to the training rows of prepared cases.

    Only non-constant features and classes with training rows get coefficients. Their number is
    capped by ``max_coefficients`` because they are sent to every task in each pass and the
    optimiser keeps about forty copies.
    """

    def __init__(self, prepared: IndexedCases, recipe: Recipe = DEFAULT_CONFIG):
        if not prepared.train_rows:
            raise ValueError("there are no training rows")
        self._class_rows = np.array(prepared.class_train_rows)
        self._trained = np.flatnonzero(self._class_rows)
        stddevs, magnitudes = _feature_scales(prepared)
        is_fitted = magnitudes[:, 0] > 0
        self._deviations = stddevs[is_fitted]
        self._magnitudes = magnitudes[is_fitted]
        self._varies = is_fitted[:-1]
        if (required := is_fitted.sum() * len(self._trained)) > recipe.max_coefficients:
            raise ValueError(
                f"the model needs {required} coefficients; raise max_coefficients"
            )

        score_count = prepared.train_rows * len(self._trained)
        self._cases = materialize(
            deduplicate_with_weights(prepared.train, score_count // SCORES_PER_TASK + 1)
        )

    def fit(
        self, penalty: Penalty, max_iterations: int = 500, tolerance: float = 1e-6
    ) -> LogisticFit:
        """Optimise from the class priors until the remaining relative gain is about ``tolerance``."""
        priors = np.zeros((len(self._deviations), len(self._trained)))
        priors[-1] = np.log(self._class_rows[self._trained] / self._class_rows.sum())
        l1 = penalty.strength * penalty.l1_share * self._deviations
        l2 = penalty.strength * (1 - penalty.l1_share) * self._deviations**2

        precision = (
            np.float32 if tolerance >= SINGLE_PRECISION_TOLERANCE else np.float64
        )
        loss_fn = partial(self._measure, precision=precision)
        history = []
        steps = minimise_objective(loss_fn, priors, l1, l2, self._magnitudes, tolerance)
        with cached(self._cases):
            for coefficients, objective in islice(steps, max_iterations + 1):
                history.append(
                    FitState(objective, int(np.count_nonzero(coefficients[:-1])))
                )

        intercepts = np.full(len(self._class_rows), -np.inf)
        weights = np.zeros((len(self._varies), len(self._class_rows)))
        intercepts[self._trained] = coefficients[-1] - coefficients[-1].mean()
        weights[np.ix_(self._varies, self._trained)] = coefficients[:-1]
        return LogisticFit(LinearModel(intercepts, weights), tuple(history))

    def fit_all(
        self, penalties: Sequence[Penalty], tolerance: float
    ) -> list[LogisticFit]:
        """Fit one model per penalty concurrently, sharing one cached copy of the cases."""
        fit_fns = (
            partial(self.fit, penalty, tolerance=tolerance) for penalty in penalties
        )
        with cached(self._cases):
            return run_concurrently(self._cases.sparkSession, *fit_fns)

    def _measure(self, coefficients: np.ndarray, precision: type[np.floating]) -> Loss:
        model = LinearModel(
            coefficients[-1].astype(precision), coefficients[:-1].astype(precision)
        )
        add_batch = partial(_add_loss, model, self._trained, self._varies)
        sums = sum_over_batches(self._cases, add_batch, (1 + 3 * coefficients.size,))
        means = sums / self._class_rows.sum()
        return Loss(means[0], *means[1:].reshape(3, *coefficients.shape))


def _add_loss(
    model: LinearModel,
    classes: np.ndarray,
    varies: np.ndarray,
    batch: pa.RecordBatch,
    total: np.ndarray,
) -> None:
    """Accumulate the batch's loss and derivatives into ``total``, a flattened ``Loss``."""
    derivatives = total[1:].reshape(3, -1, len(classes))
    coefficient_indices = np.cumsum(varies) - 1
    for chunk in slice_batch(batch, len(classes)):
        sparse_columns = [
            SparseColumn(coefficient_indices[feature_index], rows, values)
            for feature_index, rows, values in to_sparse_columns(
                chunk, model.weights.dtype
            )
            if varies[feature_index]
        ]
        sample_weights = chunk["weight"].to_numpy().astype(model.weights.dtype)
        label_indices = np.arange(len(chunk)), np.searchsorted(
            classes, chunk["class_index"].to_numpy()
        )
        scores = model.scores_of_cells(sparse_columns, len(chunk))
        scores -= scores.max(axis=1, keepdims=True)
        label_scores = scores[label_indices]

        # Reuse one matrix in place for scores, probabilities and residuals to avoid slow copies.
        residuals = np.exp(scores, out=scores)
        normalisers = residuals.sum(axis=1)
        residuals /= normalisers[:, None]
        variances = (1 - residuals) * residuals
        residuals[label_indices] -= 1

        total[0] += sample_weights @ (np.log(normalisers) - label_scores)
        derivatives[0, -1] += sample_weights @ residuals
        derivatives[1:, -1] += sample_weights @ variances
        for feature_index, rows, values in sparse_columns:
            weighted = sample_weights[rows] * values
            derivatives[0, feature_index] += weighted @ residuals[rows]
            derivatives[1:, feature_index] += (
                np.array([weighted, weighted * values]) @ variances[rows]
            )


def _feature_scales(prepared: IndexedCases) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's sample standard deviation and the RMS of its nonzero values.

    Both are 0 for constant features. The last entry of each array is for the intercept.
    """
    value = F.col("feature_value")
    # Rounding error from merging partial variances would give a constant a nonzero variance.
    variance_expr = F.when(F.min(value) < F.max(value), F.var_pop(value)).otherwise(0.0)
    nonzero_stats = (
        prepared.train.select(explode_features())
        .groupBy("feature_no")
        .agg(F.count("*"), F.avg(value), variance_expr)
    )
    row_count = prepared.train_rows
    stddevs, magnitudes = np.zeros((2, len(prepared.features) + 1, 1))
    for feature_index, count, mean, variance in collect_summary(nonzero_stats):
        if sum_of_squares := count * (
            variance + mean * mean * (row_count - count) / row_count
        ):
            stddevs[feature_index] = np.sqrt(sum_of_squares / (row_count - 1))
            magnitudes[feature_index] = np.sqrt(variance + mean * mean)
    magnitudes[-1] = 1
    return stddevs, magnitudes
