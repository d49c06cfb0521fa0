"""Linear model representation shared by naive Bayes, logistic regression and PCA."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from casewise.functions.batches import SparseColumn, to_sparse_columns

# Floating-point sums vary slightly with summation order. Log scores within this tolerance are tied,
# and ties go to the lowest class index.
TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LinearModel:
    """Linear model whose log score for class ``c`` is ``intercepts[c] + features @ weights[:, c]``.

    A class with no training rows has an intercept of ``-inf``, and therefore probability 0.
    """

    intercepts: np.ndarray
    weights: np.ndarray

    def scores(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return a row of class scores for each sparse case in the batch. Runs on executors."""
        return self.scores_of_cells(
            to_sparse_columns(batch, self.weights.dtype), batch.num_rows
        )

    def scores_of_cells(
        self, columns: Sequence[SparseColumn], case_count: int
    ) -> np.ndarray:
        """Compute class scores from sparse feature columns.

        Terms are summed in feature order, so identical cases get bit-identical scores in any batch.
        """
        scores = np.tile(self.intercepts, (case_count, 1))
        for feature_no, row_indices, values in columns:
            scores[row_indices] += values[:, None] * self.weights[feature_no]
        return scores


def best_class(scores: np.ndarray) -> np.ndarray:
    """Return the argmax along the last axis; ties within ``TIE_TOLERANCE`` go to the first index."""
    is_best = scores >= scores.max(axis=-1, keepdims=True) - TIE_TOLERANCE
    return is_best.argmax(axis=-1).astype(np.int32)
