"""Feature means, covariances, co-occurrence counts and principal component analysis.

Each task computes feature-by-feature Gram matrices for its rows, which are summed by tree
aggregation. The amount of data shuffled and collected depends only on the number of features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.functions.batches import (
    to_dense_matrix,
    matrix_to_lists,
    lengths_to_offsets,
    ragged_range,
    slice_batch,
)
from casewise.operators.array_sums import sum_over_batches
from casewise.operators.models.linear import LinearModel
from casewise.operators.preparation.cases import Cases
from casewise.session import WIDE_TABLE_SETTINGS, default_settings


@dataclass(frozen=True)
class Moments:
    """Feature means, sample covariance and co-occurrence counts.

    The ``covariance`` row and column of a constant feature are exactly 0.
    """

    means: np.ndarray
    covariance: np.ndarray
    both_present: np.ndarray


def compute_feature_moments(clean_cases: Cases) -> Moments:
    """Compute the feature moments over all cases in a single pass."""
    width = len(clean_cases.features) + 1
    # Shift the data by an actual case to avoid catastrophic cancellation in large, low-variance
    # features. The extra bias feature is always 1, so its products give the count and feature sums.
    origin = np.append(np.zeros(width - 1), -1.0)
    features_df = clean_cases.rows.select("feature_indices", "feature_values")
    for row in features_df.take(1):
        origin[row.feature_indices] = row.feature_values

    def accumulate_products(batch: pa.RecordBatch, acc: np.ndarray) -> None:
        add_fn = (
            _add_sparse if _is_sparse(batch["feature_indices"], width) else _add_dense
        )
        for chunk in slice_batch(batch, width):
            add_fn(chunk, origin, *acc)

    with default_settings(features_df.sparkSession, WIDE_TABLE_SETTINGS):
        products, both_present = sum_over_batches(
            features_df, accumulate_products, (2, width, width)
        )
    count = max(products[-1, -1], 1)
    shifted_sums = products[-1, :-1]
    scatter = products[:-1, :-1] - np.outer(shifted_sums, shifted_sums) / count
    means = origin[:-1] + shifted_sums / count
    return Moments(
        means, scatter / max(count - 1, 1), both_present[:-1, :-1].astype(np.int64)
    )


def _is_sparse(indices: pa.ListArray, width: int) -> bool:
    """Check that non-zero pairs are fewer than dense entries and the sparse path is stable.

    Every feature must be 0 in more than 10% of the rows, which gives it enough variance to rule out
    catastrophic cancellation.
    """
    pair_count = (indices.value_lengths().to_numpy().astype(np.int64) ** 2).sum()
    max_frequency = np.bincount(indices.flatten().to_numpy(), minlength=1).max()
    return pair_count < len(indices) * width and max_frequency < 0.9 * len(indices)


def _add_dense(
    cases: pa.RecordBatch,
    origin: np.ndarray,
    products: np.ndarray,
    both_present: np.ndarray,
) -> None:
    values = to_dense_matrix(
        cases["feature_indices"], cases["feature_values"], len(origin)
    )
    present = (values > 0).astype(np.float32)
    values -= origin
    products += values.T @ values
    both_present += present.T @ present


def _add_sparse(
    cases: pa.RecordBatch,
    origin: np.ndarray,
    products: np.ndarray,
    both_present: np.ndarray,
) -> None:
    """Accumulate the same sums as ``_add_dense`` from non-zero pairs, then shift by ``origin``."""
    lengths = cases["feature_indices"].value_lengths().to_numpy()
    feature_indices = cases["feature_indices"].flatten().to_numpy().astype(np.int64)
    values = cases["feature_values"].flatten().to_numpy().astype(float)
    pair_counts = np.repeat(lengths, lengths)
    left = np.repeat(np.arange(len(values)), pair_counts)
    right = ragged_range(
        np.repeat(lengths_to_offsets(lengths)[:-1], lengths), pair_counts
    )
    flat_indices = feature_indices[left] * len(origin) + feature_indices[right]
    np.add.at(products.ravel(), flat_indices, values[left] * values[right])
    np.add.at(
        both_present.ravel(),
        flat_indices[(values[left] > 0) & (values[right] > 0)],
        1.0,
    )

    correction = (
        np.bincount(feature_indices, values, len(origin)) - len(cases) * origin / 2
    )
    shifted_indices = np.flatnonzero(origin)
    products[shifted_indices] -= np.outer(origin[shifted_indices], correction)
    products[:, shifted_indices] -= np.outer(correction, origin[shifted_indices])


def compute_correlations(clean_cases: Cases) -> DataFrame:
    """Compute Pearson correlation and ``both_present`` for each pair of non-constant features."""
    moments = compute_feature_moments(clean_cases)
    stddevs = np.sqrt(moments.covariance.diagonal())
    a, b = np.nonzero(np.triu(np.outer(stddevs, stddevs) > 0, k=1))
    feature_names = pa.array(clean_cases.features)
    pairs = {
        "symptom_a": feature_names.take(a),
        "symptom_b": feature_names.take(b),
        "both_present": moments.both_present[a, b],
        "correlation": (moments.covariance[a, b] / (stddevs[a] * stddevs[b])).clip(
            -1, 1
        ),
    }
    return clean_cases.rows.sparkSession.createDataFrame(pa.table(pairs))


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model: the leading eigenvalues and the mean-centred projection."""

    variances: np.ndarray
    projection: LinearModel

    def coordinates(self) -> Column:
        """Return an array column with each case's projection onto the principal components."""

        @F.arrow_udf("array<double>")
        def project(cases: pa.Array) -> pa.Array:
            return matrix_to_lists(
                self.projection.scores(pa.RecordBatch.from_struct_array(cases))
            )

        return project(F.struct("feature_indices", "feature_values"))


def compute_principal_components(moments: Moments, k: int) -> PrincipalComponents:
    """Compute the top ``k`` components, each signed so that its largest loading is positive."""
    variances, eigenvectors = np.linalg.eigh(moments.covariance)
    variances = variances[::-1][:k]
    loadings = eigenvectors[:, ::-1][:, :k]
    max_abs_indices = np.abs(loadings).argmax(axis=0)
    loadings = loadings * np.sign(loadings[max_abs_indices, np.arange(len(variances))])
    return PrincipalComponents(
        np.maximum(variances, 0), LinearModel(-moments.means @ loadings, loadings)
    )
