"""Persist linear classifiers as tables, including disease labels and feature order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from casewise.operators.models.linear import LinearModel
from casewise.storage import Folder, create_local_dataframe

_FEATURES_SCHEMA = "feature_no int, symptom_column string"


def feature_order(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    """Build a lookup table that maps each feature vector index to its symptom column."""
    return create_local_dataframe(spark, enumerate(features), _FEATURES_SCHEMA)


@dataclass(frozen=True)
class StoredModel:
    """A model whose ``classes`` table holds ``disease``, ``intercept`` and ``weights`` per class."""

    classes: DataFrame
    features: tuple[str, ...]

    @classmethod
    def from_linear(
        cls,
        spark: SparkSession,
        model: LinearModel,
        diseases: Sequence[str],
        features: Sequence[str],
    ) -> StoredModel:
        """Convert an in-memory model, preserving its class order in ``class_index``."""
        rows = [
            (
                class_index,
                disease,
                model.intercepts[class_index],
                model.weights[:, class_index].tolist(),
            )
            for class_index, disease in enumerate(diseases)
        ]
        schema = (
            "class_index int, disease string, intercept double, weights array<double>"
        )
        return cls(create_local_dataframe(spark, rows, schema), tuple(features))

    @classmethod
    def load(cls, folder: Folder) -> StoredModel:
        feature_rows = sorted((folder / "features").read(_FEATURES_SCHEMA).collect())
        return cls((folder / "classes").read(), tuple(name for _, name in feature_rows))

    def save(self, folder: Folder) -> None:
        folder.write_all(
            classes=self.classes, features=feature_order(folder.spark, self.features)
        )

    def to_linear(self) -> tuple[LinearModel, list[str]]:
        """Return the in-memory model and its disease labels. Inverse of :meth:`from_linear`."""
        rows = sorted(self.classes.collect(), key=lambda row: row.class_index)
        weights = np.array([row.weights for row in rows]).reshape(
            len(rows), len(self.features)
        )
        model = LinearModel(np.array([row.intercept for row in rows]), weights.T.copy())
        return model, [row.disease for row in rows]
