"""The sparse case representation shared by all training and scoring steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.functions.sparse import to_sparse, to_wide
from casewise.functions.text import make_unique_column_names
from casewise.operators.preparation.splitting import split_rows
from casewise.recipe import DEFAULT_CONFIG, Recipe
from casewise.storage import materialize, ensure_min_partitions

# The sparse arrays never store 0, so searching for it returns false, or null if any value is null.
_HAS_NO_NULL = "array_contains(feature_values, 0) IS NOT NULL"

# Spark orders NaN above infinity. This evaluates to null for an empty array.
_OUT_OF_RANGE = (
    "array_min(feature_values) < 0 OR array_max(feature_values) >= double('inf')"
)

IS_COMPLETE = f"disease IS NOT NULL AND {_HAS_NO_NULL}"
HAS_VALID_FEATURES = f"{_HAS_NO_NULL} AND ({_OUT_OF_RANGE}) IS NOT TRUE"
IS_CLEAN = f"disease IS NOT NULL AND {HAS_VALID_FEATURES}"


@dataclass(frozen=True)
class Cases:
    """A dataset with a key column, ``disease``, ``feature_indices`` and ``feature_values``.

    ``features`` maps feature indices to names. Feature columns are selected by name, never by
    position, so the key and label cannot leak into them.
    """

    rows: DataFrame
    key: str
    features: tuple[str, ...]

    @classmethod
    def from_wide(cls, wide_df: DataFrame, key: str, features: Sequence[str]) -> Cases:
        """Convert every row of a wide table to sparse form, keeping null and negative values."""
        if not features:
            raise ValueError("the table has no feature columns")
        if {key, "disease"} & set(features):
            raise ValueError("the key and the disease cannot be features")
        return cls(to_sparse(wide_df, [key, "disease"], features), key, tuple(features))

    def complete(self) -> Cases:
        """Filter to cases with a non-null disease and no null features."""
        return replace(self, rows=self.rows.filter(IS_COMPLETE))

    def measured(self) -> Cases:
        """Filter to cases whose features are all finite and non-negative."""
        return replace(self, rows=self.rows.filter(HAS_VALID_FEATURES))

    def clean(self) -> Cases:
        """Filter to cases with a non-null disease and valid features (see :meth:`measured`)."""
        return replace(self, rows=self.rows.filter(IS_CLEAN))

    def presence(self) -> Cases:
        """Binarize features by setting every nonzero severity to 1. Expects clean cases."""
        ones = "array_repeat(1, size(feature_indices)) AS feature_values"
        return replace(
            self, rows=self.rows.drop("feature_values").selectExpr("*", ones)
        )

    def above(self, threshold: float) -> Cases:
        """Binarize features to 1 above a positive threshold, otherwise 0. Expects clean cases."""
        active_indices = F.filter(
            "feature_indices", lambda _, i: F.get("feature_values", i) > threshold
        )
        return replace(
            self, rows=self.rows.withColumn("feature_indices", active_indices)
        ).presence()

    def with_plain_names(self) -> Cases:
        """Sanitize feature names to contain only letters, digits and underscores."""
        names = make_unique_column_names(self.features, reserved=[self.key, "disease"])
        return replace(self, features=tuple(names))

    def split(self, config: Recipe = DEFAULT_CONFIG) -> Cases:
        """Add ``split_bucket`` and ``split_name``."""
        return replace(self, rows=split_rows(self.rows, self.key, config))

    def materialized(self) -> Cases:
        """Materialize the cases to a compact temporary table for multi-pass workloads."""
        return replace(self, rows=materialize(self.rows))

    def to_wide(
        self, *leading_cols: str, positions: Iterable[int] | None = None
    ) -> DataFrame:
        """Return ``leading_cols``, then one column per feature or per index in ``positions``.

        Intended for stored cases, which expand about fifty-fold here and so are repartitioned first.
        """
        selected = range(len(self.features)) if positions is None else positions
        names = {position: self.features[position] for position in selected}
        return to_wide(ensure_min_partitions(self.rows), leading_cols, names)


@dataclass(frozen=True)
class CaseSource:
    """Pairs ``raw`` rows, whose ``disease`` is cheap to read, with their costly conversion to cases.

    Deferring the conversion lets a job filter by disease before it processes any features.
    """

    raw: DataFrame
    features: tuple[str, ...]
    convert: Callable[[DataFrame], Cases]

    @classmethod
    def from_wide(
        cls, wide_df: DataFrame, key: str, features: Sequence[str]
    ) -> CaseSource:
        return cls(
            wide_df, tuple(features), lambda df: Cases.from_wide(df, key, features)
        )

    def of_diseases(self, diseases: Sequence[str]) -> CaseSource:
        return replace(self, raw=self.raw.filter(F.col("disease").isin(*diseases)))

    def then(self, transform: Callable[[Cases], Cases]) -> CaseSource:
        """Chain ``transform`` after the conversion. It must process each case independently."""
        return replace(self, convert=lambda df: transform(self.convert(df)))

    def cases(self) -> Cases:
        return self.convert(self.raw)
