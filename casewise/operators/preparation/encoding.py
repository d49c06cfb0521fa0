"""Encode free-text symptom reports as classifier features."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.functions.expressions import to_aliased_columns
from casewise.functions.text import normalize_symptom_text
from casewise.operators.joins import BROADCAST_BYTES, ROW_OVERHEAD_BYTES
from casewise.operators.preparation.cases import Cases
from casewise.storage import create_local_dataframe

# Each catalog row describes one table column, so a larger catalog indicates invalid input.
MAX_CATALOG_ROWS = 100_000

# Visit ID 0 is the sentinel for reports whose visit is unknown.
HAS_KNOWN_VISIT = "visit_id <> 0"

PRESENT_FEATURES = "sort_array(collect_set(feature_no))"


@dataclass(frozen=True)
class Catalog:
    """A mapping from known terms to features, along with the feature order."""

    feature_of_term: Mapping[str, str]
    features: tuple[str, ...]

    @classmethod
    def from_table(
        cls, catalog_df: DataFrame, ignored_columns: Collection[str] = ()
    ) -> Catalog:
        rows = catalog_df.select("column_no", "symptom_column", "header_name").take(
            MAX_CATALOG_ROWS + 1
        )
        if len(rows) > MAX_CATALOG_ROWS:
            raise ValueError(
                f"the symptom catalog has more than {MAX_CATALOG_ROWS} rows"
            )
        feature_by_term = {
            term: name for _, name, term in sorted(rows) if name not in ignored_columns
        }
        return cls(feature_by_term, tuple(dict.fromkeys(feature_by_term.values())))

    def in_order_of(self, features: Sequence[str]) -> Catalog:
        """Return a copy indexed by a model's feature order. Other features are never matched."""
        return replace(self, features=tuple(features))

    def match(self, reports: DataFrame) -> DataFrame:
        """Add ``feature_no``, which is null if the report text is not a known term."""
        index_by_feature = {name: idx for idx, name in enumerate(self.features)}
        lookup_rows = [
            (term, index_by_feature.get(name))
            for term, name in self.feature_of_term.items()
        ]
        lookup_df = create_local_dataframe(
            reports.sparkSession, lookup_rows, "term string, feature_no int"
        )
        return reports.withColumn("term", normalize_symptom_text()).join(
            F.broadcast(lookup_df), "term", "left"
        )


def prefilter_reports(reports: DataFrame, visits: DataFrame) -> DataFrame:
    """Filter reports to ``visits`` if the IDs can be broadcast; otherwise return all reports.

    A shuffle join would send all raw reports for a skewed visit ID to a single task.
    """
    visit_ids = visits.select("visit_id")
    if visit_ids.count() * ROW_OVERHEAD_BYTES > BROADCAST_BYTES:
        return reports
    return reports.join(F.broadcast(visit_ids), "visit_id", "left_semi")


def encode_visits(visits: DataFrame, reports: DataFrame, catalog: Catalog) -> Cases:
    """Multi-hot encode every visit's reported symptoms and count its ``unmatched_reports``.

    Reports are aggregated to one row per visit before the join. The collected set is bounded by
    the number of features, and unmatched reports are counted in two stages, so a skewed visit ID
    does not overload a single task.
    """
    aggregated_df = (
        catalog.match(reports.filter("visit_id IS NOT NULL"))
        .groupBy("visit_id")
        .agg(
            *to_aliased_columns(
                present=PRESENT_FEATURES,
                unmatched="count(DISTINCT if(feature_no IS NULL, report_id, NULL))",
            )
        )
    )
    encoded_df = visits.join(aggregated_df, "visit_id", "left").selectExpr(
        *visits.columns,
        "coalesce(unmatched, 0) AS unmatched_reports",
        "coalesce(present, array()) AS feature_indices",
    )
    return Cases(encoded_df, "visit_id", catalog.features).presence()


def extract_reported_terms(reports: DataFrame) -> DataFrame:
    """Add the normalized ``term`` and drop reports with null or blank text."""
    return reports.withColumn("term", normalize_symptom_text()).filter(
        "trim(symptom_text) <> ''"
    )


def vocabulary(reports: DataFrame, size: int) -> DataFrame:
    """Return the top ``size`` terms by distinct visits, with ``term_index`` and ``visit_count``."""
    counts_df = (
        extract_reported_terms(reports.filter(HAS_KNOWN_VISIT))
        .groupBy("term")
        .agg(*to_aliased_columns(visit_count="count(DISTINCT visit_id)"))
    )
    return (
        counts_df.orderBy(F.desc("visit_count"), "term")
        .limit(size)
        .selectExpr(
            "term",
            "row_number() OVER (ORDER BY visit_count DESC, term) - 1 AS term_index",
            "visit_count",
        )
    )
