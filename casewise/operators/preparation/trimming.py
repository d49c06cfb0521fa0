"""Filter cases to the top diseases by number of clean cases.

Validating a case requires hundreds of fields, while reading its disease requires only one. Raw rows
are therefore counted by disease first, and only the most frequent candidates are cleaned. Cleaning
never increases a count, so the result is exact if the selected diseases still outnumber every
non-candidate. Otherwise, all diseases are cleaned as a fallback.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from casewise.operators.joins import lookup_join
from casewise.operators.preparation.cases import Cases, CaseSource
from casewise.operators.preparation.classes import (
    count_by_class,
    get_top_classes,
    build_class_index,
    filter_to_classes,
)
from casewise.operators.preparation.splitting import IS_TEST, IS_TRAIN, split_rows
from casewise.recipe import DEFAULT_CONFIG, Recipe
from casewise.storage import materialize

# Beyond the top N, the candidate set includes up to this many diseases whose raw count is at least
# this fraction of the Nth disease's. Both settings affect performance only.
MAX_EXTRA_CANDIDATES = 1000
CANDIDATE_COUNT_RATIO = 0.8


@dataclass(frozen=True)
class CandidateSet:
    """The ``clean`` cases of the candidate diseases and the highest non-candidate raw count."""

    clean: Cases
    best_rival: int = 0

    def confirms(self, top_classes: Sequence[Row], limit: int) -> bool:
        """Return whether the top ``limit`` candidates are guaranteed to rank highest overall."""
        cutoff_count = top_classes[-1].case_count if len(top_classes) == limit else 0
        return self.best_rival == 0 or cutoff_count > self.best_rival


def iter_candidate_sets(source: CaseSource, limit: int) -> Iterator[CandidateSet]:
    """Yield growing candidate sets for the top ``limit`` diseases, ending with all diseases."""
    raw_counts = get_top_classes(
        count_by_class(source.raw), limit + MAX_EXTRA_CANDIDATES + 1
    )
    for rank in range(limit, len(raw_counts)):
        if (
            raw_counts[rank].case_count
            < CANDIDATE_COUNT_RATIO * raw_counts[limit - 1].case_count
        ):
            candidate_source = source.of_diseases(
                [row.disease for row in raw_counts[:rank]]
            )
            yield CandidateSet(
                candidate_source.cases().clean(), best_rival=raw_counts[rank].case_count
            )
            break
    yield CandidateSet(source.cases().clean())


@dataclass(frozen=True)
class SelectedClass:
    disease: str
    train_rows: int
    test_rows: int

    @property
    def rows(self) -> int:
        return self.train_rows + self.test_rows


@dataclass(frozen=True)
class IndexedCases(Cases):
    """Cases with ``class_index``, ``split_bucket`` and ``split_name``, plus their row counts."""

    class_train_rows: Sequence[int]
    test_rows: int

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(IS_TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(IS_TEST)

    @property
    def train_rows(self) -> int:
        return sum(self.class_train_rows)

    @property
    def has_both_sides(self) -> bool:
        return self.train_rows > 0 and self.test_rows > 0


@dataclass(frozen=True)
class PreparedCases(IndexedCases):
    """Cases filtered to a few selected classes, whose names are held on the driver."""

    classes: tuple[SelectedClass, ...]

    @property
    def diseases(self) -> list[str]:
        return [c.disease for c in self.classes]


def prepare_cases(source: CaseSource, config: Recipe = DEFAULT_CONFIG) -> PreparedCases:
    """Clean and split cases, keep the most frequent diseases and assign class indices.

    Classes are counted after cleaning and indexed after filtering, so the indices are contiguous.
    All later passes read the sparse cases from a materialized table.
    """
    for candidates in iter_candidate_sets(source, config.class_limit):
        key_column = candidates.clean.key
        df = candidates.clean.rows.select(
            key_column, "disease", "feature_indices", "feature_values"
        )
        df = materialize(split_rows(df, key_column, config))
        counts_df = count_by_class(df, train_rows=f"count_if({IS_TRAIN})")
        top_classes = get_top_classes(counts_df, config.class_limit)
        if candidates.confirms(top_classes, config.class_limit):
            break
    classes = tuple(
        SelectedClass(row.disease, row.train_rows, row.case_count - row.train_rows)
        for row in top_classes
    )
    filtered_df = filter_to_classes(df, [c.disease for c in classes])
    train_counts = [c.train_rows for c in classes]
    test_count = sum(c.test_rows for c in classes)
    return PreparedCases(
        filtered_df, key_column, source.features, train_counts, test_count, classes
    )


def prepare_untrimmed(
    source: CaseSource, config: Recipe = DEFAULT_CONFIG
) -> IndexedCases:
    """Clean and split cases, and index every disease that has training rows; the others get -1.

    Indices are joined once and materialized with the cases. Disease names are never collected to
    the driver.
    """
    cases = source.cases().clean().split(config).materialized()
    class_index_df = materialize(
        build_class_index(count_by_class(cases.rows.filter(IS_TRAIN)))
    )
    joined_df = lookup_join(
        cases.rows,
        class_index_df.select("disease", "class_index"),
        "disease",
        cases.key,
    )
    indexed_df = materialize(joined_df.fillna({"class_index": -1}))
    counts = (
        class_index_df.select("class_index", "case_count")
        .toArrow()
        .sort_by("class_index")
    )
    train_counts = counts["case_count"].to_pylist()
    test_count = indexed_df.filter(IS_TEST).count()
    return IndexedCases(indexed_df, cases.key, cases.features, train_counts, test_count)
