"""Detection of redundant feature columns: constants and exact duplicates."""

from typing import NamedTuple

from pyspark.sql import functions as F

from casewise.functions.expressions import quoted
from casewise.functions.sparse import CASE_MARKER, explode_features_with_marker
from casewise.operators.preparation.cases import Cases
from casewise.storage import collect_summary


class ColumnRedundancy(NamedTuple):
    name: str
    sample_variance: float
    verdict: str
    copy_of: str | None = None


class _ColumnSummary(NamedTuple):
    """Statistics of a column's non-zero values. The defaults describe an all-zero column."""

    cells: int = 0
    low_bits: int = 0
    high_bits: int = 0
    is_one_value: bool = True
    mean: float = 0.0
    variance: float = 0.0


def find_redundant_columns(cases: Cases) -> list[ColumnRedundancy]:
    """Classify each column as 'constant', 'copy' (a duplicate of an earlier column) or 'keep'.

    To avoid pairwise comparisons, each column gets a 128-bit fingerprint of its values hashed with
    the unique case key. A difference in a single case changes the fingerprint.
    """
    summaries = _summarise_columns(cases)
    if not summaries:
        return []

    row_count = summaries[CASE_MARKER].cells
    name_by_fingerprint: dict[tuple[int, int, int], str] = {}
    results = []
    for feature_no, name in enumerate(cases.features):
        nnz, low_bits, high_bits, is_one_value, mean, nonzero_var = summaries.get(
            feature_no, _ColumnSummary()
        )
        if is_one_value and nnz in (0, row_count):
            results.append(ColumnRedundancy(name, 0.0, "constant"))
            continue
        variance = (
            nnz
            * (nonzero_var + mean * mean * (row_count - nnz) / row_count)
            / (row_count - 1)
        )
        original = name_by_fingerprint.setdefault((nnz, low_bits, high_bits), name)
        if original == name:
            results.append(ColumnRedundancy(name, variance, "keep"))
        else:
            results.append(ColumnRedundancy(name, variance, "copy", original))
    return results


def _summarise_columns(cases: Cases) -> dict[int, _ColumnSummary]:
    key = F.col(quoted(cases.key))
    value = F.col("feature_value")
    per_feature_df = (
        cases.rows.select(key, explode_features_with_marker())
        .groupBy("feature_no")
        .agg(
            F.count("*"),
            F.bit_xor(F.xxhash64(key, value)),
            F.bit_xor(F.xxhash64(value, key)),
            F.min(value) == F.max(value),
            F.avg(value),
            F.var_pop(value),
        )
    )
    return {
        index: _ColumnSummary(*stats)
        for index, *stats in collect_summary(per_feature_df)
    }
