"""Running totals and ranks over groups of any size.

A window function sorts an entire group in one task. To avoid that, rows are first range-partitioned
by sort key into roughly equal ranges. The ranges are summed in parallel, and only their totals,
which are bounded in number, are combined in one place.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.functions.expressions import constant_array, to_aliased_columns
from casewise.storage import collect_summary, materialize

# Sorting this many rows in one task is faster than splitting them into smaller ranges.
MIN_RANGE_ROWS = 60_000

# Ranges are hashed to shuffle partitions; using several per partition reduces skew.
RANGES_PER_PARTITION = 4

# Together these bound the size of the key sample collected to the driver.
MAX_RANGES = 16_384
SAMPLES_PER_RANGE = 16


def with_range_ids(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a ``range_no`` that is non-decreasing in ``order``, a list of ascending SQL expressions.

    The boundaries are sampled and then embedded in the plan as literals. They affect only load
    balancing, never the result, and range assignment is deterministic across task retries.
    """
    rows = materialize(rows)
    sort_key = F.struct(
        *(F.expr(expr).alias(f"part_{idx}") for idx, expr in enumerate(order))
    )
    keys = rows.select(sort_key.alias("sort_key"))
    boundary_values = _sample_range_boundaries(keys)
    boundaries = constant_array(boundary_values, keys.dtypes[0][1])

    def advance_search(pos: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, pos + step - 1) < sort_key, pos + step
        ).otherwise(pos)

    # Binary search for the number of boundaries below the sort key.
    steps = [1 << bit for bit in reversed(range(len(boundary_values).bit_length()))]
    return rows.withColumn(
        "range_no", F.aggregate(constant_array(steps, "int"), F.lit(0), advance_search)
    )


def _sample_range_boundaries(keys: DataFrame) -> list[dict]:
    """Sample ascending ``sort_key`` structs that split the rows into roughly equal ranges."""
    row_count = keys.count()
    num_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(
        row_count // MIN_RANGE_ROWS, RANGES_PER_PARTITION * num_partitions, MAX_RANGES
    )
    if num_ranges <= 1:
        return []
    sample_df = keys.sample(
        min(1.0, SAMPLES_PER_RANGE * num_ranges / row_count), seed=0
    )
    (sorted_keys,) = sample_df.select(F.sort_array(F.collect_list("sort_key"))).first()
    boundaries = sorted_keys[SAMPLES_PER_RANGE - 1 :: SAMPLES_PER_RANGE]
    return [key.asDict(recursive=True) for key in boundaries]


def running_sum_sql(amount: str, by: Sequence[str], order: Sequence[str]) -> str:
    """Build window SQL for the inclusive running sum of ``amount``, for groups of bounded size."""
    return (
        f"sum({amount}) OVER ({_partition_by_clause(by)} ORDER BY {', '.join(order)}"
        " ROWS UNBOUNDED PRECEDING)"
    )


def with_running_totals(
    rows: DataFrame,
    order: Sequence[str],
    amounts: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_NAME`` (current row included) and ``total_NAME`` for each integer amount.

    ``amounts`` maps names to SQL expressions. ``order`` lists ascending SQL sort keys, which must
    uniquely identify each row within a group. The grouping columns in ``by`` must not be null.
    """
    ranged_df = with_range_ids(rows, [*by, *order])
    range_key = [*by, "range_no"]
    range_sums = ranged_df.groupBy(*range_key).agg(
        *(F.sum(F.expr(amount)).alias(name) for name, amount in amounts.items())
    )
    # Compute the window sums in a single projection so that they share one sort.
    window_exprs = {
        f"within_{name}": running_sum_sql(expr, range_key, order)
        for name, expr in amounts.items()
    }
    ranged_df = ranged_df.select("*", *to_aliased_columns(**window_exprs))
    if by:
        ranged_df = ranged_df.join(
            _compute_group_offsets(range_sums, by, amounts), range_key
        )
    else:
        ranged_df = ranged_df.withColumns(_compute_global_offsets(range_sums, amounts))
    return ranged_df.selectExpr(
        *rows.columns,
        *(f"before_{name} + within_{name} AS running_{name}" for name in amounts),
        *(f"total_{name}" for name in amounts),
    )


def _compute_group_offsets(
    range_sums: DataFrame, by: Sequence[str], names: Iterable[str]
) -> DataFrame:
    """Per group and range, compute ``before_NAME`` (sum of preceding ranges) and ``total_NAME``."""
    offsets = []
    for name in names:
        offsets.append(
            f"{running_sum_sql(name, by, ['range_no'])} - {name} AS before_{name}"
        )
        offsets.append(f"sum({name}) OVER ({_partition_by_clause(by)}) AS total_{name}")
    return range_sums.selectExpr(*by, "range_no", *offsets)


def _compute_global_offsets(
    range_sums: DataFrame, names: Iterable[str]
) -> dict[str, Column]:
    """Compute ``before_NAME`` and ``total_NAME`` for ungrouped data.

    There is only one sum per range, few enough to collect and embed as literals.
    """
    by_range = {row.range_no: row for row in collect_summary(range_sums)}
    offsets = {}
    for name in names:
        sums = (
            by_range[idx][name] if idx in by_range else 0
            for idx in range(max(by_range, default=0) + 1)
        )
        *prefix_sums, total = accumulate(sums, initial=0)
        offsets[f"before_{name}"] = F.get(
            constant_array(prefix_sums, "bigint"), "range_no"
        )
        offsets[f"total_{name}"] = F.lit(total).cast("bigint")
    return offsets


def _partition_by_clause(columns: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(columns)}" if columns else ""
