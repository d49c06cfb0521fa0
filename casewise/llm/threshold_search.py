"""Exact top-k search by Fagin's threshold algorithm.

Each shard of the rows keeps one sorted list per dimension. A query reads all lists in step, each
from the end that helps it most, and scores every row that it meets. No unseen row can beat the sum
of the values at the current depth, so the query stops once its kth best score exceeds that sum.

The queries of a block read together, from every end that helps any of them. So a row is fetched
once and scored for many queries in one matrix product, while each query stops at its own bound.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.llm import vectors
from casewise.llm.spreading import every_part, hashed_into, parts_for

# The bound is tested at this depth, and again each time that the depth has doubled.
FIRST_DEPTH = 8

# By Cauchy-Schwarz, vectors whose squared lengths are below this have scores that fit in 64 bits.
LARGEST_SQUARED_LENGTH = 2.0**62

# Below every such score, and exact in each type that scores are computed in.
NO_SCORE = -3 * 2**61

# A bound can be too large to be exact, so it is raised by this share of its terms.
ROUNDING_MARGIN = 2.0**-32

# Queries are searched a few at a time, so that their scores stay in the CPU cache.
SCORES_AT_ONCE = 1 << 18


class Stretch(NamedTuple):
    """The rows first met between two depths, and the values at which the lists then stand."""

    ids: np.ndarray
    matrix: np.ndarray
    from_below: np.ndarray
    from_above: np.ndarray

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query, a score that no row beyond this stretch can exceed."""
        terms = np.where(queries < 0, self.from_below, self.from_above).astype(
            np.float64
        )
        terms *= queries
        return terms.sum(axis=1) + ROUNDING_MARGIN * np.abs(terms).sum(axis=1)


class SortedLists:
    """The rows of one shard, in ascending order of each of their components."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self._ids, self._matrix = ids, matrix
        self._ascending = np.argsort(matrix.T.copy(), axis=1).astype(
            np.min_scalar_type(len(ids))
        )
        self.rows_fetched = self.rows_scored = 0

    def top(
        self, query: np.ndarray, own_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the ``k`` best rows other than those of ``own_id``."""
        return next(self.top_of_each(query[None], np.array([own_id]), k))

    def top_of_each(
        self, queries: np.ndarray, own_ids: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """As :meth:`top` for each of many queries, which share one reading of the lists."""
        stretches = list(
            self._read((queries < 0).any(axis=0), (queries > 0).any(axis=0))
        )
        step = parts_for(SCORES_AT_ONCE, max(self._matrix.shape))
        for start in range(0, len(queries), step):
            some = slice(start, start + step)
            yield from self._search(stretches, queries[some], own_ids[some], k)

    def _read(self, rising: np.ndarray, falling: np.ndarray) -> Iterator[Stretch]:
        """Read the ``rising`` lists from below and the ``falling`` ones from above, in step."""
        size = len(self._ids)
        ascending = self._ascending
        descending = self._ascending[:, ::-1]
        dimensions = np.arange(len(ascending))
        unseen, depth = np.ones(size, bool), 0
        while unseen.any():
            read = depth
            depth = min(size, max(FIRST_DEPTH, 2 * depth))
            was_unseen = unseen.copy()
            unseen[ascending[rising, read:depth]] = False
            unseen[descending[falling, read:depth]] = False
            # Scoring the last few rows is cheaper than reading on until the lists reach them.
            if np.count_nonzero(unseen) < 2 * depth:
                unseen[:] = False
            new = np.flatnonzero(was_unseen & ~unseen)
            self.rows_fetched += len(new)
            yield Stretch(
                self._ids[new],
                self._matrix.take(new, axis=0),
                self._matrix[ascending[:, depth - 1], dimensions],
                self._matrix[descending[:, depth - 1], dimensions],
            )

    def _search(
        self, stretches: list[Stretch], queries: np.ndarray, own_ids: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Score stretch after stretch for those queries that their bound has not yet stopped."""
        size = len(self._ids)
        number_type = self._matrix.dtype
        scores = np.empty((len(queries), size), number_type)
        # Each query's k best scores so far, with the least of them first.
        best = np.full((len(queries), min(k, size + 1)), NO_SCORE, number_type)
        running = np.flatnonzero(queries.any(axis=1))
        ends = np.zeros(len(queries), int)
        met, end = [self._ids[:0]], 0
        for stretch in stretches:
            met.append(stretch.ids)
            new = len(stretch.ids)
            new_scores = queries[running] @ stretch.matrix.T
            new_scores[own_ids[running, None] == stretch.ids] = NO_SCORE
            self.rows_scored += new_scores.size
            scores[running, end : end + new] = new_scores
            ends[running] = end = end + new
            best[running] = np.partition(np.hstack([best[running], new_scores]), new)[
                :, new:
            ]
            # An unseen row that only equals the kth score could still win by its id.
            running = running[best[running, 0] <= stretch.bounds(queries[running])]
            if not len(running):
                break

        ids = np.concatenate(met)
        for of_query, end, kth_best, own_id in zip(
            scores, ends, best[:, 0], own_ids, strict=True
        ):
            if end:
                kept = np.flatnonzero(of_query[:end] >= kth_best)
                kept = kept[ids[kept] != own_id]
                yield vectors.best_of(ids[kept], of_query[kept].astype(np.int64), k)
            else:
                # A zero query reads no list, and all rows tie.
                others = self._ids[self._ids != own_id]
                yield vectors.best_of(others, np.zeros(len(others), np.int64), k)


def exact_top_k(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float = 64,
    shard_components: int = vectors.SHARD_COMPONENTS,
    block_queries: int = vectors.BLOCK_QUERIES,
) -> DataFrame:
    """Each query's ``k`` highest scores: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Every component x counts as floor(``scale`` * x), and a score is the inner product of those
    whole numbers. Ties go to the smaller id, and a query never finds its own id. Rows with a null
    id, a null vector or a null or non-finite component take no part; zero vectors do. Shorter
    vectors are padded with zeros. A repeated row is found once per repeat, and a repeated query is
    asked once. Vectors so long that a score could leave 64 bits raise an error.
    """
    rows = vectors.finite_vectors(rows, keep_floats=True)
    row_count, width = vectors.count_and_width(rows)
    queries = vectors.one_query_per_id(
        vectors.finite_vectors(queries, keep_floats=True), width
    )
    shards = parts_for(row_count * width, shard_components)
    blocks = F.lit(parts_for(queries.count(), block_queries))

    def whole_numbers(table: pa.Table) -> np.ndarray:
        matrix = vectors.as_matrix(table["embedding"], width).astype(
            np.float64, copy=False
        )
        matrix *= scale
        return np.floor(matrix, out=matrix)

    def search(
        block: pa.Table, shard: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        asked, matrix = _in_exact_arithmetic(whole_numbers(block), whole_numbers(shard))
        lists = SortedLists(shard["vec_id"].to_numpy(), matrix)
        return lists.top_of_each(asked, block["vec_id"].to_numpy(), k)

    return vectors.search_tiles(
        queries.withColumns({"shard": every_part(shards), "blocks": blocks}),
        rows.withColumns(
            {"shard": hashed_into(shards, "vec_id", "embedding"), "blocks": blocks}
        ),
        search,
        k,
        "bigint",
    )


def _in_exact_arithmetic(*matrices: np.ndarray) -> list[np.ndarray]:
    """Whole-number matrices in the fastest type in which their inner products are still exact."""
    squared_length = max(
        np.einsum("ij,ij->i", matrix, matrix).max() for matrix in matrices
    )
    limits = {
        np.float32: 2.0**24,
        np.float64: 2.0**53,
        np.int64: LARGEST_SQUARED_LENGTH,
    }
    for number_type, limit in limits.items():
        if squared_length < limit:
            return [matrix.astype(number_type) for matrix in matrices]
    raise OverflowError("scores may not fit in 64 bits; choose a smaller scale")
