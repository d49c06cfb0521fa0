"""Top-k class prediction for linear models with any number of classes.

The model is a table with one row per class: ``disease``, ``intercept`` and ``weights``. A small
model is sent to every task, which avoids shuffling the cases. A larger one is applied as a block
matrix product: each task scores one shard of cases against one block of classes and emits only the
top-k candidates and its partial normalising sum. Both strategies use the same tie-breaking rule.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewise.functions.batches import lists_to_matrix, slice_batch
from casewise.operators.joins import explode_salts, hash_salt
from casewise.operators.models.linear import TIE_TOLERANCE, LinearModel, best_class
from casewise.operators.preparation.cases import Cases

# Per-task limits: the maximum weights (64 MB) and approximate maximum cases held at a time.
BLOCK_WEIGHTS = 8_000_000
SHARD_CASES = 500_000


def predict_top_classes(
    cases: Cases,
    classes: DataFrame,
    tie_order: str,
    places: int = 1,
    keep: Sequence[str] = (),
    decimals: int | None = None,
    block_weights: int = BLOCK_WEIGHTS,
) -> DataFrame:
    """Return ``predicted_disease`` and its ``probability`` per case and rank (``place_no``).

    Probabilities are normalised over all classes. The case key and ``keep`` columns are passed
    through. Classes within ``TIE_TOLERANCE`` of the best remaining log score are tied. Ties are
    broken by the lowest value in the model's ``tie_order`` column, which is returned as
    ``tie_order``. If ``decimals`` is set, log scores are rounded before comparison.
    """
    classes = classes.selectExpr(
        f"{tie_order} AS tie_order", "disease", "intercept", "weights"
    )
    rows = cases.rows.select(cases.key, *keep, "feature_indices", "feature_values")
    ranker = _Ranker((cases.key, *keep), places, decimals)
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*rows.dtypes[:-2], classes.dtypes[0]]
    )
    schema += ", predicted_disease string, score double, log_total double"

    blocks = math.ceil(classes.count() * max(len(cases.features), 1) / block_weights)
    if blocks <= 1:
        model = classes.toArrow()
        ranked = rows.mapInArrow(partial(ranker.rank, model), f"{schema}, place_no int")
    else:
        ranked = _rank_in_blocks(rows, classes, ranker, schema, blocks)
    return ranked.selectExpr(
        *ranker.carried,
        "place_no",
        "tie_order",
        "predicted_disease",
        "exp(score - log_total) AS probability",
    )


@dataclass(frozen=True)
class _ClassScores:
    """Scores for a batch of cases, with classes sorted by ``tie_order``.

    ``compared`` holds the optionally rounded scores used for ranking.
    """

    cases: pa.RecordBatch
    labels: pa.StructArray
    scores: np.ndarray
    compared: np.ndarray

    def log_totals(self) -> np.ndarray:
        max_scores = self.scores.max(axis=1)
        return max_scores + np.log(
            np.exp(self.scores - max_scores[:, None]).sum(axis=1)
        )

    def pairs(
        self, rows: np.ndarray, classes: np.ndarray, **extra_cols: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                **{
                    name: self.cases[name].take(rows)
                    for name in self.cases.column_names
                },
                "tie_order": self.labels.field("tie_order").take(classes),
                "predicted_disease": self.labels.field("disease").take(classes),
                "score": self.scores[rows, classes],
                **extra_cols,
            }
        )


@dataclass(frozen=True)
class _Ranker:
    """Scores and ranks classes for the cases within a single task."""

    carried: tuple[str, ...]
    places: int
    decimals: int | None

    def rank(
        self, classes: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each case's top-ranked classes, given the full class table."""
        for scored in self._score(classes, batches):
            remaining = scored.compared.copy()
            log_totals = scored.log_totals()
            row_indices = np.arange(len(remaining))
            for rank in range(1, min(self.places, classes.num_rows) + 1):
                best_indices = best_class(remaining)
                remaining[row_indices, best_indices] = -np.inf
                ranks = np.full(len(best_indices), rank, np.int32)
                yield scored.pairs(
                    row_indices, best_indices, log_total=log_totals, place_no=ranks
                )

    def shortlist(
        self, block: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the block's candidates for the global top k, independently of other blocks.

        A class is pruned if ``places`` others outscore it by more than the tolerance, or if that
        many score at least as high and precede it in tie order. For each case, only the
        top-scoring class carries the block's ``log_total``.
        """
        kth = -min(self.places, block.num_rows)
        for scored in self._score(block, batches):
            scores = scored.compared
            log_totals = scored.log_totals()
            cutoff = np.partition(scores, kth, axis=1)[:, [kth]] - TIE_TOLERANCE
            remaining = np.where(scores >= cutoff, scores, -np.inf)
            for _ in range(-kth):
                prefix_max = np.roll(
                    np.maximum.accumulate(remaining, axis=1), 1, axis=1
                )
                prefix_max[:, 0] = -np.inf
                rows, classes = np.nonzero(remaining > prefix_max)
                remaining[rows, classes] = -np.inf
                is_best = classes == scores.argmax(axis=1)[rows]
                log_total = np.where(is_best, log_totals[rows], -np.inf)
                yield scored.pairs(
                    rows, classes, log_total=log_total, compared=scores[rows, classes]
                )

    def _score(
        self, classes: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[_ClassScores]:
        if not classes.num_rows:
            return
        classes = classes.sort_by("tie_order")
        labels = (
            classes.select(["tie_order", "disease"]).to_struct_array().combine_chunks()
        )
        weights = np.ascontiguousarray(lists_to_matrix(classes["weights"]).T)
        model = LinearModel(classes["intercept"].to_numpy(), weights)
        for batch in batches:
            for chunk in slice_batch(batch, len(labels)):
                scores = model.scores(chunk)
                ranking_scores = (
                    scores if self.decimals is None else scores.round(self.decimals)
                )
                yield _ClassScores(
                    chunk.select(self.carried), labels, scores, ranking_scores
                )


def _rank_in_blocks(
    rows: DataFrame, classes: DataFrame, ranker: _Ranker, schema: str, blocks: int
) -> DataFrame:
    """Score each (case shard, class block) pair as a separate cogroup and merge the results."""
    key = ranker.carried[0]
    shard_count = max(1, math.ceil(rows.count() / SHARD_CASES))
    case_tiles = rows.withColumn("shard", hash_salt(shard_count, key)).withColumn(
        "block", explode_salts(blocks)
    )
    class_tiles = classes.withColumn("shard", explode_salts(shard_count))
    class_tiles = class_tiles.withColumn("block", hash_salt(blocks, "disease"))

    def rank_tile(cases: pa.Table, block: pa.Table) -> pa.Table:
        candidate_batches = list(ranker.shortlist(block, cases.to_batches()))
        return (
            pa.Table.from_batches(candidate_batches)
            if candidate_batches
            else pa.table({})
        )

    candidates = (
        case_tiles.groupBy("shard", "block")
        .cogroup(class_tiles.groupBy("shard", "block"))
        .applyInArrow(rank_tile, f"{schema}, compared double")
    )
    return _merge_blocks(candidates, ranker)


def _merge_blocks(candidates: DataFrame, ranker: _Ranker) -> DataFrame:
    """Rank the candidates from all blocks and combine the partial normalising sums."""
    case_window = Window.partitionBy(ranker.carried[0])
    block_total = F.exp(F.col("log_total") - F.col("highest"))
    ranked = (
        candidates.withColumn("highest", F.max("log_total").over(case_window))
        .withColumn(
            "log_total", F.col("highest") + F.ln(F.sum(block_total).over(case_window))
        )
        .withColumn("place_no", F.lit(None).cast("int"))
    )
    remaining = F.when(F.isnull("place_no"), F.col("compared"))
    tiebreaker = F.when(
        remaining >= F.max(remaining).over(case_window) - TIE_TOLERANCE,
        F.col("tie_order"),
    )
    is_best = F.col("tied") == F.min("tied").over(case_window)
    for rank in range(1, ranker.places + 1):
        assigned_rank = F.when(is_best, rank).otherwise(F.col("place_no"))
        ranked = ranked.withColumn("tied", tiebreaker).withColumn(
            "place_no", assigned_rank
        )
    return ranked.filter("place_no IS NOT NULL")
