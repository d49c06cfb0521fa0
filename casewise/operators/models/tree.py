"""Gini decision trees, trained with MLlib and exposed as plain Python nodes."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from casewise.functions.sparse import explode_features, ml_vector
from casewise.operators.models.training_set import (
    deduplicate_with_weights,
    build_mllib_training_set,
)
from casewise.operators.preparation.trimming import PreparedCases
from casewise.recipe import DEFAULT_CONFIG, Recipe
from casewise.storage import collect_summary, create_temp_folder

# Training rows per task. Below this, task overhead outweighs the extra parallelism.
CASES_PER_TASK = 10_000

_SAVED_NODE_SCHEMA = (
    "id int, impurityStats array<double>, leftChild int, rightChild int, "
    "split struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>"
)

# MLlib samples maxBins squared rows to find split thresholds, with this as the minimum.
MIN_THRESHOLD_ROWS = 10_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Node:
    """Node ``i`` sends values up to its threshold to node ``2i``, others to ``2i + 1``."""

    node_id: int
    class_rows: tuple[int, ...]
    feature_no: int | None = None
    threshold: float | None = None

    @property
    def is_leaf(self) -> bool:
        return self.feature_no is None

    @property
    def depth(self) -> int:
        return self.node_id.bit_length() - 1

    @property
    def rows(self) -> int:
        return sum(self.class_rows)

    @property
    def impurity(self) -> float:
        return 1 - sum(count * count for count in self.class_rows) / self.rows**2

    @property
    def correct_rows(self) -> int:
        return max(self.class_rows)

    @property
    def confidence(self) -> float:
        return self.correct_rows / self.rows

    @property
    def predicted_index(self) -> int:
        return self.class_rows.index(self.correct_rows)


class FeatureImportance(NamedTuple):
    split_count: int
    share: float


class DepthSweepResult(NamedTuple):
    max_depth: int
    train_rows: int
    test_rows: int
    leaf_count: int
    train_accuracy: float
    test_accuracy: float


@dataclass(frozen=True)
class FittedTree:
    """Wraps a fitted MLlib tree for prediction and inspection."""

    spark: SparkSession
    model: DecisionTreeClassificationModel

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_index`` and ``leaf_no``, an index into :attr:`leaves`."""
        vectors = df.withColumn("features", ml_vector(self.model.numFeatures))
        return self.model.transform(vectors).selectExpr(
            *df.columns, "int(prediction) AS predicted_index", "int(leaf) AS leaf_no"
        )

    @cached_property
    def nodes(self) -> dict[int, Node]:
        """All nodes keyed by id, in pre-order."""
        # MLlib's only public access to the nodes is through the saved model.
        folder = create_temp_folder(self.spark) / "tree"
        self.model.save(folder.path)
        saved_nodes = {
            row.id: row
            for row in collect_summary((folder / "data").read(_SAVED_NODE_SCHEMA))
        }
        return {
            node.node_id: node
            for node in _traverse_nodes(saved_nodes, saved_nodes[0], node_id=1)
        }

    @cached_property
    def leaves(self) -> list[Node]:
        return [node for node in self.nodes.values() if node.is_leaf]

    def ancestor(self, node: Node, depth: int) -> Node:
        """Return the node's ancestor at ``depth``, or the node itself if it is no deeper.

        Splits are chosen greedily from the root, so a truncated tree matches one trained to that depth.
        """
        return self.nodes[node.node_id >> max(node.depth - depth, 0)]

    def conditions(self, node: Node, features: Sequence[str]) -> list[str]:
        """Return the split conditions from the root to the node, such as ``heel_chill>0.5``."""
        decision_path = []
        for depth in range(node.depth):
            parent = self.ancestor(node, depth)
            child = self.ancestor(node, depth + 1)
            comparison = ">" if child.node_id % 2 else "<="
            decision_path.append(
                f"{features[parent.feature_no]}{comparison}{parent.threshold}"
            )
        return decision_path

    def importances(self) -> list[FeatureImportance]:
        """Return each feature's split count and share of the total impurity decrease."""
        split_counts, gains = Counter(), Counter()
        for node in self.nodes.values():
            if not node.is_leaf:
                children = (
                    self.nodes[2 * node.node_id],
                    self.nodes[2 * node.node_id + 1],
                )
                child_impurity = sum(child.rows * child.impurity for child in children)
                split_counts[node.feature_no] += 1
                gains[node.feature_no] += max(
                    node.rows * node.impurity - child_impurity, 0.0
                )
        total_gain = gains.total() or 1.0
        return [
            FeatureImportance(split_counts[i], gains[i] / total_gain)
            for i in range(self.model.numFeatures)
        ]

    def try_depths(
        self, test_df: DataFrame, depths: Sequence[int]
    ) -> Iterator[DepthSweepResult]:
        """Evaluate the tree truncated to each depth, using one pass over ``test_df``."""
        leaf_class_counts = collect_summary(
            self.predict(test_df).groupBy("leaf_no", "class_index").count()
        )
        train_rows = self.nodes[1].rows
        test_rows = sum(count for *_, count in leaf_class_counts)
        for depth in depths:
            ancestors = [self.ancestor(leaf, depth) for leaf in self.leaves]
            leaves = set(ancestors)
            train_correct = sum(leaf.correct_rows for leaf in leaves)
            test_correct = sum(
                count
                for leaf_no, class_index, count in leaf_class_counts
                if ancestors[leaf_no].predicted_index == class_index
            )
            accuracies = (train_correct / train_rows, test_correct / test_rows)
            yield DepthSweepResult(
                depth, train_rows, test_rows, len(leaves), *accuracies
            )


def validate_max_bins(prepared: PreparedCases, config: Recipe) -> int:
    """Return ``config.max_bins`` after checking that each distinct feature value gets its own bin.

    MLlib would otherwise silently merge values and lose thresholds. It keeps only as many bins as a
    feature has distinct values, so a high limit costs nothing.
    """
    cardinalities = (
        prepared.train.select(explode_features())
        .distinct()
        .groupBy("feature_no")
        .count()
    )
    # Reserve one bin for 0, which the sparse arrays never store.
    if over_limit := cardinalities.filter(F.col("count") >= config.max_bins).first():
        name = prepared.features[over_limit.feature_no]
        raise ValueError(
            f"{name} needs {over_limit['count'] + 1} bins; round it or raise max_bins"
        )
    if prepared.train_rows > (
        sample_size := max(config.max_bins**2, MIN_THRESHOLD_ROWS)
    ):
        log.warning(
            "thresholds come from a sample of %d rows; rare values may be missed",
            sample_size,
        )
    return config.max_bins


def fit_tree(prepared: PreparedCases, config: Recipe = DEFAULT_CONFIG) -> FittedTree:
    """Fit a decision tree on the training rows."""
    if not prepared.train_rows:
        raise ValueError("there are no training rows")
    estimator = DecisionTreeClassifier(
        maxDepth=config.max_depth,
        maxBins=validate_max_bins(prepared, config),
        impurity="gini",
        weightCol="weight",
        leafCol="leaf",
        probabilityCol="",
        rawPredictionCol="",
        seed=0,
    )
    cases = deduplicate_with_weights(
        prepared.train, prepared.train_rows // CASES_PER_TASK + 1
    )
    training_set = build_mllib_training_set(
        cases, len(prepared.classes), len(prepared.features)
    )
    return FittedTree(cases.sparkSession, estimator.fit(training_set))


def _traverse_nodes(
    saved_nodes: dict[int, Row], row: Row, node_id: int
) -> Iterator[Node]:
    class_rows = tuple(round(weight) for weight in row.impurityStats)
    if row.leftChild < 0:
        yield Node(node_id, class_rows)
        return
    yield Node(
        node_id,
        class_rows,
        row.split.featureIndex,
        row.split.leftCategoriesOrThreshold[0],
    )
    yield from _traverse_nodes(saved_nodes, saved_nodes[row.leftChild], 2 * node_id)
    yield from _traverse_nodes(
        saved_nodes, saved_nodes[row.rightChild], 2 * node_id + 1
    )
