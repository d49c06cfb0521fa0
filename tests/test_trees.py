import numpy as np
import pytest

from casewise.operators.models import training_set
from casewise.operators.models.tree import fit_tree
from casewise.operators.preparation.cases import CaseSource
from casewise.operators.preparation.trimming import prepare_cases
from casewise.plans import trees
from casewise.recipe import Recipe
from tests import made_up
from tests.brute_force import best_gini_gain, load_dense_records, gini, gini_gain


def compute_node_masks(nodes, cases):
    """Map each node ID to a boolean mask of the cases that reach it."""
    masks = {1: np.ones(len(cases.y), bool)}
    for node in sorted(nodes):
        if node.symptom_column is not None:
            left = (
                cases.x[:, cases.features.index(node.symptom_column)] <= node.threshold
            )
            masks[2 * node.node_id] = masks[node.node_id] & left
            masks[2 * node.node_id + 1] = masks[node.node_id] & ~left
    return masks


def greedy_tree_leaf_classes(x, y, depth):
    """Return the classes predicted by the leaves of a greedy tree of the given depth."""
    splits = [column <= value for column in x.T for value in np.unique(column)[:-1]]
    best_split = max(splits, key=lambda split: gini_gain(y, split), default=None)
    if not depth or best_split is None or gini_gain(y, best_split) < 1e-12:
        return {np.bincount(y).argmax()}
    return set().union(
        *(
            greedy_tree_leaf_classes(x[mask], y[mask], depth - 1)
            for mask in (best_split, ~best_split)
        )
    )


def make_threshold_cases(spark, num_rows: int, level_expr: str, ill_from: int):
    """Build training cases with one feature, the SQL ``level_expr``, labeled ill if >= ``ill_from``."""
    disease_expr = f"if({level_expr} < {ill_from}, 'well', 'ill') AS disease"
    df = spark.range(num_rows).selectExpr("id", disease_expr, f"{level_expr} AS level")
    return prepare_cases(
        CaseSource.from_wide(df, "id", ["level"]), Recipe(train_percent=100)
    )


@pytest.fixture(scope="module")
def odd_nodes(spark, odd):
    return trees.decision_tree_nodes(spark, odd).collect()


@pytest.mark.parametrize("tables", ["sample", "odd"], indirect=True)
def test_node_stats_and_split_gains_match_brute_force(spark, tables):
    nodes = trees.decision_tree_nodes(spark, tables).collect()
    train = load_dense_records(tables).side(train=True)
    masks = compute_node_masks(nodes, train)

    assert sorted(masks) == sorted(node.node_id for node in nodes)
    assert 32 <= max(masks) < 64
    for node in nodes:
        mask = masks[node.node_id]
        y = train.y[mask]
        assert node.train_rows == len(y) > 0
        assert node.impurity == pytest.approx(gini(y))
        assert node.predicted_index == np.bincount(y).argmax()
        if node.symptom_column is not None:
            gain = gini_gain(y, masks[2 * node.node_id][mask])
            assert gain == pytest.approx(best_gini_gain(train.x[mask], y))
        else:
            # A leaf above max depth is valid only if its pruned subtree predicts a single class.
            remaining_depth = 6 - node.node_id.bit_length()
            assert greedy_tree_leaf_classes(train.x[mask], y, remaining_depth) == {
                node.predicted_index
            }


def test_finds_exact_threshold_for_high_cardinality_feature(spark):
    nodes = fit_tree(make_threshold_cases(spark, 30_000, "id", ill_from=20_004)).nodes

    assert nodes[1].threshold == 20_003.5
    assert [node.impurity for node in nodes.values() if node.is_leaf] == [0, 0]


def test_raises_when_feature_cardinality_exceeds_max_bins(spark):
    cases = make_threshold_cases(spark, 100, "id % 9", ill_from=4)

    assert fit_tree(cases, Recipe(max_bins=9)).nodes[1].threshold == 3.5
    with pytest.raises(ValueError, match="level needs 9 bins"):
        fit_tree(cases, Recipe(max_bins=8))


def test_threshold_sampling_is_logged_and_finds_common_values(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(training_set, "MAX_WEIGHT", 1)
    cases = make_threshold_cases(spark, 50_000, "id % 9", ill_from=1)

    nodes = fit_tree(cases, Recipe(max_bins=16)).nodes

    assert "sample of 10000 rows" in caplog.text
    assert nodes[1].threshold == 0.5 and nodes[1].rows == 50_000


def test_predictions_match_decision_paths(spark, odd):
    predictions = sorted(trees.decision_tree_predictions(spark, odd).collect())
    train = load_dense_records(odd).side(train=True)
    test = load_dense_records(odd).side(train=False)

    def evaluate_conditions(conditions, cases):
        mask = np.ones(len(cases.y), bool)
        for condition in conditions:
            name, threshold = condition.replace("<=", ">").split(">")
            above = cases.x[:, cases.features.index(name)] > float(threshold)
            mask &= above == (">" in condition)
        return mask

    assert [(row.case_id, row.class_index) for row in predictions] == list(
        zip(test.keys, test.y)
    )
    for i, row in enumerate(predictions):
        class_counts = np.bincount(train.y[evaluate_conditions(row.conditions, train)])
        assert len(row.conditions) <= 5 and evaluate_conditions(row.conditions, test)[i]
        assert row.predicted_index == class_counts.argmax()
        assert row.confidence == pytest.approx(class_counts.max() / class_counts.sum())


def test_importances_equal_normalized_impurity_decrease(spark, odd, odd_nodes):
    weighted_gini = {
        node.node_id: node.train_rows * node.impurity for node in odd_nodes
    }
    gains = {
        node: weighted_gini[node.node_id]
        - weighted_gini[2 * node.node_id]
        - weighted_gini[2 * node.node_id + 1]
        for node in odd_nodes
        if node.symptom_column
    }

    rows = trees.decision_tree_importances(spark, odd).collect()

    assert [row.symptom_column for row in rows] == load_dense_records(odd).features
    for row in rows:
        feature_gains = [
            gain
            for node, gain in gains.items()
            if node.symptom_column == row.symptom_column
        ]
        assert row.split_count == len(feature_gains)
        assert row.importance == pytest.approx(sum(feature_gains) / sum(gains.values()))


def test_depth_sweep_spans_default_tree_to_max_train_accuracy(spark, odd, odd_nodes):
    sweep = trees.tree_depth_sweep(spark, odd).collect()
    train = load_dense_records(odd).side(train=True)
    test = load_dense_records(odd).side(train=False)

    def score_default_tree(cases):
        masks = compute_node_masks(odd_nodes, cases)
        leaves = [node for node in odd_nodes if node.symptom_column is None]
        correct = sum(
            (cases.y[masks[leaf.node_id]] == leaf.predicted_index).sum()
            for leaf in leaves
        )
        return correct / len(cases.y)

    _, pattern_ids = np.unique(train.x, axis=0, return_inverse=True)
    max_correct = sum(
        np.bincount(train.y[pattern_ids == i]).max() for i in set(pattern_ids)
    )
    assert [row.max_depth for row in sweep] == [5, 10, 15, 20]
    assert {(row.train_rows, row.test_rows) for row in sweep} == {
        (len(train.y), len(test.y))
    }
    assert sweep[0].leaf_count <= 32
    assert sweep[0].train_accuracy == pytest.approx(score_default_tree(train))
    assert sweep[0].test_accuracy == pytest.approx(score_default_tree(test))
    assert sweep[-1].train_accuracy == pytest.approx(max_correct / len(train.y))


def test_splitting_rows_above_max_weight_does_not_change_tree(
    spark, odd, odd_nodes, monkeypatch
):
    monkeypatch.setattr(training_set, "MAX_WEIGHT", 2)
    assert trees.decision_tree_nodes(spark, odd).collect() == odd_nodes


@pytest.mark.parametrize("diseases", [["only"], ["a", "a", "b"]])
def test_identical_feature_vectors_produce_single_leaf(spark, tmp_path, diseases):
    rows = [
        [key, name] + [1] * 16 for key, name in zip(made_up.keys(train=True), diseases)
    ]
    tables = made_up.write_tables(tmp_path, {"case_records": rows})

    (leaf,) = trees.decision_tree_nodes(spark, tables).collect()

    assert leaf[:4] == (1, None, None, len(diseases)) and leaf.predicted_index == 0


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (trees.decision_tree_nodes, "empty"),
        (trees.decision_tree_importances, "untrained"),
        (trees.decision_tree_predictions, "untrained"),
        (trees.tree_depth_sweep, "untested"),
    ],
    indirect=["tables"],
)
def test_returns_no_rows_when_required_split_is_empty(spark, job, tables):
    assert job(spark, tables).collect() == []
