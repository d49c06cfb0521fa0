"""A quality classifier built from a small set of interpretable rules over text statistics.

Implements RuleFit from Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008). Every
path from the root of a shallow tree is a candidate rule. A lasso selects a sparse subset of the
rules, which is compiled into a single column expression.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.llm.corpus import sample_training_labels
from casewise.llm.spreading import num_parts_for
from casewise.llm.text_statistics import STATISTICS, compute_text_statistics
from casewise.storage import Folder, create_local_dataframe, materialize

EXAMPLES_PER_TASK = 10_000
THRESHOLDS_PER_STATISTIC = 128
LASSO_ITERATIONS = 50

_MODEL_SCHEMA = (
    "intercept double, weights array<double>, "
    "rules array<array<struct<statistic: string, comparison: string, threshold: double>>>"
)


class Condition(NamedTuple):
    statistic: str
    comparison: str
    threshold: float


Rule = tuple[Condition, ...]


def rule_sql(rule: Rule) -> str:
    """Return a SQL predicate that combines the rule's conditions with AND."""
    return " AND ".join(
        f"{name} {comparison} {threshold!r}D" for name, comparison, threshold in rule
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as an intercept plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def log_odds_sql(self) -> str:
        """Render the model as a Spark SQL expression over the statistics, one rule per line."""
        terms = (
            f"if({rule_sql(rule)}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        )
        return _balanced_sum([f"{self.intercept!r}D", *terms])

    def score(self) -> Column:
        return 1 / (1 + F.exp(-F.expr(self.log_odds_sql())))

    def save(self, folder: Folder) -> None:
        row = self.intercept, list(self.weights.values()), list(self.weights)
        folder.write(create_local_dataframe(folder.spark, [row], _MODEL_SCHEMA))

    @classmethod
    def load(cls, folder: Folder) -> "RuleEnsemble":
        intercept, weights, stored_rules = folder.read(_MODEL_SCHEMA).first()
        rules = (tuple(map(Condition._make, rule)) for rule in stored_rules)
        return cls(intercept, dict(zip(rules, weights, strict=True)))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 50_000,
    trees: int = 24,
    max_conditions: int = 4,
    penalty: float = 5e-4,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit the model on at most ``max_labelled`` rows of ``doc_id`` and ``label`` (1 means good).

    A higher lasso ``penalty`` selects fewer rules. If either class has no examples, the model has
    no rules and predicts the smoothed positive rate for every text, or 0.5 with no examples at all.
    """
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sample_training_labels(labels, max_labelled)), "doc_id"
    )
    examples = materialize(compute_text_statistics(labelled_docs, "doc_id", "label"))
    num_examples, num_positive = examples.select(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    baseline_model = RuleEnsemble(
        math.log((num_positive + 1) / (num_examples - num_positive + 1)), {}
    )
    if num_positive in (0, num_examples):
        return baseline_model

    # The random forest samples by row position, so make partitioning and order deterministic.
    examples = examples.repartition(
        num_parts_for(num_examples, EXAMPLES_PER_TASK), "doc_id"
    )
    examples = examples.sortWithinPartitions(examples.columns)
    rules = generate_candidate_rules(examples, trees, max_conditions, seed)
    return _fit_lasso(examples, rules, penalty) if rules else baseline_model


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return each document's ``doc_id`` and a ``score`` from 0 to 1. Texts without words score 0."""
    score = F.when(F.col("n_words") > 0, model.score()).otherwise(0.0)
    return compute_text_statistics(docs, "doc_id").select(
        "doc_id", score.alias("score")
    )


def generate_candidate_rules(
    examples: DataFrame, trees: int, max_conditions: int, seed: int
) -> list[Rule]:
    """Fit a random forest and return its distinct root-to-node paths as rules, shortest first."""
    forest = RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_conditions,
        maxBins=THRESHOLDS_PER_STATISTIC,
        seed=seed,
    ).fit(
        examples.select(
            "label", array_to_vector(F.array(*STATISTICS)).alias("features")
        )
    )
    paths = {
        rule
        for tree in forest.trees
        for rule in _extract_rules(tree._call_java("rootNode"), ())
    }
    return sorted(paths, key=lambda rule: (len(rule), rule))


def _extract_rules(node, rule: Rule) -> Iterator[Rule]:
    """Yield a rule for each descendant of an MLlib node. A tighter bound replaces the earlier one."""
    if not node.numDescendants():
        return
    split = node.split()
    statistic = STATISTICS[split.featureIndex()]
    threshold = split.threshold()
    for child, comparison in ((node.leftChild(), "<="), (node.rightChild(), ">")):
        other_conditions = [
            condition for condition in rule if condition[:2] != (statistic, comparison)
        ]
        child_rule = tuple(
            sorted([*other_conditions, Condition(statistic, comparison, threshold)])
        )
        yield child_rule
        yield from _extract_rules(child, child_rule)


def _fit_lasso(
    examples: DataFrame, rules: Sequence[Rule], penalty: float
) -> RuleEnsemble:
    """Fit the lasso, grouping examples with the same label and rule matches into one weighted row."""
    rule_matches = F.expr(f"array({', '.join(map(rule_sql, rules))})").alias("holds")
    patterns = materialize(
        examples.select("label", rule_matches).groupBy("label", "holds").count()
    )
    num_partitions = num_parts_for(patterns.count(), EXAMPLES_PER_TASK)
    patterns = patterns.repartition(num_partitions).sortWithinPartitions(
        "label", "holds"
    )
    features = array_to_vector(F.col("holds").cast("array<double>")).alias("features")
    model = LogisticRegression(
        weightCol="count",
        regParam=penalty,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=LASSO_ITERATIONS,
    ).fit(patterns.select("label", "count", features))
    weights = zip(rules, model.coefficients.toArray().tolist(), strict=True)
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def _balanced_sum(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree, so the expression stays shallow even with many terms."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({_balanced_sum(terms[:middle])}\n+ {_balanced_sum(terms[middle:])})"
