"""Test the operators' large-input code paths by forcing them on small datasets."""

import random
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pytest

from casewise.operators import running_totals as totals
from casewise.operators.array_sums import sum_over_batches
from casewise.operators.features.totals import disease_totals
from casewise.operators.joins import lookup_join
from casewise.operators.models import naive_bayes, ranking
from casewise.operators.preparation import encoding
from casewise.operators.preparation.cases import Cases
from casewise.operators.preparation.trimming import prepare_untrimmed
from casewise.plans import (
    evaluation,
    evaluation_sql,
    preparation,
    preparation_sql,
    visits,
    visits_sql,
)
from casewise.plans.inputs import load_clean_cases
from casewise.sources.records import read_record_source
from casewise.storage import create_local_dataframe, materialize
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def small_ranges(monkeypatch):
    monkeypatch.setattr(totals, "MIN_RANGE_ROWS", 2)


def test_large_lookup_table_is_salted_instead_of_broadcast(spark, plan_of):
    keys = ["hot"] * 200 + ["cold", "unknown", None]
    df = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    number_by_key = {"hot": 1, "cold": 2, "unused": 3}
    lookup_df = spark.createDataFrame(
        list(number_by_key.items()), "key string, number int"
    )

    broadcast_df = lookup_join(df, lookup_df, "key", "id")
    salted_df = lookup_join(df, lookup_df, "key", "id", 10)

    assert "BroadcastHashJoin" in plan_of(broadcast_df) and "Broadcast" not in plan_of(
        salted_df
    )
    for joined_df in (broadcast_df, salted_df):
        expected = [(key, i, number_by_key.get(key)) for i, key in enumerate(keys)]
        assert_same_rows(joined_df.collect(), expected)


def test_running_totals_split_skewed_group_across_ranges(spark, small_ranges):
    rng = random.Random(1)
    sizes = {"cold": 3, "hot": 3000, "warm": 200}
    groups = {
        name: [rng.randrange(-5, 9) for _ in range(size)]
        for name, size in sizes.items()
    }
    rows = [
        (name, *entry)
        for name, amounts in groups.items()
        for entry in enumerate(amounts)
    ]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "name string, place int, amount int")

    range_sizes = (
        totals.with_range_ids(df, ["name", "place"])
        .groupBy("range_no")
        .count()
        .collect()
    )
    result = totals.with_running_totals(
        df, ["place"], {"amount": "amount"}, by=["name"]
    )

    assert max(count for _, count in range_sizes) < 3000 / 4
    expected = [
        (name, position, amounts[position], running_total, sum(amounts))
        for name, amounts in groups.items()
        for position, running_total in enumerate(accumulate(amounts))
    ]
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize(
    ("job", "statement", "tables"),
    [
        (evaluation.roc_auc_one_vs_rest, evaluation_sql.ROC_AUC_ONE_VS_REST, "odd"),
        (evaluation.roc_curve_points, evaluation_sql.ROC_CURVE_POINTS, "odd"),
        (preparation.label_index, preparation_sql.LABEL_INDEX, "sample"),
    ],
    indirect=["tables"],
    ids=["areas", "curves", "label index"],
)
def test_results_are_independent_of_range_partitioning(
    spark, small_ranges, job, statement, tables
):
    assert_matches_sql(job(spark, tables), statement, tables)


@pytest.mark.parametrize("block_weights", [15, 60])
def test_blockwise_ranking_matches_full_model_ranking(
    spark, odd, monkeypatch, block_weights
):
    monkeypatch.setattr(ranking, "SHARD_CASES", 100)
    cases = load_clean_cases(spark, odd).materialized()
    class_totals = disease_totals(cases.rows)
    model = materialize(
        naive_bayes.build_model_table(class_totals, len(cases.features))
    )
    unlabelled = replace(cases, rows=cases.rows.drop("disease"))

    expected_df = ranking.predict_top_classes(unlabelled, model, "disease", places=3)
    blockwise_df = ranking.predict_top_classes(
        unlabelled, model, "disease", places=3, block_weights=block_weights
    )

    assert_same_rows(blockwise_df.collect(), expected_df.collect())


@pytest.mark.parametrize("block_weights", [1, 3, 100])
@pytest.mark.parametrize(
    ("scores", "expected"),
    [
        ([-1.0000000006, -1.0000000004], [0, 1]),
        ([-1 - 1.6e-9, -1 - 0.8e-9, -1.0, -1 - 2.4e-9, -7.0, -1 - 0.8e-9], [1, 2, 0]),
        ([-3.0] + [-2.0] * 12, [1, 2, 3]),
    ],
    ids=["across a rounding boundary", "chained", "all equal"],
)
def test_near_tie_order_is_independent_of_block_size(
    spark, scores, expected, block_weights
):
    rows = [(i, f"disease {i}", score, [0.0]) for i, score in enumerate(scores)]
    model = create_local_dataframe(
        spark, rows, "no int, disease string, intercept double, weights array<double>"
    )
    schema = "id int, feature_indices array<int>, feature_values array<int>"
    cases = Cases(
        create_local_dataframe(spark, [(1, [0], [1])], schema), "id", ("cough",)
    )

    ranked_df = ranking.predict_top_classes(
        cases, model, "no", places=3, block_weights=block_weights
    )

    probs = np.exp(scores) / np.exp(scores).sum()
    expected_rows = [
        (rank, i, float(probs[i])) for rank, i in enumerate(expected, start=1)
    ]
    assert_same_rows(
        ranked_df.select("place_no", "tie_order", "probability").collect(),
        expected_rows,
    )


def test_untrimmed_label_indexing_avoids_per_row_search_and_join(spark, odd, plan_of):
    plan = plan_of(prepare_untrimmed(read_record_source(spark, odd)).train)
    assert "array_position" not in plan and "Join" not in plan


def test_visit_encoding_matches_sql_above_broadcast_threshold(spark, odd, monkeypatch):
    monkeypatch.setattr(encoding, "BROADCAST_BYTES", 0)
    assert_matches_sql(
        visits.validate_on_visits(spark, odd), visits_sql.VALIDATE_ON_VISITS, odd
    )


def test_tree_aggregation_sums_arrays_across_partitions(spark):
    def add_batch(batch, total):
        total += np.bincount(batch["id"].to_numpy() % 3, minlength=3)

    df = spark.range(1000, numPartitions=9)

    assert list(sum_over_batches(df, add_batch, (3,), fan_in=2)) == [334, 333, 333]


def test_multiple_running_totals_share_one_window(spark, plan_of):
    result = totals.with_running_totals(
        spark.range(9), ["-id"], {"rows": "1", "ids": "id"}
    )
    assert plan_of(result).count(") Window") == 1


def test_disease_filter_is_pushed_down_to_scan(spark, odd, plan_of):
    cases = read_record_source(spark, odd).of_diseases(["common", "COMMON"]).cases()
    assert "PushedFilters: [In(disease" in plan_of(cases.rows)


def test_keyed_split_prunes_symptom_columns_and_avoids_shuffle(spark, odd, plan_of):
    plan = plan_of(preparation.keyed_split(spark, odd))
    assert (
        "ReadSchema: struct<case_id:bigint,disease:string>" in plan
        and "Exchange" not in plan
    )
