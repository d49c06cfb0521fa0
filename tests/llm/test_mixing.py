import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from casewise.llm import jobs
from casewise.llm.mixing import (
    MixRecipe,
    assign_blocks_to_shards,
    mix_sources,
    with_source_targets,
)
from casewise.llm.splitting_tree import hypergeometric, multivariate_hypergeometric
from casewise.storage import create_local_dataframe
from tests.comparison import assert_same_rows
from tests.llm import brute_force, made_up

COLUMNS = "doc_id bigint, text string, source string"
RECIPE = MixRecipe((5, 2, 1), budget=1.5, block_words=50, shard_blocks=40, min_shards=1)


def expected_targets(sizes, weights=(5, 2, 1), budget=1.5, epochs=2):
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped = dict(zip(names, cycle(weights)))
    targets = {}
    while uncapped:
        share = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped.values()
        )
        capped = [
            name
            for name, weight in uncapped.items()
            if weight * share > epochs * sizes[name]
        ]
        if not capped:
            return targets | {name: weight * share for name, weight in uncapped.items()}
        for name in capped:
            targets[name] = epochs * sizes[name]
            del uncapped[name]
    return targets


def count_words_by_source(rows):
    word_counts = defaultdict(int)
    for _, text, source in rows:
        word_counts[source] += len(brute_force.tokenize(text))
    return dict(word_counts)


def big(value):
    return F.lit(value).cast("bigint")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    sources = ["hot"] * 5 + ["B", "a", "", None, "\U0001f600", "ｚ"]
    return [
        (i, made_up.random_prose(rng, rng.randint(1, 40)), rng.choice(sources))
        for i in range(600)
    ]


def test_draws_follow_multivariate_hypergeometric_distribution(spark):
    counts, drawn, trials = [5, 1, 3], 4, 20_000
    draw = multivariate_hypergeometric(
        F.array(*map(big, counts)), big(drawn), F.col("id")
    )

    frequencies = spark.range(trials).groupBy(draw.alias("draw")).count().collect()

    assert len(frequencies) == 8
    for outcome, frequency in frequencies:
        probability = math.prod(map(math.comb, counts, outcome)) / math.comb(
            sum(counts), drawn
        )
        assert sum(outcome) == drawn
        assert abs(frequency - trials * probability) < 4 * math.sqrt(
            trials * probability
        )


@pytest.mark.parametrize(
    ("marked", "drawn"), [(3_000_000, 5_000_000), (9_999_000, 9_000_000)]
)
def test_large_draws_have_expected_mean_and_stddev(spark, marked, drawn):
    population, trials = 10_000_000, 150
    draw = hypergeometric(big(population), big(marked), big(drawn), F.col("id")).alias(
        "draw"
    )

    mean, stddev = (
        spark.range(trials).select(draw).select(F.avg("draw"), F.std("draw")).first()
    )

    p_success = marked / population
    expected_stddev = math.sqrt(
        drawn * p_success * (1 - p_success) * (1 - drawn / population)
    )
    assert mean == pytest.approx(
        drawn * p_success, abs=4 * expected_stddev / math.sqrt(trials)
    )
    assert stddev == pytest.approx(expected_stddev, rel=0.25)


@pytest.mark.parametrize("shards", [1, 5, 131])
def test_each_block_is_assigned_once_and_shards_are_balanced(spark, shards):
    quotas = {0: 1024, 1: 1, 2: 0, 3: 333, 4: 60}
    sources_df = create_local_dataframe(
        spark, quotas.items(), "source_no int, target double"
    )
    recipe = replace(RECIPE, block_words=1, shard_blocks=10_000, min_shards=shards)

    blocks = assign_blocks_to_shards(sources_df, recipe).collect()

    expected = [
        (source_no, block)
        for source_no, quota in quotas.items()
        for block in range(quota)
    ]
    assert sorted(row[:2] for row in blocks) == expected
    shard_sizes = Counter(row.shard for row in blocks)
    assert sorted(shard_sizes) == list(range(shards))
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1


@pytest.mark.parametrize(
    ("weights", "budget", "targets"),
    [
        ((1,), 0.3, [11, 11, 11]),
        ((5, 2, 1), 1.5, [20, 40, 105]),
        ((5, 2, 1), 9.0, [20, 40, 160]),
        ({"a": 1, None: 3, "absent": 9}, 1.0, [20, 0, 90]),
        ({"absent": 1}, 1.0, [0, 0, 0]),
    ],
)
def test_budget_above_source_cap_is_redistributed_by_weight(
    spark, weights, budget, targets
):
    sizes = [("b", 20), (None, 80), ("a", 10)]
    sizes_df = create_local_dataframe(spark, sizes, "source string, source_size bigint")

    result = (
        with_source_targets(sizes_df, MixRecipe(weights, budget))
        .orderBy("source_no")
        .collect()
    )

    assert [row.target for row in result] == pytest.approx(targets)


def test_mix_meets_targets_and_interleaves_sources_within_shards(spark, rows):
    mix = mix_sources(made_up.documents(spark, rows, COLUMNS), RECIPE).collect()

    sampled_rows = [tuple(record.row[:3]) for record in mix]
    assert set(sampled_rows) <= set(rows)
    assert len({(record.row.doc_id, record.epoch) for record in mix}) == len(mix)
    assert {record.epoch for record in mix} == {0, 1}
    targets = expected_targets(count_words_by_source(rows))
    assert count_words_by_source(sampled_rows) == pytest.approx(targets, abs=20)
    for shard in range(math.ceil(sum(targets.values()) / 2000)):
        shard_rows = sorted(
            (record.position, record.row.source)
            for record in mix
            if record.shard == shard
        )
        assert [position for position, _ in shard_rows] == list(range(len(shard_rows)))
        assert (
            sum(a[1] != b[1] for a, b in zip(shard_rows, shard_rows[1:]))
            > len(shard_rows) / 2
        )


def test_short_documents_replace_long_document_that_overshoots_target(spark):
    sizes = [1, 2, 4, 8, 16, 32, 64, 128, 1745]
    rows = [(i, "word " * sizes[i % 9], f"source {i // 9}") for i in range(9 * 12)]
    recipe = MixRecipe((1,), budget=255 / 2000)

    mix_df = mix_sources(made_up.documents(spark, rows, COLUMNS), recipe)

    short_doc_ids = [doc_id for doc_id, _, _ in rows if sizes[doc_id % 9] < 1745]
    assert (
        sorted(doc_id for (doc_id,) in mix_df.select("row.doc_id").collect())
        == short_doc_ids
    )


@pytest.mark.parametrize(("budget", "uses"), [(0.0, 0), (0.4, 0), (1.6, 2)])
def test_single_document_budget_rounds_to_nearest_epoch_count(spark, budget, uses):
    docs_df = made_up.documents(spark, [(1, "word " * 10, "only")], COLUMNS)
    assert mix_sources(docs_df, replace(RECIPE, budget=budget)).count() == uses


def test_document_slightly_over_target_is_not_replaced(spark):
    rows = [
        (i, "word " * (100 if i % 2 else 25), f"source {i // 2}") for i in range(40)
    ]

    mix_df = mix_sources(
        made_up.documents(spark, rows, COLUMNS), MixRecipe((1,), budget=99 / 125)
    )

    word_counts = count_words_by_source(
        mix_df.select("row.doc_id", "row.text", "row.source").collect()
    )
    # The short document is included only if it comes first in its source's sampling order.
    assert set(word_counts.values()) == {100, 125}


def test_mix_depends_on_seed_but_not_partitioning(spark, rows):
    def collect_layout(docs_df, recipe):
        return sorted(
            mix_sources(docs_df, recipe)
            .select("shard", "position", "row.doc_id")
            .collect()
        )

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "17")
    baseline = collect_layout(made_up.documents(spark, rows, COLUMNS), RECIPE)

    assert (
        collect_layout(
            create_local_dataframe(other_session, rows[::-1], COLUMNS), RECIPE
        )
        == baseline
    )
    assert (
        collect_layout(
            create_local_dataframe(spark, rows, COLUMNS), replace(RECIPE, seed=1)
        )
        != baseline
    )


def test_selecting_only_documents_preserves_position_order(spark, rows):
    mix_df = mix_sources(
        create_local_dataframe(spark, rows, COLUMNS),
        replace(RECIPE, shard_blocks=10_000),
    )
    assert (
        mix_df.select("row").collect()
        == mix_df.orderBy("position").select("row").collect()
    )


def test_two_full_epochs_include_each_nonblank_edge_case_row_twice(spark):
    rows = [
        (*row, None if i % 2 else "a")
        for i, row in enumerate(made_up.make_edge_case_rows())
    ]
    rows += rows[-3:]

    mix_df = mix_sources(
        made_up.documents(spark, rows, COLUMNS), MixRecipe((1,), budget=2)
    )

    expected = [row for row in rows if brute_force.tokenize(row[1])] * 2
    assert_same_rows(
        mix_df.select("row.doc_id", "row.text", "row.source").collect(), expected
    )


def test_mix_plan_has_no_python_udfs_and_does_not_broadcast_blocks(spark, rows, capsys):
    mix_sources(create_local_dataframe(spark, rows, COLUMNS), RECIPE).explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
    assert "SortMergeJoin [source_no" in plan


def test_report_matches_brute_force(spark, sample):
    rows = sorted(
        brute_force.read_rows(sample, "documents", "doc_id", "text", "source")
    )

    report = sorted(jobs.source_mix(spark, sample).collect())

    sizes = count_words_by_source(rows)
    records_by_source = defaultdict(list)
    targets = expected_targets(sizes)
    for record, (doc_id, text, source) in zip(report, rows, strict=True):
        n_words = len(brute_force.tokenize(text))
        assert record[:4] == pytest.approx(
            (doc_id, n_words, sizes[source], targets[source])
        )
        assert record.taken in (0, n_words, 2 * n_words)
        records_by_source[source].append(record)
    for source, records in records_by_source.items():
        abs_error = abs(sum(record.taken for record in records) - targets[source])
        assert abs_error <= max(record.size for record in records) / 2


@pytest.mark.parametrize(
    "options", [{"weights": ()}, {"weights": {"a": -1}}, {"max_epochs": 0}]
)
def test_invalid_recipe_raises_value_error(options):
    with pytest.raises(ValueError):
        replace(RECIPE, **options)
