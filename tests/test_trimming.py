import pytest

from casewise.operators.features.totals import top_class_sums
from casewise.operators.preparation.cases import Cases, CaseSource
from casewise.operators.preparation.trimming import prepare_cases, iter_candidate_sets
from casewise.recipe import Recipe

COLUMNS = "case_id bigint, disease string, cough int, fever int"


def make_case_source(spark, groups, partitions=3):
    """Build a ``CaseSource`` from ``groups``, a list of (disease, cough, row count) tuples."""
    values = [
        (disease, cough) for disease, cough, count in groups for _ in range(count)
    ]
    rows = [
        (case_id, disease, cough, 1) for case_id, (disease, cough) in enumerate(values)
    ]
    df = spark.createDataFrame(rows, COLUMNS).repartition(partitions)
    return CaseSource.from_wide(df, "case_id", ["cough", "fever"])


def test_first_candidate_set_excludes_only_classes_well_below_cutoff(spark):
    source = make_case_source(
        spark, [("a", 1, 30), ("b", 0, 10), ("close", 1, 8), ("far", 1, 7)]
    )

    first, last = iter_candidate_sets(source, limit=2)

    assert {row.disease for row in first.clean.rows.collect()} == {"a", "b", "close"}
    assert first.best_rival == 7
    assert last.clean.rows.count() == 55


@pytest.mark.parametrize(
    ("groups", "expected"),
    [
        ([("a", 1, 30), ("b", 0, 10), ("c", 1, 2)], {"a": 30, "b": 10}),
        (
            [("a", 1, 30), ("b", 1, 5), ("b", -1, 5), ("c", 1, 9), ("d", 1, 1)],
            {"a": 30, "c": 9},
        ),
        (
            [("a", 1, 30), ("b", None, 20), ("c", 1, 2), (None, 1, 50)],
            {"a": 30, "c": 2},
        ),
        ([("a", 1, 30), ("z", None, 18), ("z", 1, 2), ("c", 1, 2)], {"a": 30, "c": 2}),
        ([("a", None, 30), ("b", -1, 20), ("c", 1, 1)], {"c": 1}),
        ([("a", None, 30), ("b", -1, 20), ("c", None, 1)], {}),
    ],
    ids=[
        "clear",
        "runner-up wins",
        "outsider wins",
        "outsider ties",
        "one left",
        "none left",
    ],
)
def test_classes_are_counted_after_cleaning(spark, groups, expected):
    source = make_case_source(spark, groups)

    prepared = prepare_cases(source, Recipe(class_limit=2))
    diseases, sums = top_class_sums(source, limit=2)

    assert [
        (top_class.disease, top_class.rows) for top_class in prepared.classes
    ] == list(expected.items())
    assert list(zip(diseases, sums.rows)) == list(expected.items())
    class_counts = prepared.rows.groupBy("class_index", "disease").count().collect()
    assert sorted(class_counts) == [
        (i, *entry) for i, entry in enumerate(expected.items())
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_class_ties_break_by_name_regardless_of_partitioning(spark, partitions):
    names = [f"disease {i:02}" for i in range(20)]
    source = make_case_source(
        spark, [(name, 1, 5) for name in reversed(names)], partitions
    )

    assert prepare_cases(source).diseases == names[:10]


@pytest.mark.parametrize("features", [["disease", "cough"], ["case_id"], []])
def test_features_must_be_nonempty_and_exclude_label_and_key(spark, features):
    with pytest.raises(ValueError, match="feature"):
        Cases.from_wide(spark.createDataFrame([], COLUMNS), "case_id", features)
