import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from casewise.llm import jobs, jobs_sql, threshold_search
from casewise.llm.multi_index import MultiIndex, Quantizer
from casewise.llm.threshold_search import SortedLists, exact_top_k
from casewise.llm.vectors import filter_finite_vectors
from casewise.storage import Folder, materialize
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm import brute_force, made_up

IS_QUERY = "vec_id % 20 = 0"


def whole(value):
    return math.floor(64 * value)


def recall(results, ground_truth):
    pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in results}
    return sum(
        (query_id, vec_id) in pairs for query_id, _, vec_id, _ in ground_truth
    ) / len(ground_truth)


@pytest.mark.parametrize("seed", range(5))
def test_threshold_pruning_preserves_ties(seed):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(300)
    matrix = rng.integers(-2, 3, size=(300, 3))
    lists = SortedLists(ids, matrix)

    for query_id, query in zip(ids, matrix):
        neighbour_ids, scores = lists.top(query, query_id, 4)
        candidates = [
            (-row @ query, vec_id)
            for vec_id, row in zip(ids, matrix)
            if vec_id != query_id
        ]
        assert list(zip(-scores, neighbour_ids)) == sorted(candidates)[:4]


def test_threshold_prunes_most_rows_in_low_dimensions():
    matrix = (1000 * np.random.default_rng(0).normal(size=(20_000, 3))).astype(np.int64)
    lists = SortedLists(np.arange(len(matrix)), matrix)

    _, scores = lists.top(matrix[0], 0, 5)

    assert list(scores) == sorted(matrix[1:] @ matrix[0], reverse=True)[:5]
    assert lists.rows_scored < len(matrix) / 10


@pytest.mark.parametrize("number_type", [np.float32, np.float64, np.int64])
@pytest.mark.parametrize("k", [1, 4, 999])
def test_batch_search_fetches_each_row_once_with_ties_zeros_and_duplicate_ids(
    monkeypatch, k, number_type
):
    monkeypatch.setattr(threshold_search, "SCORES_AT_ONCE", 2000)
    rng = np.random.default_rng(k)
    ids = rng.integers(-100, 100, size=300)
    matrix = rng.integers(-3, 4, size=(300, 3))
    matrix[:10] = 0
    lists = SortedLists(ids, matrix.astype(number_type))

    results = list(lists.top_of_each(matrix.astype(number_type), ids, k))

    assert lists.rows_fetched == len(matrix)
    for query_id, query, (neighbour_ids, scores) in zip(
        ids, matrix, results, strict=True
    ):
        candidates = [
            (-score, vec_id)
            for vec_id, score in zip(ids, matrix @ query)
            if vec_id != query_id
        ]
        assert list(zip(-scores, neighbour_ids)) == sorted(candidates)[:k]


def test_batch_search_stops_early_per_query():
    matrix = (1000 * np.random.default_rng(0).normal(size=(20_000, 3))).astype(np.int64)
    lists = SortedLists(np.arange(len(matrix)), matrix)

    results = list(lists.top_of_each(matrix[:50], np.arange(50), 5))

    for query_id, (_, scores) in enumerate(results):
        assert (
            list(scores)
            == sorted(np.delete(matrix @ matrix[query_id], query_id), reverse=True)[:5]
        )
    assert lists.rows_scored < 50 * len(matrix) / 10


def test_empty_sorted_lists_return_no_results():
    lists = SortedLists(np.empty(0, np.int64), np.empty((0, 2)))

    assert [len(array) for array in lists.top(np.array([1.0, -1.0]), 0, 3)] == [0, 0]


def test_bound_exceeding_int64_does_not_stop_search_early():
    # Each list starts with rows that are large only in that dimension. The best match comes later.
    magnitude, num_dims = 2**31 - 2**10, 9
    query = np.full(num_dims, magnitude // 3)
    axis_vectors = np.repeat(magnitude * np.eye(num_dims, dtype=np.int64), 8, axis=0)
    matrix = np.vstack([query, axis_vectors, np.zeros((50, num_dims), np.int64)])

    neighbour_ids, scores = SortedLists(np.arange(len(matrix)), matrix).top(
        query, -1, 1
    )

    assert (list(neighbour_ids), list(scores)) == ([0], [query @ query])


@pytest.mark.parametrize(
    ("k", "shard_components", "block_queries"), [(7, 300, 5), (999, 9999, 99)]
)
def test_exact_search_matches_brute_force_on_edge_cases(
    spark, k, shard_components, block_queries
):
    rows = made_up.make_edge_case_vectors()
    df = made_up.make_vector_df(spark, rows)

    result_df = exact_top_k(
        df, df.filter(IS_QUERY), k, 64, shard_components, block_queries
    )

    assert_same_rows(result_df.collect(), brute_force.top_k(rows, k, whole))


def test_float_vectors_are_transferred_as_floats_but_scaled_as_doubles(spark, capsys):
    df = made_up.documents(
        spark, made_up.make_edge_case_vectors(), "vec_id bigint, embedding array<float>"
    )
    rows = df.select("vec_id", "embedding").collect()

    # 10 * float32(0.7) is just below 7 in double precision, but rounds to 7 in single precision.
    result_df = exact_top_k(
        df, df.filter(IS_QUERY), 7, 10, shard_components=300, block_queries=5
    )

    result_df.explain("extended")
    assert "array<double>" not in capsys.readouterr().out
    assert_same_rows(
        result_df.collect(), brute_force.top_k(rows, 7, lambda x: math.floor(10 * x))
    )


@pytest.mark.parametrize("component", ["float", "double", "string"])
def test_keeps_only_vectors_with_id_and_finite_components(spark, component):
    valid_rows = [(1, []), (2, [0.0, -0.0]), (3, [3e38, -3e38]), (3, [3e38, -3e38])]
    invalid_rows = [(None, [1.0]), (4, None), (5, [None]), (6, [None, math.nan])]
    invalid_rows += [
        (7, [1.0, value]) for value in (None, math.nan, -math.nan, math.inf, -math.inf)
    ]
    df = made_up.make_vector_df(spark, valid_rows + invalid_rows)
    materialized_df = materialize(
        df.select("vec_id", df.embedding.cast(f"array<{component}>"))
    )

    valid_df = filter_finite_vectors(materialized_df, keep_floats=True)

    assert sorted(row.vec_id for row in valid_df.collect()) == [1, 2, 3, 3]
    assert (
        dict(filter_finite_vectors(materialized_df).dtypes)["embedding"]
        == "array<double>"
    )


@pytest.mark.parametrize("size", [1e3, 1e7])
def test_large_scores_stay_exact(spark, size):
    rows = [(i, [size + i / 64, 1 / 64 - size]) for i in range(5)]
    df = made_up.make_vector_df(spark, rows)

    result_df = exact_top_k(df, df.filter(IS_QUERY), 3)

    assert_same_rows(result_df.collect(), brute_force.top_k(rows, 3, whole))


def test_rejects_scores_that_overflow_int64(spark):
    df = made_up.make_vector_df(spark, [(0, [1e30, 1.0]), (1, [1e30, 0.0])])
    with pytest.raises(PythonException, match="64 bits"):
        exact_top_k(df, df, 1).collect()


def test_exact_report_matches_sql(spark, sample):
    assert_matches_sql(
        jobs.exact_neighbours(spark, sample), jobs_sql.EXACT_NEIGHBOURS_SQL, sample
    )


def test_traverse_visits_each_cell_once_in_ascending_distance_order():
    rng = np.random.default_rng(1)
    quantizer = Quantizer.fit(rng.normal(size=(200, 7)), 9)
    query = rng.normal(size=7)

    cells = list(quantizer.traverse(query))

    first_codebook, second_codebook = quantizer.codebooks
    dot_products = [
        np.concatenate([a, b]) @ query for a in first_codebook for b in second_codebook
    ]
    assert cells == sorted(range(81), key=lambda cell: -dot_products[cell])


def test_full_depth_search_with_small_shards_is_exact_on_edge_cases(spark):
    rows = made_up.make_edge_case_vectors()
    df = made_up.make_vector_df(spark, rows)
    index = MultiIndex.build(df, sample_components=600, shard_components=240)

    result_df = index.search(df.filter(IS_QUERY), 7, depth=len(rows), block_queries=5)

    ground_truth = brute_force.top_k(rows, 7, keep_zero=False)
    assert_same_rows(result_df.collect(), ground_truth)
    assert_same_rows(index.scan(df.filter(IS_QUERY), 7).collect(), ground_truth)
    assert (
        max(count for _, count in index.entries.groupBy("shard").count().collect()) < 60
    )


def test_reloaded_index_returns_same_neighbours(spark, tmp_path):
    df = made_up.make_vector_df(spark, made_up.make_edge_case_vectors())
    original_index = MultiIndex.build(df, shard_components=240)
    folder = Folder(spark, str(tmp_path))

    original_index.save(folder)

    before, after = (
        index.search(df.filter(IS_QUERY), 5, depth=40).collect()
        for index in (original_index, MultiIndex.load(folder))
    )
    assert before
    assert_same_rows(after, before)


def test_clustered_vectors_reach_high_recall_at_low_search_depth(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(40, 16))[rng.integers(40, size=6000)]
    matrix += 0.2 * rng.normal(size=matrix.shape)
    rows = list(enumerate((matrix / np.linalg.norm(matrix, axis=1)[:, None]).tolist()))
    df = made_up.make_vector_df(spark, rows)
    index = MultiIndex.build(df)
    queries_df = df.filter(IS_QUERY)

    depth = index.depth_for_recall(queries_df, 10, recall=0.96, sample=100)

    assert depth < len(rows) / 10
    assert (
        recall(
            index.search(queries_df, 10, depth).collect(), brute_force.top_k(rows, 10)
        )
        >= 0.9
    )


def test_approximate_report_has_exact_scores_and_high_recall(spark, large_sample):
    rows = brute_force.read_rows(large_sample, "embeddings", "vec_id", "embedding")

    results = sorted(jobs.approximate_neighbours(spark, large_sample).collect())

    ground_truth = sorted(brute_force.top_k(rows, 20))
    vectors = dict(rows)
    assert [row[:2] for row in results] == [row[:2] for row in ground_truth]
    assert results == sorted(
        results, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert recall(results, ground_truth) >= 0.9
    for row in results:
        assert row.score == pytest.approx(
            np.dot(vectors[row.query_id], vectors[row.vec_id]), 1e-12
        )
