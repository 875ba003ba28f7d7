"""Tests that top-k search is exact, including ties, and that its bounds prune candidates."""

import numpy as np
import pytest

from orderloom.llm import jobs
from orderloom.llm.ball_tree import NO_SCORE, BallTreeNode, TopKSearch
from orderloom.llm.search import group_count, top_inner_products
from orderloom.llm.statements import NEAREST_EMBEDDINGS
from tests.helpers import assert_rows_equal, create_df, run_sql
from tests.llm.helpers import with_conflicting_columns, write_table

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, corpus, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in corpus
            if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score if -(2**63) <= -score < 2**63 else None


def test_matches_brute_force_across_multiple_shards_and_rounds(spark):
    rng = np.random.default_rng(0)
    points = rng.integers(-3, 4, (3000, 4)).tolist()
    corpus = [(i - 99, [3, 3, 3, 3] if i % 3 == 0 else p) for i, p in enumerate(points)]
    queries = [*corpus[::47], (-500, [0, 0, 0, 0])]
    result = top_inner_products(
        with_conflicting_columns(create_df(spark, queries, VECTORS_SCHEMA)),
        with_conflicting_columns(
            create_df(spark, corpus + corpus[:50], VECTORS_SCHEMA)
        ),
        k=7,
        shard_rows=280,
        block_rows=30,
    )
    assert_rows_equal(result, brute_force_top_k(queries, corpus, 7))


def test_scores_are_exact_beyond_double_precision_and_for_short_vectors(spark):
    corpus = [
        (1, [2**31, 1]),
        (2, [2**31, 2]),
        (3, [2**31, 3]),
        (4, [-(2**31)]),
        (5, []),
    ]
    corpus.append((8, [2**40, 0]))
    invalid_rows = [(6, None), (7, [1, None]), (None, [1, 1])]
    df = create_df(spark, corpus + invalid_rows, VECTORS_SCHEMA)
    assert_rows_equal(
        top_inner_products(df, df, 9), brute_force_top_k(corpus, corpus, 9)
    )


def test_large_magnitude_vector_is_both_query_and_candidate(spark, tmp_path):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (50, [2.0**24, 0.0])]
    write_table(
        tmp_path,
        "embeddings",
        create_df(spark, rows, "vec_id long, embedding array<float>"),
    )
    expected = [
        (0, 1, 50, 2**40),
        (0, 2, 1, 2**15),
        (50, 1, 0, 2**40),
        (50, 2, 1, 2**39),
    ]
    assert_rows_equal(jobs.nearest_embeddings(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("k", [2, 11])
def test_ranking_is_exact_when_products_overflow_int64(spark, k):
    large_vectors = [[sign * 2**62, step] for sign in (1, -1) for step in (1, 2, 3)]
    edge_cases = [[2**63 - 1, 0], [-(2**63), 0], [2**62 + 1, -(2**62)]]
    corpus = list(
        enumerate([*large_vectors, *edge_cases, [1, 0], [2, -1], [4, 4], [0, 0]])
    )
    df = create_df(spark, corpus, VECTORS_SCHEMA)
    assert_rows_equal(
        top_inner_products(df, df, k, shard_rows=5),
        brute_force_top_k(corpus, corpus, k),
    )


def test_bounds_and_score_thresholds_prune_most_inner_products():
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(32, 8)) * 100).repeat(100, axis=0) + rng.normal(
        size=(3200, 8)
    )
    ids, points = np.arange(3200), points.round()
    tree = BallTreeNode.around(ids, points, leaf_points=16)

    def run_search(min_score: int) -> TopKSearch:
        search = TopKSearch(
            ids[::40], points[::40], np.full(80, min_score), np.zeros(80, int), 3
        )
        search.run(tree)
        return search

    scores = points[::40] @ points.T
    scores[np.arange(80), ids[::40]] = -np.inf
    assert (run_search(NO_SCORE).scores == -np.sort(-scores)[:, :3]).all()
    assert (
        run_search(150_000).products < run_search(NO_SCORE).products < scores.size / 3
    )


@pytest.mark.parametrize("scale", [1, 40, 1_500, 2**20, 2**29])
def test_ball_tree_is_exact_for_every_dtype(scale):
    rng = np.random.default_rng(scale)
    points = rng.integers(-1, 2, (400, 5)) * scale + rng.integers(-1, 2, (400, 5))
    ids = rng.permutation(400) - 200
    search = TopKSearch(
        ids[:60], points[:60] * 1.0, np.full(60, NO_SCORE), np.zeros(60, int), 6
    )
    search.run(BallTreeNode.around(ids, points * 1.0, leaf_points=4))
    corpus = list(zip(ids.tolist(), points.tolist()))
    expected = [row[2:] for row in brute_force_top_k(corpus[:60], corpus, 6)]
    assert (
        list(zip(search.ids.ravel().tolist(), search.scores.ravel().tolist()))
        == expected
    )


def test_duplicate_vectors_are_pruned_by_id():
    ids = np.arange(20_000)
    points = np.tile([3.0, -4.0, 5.0], (20_000, 1))
    search = TopKSearch(
        ids[5::4], points[5::4], np.full(4999, NO_SCORE), np.zeros(4999, int), 5
    )
    search.run(BallTreeNode.around(ids, points))
    assert (search.ids == np.arange(5)).all()
    assert search.products <= 4999 * 256


def test_group_count_scales_with_data_size_and_parallelism():
    assert group_count(0, 0, tasks=8) == group_count(1000, 64, tasks=8) == 1
    assert group_count(50_000, 64, tasks=8) == 8
    for dim in (64, 768, 4096):
        group_size_mib = 10**9 / group_count(10**9, dim, tasks=8) * dim * 8 / 2**20
        assert 24 < group_size_mib <= 32


def test_job_excludes_null_and_non_finite_vectors(spark, tmp_path):
    invalid_vectors = [None, [float("nan"), 0.0], [float("inf"), 0.0], [None, 0.0]]
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 0.5]),
        *((50 * n, v) for n, v in enumerate(invalid_vectors, 1)),
    ]
    write_table(
        tmp_path,
        "embeddings",
        create_df(spark, rows, "vec_id long, embedding array<float>"),
    )
    assert_rows_equal(
        jobs.nearest_embeddings(spark, str(tmp_path)), [(0, 1, 1, 256 * 128 - 128)]
    )


def test_job_includes_finite_vectors_of_any_magnitude(spark, tmp_path):
    rows = [
        (0, [1, 0]),
        (1, [1.5, 0]),
        (2, [2, 1e17]),
        (3, [1, -3e38]),
        (50, [0, 3e38]),
    ]
    write_table(
        tmp_path,
        "embeddings",
        create_df(spark, rows, "vec_id long, embedding array<float>"),
    )
    expected_small = [
        (0, 1, 2, 131_072),
        (0, 2, 1, 98_304),
        (0, 3, 3, 65_536),
        (0, 4, 50, 0),
    ]
    expected_large = [(50, 1, 2, None), (50, 2, 0, 0), (50, 3, 1, 0), (50, 4, 3, None)]
    assert_rows_equal(
        jobs.nearest_embeddings(spark, str(tmp_path)), expected_small + expected_large
    )


def test_empty_inputs_return_no_rows(spark):
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    one_row_df = create_df(spark, [(1, [1])], VECTORS_SCHEMA)
    assert (
        top_inner_products(empty_df, one_row_df, 5).count()
        == top_inner_products(one_row_df, empty_df, 5).count()
        == 0
    )


def test_k_must_be_positive(spark):
    with pytest.raises(ValueError):
        top_inner_products(
            create_df(spark, [], VECTORS_SCHEMA),
            create_df(spark, [], VECTORS_SCHEMA),
            0,
        )


def test_job_matches_reference_sql(spark, large_tables):
    columns, expected = run_sql(large_tables, NEAREST_EMBEDDINGS)
    result = jobs.nearest_embeddings(spark, large_tables)
    assert result.columns == columns
    assert_rows_equal(result, expected)
