"""Tests for exact and approximate vector search against brute-force scoring."""

import math

import numpy as np
import pytest

from tests.builders import make_df
from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb
from topicmill.crosscheck import crosscheck_sql
from topicmill.llm import queries
from topicmill.llm.approximate_search import TreeIndex, approximate_top_k
from topicmill.llm.exact_search import NO_SCORE, KdTree, exact_top_k

SCHEMA = "vec_id long, embedding array<double>, score string"
INVALID_VECTORS = [
    (None, [1.0]),
    (-10, None),
    (-20, [1.0, None]),
    (-30, [math.nan]),
    (-40, [-math.inf, 1.0]),
]
ZERO_VECTORS = [(-50, [0.0, -0.0]), (-60, [])]


def table(rows: list[tuple]):
    return make_df(SCHEMA, [(*row, "clashes") for row in rows])


def make_clustered_vectors(count: int) -> list[tuple]:
    """Generate clustered vectors of varying norms. A third are identical, and one lower-dimensional row is duplicated."""
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(12, 8))[rng.integers(12, size=count)]
        + rng.normal(size=(count, 8)) / 3
    )
    points[1::3] = points[1]
    return [*enumerate(points.tolist()), *[(-70, [2.5, -1.0])] * 2]


def brute_force_top_k(rows: list[tuple], k: int, convert=float) -> list[tuple]:
    vectors = [(vec_id, list(map(convert, vector))) for vec_id, vector in rows]
    expected = []
    for query_id, query in {
        vec_id: vector for vec_id, vector in vectors if vec_id % 10 == 0
    }.items():
        scores = [
            (-sum(map(math.prod, zip(query, candidate))), vec_id)
            for vec_id, candidate in vectors
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return expected


def quantized(x: float) -> int:
    return math.floor(256 * x)


def test_exact_search_matches_brute_force_over_multiple_shard_waves(spark):
    rows = [
        *make_clustered_vectors(700),
        *ZERO_VECTORS,
        (-80, [4e6, 3.1e6 + 0.01]),
        (-81, [4e6 + 0.004, -3e6]),
    ]
    vectors = table([*rows, *INVALID_VECTORS, (-90, [1e300])])
    result = exact_top_k(
        vectors, vectors.filter("vec_id % 10 = 0"), 5, shard_rows=40, block_queries=30
    )
    assert_same_rows(result, brute_force_top_k(rows, 5, quantized))


def test_search_handles_skewed_ids(spark):
    rows = [
        (7 if i % 3 == 2 else vec_id, vector)
        for i, (vec_id, vector) in enumerate(make_clustered_vectors(300))
    ]
    vectors = table(rows)
    query_vectors = vectors.filter("vec_id % 10 = 0")
    assert_same_rows(
        exact_top_k(vectors, query_vectors, 5, shard_rows=30),
        brute_force_top_k(rows, 5, quantized),
    )
    index = TreeIndex(vectors, shard_rows=10)
    assert_same_rows(index.search(query_vectors, 5, 10_000), brute_force_top_k(rows, 5))
    assert (
        index.rows.filter("vec_id = 7").selectExpr("pmod(draw, 5)").distinct().count()
        == 5
    )


def test_kd_tree_prunes_most_leaves_and_more_with_a_min_score():
    rng = np.random.default_rng(1)
    points = rng.integers(-99, 99, (3_000, 3))
    query_vectors = rng.integers(-99, 99, (50, 3))
    ids = rng.permutation(3_000)
    excluded_ids = np.full(50, -1)
    expected = [sorted(zip(-(points @ query), ids))[:4] for query in query_vectors]

    tree = KdTree(points, ids, leaf_rows=16)
    _, neighbour_ids, scores = tree.search(
        query_vectors, excluded_ids, np.full(50, NO_SCORE), 4
    )
    assert list(zip(-scores, neighbour_ids)) == sum(expected, [])
    visits, tree.leaf_visits = tree.leaf_visits, 0
    assert visits < 50 * 256 / 10
    assert (
        len(
            tree.search(
                query_vectors,
                excluded_ids,
                np.array([1 - top_k[0][0] for top_k in expected]),
                4,
            )[0]
        )
        == 0
    )
    assert tree.leaf_visits < visits


def test_calibrated_search_meets_recall_and_exhaustive_search_is_exact(spark):
    rows = make_clustered_vectors(1_500)
    vectors = table(rows + INVALID_VECTORS + ZERO_VECTORS)
    expected = brute_force_top_k(rows, 10)
    query_vectors = vectors.filter("vec_id % 10 = 0")
    index = TreeIndex(vectors, sample_values=6_000, leaf_rows=8, shard_rows=100)
    visits = index.calibrate(query_vectors, 10, 0.95)
    assert visits < 40

    actual = index.search(query_vectors, 10, visits).collect()
    assert len(actual) == len(expected)
    assert len(
        {(row.query_id, row.vec_id) for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
    assert_same_rows(
        index.search(query_vectors, 10, 10_000, block_queries=60), expected
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(1, [1.0])], [(0, [1.0, 2.0]), (7, [-1.0]), (3, [-1.0])]],
)
def test_search_handles_fewer_than_k_candidates(spark, rows):
    vectors = table(rows + INVALID_VECTORS * bool(rows))
    query_vectors = vectors.filter("vec_id % 10 = 0")
    assert_same_rows(
        exact_top_k(vectors, query_vectors, 5), brute_force_top_k(rows, 5, quantized)
    )
    assert_same_rows(
        approximate_top_k(vectors, query_vectors, 5), brute_force_top_k(rows, 5)
    )


def test_matches_reference_sql_on_supplied_embeddings(spark, medium_data):
    connection = connect_duckdb(medium_data)
    assert_matches_sql(
        queries.exact_neighbours(spark, medium_data),
        connection,
        crosscheck_sql("exact_neighbours"),
    )
    expected = connection.sql(
        """SELECT q.vec_id, c.vec_id FROM embeddings q, embeddings c WHERE q.vec_id % 20 = 0 AND q.vec_id != c.vec_id
           QUALIFY rank() OVER (PARTITION BY q.vec_id ORDER BY -list_dot_product(q.embedding, c.embedding)) <= 20"""
    ).fetchall()
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.approximate_neighbours(spark, medium_data).collect()
    }
    assert len(actual) == len(expected) and len(actual & set(expected)) >= 0.9 * len(
        expected
    )
