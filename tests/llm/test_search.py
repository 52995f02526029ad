"""Tests for the M-tree and top-k inner product search against brute-force scoring."""

import math

import numpy as np
import pytest

from filingferry.llm import queries, queries_sql
from filingferry.llm.metric_tree import MetricTree
from filingferry.llm.search import top_inner_products
from tests.llm import corpus
from tests.support import to_multiset, create_df

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize(
    ("width", "spread"), [(1, 3), (2, 2), (3, 1000), (32, 50), (4, 10**9)]
)
def test_tree_search_is_exact_with_ties(width, spread):
    rng = np.random.default_rng(width)
    ids = rng.permutation(600)
    vectors = rng.integers(-spread, spread, (600, width))
    tree = MetricTree(ids, vectors, page_size=5)
    for query_id, query in zip(ids[:40], vectors, strict=False):
        ranking = sorted(
            (-score, id_) for score, id_ in zip(vectors @ query, ids, strict=True)
        )
        neighbor_ids, scores = tree.search(query, 10, query_id)
        assert (
            list(zip(-scores, neighbor_ids, strict=True))
            == [r for r in ranking if r[1] != query_id][:10]
        )


def test_tree_search_prunes_most_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (20, 16))
    vectors = centroids[rng.integers(20, size=8000)] + rng.integers(-20, 20, (8000, 16))
    tree = MetricTree(np.arange(8000), vectors, page_size=16)
    for query_id in range(20):
        tree.search(vectors[query_id], 10, query_id)
    assert tree.n_scored < 0.25 * 20 * 8000


def test_handles_edge_cases_across_shards_and_blocks(spark, as_if_large):
    rng = np.random.default_rng(0)
    valid_rows = [(n, (rng.integers(-3, 4, 3) / 2048).tolist()) for n in range(60)]
    valid_rows += [
        (60, [1.0] * 3),
        (60, [1.0] * 3),
        (5, [-1.0] * 3),
        (61, [0.5]),
        (62, []),
    ]
    invalid_vectors = [
        [None, 1.0, 1.0],
        [math.nan] * 3,
        [-math.inf, 0.0, 0.0],
        [1e30] * 3,
        None,
    ]
    vectors_df = corpus.create_df_with_conflicting_columns(
        spark,
        VECTORS_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 70), (None, [9.0] * 3)],
    )

    def compute_score(left, right):
        pairs = zip(left, right, strict=False)
        return sum(math.floor(1024 * x) * math.floor(1024 * y) for x, y in pairs)

    expected = []
    for query_id, query in {(query_id, tuple(query)) for query_id, query in valid_rows}:
        top_k = sorted(
            (-compute_score(query, vector), id_)
            for id_, vector in valid_rows
            if id_ != query_id
        )[:4]
        expected += [
            (query_id, rank, id_, -neg_score)
            for rank, (neg_score, id_) in enumerate(top_k, 1)
        ]
    result_df = top_inner_products(
        vectors_df, vectors_df, k=4, shard_rows=20, block_rows=30, page_size=3
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_handles_fewer_than_k_vectors(spark):
    vectors_df = create_df(spark, VECTORS_SCHEMA, [(1, [1.0]), (2, [-0.0001])])
    assert to_multiset(top_inner_products(vectors_df, vectors_df)) == to_multiset(
        [(1, 1, 2, -1024), (2, 1, 1, -1024)]
    )
    assert (
        top_inner_products(vectors_df, create_df(spark, VECTORS_SCHEMA, [])).collect()
        == []
    )


def test_query_matches_sql(spark, lake):
    result_df = queries.top_k_search(spark, lake)
    corpus.assert_matches_sql(result_df, lake, queries_sql.TOP_INNER_PRODUCTS_SQL)
