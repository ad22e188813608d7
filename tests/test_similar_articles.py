"""Tests for similar-article search by cosine similarity and pruning of duplicate vectors."""

from functools import partial

import numpy as np
import pytest

from nextread.operators.vector_search import VectorSearch
from tests.support import session_options, collect_sorted, write_inputs
from tests.test_vector_search import brute_force_top_k, search

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def vectors():
    return np.random.default_rng(0).normal(size=(6_000, 64)).astype(np.float32)


def write_catalogue(folder, vectors):
    """Write one article per vector, marking every tenth article as fresh."""
    items = [(item_id, 1, vector) for item_id, vector in enumerate(vectors.tolist())]
    return write_inputs(
        folder, item_meta=items, fresh_items=[row[:1] for row in items[::10]]
    )


def test_cosine_search_matches_dot_product_search_on_unit_vectors(spark):
    rng = np.random.default_rng(0)
    raw_vectors = rng.normal(size=(1_100, 8))
    unit_vectors = raw_vectors / np.linalg.norm(raw_vectors, axis=1, keepdims=True)
    raw_vectors *= 10.0 ** rng.integers(-20, 20, (1_100, 1))
    raw_vectors[[0, 100]] = unit_vectors[[0, 100]] = 0
    excluded = rng.random((100, 1_000)) < 0.01
    searcher = VectorSearch(5, 6, shard_entries=4_000, part_entries=2_000)

    def search_by_dot_product(queries_df, items_df, excluded_df, **options):
        # Coalesce to a single file so both searches sample the same initial centroids.
        return searcher.approximate(
            queries_df, items_df.coalesce(1), excluded_df, **options
        )

    expected = search(
        spark, search_by_dot_product, *np.split(unit_vectors, [100]), excluded
    )
    search_by_cosine = partial(search_by_dot_product, cosine=True)
    assert (
        search(spark, search_by_cosine, *np.split(raw_vectors, [100]), excluded)
        == expected
    )
    assert len(expected) == 100 * 5


def test_duplicate_vectors_are_pruned_with_broadcast_joins_disabled(spark):
    rng = np.random.default_rng(0)
    queries = rng.integers(-8, 9, (20, 4)) / 8
    items = rng.integers(-8, 9, (100, 4)) / 8
    items[::2] = 4 * queries[0]
    case = queries, items, rng.random((20, 100)) < 0.1
    with session_options(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        actual = search(spark, VectorSearch(3, decimals=6).exact, *case)
    assert actual == brute_force_top_k(*case, k=3, decimals=6)
