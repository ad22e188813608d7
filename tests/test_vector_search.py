"""Tests for dot-product vector search against a brute-force NumPy reference."""

import numpy as np
import pytest
from nextread.operators.vector_cells import ConeBounds, build_cone_index
from nextread.operators.vector_search import VectorSearch
from nextread.plans.factors import confidence_matrix
from nextread.settings import IndexSettings
from tests.support import (
    create_df,
    measure_shuffle_writes,
    to_pandas,
    collect_sorted,
)

VECTORS_SCHEMA = "item_id long, vector array<double>"


def search(spark, search_fn, queries, items, excluded):
    results_df = search_fn(
        create_df(
            spark,
            list(enumerate(queries.tolist())),
            "query_id long, vector array<double>",
        ),
        create_df(spark, list(enumerate(items.tolist())), VECTORS_SCHEMA),
        create_df(spark, np.argwhere(excluded).tolist(), "query_id long, item_id long"),
    )
    return collect_sorted(results_df.select("query_id", "position", "item_id", "score"))


def count_scored_pairs(caplog):
    return sum(
        record.args[0] for record in caplog.records if record.msg.startswith("scoring")
    )


def brute_force_top_k(queries, items, excluded, k, decimals):
    rows = []
    for query, scores in enumerate((queries @ items.T).round(decimals)):
        ranked_items = [
            item
            for item in np.argsort(-scores, kind="stable")
            if not excluded[query, item]
        ]
        rows += [
            (query, rank, item, scores[item])
            for rank, item in enumerate(ranked_items[:k], 1)
        ]
    return rows


@pytest.fixture(scope="module")
def awkward():
    """Return edge cases: varied norms, one-third duplicates, zero vectors and heavy exclusions."""
    rng = np.random.default_rng(0)
    items = rng.integers(-8, 9, (300, 4)) * 2.0 ** rng.integers(-9, 1, (300, 1))
    items[100:200], items[200:210] = items[0], 0
    queries = rng.integers(-8, 9, (70, 4)) / 8
    queries[0] = 0
    excluded = rng.random((70, 300)) < 0.1
    excluded[1], excluded[2, 3:] = True, True
    return queries, items, excluded


@pytest.mark.parametrize("tile_items", [4, 40, 1000])
def test_exact_search_is_independent_of_tile_size(spark, awkward, tile_items):
    searcher = VectorSearch(7, decimals=1, tile_items=tile_items, tile_queries=30)
    assert search(spark, searcher.exact, *awkward) == brute_force_top_k(
        *awkward, k=7, decimals=1
    )


def test_exact_search_prunes_most_pairs_for_clustered_unit_vectors(spark, caplog):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(12, 16))[np.arange(10_100) % 12]
    points += rng.normal(0, 0.1, points.shape)
    queries, items = np.split(
        points / np.linalg.norm(points, axis=1, keepdims=True), [100]
    )
    excluded = rng.random((100, 10_000)) < 0.001
    with caplog.at_level("INFO", "nextread.operators.vector_search"):
        results = search(
            spark, VectorSearch(5, 9, tile_items=1000).exact, queries, items, excluded
        )
    assert results == brute_force_top_k(queries, items, excluded, k=5, decimals=9)
    assert 0 < count_scored_pairs(caplog) < 0.2 * excluded.size


def test_exact_search_skips_cone_pruning_when_ineffective(spark, monkeypatch):
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(300, 100))
    items = rng.normal(size=(1200, 100))
    excluded = rng.random((300, 1200)) < 0.01
    monkeypatch.delattr(ConeBounds, "promising")
    results = search(
        spark, VectorSearch(5, 6, tile_items=100).exact, queries, items, excluded
    )
    assert results == brute_force_top_k(queries, items, excluded, k=5, decimals=6)


def test_cone_upper_bound_holds_for_all_items_in_cell(spark, awkward):
    queries, items, _ = awkward
    vector_dfs = [
        create_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
        for vectors in (queries, items)
    ]
    cones, cells = build_cone_index(*vector_dfs, len(items), IndexSettings())
    item_cells = [
        cell for _, cell in collect_sorted(cells.items.select("item_id", "cell"))
    ]
    assert (queries @ items.T <= cones.bounds(queries)[0][:, item_cells]).all()
    assert np.bincount(item_cells, minlength=len(cells.sizes)).tolist() == cells.sizes


def test_approximate_search_handles_cell_of_duplicate_vectors(spark, awkward):
    results = search(
        spark, VectorSearch(7, decimals=12, tile_items=50).approximate, *awkward
    )
    expected = brute_force_top_k(*awkward, k=7, decimals=12)
    matches = {(q, item, score) for q, _, item, score in results} & {
        (q, i, s) for q, _, i, s in expected
    }
    assert len(matches) >= 0.9 * len(expected)


def assert_approximate_top_k(results, query_ids, item_ids, scores, k, first_rank):
    """Assert that ``results`` has correct scores in rank order and tie-aware recall@k >= 0.9."""
    results.columns = ["query", "item", "score", "rank"]
    results = results.sort_values(
        ["query", "score", "item"], ascending=[True, False, True]
    )
    query_indices = query_ids.get_indexer(results["query"])
    item_indices = item_ids.get_indexer(results["item"])
    np.testing.assert_allclose(
        results.score, scores[query_indices, item_indices], atol=6e-7
    )
    assert (results["rank"] == results.groupby("query").cumcount() + first_rank).all()
    assert results["rank"].max() < k + first_rank
    assert not results.duplicated(["query", "item"]).any()
    kth_best_scores = np.sort(scores, axis=1)[:, -k].round(6)
    assert (results.score >= kth_best_scores[query_indices]).sum() >= 0.9 * k * len(
        query_ids
    )


@pytest.mark.parametrize("shard_entries", [500, 60])
def test_exact_search_is_independent_of_shard_size(spark, awkward, shard_entries):
    searcher = VectorSearch(7, decimals=1, shard_entries=shard_entries)
    assert search(spark, searcher.exact, *awkward) == brute_force_top_k(
        *awkward, k=7, decimals=1
    )


def test_queries_with_overestimated_score_floor_are_retried(
    spark, awkward, monkeypatch
):
    def overestimate_floors(self, queries, k):
        return queries.selectExpr("query_id", "double(query_id % 20) AS floor")

    monkeypatch.setattr(
        "nextread.operators.shards.ShardSearch._guess_floors", overestimate_floors
    )
    searcher = VectorSearch(7, decimals=1, tile_items=40, shard_entries=200)
    assert search(spark, searcher.exact, *awkward) == brute_force_top_k(
        *awkward, k=7, decimals=1
    )


@pytest.mark.parametrize("method", ["exact", "approximate"])
def test_queries_are_not_shuffled_per_probed_cell(spark, method):
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(2_000, 64))
    items = rng.normal(size=(2_500, 64))
    inputs = queries, items, np.zeros((2_000, 2_500), bool)
    search_fn = getattr(VectorSearch(5, 6, tile_items=200), method)
    _, shuffle_bytes = measure_shuffle_writes(
        spark, lambda: search(spark, search_fn, *inputs)
    )
    assert 0 < shuffle_bytes < 2 * (queries.nbytes + items.nbytes)


@pytest.mark.parametrize(
    ("shard_entries", "tile_items"), [(5000, 40), (500, 1000), (200, 1000)]
)
def test_exact_search_matches_brute_force_with_multipart_shards(
    spark, awkward, shard_entries, tile_items
):
    size_options = {
        "tile_items": tile_items,
        "shard_entries": shard_entries,
        "part_entries": 70,
    }
    searcher = VectorSearch(7, decimals=1, **size_options)
    assert search(spark, searcher.exact, *awkward) == brute_force_top_k(
        *awkward, k=7, decimals=1
    )


def test_results_are_not_shuffled_per_shard_part(spark):
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(500, 4))
    items = rng.normal(size=(2_000, 4))
    inputs = queries, items, np.zeros((500, 2_000), bool)
    searcher = VectorSearch(100, 6, part_entries=1_000)
    results = []
    _, shuffle_bytes = measure_shuffle_writes(
        spark, lambda: results.extend(search(spark, searcher.exact, *inputs))
    )
    assert results == brute_force_top_k(*inputs, k=100, decimals=6)
    assert shuffle_bytes < 8 * len(results)


def test_queries_are_shuffled_once_regardless_of_part_count(spark):
    vectors = np.random.default_rng(0).normal(size=(3_000, 64))
    inputs = (vectors, vectors, np.eye(3_000, dtype=bool))
    baseline_results = []
    multipart_results = []
    searchers = VectorSearch(5, 6), VectorSearch(5, 6, part_entries=vectors.size // 8)
    _, baseline_bytes = measure_shuffle_writes(
        spark,
        lambda: baseline_results.extend(
            search(spark, searchers[0].approximate, *inputs)
        ),
    )
    _, multipart_bytes = measure_shuffle_writes(
        spark,
        lambda: multipart_results.extend(
            search(spark, searchers[1].approximate, *inputs)
        ),
    )
    assert multipart_results == baseline_results
    assert multipart_bytes < 1.1 * baseline_bytes
