"""Test branch-and-bound top-k search against brute force."""

import math

import numpy as np
import pytest

from nextread.llm.top_k import ColumnBlock, SearchSettings, search_top_k
from tests.llm.support import with_extra_columns
from tests.support import create_df, collect_sorted


def brute_force_top_k(
    queries: dict, vectors: dict, k: int, exclude_self: bool
) -> list[tuple]:
    rows = []
    for query_id, query in sorted(queries.items()):
        candidate_ids = [
            vec_id for vec_id in vectors if not (exclude_self and vec_id == query_id)
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vectors[vec_id])), vec_id)
            for vec_id in candidate_ids
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def create_embeddings_df(spark, vectors: dict, element_type: str = "long"):
    return create_df(
        spark, list(vectors.items()), f"vec_id long, embedding array<{element_type}>"
    )


@pytest.mark.parametrize("scale", [1, 10**8 + 7])
def test_multi_round_search_with_small_blocks_and_ties_matches_brute_force(
    spark, scale
):
    values = np.random.default_rng(0).integers(-3, 4, (600, 20)) * scale
    values[::3], values[7] = values[0], 0
    vectors = {2**40 - 11 * index: row for index, row in enumerate(values.tolist())}
    queries = dict(list(vectors.items())[:12])
    settings = SearchSettings(block_values=20 * 80, step_dimensions=3, wave_growth=2)
    result_df = search_top_k(
        create_embeddings_df(spark, queries),
        create_embeddings_df(spark, vectors),
        5,
        True,
        settings,
    )
    assert collect_sorted(result_df) == brute_force_top_k(queries, vectors, 5, True)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]


def test_overflowing_score_is_clamped_and_other_scores_stay_exact(spark):
    vectors = {1: [2**62, 1], 2: [1, 3], 3: [-4, 0], 4: [1, 2], 5: [0, 0]}
    result_df = search_top_k(
        create_embeddings_df(spark, vectors), create_embeddings_df(spark, vectors), 3
    )
    expected = brute_force_top_k(vectors, vectors, 3, False)
    assert collect_sorted(result_df) == [
        (*row[:3], min(row[3], 2**63 - 1)) for row in expected
    ]


def test_handles_edge_case_vectors(spark):
    valid_vectors = {
        1: [0.5, -2.0],
        2: [1.0],
        3: [],
        4: [-1.0, 0.25, 8.0],
        5: [0.5, -2.0],
    }
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [9.0]),
    ]
    rows = [*valid_vectors.items(), *invalid_rows, (1, [0.5, -2.0]), (2, [7.0])]
    df = create_df(spark, rows, "vec_id long, embedding array<float>")
    df = with_extra_columns(df, "tile", "score", "floor", "other")
    assert collect_sorted(search_top_k(df, df, 9)) == brute_force_top_k(
        valid_vectors, valid_vectors, 9, False
    )
    assert search_top_k(df.limit(0), df, 2).count() == 0
    assert search_top_k(df, df.limit(0), 2).count() == 0


def test_pruning_skips_most_values_when_few_dimensions_dominate():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(5000, 128)) * 0.9 ** np.arange(128)[::-1]
    block = ColumnBlock(np.arange(5000), vectors, 8)
    for query in vectors[:20]:
        ids, scores = block.search(query, 10, -np.inf, None)
        assert ids.tolist() == np.argsort(-(vectors @ query))[:10].tolist()
        np.testing.assert_allclose(scores, vectors[ids] @ query)
    assert block.values_read < 0.2 * 20 * vectors.size
