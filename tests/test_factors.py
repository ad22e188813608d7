"""Tests for ALS training and retrieval, using a dense NumPy reference and holdout accuracy."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
from nextread.plans import factors as jobs
from nextread.plans import trials
from nextread.plans.factors_sql import CONFIDENCE_MATRIX_SQL, PAIR_CONFIDENCE_SQL
from tests.support import (
    read_clean_vectors,
    create_df,
    read_input,
    run_sql,
    run_concurrently,
    to_pandas,
)

MATRIX_SCHEMA = "user_id long, item_id long, confidence double"


def load_dense_matrix(sql, folder):
    """Return the dense user-item confidence matrix, with 0 for unobserved pairs."""
    pairs = run_sql(sql, folder).to_pandas()
    return pairs.pivot(index="user_id", columns="item_id", values="confidence").fillna(
        0
    )


def solve_ridge_rows(confidence, fixed_factors, ridge):
    """Solve each row's weighted ridge regression directly from the normal equations."""
    solutions = []
    for row in confidence:
        penalty = ridge.at(np.count_nonzero(row)) * np.eye(fixed_factors.shape[1])
        normal_matrix = (
            fixed_factors.T * np.where(row == 0, 1, row) @ fixed_factors + penalty
        )
        solutions.append(np.linalg.solve(normal_matrix, fixed_factors.T @ row))
    return np.array(solutions)


def weighted_squared_error(confidence, user_factors, item_factors):
    return (
        np.where(confidence == 0, 1, confidence)
        * ((confidence != 0) - user_factors @ item_factors.T) ** 2
    ).sum()


def reference_als(confidence, item_factors, ridge, num_iterations):
    losses = []
    for _ in range(num_iterations):
        user_factors = solve_ridge_rows(confidence, item_factors, ridge)
        item_factors = solve_ridge_rows(confidence.T, user_factors, ridge)
        penalty = sum(
            ridge.at(np.count_nonzero(confidence, axis=axis)) @ (factors**2).sum(axis=1)
            for axis, factors in ((1, user_factors), (0, item_factors))
        )
        losses.append(
            weighted_squared_error(confidence, user_factors, item_factors) + penalty
        )
    return user_factors, item_factors, losses


@pytest.fixture(scope="module")
def runs(spark, sample, planted, odd, tmp_path_factory):
    def run_job(job, input_dir, output_dir):
        return to_pandas(job(spark, input_dir, output_dir)), output_dir

    cases = {
        "factors": (trials.als_factors, sample),
        "candidates": (trials.als_candidates, planted),
        "lists": (trials.als_top_lists, planted),
        "search": (trials.als_rank_search, sample),
        "warm": (jobs.als_warm_start, sample),
    }
    return run_concurrently(
        {
            name: partial(run_job, *case, tmp_path_factory.mktemp(name))
            for name, case in cases.items()
        }
    )


def test_factors_cover_all_ids_and_score_observed_pairs_higher(runs, sample):
    actual, _ = runs["factors"].result()
    matrix = load_dense_matrix(CONFIDENCE_MATRIX_SQL, sample)
    factor_pdfs = [
        actual[actual.kind == kind].sort_values("id") for kind in ("user", "item")
    ]
    assert [pdf.id.tolist() for pdf in factor_pdfs] == [
        list(matrix.index),
        list(matrix.columns),
    ]
    user_factors, item_factors, confidence = (
        *(np.stack(pdf.factors) for pdf in factor_pdfs),
        matrix.to_numpy(),
    )
    assert (
        weighted_squared_error(confidence, user_factors, item_factors)
        < confidence.sum()
    )
    scores = user_factors @ item_factors.T
    assert scores[confidence > 0].mean() > 2 * scores[confidence == 0].mean()
    assert scores[confidence == 1].mean() > 2 * scores[confidence == 0].mean()


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_fold_in_user_factors_match_ridge_solution(request, spark, tables):
    folder = request.getfixturevalue(tables)
    vectors = read_clean_vectors(folder)
    target_ids = read_input(folder, "target_users").user_id
    matrix = load_dense_matrix(PAIR_CONFIDENCE_SQL, folder).reindex(
        columns=vectors.index, fill_value=0
    )
    matrix = matrix[matrix.index.isin(target_ids) & matrix.any(axis=1)]
    actual = to_pandas(jobs.als_fold_in_users(spark, folder)).sort_values("user_id")
    assert actual.user_id.tolist() == list(matrix.index)
    assert actual["items"].tolist() == np.count_nonzero(matrix, axis=1).tolist()
    expected = solve_ridge_rows(
        matrix.to_numpy(), vectors.to_numpy(), jobs.CONTENT_RIDGE
    )
    np.testing.assert_allclose(np.stack(actual.factors), expected, atol=1e-9)


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed matrix where one user read every article and every user read one article."""
    rng = np.random.default_rng(0)
    confidence = (rng.random((40, 25)) < 0.12) * rng.integers(1, 6, (40, 25)).astype(
        float
    )
    confidence[0], confidence[:, 0] = 2.0, 1.0
    rows = [
        (user, item, confidence[user, item]) for user, item in np.argwhere(confidence)
    ]
    return confidence, create_df(spark, rows, MATRIX_SCHEMA)
