"""Tests for the ranker training jobs on the sample dataset."""

import hashlib
import json
import math

import numpy as np
import pytest
from nextread.plans.candidates import ranking_table
from nextread.plans.candidates_sql import ASSEMBLE_FEATURES_SQL, RANKING_TABLE_SQL
from tests.plain_ranker import find_leaf, compute_positions
from tests.support import assert_same_rows, run_sql, to_pandas


@pytest.fixture(scope="module")
def labelled(sample):
    """Return the validation users' candidates, with each user assigned to fit, tune or eval."""
    pdf = run_sql(ASSEMBLE_FEATURES_SQL, sample).to_pandas().query("cohort == 'val'")
    users = sorted(
        set(pdf.user_id), key=lambda u: (hashlib.md5(b"42:%d" % u).hexdigest()[:8], u)
    )
    num_eval_users = math.ceil(len(users) / 5)
    splits = ["eval"] * num_eval_users + ["tune"] * math.ceil(
        (len(users) - num_eval_users) / 5
    )
    pdf = pdf.assign(split=pdf.user_id.map(dict(zip(users, splits))).fillna("fit"))
    return pdf.sort_values(["user_id", "item_id"], ignore_index=True)


def to_feature_dicts(ranker, pdf):
    return [dict(zip(ranker.feature_names, values.tolist())) for values in pdf.features]


def predict(ranker, pdf):
    return np.array(
        [
            sum(tree.leaf_values[find_leaf(tree, row)] for tree in ranker.trees)
            for row in to_feature_dicts(ranker, pdf)
        ]
    )


def get_positive_positions(pdf, scores):
    return compute_positions(pdf.user_id.to_numpy(), scores)[pdf.target == 1]


def random_baseline_mrr(pdf):
    groups = pdf.groupby("user_id").target.agg(["size", "sum"])
    return np.mean(
        [hits * np.mean(1 / np.arange(1, size + 1)) for size, hits in groups.to_numpy()]
    )


def test_ranking_table_supports_single_candidate_source(spark, odd):
    expected_sql = f"""
    SELECT * EXCLUDE (score_main, rank_main) FROM ({RANKING_TABLE_SQL}) WHERE rank_extra IS NOT NULL
    """
    assert_same_rows(
        ranking_table(spark, odd, sources=["extra"]), run_sql(expected_sql, odd)
    )
