"""Tests that downstream jobs reuse saved models without retraining."""

import inspect
import shutil
from functools import partial

import numpy as np
import pandas as pd
import pytest

from nextread.cli import find_jobs
from nextread.plans import trials
from nextread.plans.cooccurrence_sql import CCO_CANDIDATES_SQL
from nextread.plans.splits_sql import PREPARE_SPLITS_SQL
from nextread.settings import FULL_SETTINGS, QUICK_SETTINGS, apply_overrides
from tests.support import (
    read_input,
    run_sql,
    run_concurrently,
    to_pandas,
)


@pytest.fixture(scope="module")
def runs(spark, sample, tmp_path_factory):
    def run_job(job, output_dir):
        return to_pandas(job(spark, sample, output_dir)), output_dir

    cases = {
        "copied": trials.publish_from_copied_run,
        "published": trials.publish_with_own_ranker,
        "refreshed": trials.refresh_item_features,
    }
    return run_concurrently(
        {
            name: partial(run_job, job, tmp_path_factory.mktemp(name))
            for name, job in cases.items()
        }
    )


def read_older_item_ids(folder):
    impressions = read_input(folder, "impressions")
    return set(impressions.item_id[10 * impressions.seq <= 9 * impressions.seq.max()])


def test_publish_adds_new_articles_without_changing_existing_scores(runs, sample):
    actual = runs["published"].result()[0]
    older_ids = read_older_item_ids(sample)
    scores_by_run = {
        run: {
            row.user_id: dict(zip(row.item_id, row.scores))
            for row in run_pdf.itertuples()
        }
        for run, run_pdf in actual.groupby("run")
    }
    assert all(scores.keys() <= older_ids for scores in scores_by_run["train"].values())
    assert any(
        scores.keys() - older_ids for scores in scores_by_run["publish"].values()
    )
    for user, train_scores in scores_by_run["train"].items():
        for item, score in scores_by_run["publish"][user].items():
            assert score == train_scores.get(item, score)
            assert (
                item in train_scores
                or item not in older_ids
                or score <= min(train_scores.values())
            )


def test_publish_from_copied_run_recomputes_only_cco_ranks(runs, sample):
    actual = runs["copied"].result()[0]
    test_users = run_sql(f"FROM ({PREPARE_SPLITS_SQL}) WHERE split = 'test'", sample)[
        "user_id"
    ]
    ranked = run_sql(
        f"FROM ({CCO_CANDIDATES_SQL}) ORDER BY rank_cco", sample
    ).to_pandas()
    eligible = {
        "publish": ranked,
        "train": ranked[ranked.item_id.isin(read_older_item_ids(sample))],
    }
    for run, run_pdf in actual.groupby("run"):
        expected = eligible[run].groupby("user_id").item_id.agg(list)
        assert sorted(run_pdf.user_id) == sorted(set(test_users.to_pylist()))
        for row in run_pdf.itertuples():
            assert list(row.cco_items) == expected.get(row.user_id, [])[:50]
            ranks = {item: rank for rank, item in enumerate(row.cco_items, 1)}
            assert np.nan_to_num(row.cco_ranks).tolist() == [
                ranks.get(i, 0) for i in row.item_id
            ]
            assert not (np.isnan(row.als_ranks) & np.isnan(row.cco_ranks)).any()
            assert len(row.item_id) <= 20 and (np.diff(row.scores) <= 0).all()
    pairs = actual.explode(["item_id", "scores", "als_ranks", "cco_ranks"]).dropna(
        subset="item_id"
    )
    pairs[["als_ranks", "cco_ranks"]] = (
        pairs[["als_ranks", "cco_ranks"]].astype(float).fillna(-1)
    )
    joined = pd.merge(
        *(run_pdf for _, run_pdf in pairs.groupby("run")), on=["user_id", "item_id"]
    )
    ranks_match = (joined.als_ranks_x == joined.als_ranks_y) & (
        joined.cco_ranks_x == joined.cco_ranks_y
    )
    assert (
        0 < ranks_match.sum() < len(joined)
        and (joined.scores_x == joined.scores_y)[ranks_match].all()
    )
    common_als_pairs = joined[(joined.als_ranks_x >= 0) & (joined.als_ranks_y >= 0)]
    assert (common_als_pairs.als_ranks_x == common_als_pairs.als_ranks_y).all()


def test_jobs_default_to_full_settings_and_quick_settings_only_reduce_training_sizes():
    job_params = (inspect.signature(job).parameters for job in find_jobs().values())
    assert all(
        params["settings"].default is FULL_SETTINGS
        for params in job_params
        if "settings" in params
    )
    overrides = {
        "als": {"factors": 700, "rounds": 100},
        "ranker": {"rounds": 1000, "patience": 250},
    }
    assert apply_overrides(QUICK_SETTINGS, overrides) == FULL_SETTINGS
