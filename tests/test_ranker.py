"""Tests for the LambdaRank model against reference computations on small query groups."""

from dataclasses import replace

import numpy as np
import pytest
from nextread.models.trees import Ranker, Tree
from nextread.settings import RankerSettings
from nextread.sources.inputs import InvalidInputError
from tests.made_up import TREES
from tests.plain_ranker import find_leaf
from tests.support import create_df

LABELLED_SCHEMA = "user_id long, item_id long, target int, features array<double>"
FEATURE_NAMES = ("noise", "signal", "sparse")
USERS, GROUP = 60, 12
NO_SAMPLING_SETTINGS = RankerSettings(
    rounds=3,
    feature_fraction=1,
    row_fraction=1,
    max_leaves=5,
    max_depth=3,
    min_leaf_rows=5,
)


@pytest.fixture(scope="module")
def data(spark):
    """Generate labelled rows where positives tend to have high ``signal`` and missing ``sparse``.

    A user may have zero, one or several positives.
    """
    rng = np.random.default_rng(0)
    features = rng.integers(0, 10, (USERS * GROUP, 3)).astype(float)
    features[rng.random(len(features)) < 0.3, 2] = np.nan
    relevance = (
        features[:, 1] + 4 * np.isnan(features[:, 2]) + rng.normal(0, 2, len(features))
    )
    user_ids = np.arange(len(features)) // GROUP
    labels = (relevance > 11).astype(int)
    rows = list(zip(user_ids, range(len(user_ids)), labels, features.tolist()))
    return user_ids, labels, features, create_df(spark, rows, LABELLED_SCHEMA)


def route(tree, features):
    return np.array(
        [find_leaf(tree, dict(zip(FEATURE_NAMES, row))) for row in features]
    )


def test_ranker_save_and_load_round_trip(spark, tmp_path):
    trees = tuple(Tree(*row) for row in sorted(TREES))
    ranker = Ranker(("rank_extra", "e1", "e0", "us_read_ratio", "score_main"), trees)
    ranker.save(spark, tmp_path)
    assert Ranker.load(spark, tmp_path) == ranker


def test_from_table_rejects_unknown_features(spark):
    with pytest.raises(InvalidInputError, match="unknown features.*us_read_ratio"):
        Ranker.from_table(
            create_df(spark, TREES, "ranker_trees"),
            ["score_main", "rank_extra", "e0", "e1"],
        )


def test_from_table_rejects_model_exceeding_leaf_limit(spark):
    settings = RankerSettings(max_model_leaves=7)
    with pytest.raises(InvalidInputError, match="8 leaves"):
        Ranker.from_table(create_df(spark, TREES, "ranker_trees"), [], settings)
