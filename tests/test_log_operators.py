"""Tests for impression log operators against hand-computed values."""

import json

import pytest
from pyspark.errors import SparkRuntimeException

from nextread.functions.engagement import event_name
from nextread.operators.candidates import Eligibility
from nextread.operators.confidence import build_interaction_matrix
from nextread.operators.splits import assign_splits, get_last_engaged, remove_holdout
from nextread.operators.statistics import user_statistics
from nextread.operators.vocabulary import build_vocabulary, decode_ids, encode_ids
from nextread.plans.splits import write_splits
from tests.made_up import SMALL_LOG
from tests.support import create_df, collect_sorted


@pytest.fixture
def log(spark):
    return create_df(spark, SMALL_LOG, "impressions")


@pytest.fixture
def targets(spark):
    return create_df(spark, [(1,), (4,)], "target_users")


@pytest.fixture
def holdout(log, targets):
    return get_last_engaged(log, targets).filter("user_id != 5")


def test_reaction_overrides_reading_time_and_long_read_threshold_is_configurable(log):
    names = [name for _, name in collect_sorted(log.select("seq", event_name()))]
    assert names[:6] == ["read-big", "non_act", "read-small", "like", "dislike", "like"]
    assert (
        log.filter("seq = 2").select(event_name(long_read_minutes=2)).first()[0]
        == "read-big"
    )


def test_all_rows_of_a_holdout_pair_are_excluded_from_history(
    log, targets, holdout, tmp_path
):
    splits_df = write_splits(assign_splits(log, targets, holdout), f"{tmp_path}/splits")
    assert dict(splits_df.select("seq", "split").collect()) == {
        0: "test",
        3: "val",
        4: "val_true",
        5: "train",
        8: "val",
        9: "train",
        10: "val_true",
    }
    report = json.loads((tmp_path / "splits" / "_report.json").read_text())
    assert report == {"validation_users_without_history": 1}


def test_confidence_sums_recency_weights(log, holdout):
    matrix_df = build_interaction_matrix(remove_holdout(log, holdout), last_seq=10)
    expected = {(1, 10): 1.0, (2, 12): 1.0, (2, 13): 4.2, (5, 12): 6.2}
    assert {row[:2]: row[2] for row in collect_sorted(matrix_df)} == pytest.approx(
        expected
    )


def test_unread_impressions_count_as_seen_but_holdout_pair_does_not(
    spark, log, targets, holdout
):
    candidates_df = create_df(
        spark, [(u, i, 1.0) for u in (1, 2) for i in range(10, 14)], "main_candidates"
    )
    eligible_df = Eligibility(log, targets, holdout).keep(candidates_df).drop("score")
    assert collect_sorted(eligible_df) == [
        (1, 12, "test", 0),
        (1, 13, "test", 0),
        (2, 10, "val", 1),
    ]


def test_user_statistics_handle_ties_and_empty_subsets(log):
    stats = {row[0]: row[1:] for row in user_statistics(log).collect()}
    assert stats[1][:6] == (2.5, 2.5, 0, 5, 0, 1.0)
    assert stats[2][:14] == (1.4, 1, 0, 4, 0, 1.5, 0.25, 0, 1, 0, -0.25, 0, -1, 0)
    assert stats[2][14:] == (1.75, 1.5, 0, 4, 0, 3.0, 1 / 3, 0, 1, 0, -1 / 3, 0, -1, 0)
    assert (
        stats[3][:14] == stats[3][14:] == (0, 0, 0, 0, 0, *[None] * 5, -1, -1, -1, -1)
    )
    assert stats[4][14:] == (None,) * 14


def test_multi_batch_vocabulary_encodes_ids_and_rejects_unknown_codes(spark):
    def create_ids_df(*values):
        return create_df(spark, [(value,) for value in values], "item_id bigint")

    vocabulary = build_vocabulary("item_id", create_ids_df(9, 10), create_ids_df(2, 9))
    encoded_df = encode_ids(create_ids_df(9, 2, 10, 77), vocabulary, "item_id")
    assert collect_sorted(encoded_df) == [
        (2, 1, True),
        (9, 0, True),
        (10, 2, True),
        (77, 0, False),
    ]
    with pytest.raises(SparkRuntimeException, match="code 3 is not in the vocabulary"):
        decode_ids(create_ids_df(3).toDF("code"), vocabulary, "item_id").collect()
