"""Tests for reports against hand-computed values on a small impression log.

Users 1, 4 and 6 are the target users. The holdout articles for users 2, 3 and 5 are 10, 11 and 12.
"""

import math

import pytest
from nextread.plans.evaluation import rerank_lift
from nextread.plans.reports import (
    FUNNEL_STAGES,
    author_exposure,
    candidate_funnel,
    cold_start_report,
)
from nextread.plans.splits import validation_size_report
from tests.made_up import SMALL_LOG
from tests.support import collect_sorted, write_inputs


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    user1_candidates = [
        (1, 10, 9.0),
        (1, 12, 1.0),
        (1, 12, 2.0),
        (1, 13, 3.0),
        (1, 14, None),
        (1, 99, 0.0),
    ]
    other_candidates = [
        (4, 12, 1.0),
        (4, 14, 2.0),
        (2, 11, 5.0),
        (2, 14, 4.0),
        (2, 10, 3.0),
        (3, 14, 1.0),
    ]
    return write_inputs(
        tmp_path_factory.mktemp("small"),
        impressions=SMALL_LOG,
        item_meta=[
            (10, 7, [1.0]),
            (11, 7, [0.0]),
            (12, 7, [0.0]),
            (13, 8, []),
            (14, 8, [0.0]),
        ],
        target_users=[(1,), (4,), (6,)],
        fresh_items=[(10,), (12,), (14,), (99,)],
        main_candidates=user1_candidates + other_candidates,
        extra_candidates=[(3, 11, 0.0)],
        ranker_trees=[(0, ["e0"], [0.5], [True], [-1], [-2], [0.0, 1.0])],
    )


def test_candidate_funnel(spark, small):
    actual = {row[:3]: row[3:] for row in candidate_funnel(spark, small).collect()}

    def get_stage_counts(source, cohort):
        return [actual[source, cohort, stage] for stage in FUNNEL_STAGES]

    # Dropped in order: a duplicate and a null score, then articles 13 (stale), 10 (already seen)
    # and 99 (no metadata).
    assert get_stage_counts("main", "test") == [
        (8, 2),
        (6, 2),
        (5, 2),
        (4, 2),
        (4, 2),
        (3, 2),
    ]
    assert get_stage_counts("main", "val") == [(4, 2)] * 3 + [(3, 2)] * 3
    assert (
        get_stage_counts("extra", "val") == [(1, 1)] * 6
        and get_stage_counts("extra", "test") == [(0, 0)] * 6
    )


def test_cold_start_report(spark, small):
    assert collect_sorted(cold_start_report(spark, small)) == [
        (1, 2, 1, 1, 3, "ready"),
        (4, 1, 0, 0, 4, "never_engaged"),
        (6, 0, 0, 0, 4, "no_history"),
    ]


def test_author_exposure(spark, small):
    # Articles 12 and 99 are recommended to user 1, and articles 14 and 12 to user 4.
    actual = {row[0]: row[1:] for row in author_exposure(spark, small).collect()}
    assert actual == {
        7: (2, 1, 2, 2, 0.5),
        8: (1, 1, 1, 1, 0.25),
        None: (1, 1, 1, 1, 0.25),
    }


def test_rerank_lift(spark, small):
    # The ranker ranks both holdout articles first; the main retriever ranks both second.
    actual = {row[0]: row[1:] for row in rerank_lift(spark, small).collect()}
    assert actual["ranker"] == actual["extra"] == (2, 2, 1, 1)
    assert actual["main"] == pytest.approx((2, 2, 0.5, 1 / math.log2(3)))


def test_validation_size_report(spark, small):
    # Even 250 draws sample all three users. Only user 2 has engaged rows outside the holdout pair.
    splits = [
        ("test", 1, 1, 1),
        ("train", 0, 0, 0),
        ("val", 2, 1, 2),
        ("val_true", 3, 3, 3),
    ]
    expected = [
        (draws, *split) for draws in (250, 2_500, 25_000, 250_000) for split in splits
    ]
    assert collect_sorted(validation_size_report(spark, small)) == expected
