"""Tests that per-user candidate lists are filtered and ranked without extra shuffles."""

from nextread.operators.candidates import Eligibility, rank_without_gaps
from tests.support import assert_same_rows, session_options, measure_shuffle_writes

USERS, LENGTH = 200, 100


def make_rules_and_lists(spark, fresh_df=None):
    """Build eligibility rules and candidate lists for a mix of target, holdout and other users.

    The last 20 users have no impressions.
    """
    impressions_df = spark.range(900).selectExpr(
        "id % 180 AS user_id", "id % 8 AS item_id"
    )
    targets_df = spark.range(0, USERS, 3).toDF("user_id")
    holdout_df = spark.range(1, USERS, 3).selectExpr(
        "id AS user_id", "id % 5 AS item_id"
    )
    key_exprs = f"id DIV {LENGTH} AS user_id", f"id % {LENGTH} AS item_id"
    candidates_df = spark.range(USERS * LENGTH).selectExpr(
        *key_exprs, "id % 7 AS score", "int(id) AS position"
    )
    return Eligibility(impressions_df, targets_df, holdout_df, fresh_df), candidates_df


def test_keep_listed_returns_same_rows_as_keep(spark):
    rules, candidates_df = make_rules_and_lists(
        spark, spark.range(0, LENGTH, 2).toDF("item_id")
    )
    assert_same_rows(rules.keep_listed(candidates_df), rules.keep(candidates_df))


def test_filtering_and_ranking_shuffle_candidates_once(spark):
    rules, candidates_df = make_rules_and_lists(spark)
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_rows, _ = measure_shuffle_writes(
            spark,
            lambda: rank_without_gaps(
                rules.keep_listed(candidates_df), "cco"
            ).toArrow(),
        )
    assert USERS * LENGTH <= shuffled_rows < 1.1 * USERS * LENGTH
