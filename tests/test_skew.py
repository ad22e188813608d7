"""Query plans stay balanced when the data is heavily skewed towards one key."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from nextread.operators.candidates import shortlist_with_gaps
from nextread.operators.events import get_latest_events
from nextread.operators.joins import (
    select_id_columns,
    filter_by_items,
    keep_users,
    join_lookup,
)
from nextread.operators.statistics import user_statistics
from nextread.plans.candidates import get_labelled_candidates
from nextread.sources.inputs import Inputs
from tests.support import get_physical_plan, session_options, collect_sorted

ROWS = 120_000
HOT_USER_ID = -1


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Simulate large data: disable auto-broadcast and lower the skew threshold to a few KB."""
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_options(spark, options):
        yield


@pytest.fixture
def rows(spark):
    return spark.range(ROWS, numPartitions=8).select(
        when(col("id") % 2 == 0, HOT_USER_ID)
        .otherwise(col("id") % 500)
        .alias("user_id"),
        col("id").alias("item_id"),
        (-col("id")).cast("double").alias("score"),
    )


def test_join_lookup_uses_skew_join_between_aggregations_on_join_key(rows):
    first_items_df = rows.groupBy("user_id").agg(F.min("item_id").alias("first"))
    spans_df = (
        join_lookup(rows, first_items_df, "user_id")
        .groupBy("user_id")
        .agg(expr("max(item_id - first)"))
    )
    assert dict(spans_df.collect())[HOT_USER_ID] == ROWS - 2
    assert "skew=true" in get_physical_plan(spans_df)


@pytest.mark.parametrize(
    ("threshold", "max_rows", "is_broadcast"),
    [("1", 10, True), ("1", 9, False), ("-1", 10, False)],
)
def test_ids_are_broadcast_only_when_enabled_and_within_row_limit(
    spark, rows, threshold, max_rows, is_broadcast
):
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        ids_df = select_id_columns(
            spark.range(10).toDF("item_id"), "item_id", max_rows=max_rows
        )
        assert (
            "BroadcastHashJoin" in get_physical_plan(filter_by_items(rows, ids_df))
        ) == is_broadcast


def test_ranks_with_gaps_are_exact_without_sorting_hot_user_in_one_partition(rows):
    candidates_df = rows.selectExpr(
        "*", "'val' AS cohort", "0 AS target", "item_id % 10000 = 0 AS eligible"
    )
    shortlist_df = shortlist_with_gaps(candidates_df, "score", 3, "rank").select(
        "item_id", "rank"
    )
    assert collect_sorted(shortlist_df) == [(0, 0), (10_000, 5_000), (20_000, 10_000)]
    assert "skew=true" in get_physical_plan(
        shortlist_df
    ) and "Generate" not in get_physical_plan(shortlist_df)


def test_impressions_are_filtered_to_candidate_users_before_shuffle_by_pair(spark, odd):
    plan_lines = get_physical_plan(
        get_labelled_candidates(Inputs(spark, odd))
    ).splitlines()
    scan_indices = [
        index for index, line in enumerate(plan_lines) if "impressions" in line
    ]
    for scan_index in scan_indices:
        parent_nodes = (
            line
            for line in reversed(plan_lines[:scan_index])
            if "Join" in line or "Aggregate" in line
        )
        assert "LeftSemi" in next(parent_nodes)
    assert len(scan_indices) == 2


def test_latest_events_applies_window_limit_before_shuffle_even_after_user_join(rows):
    events_df = rows.selectExpr("user_id", "'like' AS indicator", "item_id AS seq")
    latest_df = get_latest_events(
        keep_users(events_df, rows.select("user_id").distinct()), 100
    )
    assert "row_number(), 100, Partial" in get_physical_plan(latest_df)


def test_statistics_use_partial_aggregation_before_first_shuffle(rows):
    impressions_df = rows.selectExpr(
        "user_id", "int(item_id % 7) AS timespent", "int(item_id % 3) AS reaction"
    )
    pre_shuffle_plan = get_physical_plan(user_statistics(impressions_df)).rpartition(
        "Exchange"
    )[2]
    assert "partial_count" in pre_shuffle_plan
