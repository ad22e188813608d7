"""Tests that sketch estimates stay within their error bounds."""

import numpy as np
from pyspark.sql.functions import expr

from nextread.operators.sketches import estimate_audiences, estimate_frequent_ids
from nextread.plans.vocabularies import approx_item_vocabulary
from tests.support import read_input, collect_sorted


def test_audience_estimates_are_within_tolerance_at_high_cardinality(spark):
    impressions_df = spark.range(600_000).selectExpr(
        "1 AS item_id", "id DIV 2 AS user_id", "id % 1001 AS timespent"
    )
    estimate = estimate_audiences(impressions_df).first()
    assert abs(estimate.users - 300_000) < 15_000
    assert abs(estimate.median_minutes - 500) <= 10
    assert abs(estimate.p90_minutes - 900) <= 10


def test_approx_vocabulary_contains_most_frequent_articles(spark, sample):
    impressions = read_input(sample, "impressions")
    counts = impressions[
        (impressions.timespent != 0) | (impressions.reaction == 1)
    ].item_id.value_counts()
    actual = approx_item_vocabulary(spark, sample).toArrow().to_pandas()
    actual = actual.sort_values(["freq", "item_id"], ascending=[False, True])
    assert actual.code.tolist() == list(range(500))
    assert (
        actual.freq.tolist()
        == counts[actual.item_id].tolist()
        == counts.head(500).tolist()
    )


def test_frequent_ids_returns_requested_size_when_few_ids_exceed_error_bound(spark):
    df = spark.range(60_000).select(expr("if(id % 2 = 0, id % 6, id) AS item_id"))
    actual = collect_sorted(
        estimate_frequent_ids(df, "item_id", size=10, tracked=100).select(
            "code", "item_id", "freq"
        )
    )
    assert len({item for _, item, _ in actual}) == 10
    assert {item for _, item, _ in actual[:3]} == {0, 2, 4}
    assert all(abs(freq - 10_000) <= 60_000 * 3.5 / 256 for *_, freq in actual[:3])
