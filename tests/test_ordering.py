"""Tests for row numbering and ranking across multiple partitions."""

from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, greatest, lit

from nextread.operators.ordering import (
    add_running_aggregates,
    max_before,
    add_global_row_number,
    sum_before,
    top_k,
)
from nextread.operators.tasks import sum_over_tasks
from nextread.operators.validation import flag_late_rows, with_stored_position
from tests.support import create_arrow_table, create_df, session_options, collect_sorted


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_global_row_numbers_are_consecutive_with_skewed_leading_sort_key(spark):
    df = spark.range(1000, numPartitions=5).withColumn("size", greatest(lit(900), "id"))
    numbered_df, row_count = add_global_row_number(
        df, [desc("size"), "id"], "number", first=1
    )
    expected = sorted(range(1000), key=lambda value: (-max(900, value), value))
    assert row_count == 1000
    assert collect_sorted(numbered_df.select("number", "id")) == list(
        enumerate(expected, 1)
    )


def test_running_aggregates_span_range_partitions(spark):
    values = np.random.default_rng(0).integers(-500, 500, 200).tolist()
    df = create_df(spark, list(enumerate(values)), "place int, value bigint")
    result_df = add_running_aggregates(
        df, ["place"], total=sum_before("value"), peak=max_before("value")
    )
    running_sums = accumulate(values, initial=0)
    running_maxes = [None, *accumulate(values, max)]
    assert collect_sorted(result_df) == list(
        zip(range(200), values, running_sums, running_maxes)
    )


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_is_exact_below_and_above_window_group_limit_threshold(spark, k):
    df = spark.range(9000, numPartitions=3).withColumn("group", col("id") % 2)
    top_k_df = top_k(df, ["group"], [desc("id")], k).select("group", "position", "id")
    expected = [
        (group, p, 9000 + group - 2 * p) for group in (0, 1) for p in range(1, k + 1)
    ]
    assert collect_sorted(top_k_df) == expected


def test_sum_over_tasks_with_multilevel_tree_aggregation(spark):
    def count_last_digits(batch):
        return np.bincount(batch["id"].to_numpy() % 10, minlength=10)

    counts = sum_over_tasks(
        spark.range(1000, numPartitions=11), count_last_digits, (10,), fan_in=2
    )
    assert counts.tolist() == [100] * 10


def test_stored_position_spans_files_row_groups_and_chunks(spark, tmp_path):
    seqs = (
        (np.arange(300) + 40 * np.random.default_rng(0).random(300) ** 9)
        .argsort()
        .tolist()
    )
    for index, name in enumerate(["a b", "a!", "a+"]):
        table = create_arrow_table(
            [(seq,) for seq in seqs[100 * index :][:100]], "seq bigint"
        )
        pq.write_table(table, tmp_path / f"{name}.parquet", row_group_size=16)
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "600"}):
        flagged_df = flag_late_rows(
            with_stored_position(spark.read.parquet(str(tmp_path))), chunk_rows=7
        )
        actual = collect_sorted(flagged_df.select("stored_position", "seq", "late"))
    assert actual == [
        (pos, seq, seq < max(seqs[: pos + 1])) for pos, seq in enumerate(seqs)
    ]
