"""Streams produce exactly-once results across restarts, with new files arriving in any order."""

from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, raise_error, when

from nextread.cli import find_jobs
from nextread.operators.hits import count_hits
from nextread.sources import files
from nextread.sources.daily import DayPartitionedTable
from nextread.sources.inputs import SCHEMAS, Inputs, InvalidInputError
from nextread.stores.hits import HitStore
from nextread.streaming.feed import build_indicator_counts_stream
from nextread.streaming.impressions import build_event_export_stream
from nextread.streaming.impressions_sql import STREAM_EXPORT_EVENTS_SQL
from nextread.streaming.runner import for_each_batch, read_table_stream
from tests import made_up
from tests.support import (
    Stopped,
    create_arrow_table,
    assert_same_rows,
    run_sql,
    run_concurrently,
    get_job_sql,
    collect_sorted,
    write_inputs,
)

STREAMED_TABLES = {
    "stream_item_statistics": ["impressions"],
    "stream_validate_feed": ["feed_events"],
    "stream_indicator_counts": ["feed_events"],
    "stream_hot_items": ["feed_events"],
    "stream_recent_history": ["feed_events"],
    "stream_retire_read_items": ["feed_events"],
    "stream_served_lists": ["rec_responses"],
    "stream_rerank_responses": ["rec_responses"],
    "stream_served_hits": ["rec_responses", "feed_events"],
}


def run_with_interruptions(spark, name, root):
    """Write rows in random order as two batches, running the job after each with one retry."""
    job = find_jobs()[name]
    tables = made_up.make_edge_case_tables()
    streamed_tables = STREAMED_TABLES[name]
    for table in streamed_tables:
        (root / "in" / f"{table}.parquet").mkdir(parents=True)
    input_dir = write_inputs(
        root / "in",
        **{t: rows for t, rows in tables.items() if t not in streamed_tables},
    )
    failure_count = 0
    for batch_index in range(2):
        for table in streamed_tables:
            row_order = np.random.default_rng(5).permutation(len(tables[table]))
            rows = create_arrow_table(tables[table], SCHEMAS[table]).take(
                row_order[batch_index::2]
            )
            pq.write_table(
                rows, root / "in" / f"{table}.parquet" / f"{batch_index}.parquet"
            )
        try:
            result_df = job(spark, input_dir, root / "out")
        except StreamingQueryException as error:
            assert "Stopped" in str(error)
            failure_count += 1
            result_df = job(spark, input_dir, root / "out")
    return result_df.toArrow(), run_sql(get_job_sql(job), input_dir), failure_count


@pytest.fixture(scope="module")
def interrupted(spark, tmp_path_factory):
    """Run each job, failing it once in its second micro-batch just after one table commits."""
    original_publish = files.publish_json
    failed_jobs = set()

    def publish_and_fail_once(session, path, content):
        original_publish(session, path, content)
        job_root = path.partition("/out/")[0]
        if (
            "/commits/" in path
            and "micro-batch-1" in content["batches"]
            and job_root not in failed_jobs
        ):
            failed_jobs.add(job_root)
            raise Stopped

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "publish_json", publish_and_fail_once)
        return run_concurrently(
            {
                name: partial(
                    run_with_interruptions, spark, name, tmp_path_factory.mktemp(name)
                )
                for name in STREAMED_TABLES
            }
        )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_restarted_stream_matches_batch_result(interrupted, name):
    result, expected, failure_count = interrupted[name].result()
    assert_same_rows(result, expected)
    assert failure_count == 1


def test_export_writes_no_duplicates_after_mid_batch_failure(spark, tmp_path):
    def run_export(should_fail):
        impressions_df = read_table_stream(
            inputs, "impressions", tmp_path / "out", batches=1
        )
        is_failing_row = lit(should_fail) & (col("seq") == made_up.SMALL_LOG[-1][0])
        impressions_df = impressions_df.withColumn(
            "seq",
            when(is_failing_row, raise_error("Stopped")).otherwise(impressions_df.seq),
        )
        stream = build_event_export_stream(
            impressions_df.coalesce(1), inputs.items, tmp_path / "out"
        )
        stream.writer.option("maxRecordsPerFile", 2)
        return stream.catch_up()

    tables = made_up.make_edge_case_tables() | {"impressions": made_up.SMALL_LOG}
    inputs = Inputs(spark, write_inputs(tmp_path / "in", **tables))
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_export(should_fail=True)
    assert (tmp_path / "out" / "checkpoint" / "offsets" / "0").exists()
    assert_same_rows(
        run_export(should_fail=False), run_sql(STREAM_EXPORT_EVENTS_SQL, inputs.folder)
    )


def test_count_hits_handles_hot_user_item_pair(spark):
    def create_time_series_df(time_col, step_minutes):
        time_expr = f"timestamp_seconds(60 * id) AS {time_col}"
        return spark.range(0, 30_000, step_minutes).selectExpr(
            "id", "1L user_id", "2L item_id", time_expr
        )

    hits_df = count_hits(
        create_time_series_df("served_at", 2),
        create_time_series_df("event_time", 3),
        timedelta(days=7),
    )
    first_hits = {start: -(-start // 3) * 3 for start in range(0, 29_998, 2)}
    assert collect_sorted(
        hits_df.selectExpr("id", "hits", "unix_seconds(first_hit) DIV 60")
    ) == [
        (start, len(range(first_hit, min(start + 7 * 1440, 30_000), 3)), first_hit)
        for start, first_hit in first_hits.items()
    ]


def test_hit_store_batch_io_is_independent_of_history_length(
    spark, tmp_path, monkeypatch
):
    def create_daily_df(first_day, num_days, hour, *columns):
        time_expr = (
            f"timestamp_seconds(id DIV 50 * 86400 + {hour * 3600}) AS {columns[0]}"
        )
        ids_df = spark.range(
            50 * first_day, 50 * (first_day + num_days), numPartitions=1
        )
        return ids_df.selectExpr(
            "id % 50 AS user_id", "1L AS item_id", time_expr, *columns[1:]
        )

    def add_batch(batch_id, served_days, event_days, hour=1):
        served_df = create_daily_df(
            *served_days, 0, "served_at", "id AS response_id", "0 AS position"
        )
        existing_files = set(tmp_path.rglob("*.parquet"))
        _ = scanned_files.clear()
        store.add(
            batch_id,
            served_df,
            create_daily_df(*event_days, hour, "event_time", "'like' AS event"),
        )
        new_files = set(tmp_path.rglob("*.parquet")) - existing_files
        return sum(pq.read_metadata(path).num_rows for path in new_files), len(
            scanned_files
        )

    def read_and_track_files(table, days):
        scanned_files.update((df := original_read(table, days)).inputFiles())
        return df

    store = HitStore(spark, tmp_path, timedelta(days=7))
    original_read = DayPartitionedTable.read
    scanned_files = set()
    monkeypatch.setattr(DayPartitionedTable, "read", read_and_track_files)
    add_batch("short history", (0, 10), (0, 10))
    baseline_io = add_batch("early day", (10, 1), (10, 1))
    add_batch("long history", (11, 60), (11, 60))
    assert (
        add_batch("later day", (71, 1), (71, 1))
        == baseline_io
        == (50 + 50 + 8 * 50, 16)
    )
    add_batch("late events and a redelivery", (3, 1), (0, 1), hour=2)
    hits = dict(store.hits().select("response_id", "hits").collect())
    assert hits == {
        response_id: min(7, 72 - response_id // 50) + (response_id < 50)
        for response_id in range(72 * 50)
    }


def test_indicator_counts_batch_updates_only_affected_state_rows(spark, tmp_path):
    def process_batch(name, user_ids):
        rows = [
            made_up.make_feed_row(user_id, user_id, "like", made_up.END)
            for user_id in user_ids
        ]
        pq.write_table(
            create_arrow_table(rows, SCHEMAS["feed_events"]),
            input_dir / f"{name}.parquet",
        )
        feed_df = spark.readStream.schema(SCHEMAS["feed_events"]).parquet(
            str(input_dir)
        )
        counts_stream = build_indicator_counts_stream(feed_df, tmp_path / "out")
        (
            query := counts_stream.writer.trigger(availableNow=True).start()
        ).awaitTermination()
        num_rows_updated = sum(
            state["numRowsUpdated"] for state in query.lastProgress["stateOperators"]
        )
        return num_rows_updated, counts_stream.read().first().users

    (input_dir := tmp_path / "in").mkdir()
    assert process_batch("history", range(2000)) == (3 * 2000 + 1, 2000)
    assert process_batch("batch", range(1995, 2010)) == (3 * 10 + 1, 2010)


def test_single_file_is_split_into_micro_batches_and_rejected_if_modified(
    spark, tmp_path
):
    input_dir = write_inputs(tmp_path / "in", impressions=made_up.SMALL_LOG)
    batch_sizes = []
    impressions_df = read_table_stream(
        Inputs(spark, input_dir), "impressions", tmp_path
    )
    writer = for_each_batch(
        impressions_df,
        tmp_path,
        lambda _, batch_df: batch_sizes.append(batch_df.count()),
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert sorted(batch_sizes) == [3, 4, 4]
    write_inputs(tmp_path / "in", impressions=made_up.SMALL_LOG[:2])
    with pytest.raises(InvalidInputError, match="built from other inputs"):
        read_table_stream(Inputs(spark, input_dir), "impressions", tmp_path)
