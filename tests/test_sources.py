"""Tests for input schema validation, sinks and the scratch directory."""

import json
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from nextread.plans.events import export_events
from nextread.plans.ingest import (
    ingest_impressions,
    ingest_item_meta,
    ingest_unnumbered_log,
)
from nextread.sources.inputs import Inputs, InvalidInputError
from nextread.sources.scratch import (
    CHECKPOINT_DIR_CONFIG_KEY,
    ScratchTable,
    resolve_checkpoint_dir,
)
from nextread.sources.sinks import write_lists
from tests.made_up import SMALL_LOG
from tests.support import create_arrow_table, create_df, collect_sorted, write_inputs


@pytest.mark.parametrize(
    ("schema", "message"),
    [
        ("id bigint", "user_id is missing"),
        ("user_id string", "user_id is string, not bigint"),
    ],
)
def test_missing_or_mistyped_column_fails_schema_validation(
    spark, tmp_path, schema, message
):
    pq.write_table(create_arrow_table([], schema), tmp_path / "target_users.parquet")
    with pytest.raises(InvalidInputError, match=message):
        Inputs(spark, tmp_path).table("target_users")


def test_ingests_log_with_narrow_types_and_no_seq_column(spark, tmp_path):
    schema = "user_id int, item_id int, timespent tinyint, reaction tinyint"
    raw_table = create_arrow_table([row[1:] for row in SMALL_LOG], schema)
    pq.write_table(raw_table, tmp_path / "impressions.parquet")
    ingest_unnumbered_log(spark, tmp_path, tmp_path / "out")
    assert (
        collect_sorted(Inputs(spark, tmp_path / "out" / "sequenced").log) == SMALL_LOG
    )


def test_duplicate_item_id_fails_ingestion(spark, tmp_path):
    input_dir = write_inputs(tmp_path, item_meta=[(1, 1, []), (2, 1, []), (2, 3, [])])
    with pytest.raises(InvalidInputError, match="item_id 2 comes 2 times"):
        ingest_item_meta(spark, input_dir)


def test_ingestion_is_idempotent_and_empty_partition_is_readable(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in", impressions=SMALL_LOG)
    output_dir = tmp_path / "out"
    output_dir.mkdir()
    (output_dir / "notes.txt").write_text("not the job's file")
    for _ in range(2):
        ingest_impressions(spark, input_dir, output_dir)
    table_path = output_dir / "checked_impressions"
    assert spark.read.parquet(f"{table_path}/status=accepted").count() == len(SMALL_LOG)
    assert spark.read.parquet(f"{table_path}/status=quarantined").count() == 0
    assert (output_dir / "notes.txt").exists()


def test_write_lists_uses_gzip_parquet_and_overwrites_previous_output(spark, tmp_path):
    for user_id in (1, 2):
        lists_df = write_lists(
            create_df(spark, [(user_id, [5])], "user_id long, item_id array<long>"),
            tmp_path,
        )
    assert collect_sorted(lists_df) == [(2, [5])]
    file_metadata = [
        pq.read_metadata(path) for path in (tmp_path / "lists").glob("*.parquet")
    ]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"GZIP"}


def test_events_are_exported_as_json_lines_with_utc_millisecond_timestamps(
    spark, tmp_path
):
    input_dir = write_inputs(
        tmp_path / "in",
        impressions=SMALL_LOG[:2],
        item_meta=[(10, None, None)],
        target_users=[(1,)],
    )
    export_events(spark, input_dir, tmp_path, end=datetime(2030, 5, 1, tzinfo=UTC))
    lines = "".join(
        path.read_text() for path in (tmp_path / "events").glob("*.json")
    ).splitlines()
    assert [json.loads(line) for line in lines] == [
        {
            "eventTime": "2030-04-30T23:59:59.900Z",
            "entityId": "1",
            "targetEntityId": "10",
            "event": "read-big",
            "entityType": "user",
            "targetEntityType": "item",
        }
    ]


def test_scratch_tables_use_configured_dir_and_drop_only_their_own_files(spark):
    dropped_table, retained_table = (
        ScratchTable(spark.range(3), f"trial-{label}") for label in ("dropped", "kept")
    )
    dropped_table.drop()
    remaining_paths = Path(spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY)).glob("*/trial-*")
    assert [path.name.split("-")[1] for path in remaining_paths] == ["kept"]
    assert retained_table.rows.count() == 3


@pytest.mark.parametrize("master", ["yarn", "spark://example.invalid:7077"])
def test_checkpoint_dir_never_falls_back_to_local_disk_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONFIG_KEY):
        resolve_checkpoint_dir(session)
