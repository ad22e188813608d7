"""Incremental stores match a full recomputation despite failures, replays and reordered batches."""

import json
from functools import partial

import pytest

from nextread.operators.confidence import build_interaction_matrix
from nextread.operators.statistics import USER_PREFIX, user_statistics
from nextread.plans.ingest import import_event_deliveries
from nextread.plans.upserts import upsert_user_features
from nextread.settings import FULL_SETTINGS
from nextread.sources.batch_tables import KeyedTable
from nextread.sources.inputs import InvalidInputError
from nextread.stores.confidence import ConfidenceStore
from nextread.stores.events import EventStore
from nextread.stores.pair_counts import PairCountStore
from nextread.stores.statistics import StatisticsStore
from nextread.stores.trends import SlidingTrendStore
from nextread.streaming.feed_sql import STREAM_SLIDING_HOT_ITEMS_SQL
from tests.made_up import DAY, END, HOUR, SMALL_LOG, MICROSECOND, make_feed_row
from tests.support import (
    assert_same_rows,
    create_df,
    run_sql,
    stop_at_commit,
    collect_sorted,
    write_inputs,
)


@pytest.fixture
def halves(spark):
    return create_df(spark, SMALL_LOG[:6], "impressions"), create_df(
        spark, SMALL_LOG[6:], "impressions"
    )


def test_statistics_recover_from_failure_between_table_commits(spark, tmp_path, halves):
    older_df, newer_df = halves
    store = StatisticsStore(spark, tmp_path, "user_id", USER_PREFIX)
    store.add("newer", newer_df)
    with stop_at_commit("statistics", 1):
        store.add("older", older_df)
    store = StatisticsStore(spark, tmp_path, "user_id", USER_PREFIX)
    assert_same_rows(store.statistics.read(), user_statistics(newer_df))
    store.add("older", older_df)
    assert_same_rows(store.statistics.read(), user_statistics(older_df.union(newer_df)))


def test_statistics_written_as_patches_recover_from_failure(
    spark, tmp_path, monkeypatch
):
    patch_table_factory = partial(KeyedTable, rewrite_rows=0)
    monkeypatch.setattr("nextread.stores.statistics.KeyedTable", patch_table_factory)
    base_df, delta_df = (
        create_df(spark, rows, "impressions")
        for rows in (SMALL_LOG[:-1], SMALL_LOG[-1:])
    )
    open_store = partial(StatisticsStore, spark, tmp_path, "user_id", USER_PREFIX)
    open_store().add("most", base_df)
    with stop_at_commit("statistics", 1):
        open_store().add("last", delta_df)
    open_store().add("last", delta_df)
    manifest = json.loads(
        (tmp_path / "statistics" / "commits" / "000000001.json").read_text()
    )
    assert [is_patch for *_, is_patch in manifest["parts"]] == [False, True]
    assert_same_rows(
        open_store().statistics.read(), user_statistics(base_df.union(delta_df))
    )


def test_confidence_store_is_idempotent_and_order_independent(spark, tmp_path, halves):
    older_df, newer_df = halves
    for batch_id, batch_df in [
        ("newer", newer_df),
        ("older", older_df),
        ("newer", newer_df),
    ]:
        ConfidenceStore(spark, tmp_path).add(batch_id, batch_df)
    stored_df = ConfidenceStore(spark, tmp_path).read().drop("row_count", "last_seq")
    assert_same_rows(
        stored_df, build_interaction_matrix(older_df.union(newer_df), last_seq=10)
    )


def test_named_batch_upserts_into_store_bootstrapped_from_full_log(spark, tmp_path):
    upsert_user_features(
        spark, write_inputs(tmp_path / "log", impressions=SMALL_LOG[:6]), tmp_path
    )
    batch_dir = write_inputs(tmp_path / "delivery", impressions=SMALL_LOG[6:])
    with pytest.raises(InvalidInputError, match="built from other inputs"):
        upsert_user_features(spark, batch_dir, tmp_path)
    features_df = upsert_user_features(spark, batch_dir, tmp_path, batch="monday")
    assert_same_rows(
        features_df.drop("action"),
        user_statistics(create_df(spark, SMALL_LOG, "impressions")),
    )
    actions = [
        action for _, action in collect_sorted(features_df.select("user_id", "action"))
    ]
    assert actions == ["kept", "updated", "kept", "inserted", "updated"]


def test_pair_counts_are_decremented_when_item_is_evicted_from_history(spark, tmp_path):
    def create_reads_df(*rows):
        return create_df(spark, [(*row, 5, 0) for row in rows], "impressions")

    store = PairCountStore(spark, tmp_path, history_length=2)
    store.add(
        "first",
        create_reads_df(
            (1, 1, 10), (2, 1, 11), (3, 2, 10), (4, 2, 11), (5, 3, 12), (6, 3, 13)
        ),
    )
    second_batch_df = create_reads_df((7, 1, 12), (8, 3, 12), (9, 3, 11), (0, 2, 99))
    with stop_at_commit("histories", 1):
        store.add("second", second_batch_df)
    store = PairCountStore(spark, tmp_path, history_length=2)
    with pytest.raises(RuntimeError, match="finish batch second"):
        store.add("third", second_batch_df)
    store.add("second", second_batch_df)
    assert collect_sorted(store.counts.read()) == [(10, 11, 1), (11, 12, 2)]


def test_sliding_trends_recover_from_failure_and_evict_expired_state(spark, tmp_path):
    def make_read_event(user_id, item_id, day_offset, delay=HOUR):
        return make_feed_row(
            user_id, item_id, "read-big", END + day_offset * DAY, delay
        )

    batches = [
        [
            make_read_event(1, 10, 0),
            make_read_event(2, 11, 100, -100 * DAY),
            make_read_event(3, 12, 0, DAY),
        ],
        [
            make_read_event(1, 10, 0, DAY),
            make_read_event(4, 10, 0, DAY),
            make_read_event(5, 10, 0, DAY + MICROSECOND),
        ],
        [make_read_event(2, 11, 100, -30 * DAY), make_read_event(6, 10, 60)],
        [make_feed_row("guest", 10, "like", END + 200 * DAY)],
    ]

    def add_batch(batch_index):
        store = SlidingTrendStore(spark, tmp_path, DAY, FULL_SETTINGS.cco)
        store.add(
            str(batch_index), create_df(spark, batches[batch_index], "feed_events")
        )
        return store

    assert collect_sorted(add_batch(0).scores.read()) == [
        (10, 0, 0, 1, 1),
        (12, 0, 0, 1, 1),
    ]
    with stop_at_commit("counts", 1):
        add_batch(1)
    add_batch(1)
    assert collect_sorted(add_batch(2).scores.read()) == [
        (10, 0, 2, 1, -3),
        (12, 0, 1, 0, -2),
    ]
    store = add_batch(3)
    assert collect_sorted(store.scores.read()) == [(10, 1, 0, 0, 1), (11, 0, 1, 0, -2)]
    assert (store.remembered.read().count(), store.counts.read().count()) == (0, 2)
    assert json.loads((tmp_path / "_report.json").read_text()) == {"rows_too_late": 1}
    input_dir = write_inputs(tmp_path / "in", feed_events=sum(batches, []))
    assert_same_rows(store.history(), run_sql(STREAM_SLIDING_HOT_ITEMS_SQL, input_dir))


def line(day, **overrides):
    event = {
        "received_at": f"2023-03-{day}T00:00:00Z",
        "event_time": "2023-03-01T00:00:00Z",
        "entity_id": "1",
        "target_entity_id": "2",
        "event": "like",
        "entity_type": "user",
        "target_entity_type": "item",
    }
    return json.dumps(event | overrides) + "\n"


def test_files_added_to_imported_delivery_are_ingested_exactly_once(spark, tmp_path):
    delivery_dir = tmp_path / "deliveries" / "march"
    delivery_dir.mkdir(parents=True)
    (delivery_dir / "a.json").write_text(line(10) + line(10, event="share"))
    import_event_deliveries(spark, delivery_dir.parent, tmp_path)
    (delivery_dir / "b.json").write_text(line(11, entity_id="5"))
    for _ in range(2):
        events_df = import_event_deliveries(spark, delivery_dir.parent, tmp_path)
        assert collect_sorted(events_df.select("user_id")) == [(1,), (5,)]
    store = EventStore(spark, tmp_path / "event_store")
    assert (store.quarantine.read().count(), len(store.events.batches)) == (1, 2)


def test_import_deduplicates_events_quarantines_invalid_rows_and_resumes(
    spark, tmp_path
):
    deliveries_dir = tmp_path / "deliveries"
    deliveries_dir.mkdir()
    # The truncated JSON line is synthetic test data.
    (deliveries_dir / "a.json").write_text(
        line(20) + line(20, event="share") + '{"entity_id": "1\n'
    )
    (deliveries_dir / "b.json").write_text(line(10) + line(11, entity_id="guest"))
    with stop_at_commit("events", 1):
        import_event_deliveries(spark, deliveries_dir, tmp_path)
    events = (
        import_event_deliveries(spark, deliveries_dir, tmp_path).toArrow().to_pylist()
    )
    assert [(event["user_id"], event["first_received"].day) for event in events] == [
        (1, 10)
    ]
    quarantine_df = EventStore(spark, tmp_path / "event_store").quarantine.read()
    assert collect_sorted(quarantine_df.select("problem", "raw_line")) == [
        ("bad_json", '{"entity_id": "1'),
        ("bad_user_id", None),
        ("unknown_event", None),
    ]
