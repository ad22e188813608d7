"""Streaming jobs on the live event feed.

Except for the sliding trends job, these jobs accept arbitrarily late events and use no watermarks,
so a job that deduplicates redeliveries keeps state for every relevant event indefinitely.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from nextread.functions.clock import LOG_END, MICROSECOND, epoch_micros, utc_date
from nextread.operators.feed import (
    EVENT_KEY,
    feed_validation_error,
    is_user_item_event,
    get_valid_events,
)
from nextread.operators.joins import union_all
from nextread.operators.ordering import collect_ordered_list, top_k
from nextread.operators.trending import TREND_SCHEMA, trend_scores
from nextread.plans.lists import get_servable_main_candidates
from nextread.session import run_concurrently
from nextread.settings import FULL_SETTINGS, CooccurrenceSettings, Settings
from nextread.sources.batch_tables import KeyedTable
from nextread.sources.inputs import Inputs
from nextread.sources.scratch import resolve_output_dir
from nextread.stores.events import EventStore
from nextread.stores.lists import ListStore
from nextread.stores.trends import SlidingTrendStore
from nextread.streaming.runner import (
    StreamingJob,
    deduplicate_stream,
    for_each_batch,
    read_table_stream,
)

# An event that first arrives more than this long after its event time is reported as late.
LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)


def build_feed_validation_stream(feed: DataFrame, base_dir: str) -> StreamingJob:
    """Ingest the feed into the event store; the output table reconciles row counts by arrival day."""
    spark = feed.sparkSession
    store = EventStore(spark, base_dir)
    schema = "day date, delivered bigint, invalid bigint"
    deliveries = KeyedTable(spark, f"{base_dir}/deliveries", schema, ["day"])

    def process_batch(batch_id: str, batch_df: DataFrame) -> None:
        daily_counts = batch_df.groupBy(utc_date("received_at").alias("day")).agg(
            count("*").alias("delivered"),
            count(feed_validation_error()).alias("invalid"),
        )
        run_concurrently(
            spark,
            lambda: store.add(batch_id, batch_df),
            lambda: deliveries.merge(
                batch_id, daily_counts, *_sum_columns("delivered", "invalid")
            ),
        )

    def compute_daily_metrics() -> DataFrame:
        delay = unix_micros("first_received") - unix_micros("event_time")
        accepted = store.events.read().select(
            utc_date("first_received").alias("day"),
            lit(1).alias("accepted"),
            (delay > LATE_ARRIVAL_THRESHOLD // MICROSECOND).cast("int").alias("late"),
        )
        return (
            union_all([deliveries.read(), accepted])
            .groupBy("day")
            .agg(*_sum_columns("delivered", "invalid", "accepted", "late"))
            .withColumn("repeated", col("delivered") - col("invalid") - col("accepted"))
        )

    return StreamingJob(
        for_each_batch(feed, base_dir, process_batch), compute_daily_metrics
    )


def build_indicator_counts_stream(feed: DataFrame, base_dir: str) -> StreamingJob:
    """Maintain exact distinct counts of events, users and articles per event date and indicator.

    Structured Streaming doesn't support distinct aggregations, so each event is expanded into three
    key rows (event, user and article), which are deduplicated in streaming state and then counted.
    """
    stacked_keys = expr("""stack(3,
            'events', user_id, item_id, unix_micros(event_time),
            'users', user_id, 0L, 0L,
            'items', 0L, item_id, 0L) AS (counted, user_id, item_id, moment)""")
    metrics = ("events", "users", "items")
    events = get_valid_events(feed).withColumn("day", utc_date("event_time"))
    key_rows = events.select("day", "event", stacked_keys)
    grouped = deduplicate_stream(key_rows, key_rows.columns).groupBy("day", "event")
    counts = grouped.agg(
        *[count_if(col("counted") == name).alias(name) for name in metrics]
    )
    table = KeyedTable(
        feed.sparkSession, f"{base_dir}/counts", counts.schema, ["day", "event"]
    )
    return StreamingJob(
        for_each_batch(counts, base_dir, table.upsert, "update"), table.read
    )


def build_hot_items_stream(
    feed: DataFrame, base_dir: str, end: datetime, settings: CooccurrenceSettings
) -> StreamingJob:
    """Maintain each article's trending score over the fixed window ending at ``end``."""
    window_micros = timedelta(days=settings.trending_days) // MICROSECOND
    age = epoch_micros(end) - unix_micros("event_time")
    is_primary_in_window = (col("event") == settings.primary) & age.between(
        0, window_micros - 1
    )
    events = deduplicate_stream(
        get_valid_events(feed).filter(is_primary_in_window), EVENT_KEY
    )
    table = KeyedTable(
        feed.sparkSession, f"{base_dir}/scores", TREND_SCHEMA, ["item_id"]
    )
    scores = trend_scores(events, age, window_micros)
    return StreamingJob(
        for_each_batch(scores, base_dir, table.upsert, "update"), table.read
    )


def build_sliding_hot_items_stream(
    feed: DataFrame,
    base_dir: str,
    settings: CooccurrenceSettings,
    allowed_lateness: timedelta = LATE_ARRIVAL_THRESHOLD,
) -> StreamingJob:
    """Maintain trending scores as of the latest arrival; the output table is the score history."""
    store = SlidingTrendStore(feed.sparkSession, base_dir, allowed_lateness, settings)
    return StreamingJob(for_each_batch(feed, base_dir, store.add), store.history)


def build_recent_history_stream(
    feed: DataFrame, base_dir: str, max_events: int
) -> StreamingJob:
    """Maintain each user's latest ``max_events`` events per indicator, evicting older ones."""
    keys = ["user_id", "event"]
    schema = (
        "user_id bigint, event string, targets array<bigint>, times array<timestamp>"
    )
    table = KeyedTable(feed.sparkSession, f"{base_dir}/histories", schema, keys)

    def process_batch(batch_id: str, events: DataFrame) -> None:
        entries = inline(arrays_zip("targets", "times")).alias("item_id", "event_time")
        stored = table.read(matching=events.select(*keys)).select(*keys, entries)
        all_events = events.unionByName(stored).distinct()
        latest = top_k(
            all_events, keys, [desc("event_time"), "item_id"], max_events
        ).groupBy(*keys)
        targets = collect_ordered_list("item_id")
        times = collect_ordered_list("event_time")
        table.upsert(
            batch_id, latest.agg(targets.alias("targets"), times.alias("times"))
        )

    return StreamingJob(
        for_each_batch(
            get_valid_events(feed).select(*EVENT_KEY), base_dir, process_batch
        ),
        lambda: table.read().selectExpr(*keys, "targets", "times[0] AS last_time"),
    )


def build_read_item_removal_stream(
    feed: DataFrame, candidates: DataFrame, base_dir: str, settings: Settings
) -> StreamingJob:
    """Maintain lists of scored ``candidates``, removing articles the user read, liked or disliked."""
    store = ListStore(feed.sparkSession, base_dir, settings.list_length)
    store.publish(candidates)
    pairs = feed.filter(
        is_user_item_event() & col("event").isin(*settings.cco.blacklist)
    ).select(
        _parse_canonical_id("entity_id").alias("user_id"),
        _parse_canonical_id("target_entity_id").alias("item_id"),
    )
    return StreamingJob(
        for_each_batch(pairs.dropna(), base_dir, store.retire), store.lists.read
    )


def stream_validate_feed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and deduplicate new feed rows, and return row counts per arrival day."""
    feed, base_dir = _open_feed_stream(
        Inputs(spark, input_dir), output_dir, "validated_feed"
    )
    return build_feed_validation_stream(feed, base_dir).catch_up()


def stream_indicator_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the daily counts per indicator with new feed rows, correcting past days."""
    feed, base_dir = _open_feed_stream(
        Inputs(spark, input_dir), output_dir, "indicator_counts"
    )
    return build_indicator_counts_stream(feed, base_dir).catch_up()


def stream_hot_items(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = FULL_SETTINGS,
    end: datetime = LOG_END,
) -> DataFrame:
    """Update the articles' trending scores as of ``end`` with new feed rows."""
    feed, base_dir = _open_feed_stream(
        Inputs(spark, input_dir), output_dir, f"hot_items/{epoch_micros(end)}"
    )
    return build_hot_items_stream(feed, base_dir, end, settings.cco).catch_up()


def stream_sliding_hot_items(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = FULL_SETTINGS,
) -> DataFrame:
    """Replay the feed in arrival order and return each article's trending score history."""
    base_dir = f"{resolve_output_dir(spark, output_dir)}/sliding_hot_items"
    feed = read_table_stream(
        Inputs(spark, input_dir), "feed_events", base_dir, order_by="received_at"
    )
    return build_sliding_hot_items_stream(feed, base_dir, settings.cco).catch_up()


def stream_recent_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = FULL_SETTINGS,
) -> DataFrame:
    """Update each user's latest events per indicator with new feed rows."""
    feed, base_dir = _open_feed_stream(
        Inputs(spark, input_dir), output_dir, "recent_history"
    )
    return build_recent_history_stream(
        feed, base_dir, settings.cco.query_events
    ).catch_up()


def stream_retire_read_items(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = FULL_SETTINGS,
) -> DataFrame:
    """Remove newly read, liked or disliked articles from the target users' lists."""
    inputs = Inputs(spark, input_dir)
    feed, base_dir = _open_feed_stream(inputs, output_dir, "live_lists")
    inputs.claim(
        base_dir, "impressions", "main_candidates", "target_users", "fresh_items"
    )
    candidates = get_servable_main_candidates(inputs)
    return build_read_item_removal_stream(
        feed, candidates, base_dir, settings
    ).catch_up()


def _open_feed_stream(
    inputs: Inputs, output_dir: str | None, job_name: str
) -> tuple[DataFrame, str]:
    base_dir = f"{resolve_output_dir(inputs.spark, output_dir)}/{job_name}"
    return read_table_stream(inputs, "feed_events", base_dir), base_dir


def _sum_columns(*col_names: str) -> list[Column]:
    return [zeroifnull(F.sum(name)).alias(name) for name in col_names]


def _parse_canonical_id(col_name: str) -> Column:
    """Cast a string ID to bigint, returning null for non-canonical forms like ``007`` or ``7.0``."""
    parsed_id = col(col_name).try_cast("bigint")
    return when(parsed_id.cast("string") == col(col_name), parsed_id)
