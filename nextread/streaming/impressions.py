"""Streaming jobs on incoming impressions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from nextread.functions.clock import LOG_START, seq_to_timestamp
from nextread.operators.events import to_event_envelopes
from nextread.operators.statistics import ITEM_PREFIX
from nextread.sources.inputs import Inputs
from nextread.sources.scratch import resolve_output_dir
from nextread.sources.sinks import EVENT_OPTIONS, read_events
from nextread.stores.statistics import StatisticsStore
from nextread.streaming.runner import StreamingJob, for_each_batch, read_table_stream


def build_event_export_stream(
    impressions: DataFrame, items: DataFrame, base_dir: str, start: datetime = LOG_START
) -> StreamingJob:
    """Append each impression's event to ``<base_dir>/events`` as a JSON line, exactly once."""
    events = to_event_envelopes(impressions, items, seq_to_timestamp(start))
    writer = events.writeStream.format("json").options(
        path=f"{base_dir}/events",
        checkpointLocation=f"{base_dir}/checkpoint",
        **EVENT_OPTIONS,
    )
    return StreamingJob(
        writer, lambda: read_events(impressions.sparkSession, f"{base_dir}/events")
    )


def build_item_statistics_stream(impressions: DataFrame, base_dir: str) -> StreamingJob:
    """Maintain exact per-article statistics as impressions arrive."""
    store = StatisticsStore(impressions.sparkSession, base_dir, "item_id", ITEM_PREFIX)
    engagement = impressions.select("item_id", "timespent", "reaction")
    return StreamingJob(
        for_each_batch(engagement, base_dir, store.add), store.statistics.read
    )


def stream_export_events(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    start: datetime = LOG_START,
) -> DataFrame:
    """Export new impressions as JSON Lines events; the impression log begins at ``start``."""
    inputs = Inputs(spark, input_dir)
    base_dir = f"{resolve_output_dir(spark, output_dir)}/event_export"
    impressions = read_table_stream(inputs, "impressions", base_dir)
    return build_event_export_stream(
        impressions, inputs.items, base_dir, start
    ).catch_up()


def stream_item_statistics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the article statistics with new impressions."""
    base_dir = f"{resolve_output_dir(spark, output_dir)}/item_statistics"
    impressions = read_table_stream(Inputs(spark, input_dir), "impressions", base_dir)
    return build_item_statistics_stream(impressions, base_dir).catch_up()
