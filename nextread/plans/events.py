"""Jobs that convert impressions into events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextread.functions.clock import LOG_END, seq_to_timestamp
from nextread.functions.engagement import AUTHOR, ITEM_EVENTS
from nextread.operators.events import (
    to_event_envelopes,
    get_latest_events,
    get_latest_targets,
    to_indicator_events,
)
from nextread.operators.ordering import collect_ordered_list
from nextread.operators.trending import log_trends, rank_trends
from nextread.plans.splits import build_holdout_and_history
from nextread.settings import FULL_SETTINGS, Settings
from nextread.sources.inputs import Inputs
from nextread.sources.scratch import resolve_output_dir
from nextread.sources.sinks import write_events, write_partitioned


def export_events(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = FULL_SETTINGS,
    end: datetime = LOG_END,
) -> DataFrame:
    """Export the log as JSON Lines events, excluding held-out pairs; ``end`` is the log's last timestamp."""
    inputs = Inputs(spark, input_dir)
    _, history = build_holdout_and_history(inputs, settings)
    events = to_event_envelopes(
        history, inputs.items, seq_to_timestamp(end, inputs.last_seq)
    )
    return write_events(events, f"{resolve_output_dir(spark, output_dir)}/events")


def indicator_events(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the log's article and author events, partitioned by indicator."""
    inputs = Inputs(spark, input_dir)
    events = to_indicator_events(inputs.log, inputs.items)
    path = f"{resolve_output_dir(spark, output_dir)}/indicator_events"
    return write_partitioned(events, path, "indicator", [*ITEM_EVENTS, AUTHOR])


def cap_indicator_events(
    spark: SparkSession, input_dir: str, settings: Settings = FULL_SETTINGS
) -> DataFrame:
    """Return the cross-occurrence training data: each user's latest targets per indicator."""
    inputs = Inputs(spark, input_dir)
    events = to_indicator_events(inputs.log, inputs.items)
    return get_latest_targets(events, settings.cco.training_targets)


def recent_history(
    spark: SparkSession, input_dir: str, settings: Settings = FULL_SETTINGS
) -> DataFrame:
    """Build each user's cross-occurrence query from their latest events per indicator, newest first."""
    inputs = Inputs(spark, input_dir)
    events = get_latest_events(
        to_indicator_events(inputs.log, inputs.items), settings.cco.query_events
    )
    return events.groupBy("user_id", "indicator").agg(
        collect_ordered_list("target_id").alias("targets"),
        F.max("seq").alias("last_seq"),
    )


def hot_items(
    spark: SparkSession, input_dir: str, settings: Settings = FULL_SETTINGS
) -> DataFrame:
    """Rank trending articles by the acceleration of their long-read counts."""
    inputs = Inputs(spark, input_dir)
    events = to_indicator_events(inputs.log, inputs.items)
    return rank_trends(log_trends(events, inputs.last_seq, settings.cco)).rows
