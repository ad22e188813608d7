"""Convert impressions to named events and select each user's latest events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, stack, unix_micros, when

from nextread.functions.engagement import AUTHOR, LONG_READ, event_name
from nextread.operators.joins import select_id_columns, filter_by_items, join_lookup
from nextread.operators.ordering import top_k

USER_TYPE = "user"
ITEM_TYPE = "item"


def to_event_envelopes(
    log: DataFrame, items: DataFrame, event_time: Column
) -> DataFrame:
    """Convert impressions of known articles to the six-field schema that event consumers expect."""
    impressions = filter_by_items(
        log.filter(event_name().isNotNull()), select_id_columns(items, "item_id")
    )
    return impressions.select(
        event_time.alias("eventTime"),
        col("user_id").cast("string").alias("entityId"),
        col("item_id").cast("string").alias("targetEntityId"),
        event_name().alias("event"),
        lit(USER_TYPE).alias("entityType"),
        lit(ITEM_TYPE).alias("targetEntityType"),
    )


def attach_author(log: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``source_id``, dropping impressions of articles without metadata."""
    return join_lookup(log, select_id_columns(items, "item_id", "source_id"), "item_id")


def to_indicator_events(log: DataFrame, items: DataFrame) -> DataFrame:
    """Emit one event per impression of a known article, plus an author event per long read."""
    events = log.withColumn("event", event_name()).filter(col("event").isNotNull())
    return _with_author_events(attach_author(events, items))


def stored_to_indicator_events(events: DataFrame, items: DataFrame) -> DataFrame:
    """Like ``to_indicator_events``, for stored events.

    Article metadata is optional, and ``seq`` is the event time in microseconds.
    """
    with_author = join_lookup(
        events, select_id_columns(items, "item_id", "source_id"), "item_id", "left"
    )
    return _with_author_events(with_author.withColumn("seq", unix_micros("event_time")))


def get_latest_targets(
    events: DataFrame,
    limit: int,
    keys: Sequence[str] = ("user_id", "indicator"),
    target_col: str = "target_id",
) -> DataFrame:
    """Return each group's latest ``limit`` distinct targets with ``last_seq``; lower ids win ties."""
    deduplicated = events.groupBy(*keys, target_col).agg(F.max("seq").alias("last_seq"))
    return top_k(deduplicated, keys, [desc("last_seq"), target_col], limit).drop(
        "position"
    )


def get_latest_events(events: DataFrame, limit: int, *tiebreakers: str) -> DataFrame:
    """Return the latest ``limit`` events per user and indicator, newest at ``position`` 1."""
    return top_k(events, ["user_id", "indicator"], [desc("seq"), *tiebreakers], limit)


def _with_author_events(events: DataFrame) -> DataFrame:
    author = when(col("event") == LONG_READ, col("source_id"))
    stacked = stack(lit(2), "event", "item_id", lit(AUTHOR), author)
    return (
        events.select("seq", "user_id", stacked.alias("indicator", "target_id"))
        .filter(col("target_id").isNotNull())
        .select("seq", "indicator", "user_id", "target_id")
    )
