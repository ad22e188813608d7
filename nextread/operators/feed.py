"""Validate the live event feed. All functions support both streaming and batch DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from nextread.functions.engagement import ITEM_EVENTS
from nextread.functions.numbers import parse_id
from nextread.operators.events import ITEM_TYPE, USER_TYPE

# Deduplication key: valid rows that match on these columns are deliveries of the same event.
EVENT_KEY = ["user_id", "item_id", "event", "event_time"]


def is_user_item_event() -> Column:
    """Return whether a feed row's entity is a user and its target is an article."""
    is_user = col("entity_type").eqNullSafe(USER_TYPE)
    return is_user & col("target_entity_type").eqNullSafe(ITEM_TYPE)


def feed_validation_error() -> Column:
    """Return a feed row's error code, or null if valid. Case and whitespace are significant."""
    return (
        when(col("event_time").isNull(), "no_event_time")
        .when(parse_id(col("entity_id")).isNull(), "bad_user_id")
        .when(parse_id(col("target_entity_id")).isNull(), "bad_item_id")
        .when(~is_user_item_event(), "wrong_type")
        .when(col("event").isNull() | ~col("event").isin(*ITEM_EVENTS), "unknown_event")
    )


def get_valid_events(feed: DataFrame) -> DataFrame:
    """Return valid rows with ids cast to bigint. Redelivered events are not deduplicated."""
    return feed.filter(feed_validation_error().isNull()).select(
        col("entity_id").try_cast("bigint").alias("user_id"),
        col("target_entity_id").try_cast("bigint").alias("item_id"),
        "event",
        "event_time",
        "received_at",
    )


def get_invalid_rows(feed: DataFrame) -> DataFrame:
    """Return invalid rows as received, with the error code in a ``problem`` column."""
    return feed.withColumn("problem", feed_validation_error()).filter(
        col("problem").isNotNull()
    )
