"""Engagement signals derived from impressions. A null reaction means no reaction."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

# Event names shared with the producers and consumers of the event feed.
LONG_READ = "read-big"
SHORT_READ = "read-small"
LIKE = "like"
DISLIKE = "dislike"
UNREAD = "non_act"
AUTHOR = "author"
ITEM_EVENTS = (LONG_READ, SHORT_READ, LIKE, DISLIKE, UNREAD)

LONG_READ_MINUTES = 3


def reaction() -> Column:
    """Return the reaction code, defaulting to 0 when null."""
    return coalesce("reaction", lit(0))


def is_engaged() -> Column:
    """Return a predicate matching reads and reactions of any kind."""
    return (col("timespent") != 0) | (col("reaction") != 0)


def is_positive() -> Column:
    """Return a predicate matching likes and reads, including disliked reads."""
    return (col("timespent") != 0) | (col("reaction") == 1)


def event_name(long_read_minutes: int = LONG_READ_MINUTES) -> Column:
    """Map an impression to its event name. Reactions override read time; unknown codes yield null."""
    minutes = col("timespent")
    read_event = (
        when(minutes == 0, UNREAD)
        .when(minutes < long_read_minutes, SHORT_READ)
        .otherwise(LONG_READ)
    )
    code = reaction()
    return when(code == 0, read_event).when(code == 1, LIKE).when(code == -1, DISLIKE)
