"""Timestamp helpers for a log ordered only by ``seq``, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from nextread.functions.numbers import integer_divide

# Duration represented by one increment of ``seq``.
SEQ_INTERVAL = timedelta(milliseconds=100)
MICROSECOND = timedelta(microseconds=1)

# Default anchor timestamps for jobs.
LOG_START = datetime(2022, 2, 1, tzinfo=UTC)
LOG_END = datetime(2024, 1, 1, tzinfo=UTC)


def epoch_micros(dt: datetime) -> int:
    """Return microseconds since the Unix epoch, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - datetime(1970, 1, 1, tzinfo=UTC)) // MICROSECOND


def seq_to_timestamp(anchor: datetime, anchor_seq: int = 0) -> Column:
    """Convert ``seq`` to a timestamp, with ``anchor_seq`` mapping to ``anchor``."""
    elapsed_micros = (col("seq") - anchor_seq) * (SEQ_INTERVAL // MICROSECOND)
    return timestamp_micros(elapsed_micros + epoch_micros(anchor))


def utc_period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the epoch."""
    micros = unix_micros(timestamp)
    period_micros = period // MICROSECOND
    return integer_divide(micros - pmod(micros, lit(period_micros)), period_micros)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        utc_period_index(timestamp, timedelta(days=1)).cast("int")
    )
