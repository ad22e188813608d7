"""Count the events that occur within an attribution window after an article is served."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    stack,
    timestamp_micros,
    unix_micros,
)

from nextread.functions.clock import MICROSECOND, utc_period_index
from nextread.operators.joins import PAIR_KEY, join_lookup, union_all

# Each pair's rows are partitioned into time buckets of this length for sorting.
_TIME_BUCKET = timedelta(hours=12)


def count_hits(served: DataFrame, events: DataFrame, window: timedelta) -> DataFrame:
    """Return the distinct ``served`` rows whose pair has events within ``window`` of ``served_at``.

    Adds the event count, ``hits``, and the earliest event time, ``first_hit``. To avoid a range
    join, the window boundaries are unioned and sorted with the events. The hit count is the number
    of events at or after the window start minus the number at or after its end. The cost for a hot
    pair is therefore O(serves + events), not O(serves * events), and is spread over time buckets.
    """
    start = unix_micros("served_at")
    duration = window // MICROSECOND
    inclusive_end = timestamp_micros(start + duration - 1)
    buckets = sequence(
        utc_period_index("served_at", _TIME_BUCKET),
        utc_period_index(inclusive_end, _TIME_BUCKET),
    )
    endpoints = stack(lit(2), start, lit(1), start + duration, lit(-1)).alias(
        "_time", "_sign"
    )
    boundaries = join_lookup(
        served, events.select(*PAIR_KEY).distinct(), PAIR_KEY, "left_semi"
    )
    boundaries = boundaries.withColumn("_slice", explode(buckets)).select(
        "*", endpoints
    )
    bucketed_events = events.select(*PAIR_KEY, "event_time").withColumns(
        {
            "_slice": utc_period_index("event_time", _TIME_BUCKET),
            "_time": unix_micros("event_time"),
        }
    )
    latest_first = desc("_time"), asc_nulls_first("_sign")
    window_spec = Window.partitionBy(*PAIR_KEY, "_slice").orderBy(*latest_first)
    window_spec = window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_count = count("event_time").over(window_spec)
    next_event_time = F.min("event_time").over(window_spec)
    return (
        union_all([boundaries, bucketed_events])
        .withColumns(
            {"hits": col("_sign") * running_count, "first_hit": next_event_time}
        )
        .filter(col("_sign").isNotNull())
        .groupBy(*served.columns)
        .agg(F.sum("hits").alias("hits"), F.min("first_hit").alias("first_hit"))
        .filter(col("hits") > 0)
    )
