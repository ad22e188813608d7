"""Incremental attribution of user events to served recommendations (hits)."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, sequence
from pyspark.sql.types import StructType

from nextread.functions.clock import utc_period_index
from nextread.operators.hits import count_hits
from nextread.operators.joins import PAIR_KEY, join_lookup
from nextread.session import run_concurrently
from nextread.sources.batch_tables import AppendTable
from nextread.sources.daily import DayPartitionedTable
from nextread.sources.scratch import materialize, scratch_scope

_DAY = timedelta(days=1)
_SERVED_SCHEMA = "response_id bigint, item_id bigint, user_id bigint, position int"
_EVENT_SCHEMA = "user_id bigint, item_id bigint, event string, event_time timestamp"


class HitStore:
    """Counts the events that occur within ``window`` after their article was served to the user.

    Either side may arrive arbitrarily late, and any row may be redelivered. Each batch writes its
    own rows, recounts the affected served items, and reads only the day partitions within their
    attribution window. Cost therefore scales with the batch's size and date range, not with the
    length of the history.
    """

    def __init__(self, spark: SparkSession, base_dir: str, window: timedelta):
        self._spark = spark
        self._window = window
        self._reach = math.ceil(window / _DAY)
        schemas = {
            "offers": f"{_SERVED_SCHEMA}, served_at timestamp",
            "events": _EVENT_SCHEMA,
        }
        self._offers, self._events = (
            DayPartitionedTable(
                spark, f"{base_dir}/{name}", StructType.fromDDL(f"{ddl}, day bigint")
            )
            for name, ddl in schemas.items()
        )
        counts_schema = f"{_SERVED_SCHEMA}, hits bigint, first_hit timestamp"
        self._counts = AppendTable(spark, f"{base_dir}/counts", counts_schema)

    @scratch_scope()
    def add(self, batch_id: str, served: DataFrame, events: DataFrame) -> None:
        """Add a batch of materialized served items and events; a no-op if already applied."""
        if self._counts.has(batch_id):
            return
        served = served.withColumn("day", utc_period_index("served_at", _DAY))
        events = events.withColumn("day", utc_period_index("event_time", _DAY))
        served_days, event_days, *_ = run_concurrently(
            self._spark,
            lambda: _collect_days(served),
            lambda: _collect_days(events),
            lambda: self._offers.add(served),
            lambda: self._events.add(events),
        )
        day_offsets = range(self._reach + 1)
        lookback_days = {day - offset for day in event_days for offset in day_offsets}
        prior_served = self._offers.read(lookback_days)
        lookback_day_col = explode(sequence(col("day") - self._reach, "day")).alias(
            "day"
        )
        event_keys = events.select(*PAIR_KEY, lookback_day_col).distinct()
        affected = served.unionByName(
            join_lookup(prior_served, event_keys, event_keys.columns, "left_semi")
        )
        affected_days = served_days | lookback_days
        window_events = self._events.read(
            day + offset for day in affected_days for offset in day_offsets
        )
        window_events = join_lookup(
            window_events, affected.select(*PAIR_KEY).distinct(), PAIR_KEY, "left_semi"
        )
        window_events = materialize(window_events.distinct(), "events")
        affected = join_lookup(
            affected, window_events.select(*PAIR_KEY).distinct(), PAIR_KEY, "left_semi"
        )
        self._counts.append(
            batch_id, count_hits(affected.distinct(), window_events, self._window)
        )

    def hits(self) -> DataFrame:
        """Return ``hits`` and ``first_hit`` for each served item with at least one hit.

        A recount can only add hits, so the maximum count is the current one.
        """
        aggs = F.max("hits").alias("hits"), F.min("first_hit").alias("first_hit")
        return (
            self._counts.read()
            .groupBy(*StructType.fromDDL(_SERVED_SCHEMA).names)
            .agg(*aggs)
        )


def _collect_days(df: DataFrame) -> set[int]:
    return set(df.agg(collect_set("day")).first()[0])
