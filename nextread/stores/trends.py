"""Trending scores over a sliding window that advances with the feed, with bounded state retention."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    greatest,
    lit,
    posexplode,
    unix_micros,
    when,
)

from nextread.functions.clock import MICROSECOND, utc_period_index
from nextread.operators.feed import get_valid_events
from nextread.operators.trending import TREND_SCHEMA, hot_score
from nextread.session import run_concurrently
from nextread.settings import CooccurrenceSettings
from nextread.sources.batch_tables import AppendTable, SnapshotTable
from nextread.sources.scratch import materialize, scratch_scope
from nextread.sources.sinks import create_small_table, write_report

_DAY = timedelta(days=1)
_PERIODS = ("newest", "middle", "oldest")
_PROGRESS_SCHEMA = "latest long, too_late long"
_DEDUP_KEYS = ["user_id", "item_id", "event_time"]


class SlidingTrendStore:
    """Counts primary events that arrive within ``allowed_lateness``, from batches in arrival order.

    The window ends on the UTC day of the latest arrival, and the watermark trails that arrival by
    ``allowed_lateness``. Deduplication state is retained only while a duplicate could still be on
    time, and daily counts only while they can affect a score. Once the watermark passes a day, its
    scores are finalized and appended to the history.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        allowed_lateness: timedelta,
        settings: CooccurrenceSettings,
    ):
        self._spark, self._folder = spark, base_dir
        self._lateness = allowed_lateness // MICROSECOND
        self._settings = settings
        self.progress = SnapshotTable(spark, f"{base_dir}/progress", _PROGRESS_SCHEMA)
        self.remembered = SnapshotTable(
            spark,
            f"{base_dir}/remembered",
            "user_id long, item_id long, event_time timestamp",
        )
        self.counts = SnapshotTable(
            spark, f"{base_dir}/counts", "item_id long, day long, count long"
        )
        self.scores = SnapshotTable(spark, f"{base_dir}/scores", TREND_SCHEMA)
        self._closed = AppendTable(
            spark, f"{base_dir}/history", f"{TREND_SCHEMA}, day long"
        )

    @scratch_scope()
    def add(self, batch_id: str, feed: DataFrame) -> None:
        """Count a batch of feed rows, advance the watermark, and report the rows dropped as late.

        An out-of-order row is also dropped as late if its deduplication state may have been evicted.
        """
        prev_arrival, prev_late_count = self.progress.read_before(batch_id).first() or (
            None,
            0,
        )
        arrival = greatest(unix_micros("received_at"), lit(prev_arrival))
        is_on_time = unix_micros("event_time") >= arrival - self._lateness
        events = get_valid_events(feed).filter(col("event") == self._settings.primary)
        (latest_arrival,), late_count = run_concurrently(
            self._spark,
            feed.agg(F.max(arrival)).first,
            events.filter(~is_on_time).count,
        )
        if latest_arrival is None:
            return
        seen_events = self.remembered.read_before(batch_id)
        new_events = events.filter(is_on_time).select(_DEDUP_KEYS).distinct()
        new_events = materialize(
            new_events.join(seen_events, _DEDUP_KEYS, "left_anti"), "events"
        )
        increments = new_events.select(
            "item_id", utc_period_index("event_time", _DAY), lit(1)
        )
        counts = (
            self.counts.read_before(batch_id)
            .union(increments)
            .groupBy("item_id", "day")
        )
        counts = materialize(counts.agg(F.sum("count").alias("count")), "counts")

        first_open_day = self._first_open_day(latest_arrival)
        finalized = self._changes(counts).filter(col("day") < first_open_day)
        if prev_arrival is not None:
            finalized = finalized.filter(
                col("day") >= self._first_open_day(prev_arrival)
            )
        within_retention = col("day") + self._settings.trending_days >= first_open_day
        within_watermark = unix_micros("event_time") >= latest_arrival - self._lateness
        run_concurrently(
            self._spark,
            lambda: self._closed.append(batch_id, finalized),
            lambda: self.scores.replace(
                batch_id, self._scores_on(counts, _to_epoch_day(latest_arrival))
            ),
            lambda: self.counts.replace(batch_id, counts.filter(within_retention)),
            lambda: self.remembered.replace(
                batch_id, seen_events.union(new_events).filter(within_watermark)
            ),
        )
        progress_row = {
            "latest": latest_arrival,
            "too_late": prev_late_count + late_count,
        }
        self.progress.replace(
            batch_id, create_small_table(self._spark, [progress_row], _PROGRESS_SCHEMA)
        )
        write_report(self._spark, self._folder, rows_too_late=progress_row["too_late"])

    def history(self) -> DataFrame:
        """Return each article's counts and score for each ``day`` they changed, up to the latest arrival."""
        latest_arrival, _ = self.progress.read().first() or (0, 0)
        is_open = col("day").between(
            self._first_open_day(latest_arrival), _to_epoch_day(latest_arrival)
        )
        daily_scores = self._closed.read().unionByName(
            self._changes(self.counts.read()).filter(is_open)
        )
        day = date_from_unix_date(col("day").cast("int")).alias("day")
        return daily_scores.select("item_id", day, *reversed(_PERIODS), "hot_score")

    def _first_open_day(self, latest_arrival: int) -> int:
        return _to_epoch_day(latest_arrival - self._lateness)

    def _borders(self) -> list[int]:
        """Return the period boundaries as event ages in days: each period's start, then the last's end."""
        return [-(-period * self._settings.trending_days // 3) for period in range(4)]

    def _scores_on(self, counts: DataFrame, day: int) -> DataFrame:
        age = day - col("day")
        boundaries = self._borders()
        period_sums = [
            _total(age.between(boundaries[period], boundaries[period + 1] - 1)).alias(
                name
            )
            for period, name in enumerate(_PERIODS)
        ]
        period_counts = (
            counts.filter(age.between(0, boundaries[-1] - 1))
            .groupBy("item_id")
            .agg(*period_sums)
        )
        return period_counts.select("*", hot_score())

    def _changes(self, counts: DataFrame) -> DataFrame:
        """Return the scores for each day with a nonzero net change in any period's count."""
        transitions = counts.select(
            "*", posexplode(lit(self._borders())).alias("border", "age")
        )
        deltas = [
            (
                _total(col("border") == period) - _total(col("border") == period + 1)
            ).alias(name)
            for period, name in enumerate(_PERIODS)
        ]
        cumulative_window = Window.partitionBy("item_id").orderBy("day")
        return (
            transitions.groupBy("item_id", (col("day") + col("age")).alias("day"))
            .agg(*deltas)
            .filter(" OR ".join(f"{name} != 0" for name in _PERIODS))
            .withColumns(
                {name: F.sum(name).over(cumulative_window) for name in _PERIODS}
            )
            .select("*", hot_score())
        )


def _to_epoch_day(micros: int) -> int:
    return micros // (_DAY // MICROSECOND)


def _total(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))
