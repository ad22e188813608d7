"""Exact user or article statistics, updated incrementally from batches of impressions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextread.operators.statistics import (
    statistics_from_counts,
    statistics_schema,
    value_counts,
)
from nextread.sources.batch_tables import KeyedTable


class StatisticsStore:
    """Stores value counts alongside the statistics, since medians and modes can't be merged."""

    def __init__(self, spark: SparkSession, base_dir: str, key: str, prefix: str):
        self._key, self._prefix = key, prefix
        self._counts = KeyedTable(
            spark,
            f"{base_dir}/value_counts",
            f"{key} bigint, timespent int, reaction int, shown bigint",
            [key, "timespent", "reaction"],
        )
        self.statistics = KeyedTable(
            spark,
            f"{base_dir}/statistics",
            f"{key} bigint, {statistics_schema(prefix)}",
            [key],
        )

    def add(self, batch_id: str, impressions: DataFrame) -> None:
        """Merge a batch's value counts and recompute the statistics for the affected keys."""
        self._counts.merge(
            batch_id,
            value_counts(impressions, [self._key]),
            F.sum("shown").alias("shown"),
        )
        affected_counts = self._counts.read(
            matching=self._counts.changed_keys(batch_id).select(self._key)
        )
        self.statistics.upsert(
            batch_id, statistics_from_counts(affected_counts, [self._key], self._prefix)
        )
