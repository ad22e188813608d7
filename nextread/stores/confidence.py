"""The user-item confidence table, updated incrementally from batches of impressions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from nextread.operators.confidence import (
    PAIR_SUMS_SCHEMA,
    confidence,
    pair_sum_merge_aggs,
    pair_sums,
)
from nextread.operators.joins import PAIR_KEY
from nextread.sources.batch_tables import AppendTable, KeyedTable


class ConfidenceStore:
    """Stores sums independent of the recency scale, so a batch updates only its own pairs."""

    def __init__(self, spark: SparkSession, folder: str):
        self._sums = KeyedTable(
            spark, f"{folder}/pair_sums", PAIR_SUMS_SCHEMA, PAIR_KEY
        )
        self._ends = AppendTable(
            spark, f"{folder}/batch_ends", "batch string, last_seq bigint"
        )

    def add(self, batch: str, impressions_df: DataFrame) -> None:
        """Merge a batch of impressions. Batches may arrive out of order."""
        batch_end_df = impressions_df.agg(
            lit(batch).alias("batch"), F.max("seq").alias("last_seq")
        )
        self._ends.append(batch, batch_end_df)
        self._sums.merge(batch, pair_sums(impressions_df), *pair_sum_merge_aggs())

    def read(self) -> DataFrame:
        """Return each user-item pair's confidence, scaled to the latest merged ``seq``."""
        merged_batches_df = self._ends.read().filter(
            col("batch").isin(self._sums.batches)
        )
        last_seq = merged_batches_df.agg(F.max("last_seq")).first()[0] or 0
        return self._sums.read().select(
            *PAIR_KEY, confidence(last_seq), "row_count", "last_seq"
        )
