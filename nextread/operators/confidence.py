"""Build the recency-weighted user-item matrix used for matrix factorization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from nextread.functions.engagement import is_positive
from nextread.operators.joins import PAIR_KEY

PAIR_SUMS_SCHEMA = "user_id bigint, item_id bigint, row_count bigint, timed_minutes double, last_seq bigint"


def recency_weighted_confidence(last_seq: int) -> Column:
    """Return an impression's weight: 1 plus minutes spent, scaled by ``seq / last_seq``."""
    return 1 + _seq_weighted_minutes() / max(last_seq, 1)


def build_interaction_matrix(log: DataFrame, last_seq: int) -> DataFrame:
    """Sum the weights of reads and likes into a ``confidence`` per user-item pair."""
    total_weight = F.sum(recency_weighted_confidence(last_seq)).alias("confidence")
    return log.filter(is_positive()).groupBy(*PAIR_KEY).agg(total_weight)


def pair_sums(log: DataFrame) -> DataFrame:
    """Compute per-pair partial aggregates of confidence that don't depend on the log's end."""
    return (
        log.filter(is_positive())
        .groupBy(*PAIR_KEY)
        .agg(
            count("*").alias("row_count"),
            F.sum(_seq_weighted_minutes()).alias("timed_minutes"),
            F.max("seq").alias("last_seq"),
        )
    )


def pair_sum_merge_aggs() -> list[Column]:
    """Return the aggregate expressions that merge ``pair_sums`` across batches."""
    sums = [F.sum(name).alias(name) for name in ("row_count", "timed_minutes")]
    return [*sums, F.max("last_seq").alias("last_seq")]


def confidence(last_seq: int) -> Column:
    """Compute ``confidence`` from the ``pair_sums`` columns for a log ending at ``last_seq``."""
    return (col("row_count") + col("timed_minutes") / max(last_seq, 1)).alias(
        "confidence"
    )


def _seq_weighted_minutes() -> Column:
    return col("timespent").cast("double") * col("seq")
