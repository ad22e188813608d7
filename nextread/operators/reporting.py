"""Helpers for small reports."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, zeroifnull

from nextread.operators.joins import union_all

logger = logging.getLogger(__name__)


def explode_literals(values: Sequence) -> Column:
    """Explode a short list of literals, producing one row per value."""
    return explode(lit(list(values)))


def fill_missing_counts(counts: DataFrame, **dimensions: Sequence) -> DataFrame:
    """Add a zero-count row for every combination of dimension values missing from ``counts``."""
    grid = counts.sparkSession.range(1, numPartitions=1)
    for name, values in dimensions.items():
        grid = grid.withColumn(name, explode_literals(values))
    measures = [name for name in counts.columns if name not in dimensions]
    return (
        union_all([counts, grid.drop("id")])
        .groupBy(*dimensions)
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in measures])
    )


def count_problems(df: DataFrame, label: str) -> dict[str, int]:
    """Count rows per non-null ``problem`` value and log a warning if there are any."""
    counts = dict(
        df.filter(col("problem").isNotNull()).groupBy("problem").count().collect()
    )
    if counts:
        logger.warning("%s with problems: %s", label, counts)
    return counts
