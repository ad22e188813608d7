"""Helpers to distribute NumPy computations across Spark tasks and aggregate the results."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from nextread.functions.matrices import to_matrix

# Maximum number of partial sums merged by one task or by the driver.
FAN_IN = 64


def choose_block_count(
    spark: SparkSession, size: int, max_block: int, min_block: int = 1
) -> int:
    """Choose a block count that respects ``max_block`` and uses all cores if ``min_block`` allows.

    Always returns at least 2, so small inputs run the same query plan as large ones.
    """
    parallelism = min(spark.sparkContext.defaultParallelism, size // min_block)
    return max(math.ceil(size / max_block), parallelism, 2)


def get_task_limit(spark: SparkSession, tasks_per_core: int = 4) -> int:
    """Return a stage's task limit: the larger of shuffle partitions and ``tasks_per_core`` * cores."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions, tasks_per_core * spark.sparkContext.defaultParallelism
    )


def group_by_tile(df: DataFrame, num_tiles: int) -> GroupedData:
    """Group rows by their 0-based ``tile`` ID.

    Tiles are cheap to shuffle but expensive to compute. They are assigned to partitions by ID,
    because hash partitioning would distribute them unevenly and adaptive query execution would
    then coalesce the partitions.
    """
    task_limit = get_task_limit(df.sparkSession)
    tiled_df = df.withColumn("tile", df["tile"].cast("int"))
    return tiled_df.repartitionById(min(num_tiles, task_limit), "tile").groupBy("tile")


def apply_to_tiles(
    left: DataFrame,
    right: DataFrame,
    num_tiles: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup both DataFrames by ``tile`` and apply ``func`` to each pair of groups."""
    cogrouped = group_by_tile(left, num_tiles).cogroup(group_by_tile(right, num_tiles))
    return cogrouped.applyInArrow(
        lambda left_rows, right_rows: func(left_rows, right_rows), schema
    )


def sum_over_tasks(
    df: DataFrame,
    batch_func: Callable[[pa.RecordBatch], np.ndarray],
    shape: Sequence[int],
    fan_in: int = FAN_IN,
) -> np.ndarray:
    """Sum the fixed-shape arrays computed from each batch of a materialized DataFrame."""
    partial_sums = _compute_partial_sums(df, batch_func, shape)
    return tree_sum(partial_sums, df.rdd.getNumPartitions(), shape, fan_in)


def tree_sum(
    partial_sums: DataFrame,
    num_partials: int,
    shape: Sequence[int],
    fan_in: int = FAN_IN,
) -> np.ndarray:
    """Sum roughly ``num_partials`` arrays, each stored as float64 bytes in the ``total`` column.

    Uses tree aggregation, so at most ``fan_in`` arrays are collected to the driver.
    """

    def sum_arrays(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        arrays = (
            np.frombuffer(total.as_buffer()).reshape(shape) for total in batch["total"]
        )
        return sum(arrays, np.zeros(shape))

    while num_partials > fan_in:
        num_partials = math.ceil(num_partials / fan_in)
        partial_sums = _compute_partial_sums(
            partial_sums.repartition(num_partials), sum_arrays, shape
        )
    return sum_arrays(partial_sums.toArrow())


def compute_gram_matrix(vectors: DataFrame, dim: int) -> np.ndarray:
    """Compute the Gram matrix (sum of outer products) of a materialized DataFrame's vectors."""

    def sum_outer_products(batch: pa.RecordBatch) -> np.ndarray:
        matrix = to_matrix(batch["vector"])
        return matrix.T @ matrix

    return sum_over_tasks(vectors.select("vector"), sum_outer_products, (dim, dim))


def _compute_partial_sums(
    df: DataFrame,
    batch_func: Callable[[pa.RecordBatch], np.ndarray],
    shape: Sequence[int],
) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (batch_func(batch) for batch in batches if batch.num_rows), np.zeros(shape)
        )
        yield pa.record_batch({"total": [total.tobytes()]})

    return df.mapInArrow(sum_partition, "total binary")
