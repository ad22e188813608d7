"""Per-group ranking and global row numbering that avoid a single-partition bottleneck."""

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    greatest,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from nextread.functions.arrays import array_literal
from nextread.sources.scratch import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id() stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def score_desc_order(score_col: str = "score") -> list[Column]:
    """Return the standard ranking order: score descending, then ``item_id`` ascending."""
    return [desc(score_col), asc("item_id")]


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    k: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows per group, with their 1-based position.

    Each task limits every group to ``k`` rows before the shuffle, so a skewed group is never sent
    to one task in full. Spark does this automatically up to ``windowGroupLimitThreshold``; for
    larger ``k`` the per-partition limit is applied explicitly.
    """

    def limit_per_group(input_df: DataFrame, *group_cols: str) -> DataFrame:
        position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
        return input_df.withColumn(output_col, position).filter(col(output_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_share", spark_partition_id())
        df = limit_per_group(with_partition_id, *keys, "_share").drop("_share")
    return limit_per_group(df, *keys)


def row_number_within(keys: Sequence[str], order: Order, first: int = 1) -> Column:
    """Return the row number within each group. Use only for groups of bounded size."""
    return row_number().over(Window.partitionBy(*keys).orderBy(*order)) + (first - 1)


def collect_ordered_list(value_col: str, position_col: str = "position") -> Column:
    """Collect a group's values into an array sorted by position. Group size must be bounded."""
    return sort_array(collect_list(struct(position_col, value_col)))[value_col]


class NumberedRows(NamedTuple):
    """A DataFrame with global row numbers, and its row count."""

    rows: DataFrame
    total: int


def add_global_row_number(
    df: DataFrame, order: Order, output_col: str, first: int = 0
) -> NumberedRows:
    """Add consecutive row numbers across the whole DataFrame. ``order`` must have no ties."""
    partitioned = _range_partition(df, order)
    row_counts = [
        count or 0 for count in _aggregate_per_partition(partitioned, [F.count("*")])[0]
    ]
    offsets = array_literal(list(accumulate(row_counts, initial=first)), "bigint")
    numbered = partitioned.withColumn(
        output_col, offsets[col("_range")] + col("_place")
    )
    return NumberedRows(numbered.drop("_range", "_place"), sum(row_counts))


class RunningAggregate(NamedTuple):
    """An aggregate of an integer column over all preceding rows; see ``add_running_aggregates``."""

    column: str
    aggregate: Callable[[str], Column]
    combine_values: Callable[[list[int]], int]
    combine_columns: Callable[[Column, Column], Column]


def sum_before(column: str) -> RunningAggregate:
    """Define a running sum over all preceding rows; 0 for the first row."""
    return RunningAggregate(
        column, F.sum, sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


def max_before(column: str) -> RunningAggregate:
    """Define a running maximum over all preceding rows; null for the first row."""
    return RunningAggregate(column, F.max, max, greatest)


def add_running_aggregates(
    df: DataFrame, order: Order, **specs: RunningAggregate
) -> DataFrame:
    """Add running aggregates across the whole DataFrame. ``order`` must have no ties.

    The window is evaluated per range partition, then combined with the totals of all preceding
    partitions.
    """
    partitioned = _range_partition(df, order)
    window = Window.partitionBy("_range").orderBy("_place")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    aggregates = [spec.aggregate(spec.column) for spec in specs.values()]
    new_columns = {}
    for (name, spec), aggregate, partition_totals in zip(
        specs.items(),
        aggregates,
        _aggregate_per_partition(partitioned, aggregates),
        strict=True,
    ):
        prefix_totals = [None]
        for total in partition_totals:
            non_null = [
                value for value in (prefix_totals[-1], total) if value is not None
            ]
            prefix_totals.append(spec.combine_values(non_null) if non_null else None)
        initial_value = array_literal(prefix_totals, "bigint")[col("_range")]
        new_columns[name] = spec.combine_columns(initial_value, aggregate.over(window))
    return partitioned.withColumns(new_columns).drop("_range", "_place")


def _range_partition(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort, adding the partition ID (``_range``) and row offset (``_place``).

    Range boundaries are sampled, so the result is materialized: every later read and every task
    retry must see the same partitions.
    """
    offset = monotonically_increasing_id().bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumns({"_range": spark_partition_id(), "_place": offset}),
        "ranges",
    )


def _aggregate_per_partition(
    df: DataFrame, aggregates: Sequence[Column]
) -> list[list[int | None]]:
    """Collect one list per aggregate, with one value per range partition (None if empty)."""
    totals = {
        row[0]: row[1:] for row in df.groupBy("_range").agg(*aggregates).collect()
    }
    partition_ids = range(max(totals, default=-1) + 1)
    return [
        [totals[pid][index] if pid in totals else None for pid in partition_ids]
        for index in range(len(aggregates))
    ]
