"""Join helpers that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

PAIR_KEY = ["user_id", "item_id"]

# Broadcast row limit: 32 MB at two ids per row.
_MAX_BROADCAST_IDS = 2_000_000


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str] | str, how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` with a ``lookup_df`` that has few rows per key.

    Unless the lookup table is small enough to broadcast, both sides are shuffled and adaptive query
    execution (AQE) splits the hot keys of ``rows`` across tasks. AQE won't split a join that shares
    its shuffle with an aggregate or window on the same key, which is the usual case here. Adding
    the key's hash as an extra join key gives the join its own shuffle, so hot keys can always be
    split and downstream operators still reduce them map-side.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = expr(f"hash({', '.join(f'`{key}`' for key in keys)})")
    left = rows.withColumn("_route", key_hash)
    right = lookup_df.withColumn("_route", key_hash)
    return left.join(right, [*keys, "_route"], how).drop("_route")


def select_id_columns(
    df: DataFrame, *columns: str, max_rows: int = _MAX_BROADCAST_IDS
) -> DataFrame:
    """Select id columns from a wide stored table, with a broadcast hint if within ``max_rows``.

    Spark estimates their size from the whole file. If the table also holds embeddings, it would
    shuffle the log just to join a few megabytes of ids. No hint is added if the session disables
    broadcast joins.
    """
    ids = df.select(*columns)
    broadcast_enabled = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    return broadcast(ids) if broadcast_enabled and ids.count() <= max_rows else ids


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a numeric table if it fits the ``select_id_columns`` size limit."""
    return select_id_columns(
        df, *df.columns, max_rows=2 * _MAX_BROADCAST_IDS // len(df.columns)
    )


def distinct_users(rows: DataFrame) -> DataFrame:
    """Return the distinct user ids."""
    return rows.select("user_id").distinct()


def keep_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Keep rows whose ``user_id`` is in ``users``."""
    return join_lookup(rows, users.select("user_id"), "user_id", "left_semi")


def drop_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Drop rows whose ``user_id`` is in ``users``."""
    return join_lookup(rows, users.select("user_id"), "user_id", "left_anti")


def filter_by_items(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Keep rows whose ``item_id`` is in ``items``."""
    return join_lookup(rows, items.select("item_id"), "item_id", "left_semi")


def flag_matches(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column marking rows whose key is in ``keys``, which must be distinct."""
    flagged = join_lookup(
        rows, keys.withColumn(flag_col, lit(True)), keys.columns, "left"
    )
    return flagged.withColumn(flag_col, col(flag_col).isNotNull())


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_with_label(label_col: str, **tables: DataFrame) -> DataFrame:
    """Union tables, prepending a ``label_col`` that holds each table's keyword argument name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )
