"""Per-user recommendation lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    zeroifnull,
)

from nextread.operators.joins import PAIR_KEY, keep_users, join_lookup, union_all
from nextread.operators.ordering import (
    NumberedRows,
    score_desc_order,
    collect_ordered_list,
    top_k,
)

# Maximum number of ranks one row is exploded into when searching for a user's unblocked articles.
_RANKS_PER_ROW = 4096


def build_top_lists(
    scored: DataFrame,
    length: int,
    score_col: str = "score",
    keys: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Collect each user's top articles into ``item_id`` and ``scores`` arrays, without padding."""
    top_items = top_k(
        scored.select(*keys, "item_id", score_col),
        keys,
        score_desc_order(score_col),
        length,
    )
    return top_items.groupBy(*keys).agg(
        collect_ordered_list("item_id").alias("item_id"),
        collect_ordered_list(score_col).alias("scores"),
    )


def explode_lists(lists: DataFrame) -> DataFrame:
    """Explode lists into one row per article, with a 1-based ``position`` and ``score`` if present."""
    exploded = lists.withColumnRenamed("item_id", "_items").select(
        "*", posexplode("_items").alias("_index", "item_id")
    )
    score_exprs = ["scores[_index] AS score"] if "scores" in lists.columns else []
    return exploded.selectExpr(*PAIR_KEY, *score_exprs, "_index + 1 AS position")


def fill_from_ranking(
    shortfalls: DataFrame, ranking: NumberedRows, blocked: DataFrame
) -> DataFrame:
    """Select each user's first ``need`` unblocked articles from a global ranking.

    ``ranking`` has ``item_id`` and a 1-based ``rank``; ``blocked`` has user-item pairs and may
    contain duplicates. For a user with b blocked articles in the ranking, only the first
    ``need`` + b ranks are scanned. This is exact and linear, and avoids a cross join of users with
    the catalogue. Returns ``user_id`` and the ranking's columns; the caller truncates to length.
    """
    shortfalls = shortfalls.filter(col("need") > 0).select("user_id", "need")
    blocked_pairs = keep_users(blocked.select(*PAIR_KEY), shortfalls)
    blocked_ranks = join_lookup(
        blocked_pairs, ranking.rows.select("item_id", "rank"), "item_id"
    )
    blocked_ranks = blocked_ranks.select("user_id", "rank").distinct()
    depth = least(col("need") + zeroifnull("count"), lit(ranking.total))
    depths = (
        shortfalls.join(blocked_ranks.groupBy("user_id").count(), "user_id", "left")
        .select("user_id", depth.alias("depth"))
        .filter(col("depth") > 0)
    )
    chunk_starts = sequence(lit(1), "depth", lit(_RANKS_PER_ROW))
    ranks = sequence("start", least(col("start") + (_RANKS_PER_ROW - 1), "depth"))
    candidate_ranks = (
        depths.withColumn("start", explode(chunk_starts))
        .repartition("user_id", "start")
        .select("user_id", explode(ranks).alias("rank"))
    )
    unblocked_ranks = candidate_ranks.join(
        blocked_ranks, ["user_id", "rank"], "left_anti"
    )
    # Every rank has a match. The left join only prevents Spark from broadcasting the exploded
    # rows, whose count it can't estimate.
    return join_lookup(unblocked_ranks, ranking.rows, "rank", "left")


def build_backfilled_lists(
    users: DataFrame,
    scored: DataFrame,
    ranking: NumberedRows,
    blocked: DataFrame,
    length: int,
) -> DataFrame:
    """Build a list of top-scored articles for every user, backfilled from a global ranking.

    ``backfilled`` is the number of articles taken from the ranking.
    """
    top_items = top_k(scored, ["user_id"], score_desc_order(), length).select(
        *PAIR_KEY, "position"
    )
    shortfalls = users.join(
        top_items.groupBy("user_id").count(), "user_id", "left"
    ).select("user_id", (length - zeroifnull("count")).alias("need"))
    backfill = fill_from_ranking(
        shortfalls, ranking, union_all([top_items, blocked.select(*PAIR_KEY)])
    )
    order = [asc_nulls_last("position"), "rank"]
    entries = top_k(
        union_all([top_items, backfill]), ["user_id"], order, length, "slot"
    )
    lists = entries.groupBy("user_id").agg(
        collect_ordered_list("item_id", "slot").alias("item_id"),
        count("rank").alias("backfilled"),
    )
    return users.join(lists, "user_id", "left").select(
        "user_id",
        coalesce("item_id", array()).alias("item_id"),
        zeroifnull("backfilled").cast("int").alias("backfilled"),
    )
