"""Transform raw retriever output into labelled candidates for the ranker."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    expr,
    lit,
    try_element_at,
    when,
)

from nextread.functions.numbers import is_finite
from nextread.operators.joins import (
    PAIR_KEY,
    flag_matches,
    select_id_columns,
    filter_by_items,
    keep_users,
    join_lookup,
    union_all,
)
from nextread.operators.ordering import (
    score_desc_order,
    collect_ordered_list,
    row_number_within,
    top_k,
)
from nextread.operators.splits import with_split_roles
from nextread.operators.tasks import choose_block_count
from nextread.sources.scratch import materialize

# Number of candidate pairs that one task can sort without spilling.
_PAIRS_PER_TASK = 1_000_000


def merge_max_scores(**sources: DataFrame) -> DataFrame:
    """Return one row per pair with each source's maximum finite score, named by its keyword."""
    finite_scores = union_all(
        df.filter(is_finite("score")).select(*PAIR_KEY, col("score").alias(name))
        for name, df in sources.items()
    )
    return finite_scores.groupBy(*PAIR_KEY).agg(
        *[F.max(name).alias(name) for name in sources]
    )


@dataclass(frozen=True)
class Eligibility:
    """Rules that determine which user-item pairs can be recommended.

    Articles already shown to a user are excluded, except for a validation user's held-out
    article. If ``fresh`` is provided, target users are restricted to those articles.
    """

    log: DataFrame
    targets: DataFrame
    holdout: DataFrame
    fresh: DataFrame | None = None
    is_stored: bool = False

    def users(self) -> DataFrame:
        """Return the union of the target and validation users."""
        return self.targets.union(self.holdout.select("user_id"))

    def stored(
        self, store: Callable[[DataFrame, str], DataFrame] = materialize
    ) -> "Eligibility":
        """Return a copy materialized for ``users``. This can run while a model is training."""
        shown = store(self.among(self.users())._shown(), "shown")
        targets = store(self.targets, "targets")
        fresh = self.fresh and store(self.fresh, "fresh")
        return Eligibility(shown, targets, self.holdout, fresh, is_stored=True)

    def among(self, users: DataFrame) -> "Eligibility":
        """Return a copy with the log filtered to ``users``, to avoid shuffling other users' rows."""
        return replace(
            self, log=keep_users(self.log, select_id_columns(users, "user_id"))
        )

    def mark(self, pairs: DataFrame) -> DataFrame:
        """Add ``cohort``, ``target`` (1 for a held-out pair), ``stale`` and ``eligible``."""
        shown = self._shown().withColumn("_shown", lit(True))
        df = with_split_roles(
            pairs.join(shown, PAIR_KEY, "left"),
            self.targets,
            self.holdout.select(*PAIR_KEY),
        )
        is_stale = lit(False)
        if self.fresh is not None:
            df = flag_matches(df, self.fresh, "_fresh")
            is_stale = col("is_target") & ~col("_fresh")
        is_holdout = col("held.item_id").eqNullSafe(col("item_id"))
        return df.select(
            *pairs.columns,
            when(col("is_target"), "test").otherwise("val").alias("cohort"),
            is_holdout.cast("int").alias("target"),
            is_stale.alias("stale"),
            (~is_stale & (is_holdout | col("_shown").isNull())).alias("eligible"),
        )

    def keep(self, pairs: DataFrame) -> DataFrame:
        """Filter to eligible pairs and add ``cohort`` and ``target``."""
        return self.mark(pairs).filter("eligible").drop("stale", "eligible")

    def keep_listed(self, lists: DataFrame) -> DataFrame:
        """Like ``keep``, for materialized lists of bounded length.

        Lists are partitioned by user into partitions of bounded size. All per-user eligibility
        data is attached in a single join, whose shuffle can be reused by downstream ranking.
        """
        num_partitions = choose_block_count(
            lists.sparkSession, lists.count(), _PAIRS_PER_TASK, 50_000
        )
        user_dfs = [
            self.log.selectExpr("user_id", "item_id AS _shown"),
            self.targets.selectExpr("user_id", "true AS _is_target"),
            self.holdout.selectExpr("user_id", "item_id AS _held"),
        ]
        per_user = (
            union_all(user_dfs)
            .repartition(num_partitions, "user_id")
            .groupBy("user_id")
        )
        role_aggs = [F.max(name).alias(name) for name in ("_is_target", "_held")]
        per_user = per_user.agg(collect_set("_shown").alias("_shown"), *role_aggs)
        is_target = col("_is_target").isNotNull()
        is_holdout = expr("_held <=> item_id")
        df = lists
        is_eligible = is_holdout | ~expr("array_contains(_shown, item_id) <=> true")
        if self.fresh is not None:
            df = flag_matches(df, self.fresh, "_fresh")
            is_eligible &= ~is_target | col("_fresh")
        df = df.repartition(num_partitions, "user_id").join(
            per_user.hint("merge"), "user_id", "left"
        )
        cohort = when(is_target, "test").otherwise("val").alias("cohort")
        return df.filter(is_eligible).select(
            *lists.columns, cohort, is_holdout.cast("int").alias("target")
        )

    def keep_flagged(self, lists: DataFrame) -> DataFrame:
        """Like ``keep``, for materialized lists of ``users`` where logged pairs are ``flagged``.

        Any user not in the holdout set is a target, so no join with the log or targets is needed.
        """
        holdout = select_id_columns(self.holdout, *PAIR_KEY).withColumnRenamed(
            "item_id", "_held"
        )
        is_holdout = expr("_held <=> item_id")
        output_cols = lists.drop("flagged").columns
        cohort = when(col("_held").isNull(), "test").otherwise("val").alias("cohort")
        df = join_lookup(lists, holdout, "user_id", "left").filter(
            is_holdout | ~col("flagged")
        )
        candidates = df.select(
            *output_cols, cohort, is_holdout.cast("int").alias("target")
        )
        return (
            candidates
            if self.fresh is None
            else filter_fresh_for_targets(candidates, self.fresh)
        )

    def _shown(self) -> DataFrame:
        return self.log if self.is_stored else self.log.select(*PAIR_KEY).distinct()


def filter_fresh_for_targets(candidates: DataFrame, fresh: DataFrame) -> DataFrame:
    """Drop target users' stale articles from materialized, otherwise eligible candidates."""
    is_target = col("cohort") == "test"
    fresh_candidates = filter_by_items(
        candidates.filter(is_target), select_id_columns(fresh, "item_id")
    )
    return union_all([candidates.filter(~is_target), fresh_candidates])


def rank_with_gaps(candidates: DataFrame, source: str) -> DataFrame:
    """Return candidates with ``score_<source>``, and ``position`` - 1 as ``rank_<source>``."""
    source_exprs = f"score AS score_{source}", f"position - 1 AS rank_{source}"
    return candidates.selectExpr(*PAIR_KEY, "cohort", "target", *source_exprs)


def rank_without_gaps(candidates: DataFrame, source: str) -> DataFrame:
    """Like ``rank_with_gaps``, but with consecutive 1-based ranks by ``score``, then ``position``."""
    rank = row_number_within(["user_id"], [desc("score"), "position"]).alias(
        f"rank_{source}"
    )
    return candidates.select(
        *PAIR_KEY, "cohort", "target", col("score").alias(f"score_{source}"), rank
    )


def filter_fresh_unseen(
    pairs: DataFrame, log: DataFrame, fresh: DataFrame
) -> DataFrame:
    """Keep pairs whose article is fresh and has never been shown to the user."""
    return filter_by_items(
        pairs.join(log.select(*PAIR_KEY).distinct(), PAIR_KEY, "left_anti"), fresh
    )


def filter_servable_candidates(
    raw_pairs: DataFrame, log: DataFrame, targets: DataFrame, fresh: DataFrame
) -> DataFrame:
    """Return a retriever's fresh, unseen pairs for target users, each with its maximum ``score``."""
    pairs = merge_max_scores(score=keep_users(raw_pairs, targets))
    return filter_fresh_unseen(pairs, keep_users(log, targets), fresh)


def shortlist(marked: DataFrame, score: str, size: int, rank: str) -> DataFrame:
    """Return each user's top ``size`` eligible pairs, ranked from 1 among eligible pairs only."""
    eligible = marked.filter(col("eligible") & col(score).isNotNull())
    candidates = eligible.select(*PAIR_KEY, "cohort", "target", score)
    return top_k(candidates, ["user_id"], score_desc_order(score), size, rank)


def shortlist_with_gaps(
    marked: DataFrame, score: str, size: int, rank: str
) -> DataFrame:
    """Like ``shortlist``, but ranked from 0 among all the user's pairs, including ineligible ones.

    The number of pairs per user is unbounded, so a full per-user sort is avoided. A binary search
    finds how many shortlisted pairs outrank each pair, and only the counts per position are shuffled.
    """
    top_pairs = materialize(shortlist(marked, score, size, "position"), "shortlist")
    lists = top_pairs.groupBy("user_id").agg(
        collect_ordered_list(score).alias("scores"),
        collect_ordered_list("item_id").alias("items"),
    )

    def ranks_below(position: Column) -> Column:
        other_score, other_item = (
            try_element_at(name, position) for name in ("scores", "items")
        )
        return (col(score) < other_score) | (
            (col(score) == other_score) & (col("item_id") > other_item)
        )

    pairs = join_lookup(
        marked.filter(col(score).isNotNull()).select(*PAIR_KEY, score), lists, "user_id"
    )
    pairs = pairs.withColumn("position", lit(1))
    position = col("position")
    for step in (1 << bit for bit in reversed(range(size.bit_length()))):
        next_position = when(
            ranks_below(position + (step - 1)), position + step
        ).otherwise(position)
        pairs = pairs.withColumn("position", next_position)
    counts = pairs.groupBy("user_id", "position").count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("user_id").orderBy("position")
    )
    ranked = union_all([top_pairs, counts]).withColumn(
        rank, (cumulative_count - 1).cast("int")
    )
    return ranked.filter(col("count").isNull()).drop("position", "count")


def merge_shortlists(shortlists: Sequence[DataFrame]) -> DataFrame:
    """Merge shortlists into one row per pair, with nulls for shortlists that lack the pair."""
    if len(shortlists) == 1:
        return shortlists[0]
    group_cols = [*PAIR_KEY, "cohort", "target"]
    combined = union_all(shortlists)
    source_aggs = [
        F.max(name).alias(name) for name in combined.columns if name not in group_cols
    ]
    return combined.groupBy(*group_cols).agg(*source_aggs)


def filter_candidate_item_features(
    item_features: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Filter item features to the articles that appear in the materialized ``candidates``."""
    return filter_by_items(
        item_features,
        select_id_columns(candidates.select("item_id").distinct(), "item_id"),
    )


def join_features(
    candidates: DataFrame, user_features: DataFrame, item_features: DataFrame
) -> DataFrame:
    """Join user and item features onto candidates, dropping candidates that lack either."""
    joined = join_lookup(
        join_lookup(candidates, user_features, "user_id"), item_features, "item_id"
    )
    return joined.select(
        *PAIR_KEY, *[name for name in joined.columns if name not in PAIR_KEY]
    )
