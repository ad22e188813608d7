"""Train/validation/test splits that hold out each validation user's last engaged article."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, when

from nextread.functions.engagement import is_engaged, reaction
from nextread.functions.numbers import seeded_hash
from nextread.operators.joins import (
    PAIR_KEY,
    distinct_users,
    drop_users,
    select_id_columns,
    join_lookup,
    union_all,
)
from nextread.operators.ordering import add_global_row_number
from nextread.settings import SplitSettings
from nextread.sources.scratch import materialize

SPLITS = ("train", "val", "val_true", "test")
COHORTS = ("val", "test")


def engaged_rows(impressions: DataFrame) -> DataFrame:
    """Filter to impressions that were read or reacted to, replacing null reactions with 0."""
    return impressions.filter(is_engaged()).withColumn("reaction", reaction())


def get_last_engaged(impressions: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the latest engaged impression of each non-target user, even if it is a dislike."""
    latest = [
        max_by(name, "seq").alias(name) for name in ("item_id", "timespent", "reaction")
    ]
    per_user = (
        engaged_rows(impressions)
        .groupBy("user_id")
        .agg(F.max("seq").alias("seq"), *latest)
    )
    return per_user.join(targets, "user_id", "left_anti")


def sample_users(users: DataFrame, settings: SplitSettings) -> DataFrame:
    """Sample deterministically, with replacement, from a DataFrame with one row per user.

    Returns the rows sampled at least once, with their number of ``draws`` and the index of their
    ``first_draw``.
    """
    numbered_users, num_users = add_global_row_number(users, ["user_id"], "_number")
    sampled_index = seeded_hash(settings.seed, "id") % max(num_users, 1)
    draw_counts = (
        users.sparkSession.range(settings.draws)
        .groupBy(sampled_index.alias("_number"))
        .agg(count("*").alias("draws"), F.min("id").alias("first_draw"))
    )
    return numbered_users.join(draw_counts, "_number").drop("_number")


def sample_holdout(
    impressions: DataFrame, targets: DataFrame, settings: SplitSettings
) -> DataFrame:
    """Return each sampled validation user's held-out impression, materialized for reuse."""
    return materialize(
        sample_users(get_last_engaged(impressions, targets), settings), "holdout"
    )


def remove_holdout(impressions: DataFrame, holdout: DataFrame) -> DataFrame:
    """Remove every impression of a held-out user-item pair, not just the latest one."""
    return join_lookup(
        impressions, select_id_columns(holdout, *PAIR_KEY), PAIR_KEY, "left_anti"
    )


def with_split_roles(
    df: DataFrame, targets: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Add ``is_target`` and, for validation users, their holdout row as the struct ``held``."""
    holdout_struct = struct(*[name for name in holdout.columns if name != "user_id"])
    roles = union_all(
        [
            targets.select("user_id", lit(True).alias("is_target")),
            holdout.select("user_id", holdout_struct.alias("held")),
        ]
    )
    joined = join_lookup(df, roles, "user_id", "left")
    return joined.withColumn("is_target", col("is_target").isNotNull())


def split_name(is_sampled: Column) -> Column:
    """Return the split label for an engaged row from ``with_split_roles``.

    The label is null for earlier impressions of a held-out user-item pair.
    """
    return (
        when(col("is_target"), "test")
        .when(~is_sampled, "train")
        .when(col("seq") == col("held.seq"), "val_true")
        .when(col("item_id") != col("held.item_id"), "val")
    )


def assign_splits(
    impressions: DataFrame, targets: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Return engaged impressions with their ``split``, and ``target`` set to 1 on held-out rows."""
    df = with_split_roles(
        engaged_rows(impressions), targets, holdout.select(*PAIR_KEY, "seq")
    )
    return (
        df.select(
            *impressions.columns, split_name(col("held").isNotNull()).alias("split")
        )
        .filter(col("split").isNotNull())
        .withColumn("target", when(col("split") == "val_true", 1))
    )


def get_cohort_users(splits: DataFrame) -> DataFrame:
    """Return the validation and target users with engagement history, and their ``cohort``."""
    cohort_rows = splits.filter(col("split").isin(*COHORTS))
    return cohort_rows.select("user_id", col("split").alias("cohort")).distinct()


def get_users_without_history(splits: DataFrame) -> DataFrame:
    """Return validation users whose only engaged article was held out; no model can serve them."""
    holdout_users = splits.filter(col("split") == "val_true").select("user_id")
    return drop_users(
        holdout_users, distinct_users(splits.filter(col("split") == "val"))
    )
