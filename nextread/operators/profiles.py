"""Feature vectors for articles and users."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, coalesce, col, concat, expr, lit

from nextread.functions.arrays import to_fixed_width, vector_sum
from nextread.operators.joins import join_lookup
from nextread.operators.statistics import (
    ITEM_PREFIX,
    compute_item_statistics,
    statistic_names,
)


def build_content_vectors(items: DataFrame, dim: int) -> DataFrame:
    """Return each article's embedding as a sanitized ``vector`` of length ``dim``."""
    return items.select("item_id", to_fixed_width("embeddings", dim).alias("vector"))


def build_user_vectors(
    user_items: DataFrame, item_vectors: DataFrame, dim: int
) -> DataFrame:
    """Sum the item vectors of each user's distinct ``user_items`` into a user ``vector``."""
    joined = join_lookup(user_items, item_vectors, "item_id")
    return joined.groupBy("user_id").agg(vector_sum("vector", dim).alias("vector"))


def build_item_profiles(
    items: DataFrame, impressions: DataFrame, dim: int
) -> DataFrame:
    """Concatenate each article's embedding and statistics into ``profile``; nulls become 0."""
    stats_sql = ", ".join(
        f"nvl(double({name}), 0)" for name in statistic_names(ITEM_PREFIX)
    )
    embedding = to_fixed_width("embeddings", dim).cast("array<double>")
    profile = concat(embedding, expr(f"array({stats_sql})"))
    items_with_stats = items.join(
        compute_item_statistics(impressions), "item_id", "left"
    )
    return items_with_stats.select("item_id", "source_id", profile.alias("profile"))


def append_factors(profiles: DataFrame, factors: DataFrame, dim: int) -> DataFrame:
    """Append each article's latent factor ``vector`` to its profile, or zeros if it has none."""
    vector = coalesce(col("vector").cast("array<double>"), array_repeat(lit(0.0), dim))
    joined = profiles.join(factors, "item_id", "left")
    return joined.withColumn("profile", concat("profile", vector)).drop("vector")
