"""Diagnostic reports on recommendation coverage across users and authors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from nextread.functions.engagement import is_engaged, is_positive
from nextread.functions.numbers import is_finite
from nextread.operators.joins import (
    PAIR_KEY,
    distinct_users,
    flag_matches,
    keep_users,
    join_lookup,
    union_with_label,
    union_all,
)
from nextread.operators.ordering import score_desc_order, top_k
from nextread.operators.reporting import fill_missing_counts
from nextread.operators.splits import COHORTS
from nextread.plans.candidates import UPSTREAM_SOURCES, UpstreamCandidates
from nextread.plans.lists import get_servable_main_candidates
from nextread.settings import FULL_SETTINGS, Settings
from nextread.sources.inputs import Inputs
from nextread.sources.scratch import materialize

FUNNEL_STAGES = ("raw", "scored", "fresh", "unseen", "capped", "featured")


def candidate_funnel(
    spark: SparkSession, input_dir: str, settings: Settings = FULL_SETTINGS
) -> DataFrame:
    """Count the candidates and users remaining after each filter, per retriever and cohort."""
    inputs = Inputs(spark, input_dir)
    upstream = UpstreamCandidates(inputs)
    finite_score = when(is_finite("score"), col("score"))
    deduplicated = (
        union_with_label("source", **upstream.raw)
        .groupBy("source", *PAIR_KEY)
        .agg(count("*").alias("copies"), F.max(finite_score).alias("score"))
    )
    flagged = materialize(upstream.rules.mark(deduplicated), "candidates")
    group_cols = ["source", "cohort", "user_id"]
    is_scored = col("score").isNotNull()
    filter_counts = flagged.groupBy(*group_cols).agg(
        F.sum("copies").alias("raw"),
        count("score").alias("scored"),
        count_if(is_scored & ~col("stale")).alias("fresh"),
        count_if(is_scored & col("eligible")).alias("unseen"),
    )
    eligible = flagged.filter(is_scored & col("eligible"))
    shortlist = top_k(eligible, group_cols, score_desc_order(), settings.shortlist)
    shortlist = flag_matches(shortlist, distinct_users(inputs.log), "known_user")
    shortlist = flag_matches(shortlist, inputs.items.select("item_id"), "known_item")
    shortlist_counts = shortlist.groupBy(*group_cols).agg(
        count("*").alias("capped"),
        count_if(col("known_user") & col("known_item")).alias("featured"),
    )
    user_counts = union_all(
        counts.unpivot(group_cols, None, "stage", "row_count")
        for counts in (filter_counts, shortlist_counts)
    )
    partial_counts = user_counts.withColumn(
        "users", (col("row_count") > 0).cast("int")
    ).drop("user_id")
    return fill_missing_counts(
        partial_counts, source=UPSTREAM_SOURCES, cohort=COHORTS, stage=FUNNEL_STAGES
    )


def cold_start_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each target user's cold-start status and number of unseen fresh items."""
    inputs = Inputs(spark, input_dir)
    pair_counts = (
        keep_users(inputs.log, inputs.targets)
        .groupBy(*PAIR_KEY)
        .agg(
            count("*").alias("seen_rows"),
            count_if(is_engaged()).alias("engaged_rows"),
            count_if(is_positive()).alias("positive_rows"),
        )
    )
    count_cols = ["seen_rows", "engaged_rows", "positive_rows"]
    status = (
        when(col("seen_rows") == 0, "no_history")
        .when(col("engaged_rows") == 0, "never_engaged")
        .when(col("positive_rows") == 0, "no_positive")
        .otherwise("ready")
    )
    return (
        union_all([flag_matches(pair_counts, inputs.fresh, "is_fresh"), inputs.targets])
        .groupBy("user_id")
        .agg(
            *[zeroifnull(F.sum(name)).alias(name) for name in count_cols],
            (inputs.fresh.count() - count_if("is_fresh")).alias("fresh_unseen"),
        )
        .withColumn("status", status)
    )


def author_exposure(
    spark: SparkSession, input_dir: str, settings: Settings = FULL_SETTINGS
) -> DataFrame:
    """Report each author's share of recommendation slots and coverage of their fresh items."""
    inputs = Inputs(spark, input_dir)
    item_authors = inputs.fresh.join(
        inputs.items.select("item_id", "source_id"), "item_id", "left"
    )
    top_items = top_k(
        get_servable_main_candidates(inputs),
        ["user_id"],
        score_desc_order(),
        settings.list_length,
    )
    recommended = join_lookup(top_items.select(*PAIR_KEY), item_authors, "item_id")
    exposure = (
        union_all([recommended, item_authors.select("source_id")])
        .groupBy("source_id")
        .agg(
            count_if(col("item_id").isNull()).alias("fresh"),
            count_distinct("item_id").alias("recommended"),
            count("item_id").alias("slots"),
            count_distinct("user_id").alias("users"),
        )
    )
    exposure = materialize(exposure, "exposure")
    total_slots = exposure.agg(F.sum("slots")).first()[0] or 0
    return exposure.withColumn("slot_share", try_divide("slots", lit(total_slots)))
