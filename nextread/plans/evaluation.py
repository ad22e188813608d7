"""Jobs that compute offline metrics for candidate retrieval and ranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    lit,
    try_divide,
    when,
)

from nextread.operators.candidates import merge_max_scores
from nextread.operators.groups import split_users
from nextread.operators.joins import PAIR_KEY, distinct_users, keep_users
from nextread.operators.metrics import (
    discount,
    graded_ndcg,
    positive_positions,
    quality,
    with_mean,
)
from nextread.operators.ordering import score_desc_order, row_number_within, top_k
from nextread.operators.reporting import explode_literals, fill_missing_counts
from nextread.operators.splits import engaged_rows
from nextread.plans.candidates import (
    UPSTREAM_SOURCES,
    UpstreamCandidates,
    get_labelled_candidates,
)
from nextread.plans.ranking import scored_by_saved_ranker
from nextread.settings import FULL_SETTINGS, Settings
from nextread.sources.inputs import Inputs
from nextread.sources.scratch import materialize


def mrr_at_100(spark: SparkSession, input_dir: str, depth: int = 100) -> DataFrame:
    """Compute the main retriever's mean reciprocal rank over all validation users."""
    positions = _get_positive_positions(Inputs(spark, input_dir))
    metrics = quality(depth)
    return positions.agg(metrics["users"], metrics["hits"], metrics["mrr"])


def holdout_mrr(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean reciprocal rank without a cutoff for each of the ranker's user splits."""
    metrics = quality()
    by_split = split_users(_get_positive_positions(Inputs(spark, input_dir))).groupBy(
        "split"
    )
    return by_split.agg(
        metrics["users"], metrics["hits"].alias("positives"), metrics["mrr"]
    )


def binary_ndcg_at_100(
    spark: SparkSession, input_dir: str, depth: int = 100
) -> DataFrame:
    """Compute binary NDCG for each validation user with a held-out article, plus the overall mean."""
    inputs = Inputs(spark, input_dir)
    positions = keep_users(
        _get_positive_positions(inputs), distinct_users(engaged_rows(inputs.log))
    )
    ndcg = when(col("position") <= depth, discount()).otherwise(0.0)
    return with_mean(
        positions.select("user_id", "position", ndcg.alias("ndcg")), "ndcg"
    )


def ndcg_at_20(spark: SparkSession, input_dir: str, depth: int = 20) -> DataFrame:
    """Compute the main retriever's NDCG on target users' latest reads, using minutes read as the gain."""
    inputs = Inputs(spark, input_dir)
    log = keep_users(inputs.log, inputs.targets)
    latest_reads = top_k(
        log.filter(col("timespent") > 0), ["user_id"], [desc("seq")], depth
    )
    ground_truth = materialize(
        latest_reads.groupBy(*PAIR_KEY).agg(F.sum("timespent").alias("gain")), "truth"
    )
    seen_pairs = (
        log.select(*PAIR_KEY).distinct().join(ground_truth, PAIR_KEY, "left_anti")
    )
    candidates = merge_max_scores(
        score=keep_users(inputs.table("main_candidates"), inputs.targets)
    )
    ranked = top_k(
        candidates.join(seen_pairs, PAIR_KEY, "left_anti"),
        ["user_id"],
        score_desc_order(),
        depth,
    )
    return with_mean(
        graded_ndcg(ranked, ground_truth, depth).drop("truth_items"), "ndcg"
    )


def candidate_recall(
    spark: SparkSession,
    input_dir: str,
    depths: tuple[int, ...] = (10, 20, 50, 100, 250),
) -> DataFrame:
    """Compute holdout recall at each depth for each retriever and for their union."""
    labelled = UpstreamCandidates(Inputs(spark, input_dir), cohort="val").labelled()
    labelled = labelled.withColumnsRenamed(
        {f"score_{name}": name for name in UPSTREAM_SOURCES}
    )
    scored = labelled.unpivot(
        [*PAIR_KEY, "target"], list(UPSTREAM_SOURCES), "source", "score"
    ).dropna()
    ranked = top_k(scored, ["user_id", "source"], score_desc_order(), max(depths))
    # A pair's position in the union is its minimum position across the two sources.
    exploded_source = explode(array("source", lit("both")))
    user_counts = (
        ranked.withColumn("source", exploded_source)
        .groupBy("source", *PAIR_KEY, "target")
        .agg(F.min("position").alias("position"))
        .withColumn("depth", explode_literals(depths))
        .filter(col("position") <= col("depth"))
        .groupBy("source", "depth", "user_id")
        .agg(count("*").alias("pairs"), F.sum("target").alias("hits"))
    )
    counts = user_counts.select(
        "source", "depth", "pairs", lit(1).alias("users"), "hits"
    )
    counts = fill_missing_counts(
        counts, source=[*UPSTREAM_SOURCES, "both"], depth=depths
    )
    return counts.withColumn("recall", try_divide("hits", "users"))


def rerank_lift(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = FULL_SETTINGS,
    model_dir: str | None = None,
) -> DataFrame:
    """Compare ranking metrics for a saved ranker and each retriever on the same candidates."""
    scored = scored_by_saved_ranker(
        Inputs(spark, input_dir), settings, model_dir, "val"
    )
    orderings = {name: asc_nulls_last(f"rank_{name}") for name in UPSTREAM_SOURCES}
    orderings["ranker"] = desc("pred")
    rank_cols = {
        name: row_number_within(["user_id"], [order, "item_id"])
        for name, order in orderings.items()
    }
    positive_rank_aggs = [
        F.max(when(col("target") == 1, col(name))).alias(name) for name in orderings
    ]
    positions = (
        scored.withColumns(rank_cols)
        .groupBy("user_id")
        .agg(*positive_rank_aggs)
        .unpivot("user_id", list(orderings), "ordering", "position")
    )
    is_hit = col("position") <= 20
    user_metrics = positions.select(
        "ordering",
        lit(1).alias("users"),
        is_hit.cast("int").alias("hits_at_20"),
        (1 / col("position")).alias("mrr"),
        when(is_hit, discount()).alias("ndcg_at_20"),
    )
    totals = fill_missing_counts(user_metrics, ordering=list(orderings))
    return totals.withColumns(
        {name: try_divide(name, "users") for name in ("mrr", "ndcg_at_20")}
    )


def _get_positive_positions(inputs: Inputs) -> DataFrame:
    return positive_positions(materialize(get_labelled_candidates(inputs), "labelled"))
