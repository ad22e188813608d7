"""Streaming jobs on incoming responses from a remote recommender."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, max_by, posexplode, when

from nextread.functions.engagement import LIKE, LONG_READ, SHORT_READ
from nextread.models.features import FeatureLayout
from nextread.models.trees import Ranker
from nextread.operators.candidates import join_features
from nextread.operators.feed import EVENT_KEY, get_valid_events
from nextread.operators.joins import (
    PAIR_KEY,
    distinct_users,
    filter_by_items,
    join_lookup,
    union_all,
)
from nextread.operators.lists import build_top_lists
from nextread.operators.ordering import score_desc_order, row_number_within
from nextread.operators.replies import entry_rows, parse_replies
from nextread.operators.statistics import USER_PREFIX, statistic_names, user_statistics
from nextread.session import run_concurrently
from nextread.settings import FULL_SETTINGS, Settings
from nextread.sources.batch_tables import AppendTable, KeyedTable
from nextread.sources.inputs import SCHEMAS, Inputs
from nextread.sources.scratch import new_scratch_dir, resolve_output_dir
from nextread.stores.hits import HitStore
from nextread.streaming.runner import StreamingJob, for_each_batch, read_table_stream

# A served article counts as a hit if it gets one of these events within the attribution window.
HIT_EVENTS = (LONG_READ, SHORT_READ, LIKE)
HIT_WINDOW = timedelta(days=7)

_LIST_SCHEMA = "response_id bigint, user_id bigint, item_id array<bigint>"


def build_served_lists_stream(
    responses: DataFrame, base_dir: str, max_items: int
) -> StreamingJob:
    """Upsert each user's latest valid response and quarantine invalid responses."""
    spark = responses.sparkSession
    lists = KeyedTable(spark, f"{base_dir}/lists", _LIST_SCHEMA, ["user_id"])
    quarantine = AppendTable(
        spark, f"{base_dir}/quarantine", f"{SCHEMAS['rec_responses']}, problem string"
    )
    is_valid = col("problem").isNull()
    latest_aggs = [
        max_by(name, "response_id").alias(name) for name in ("response_id", "item_id")
    ]

    def process_batch(batch_id: str, batch_df: DataFrame) -> None:
        run_concurrently(
            spark,
            lambda: quarantine.append(batch_id, batch_df.filter(~is_valid)),
            lambda: lists.merge(batch_id, batch_df.filter(is_valid), *latest_aggs),
        )

    parsed = parse_replies(responses, max_items).withColumns(
        {"item_id": col("entries.item_id"), "body": when(~is_valid, col("body"))}
    )
    return StreamingJob(
        for_each_batch(parsed.drop("entries"), base_dir, process_batch),
        lambda: lists.read().select("user_id", "response_id", "item_id"),
    )


def build_reranking_stream(
    responses: DataFrame,
    impressions: DataFrame,
    items: DataFrame,
    trees: DataFrame,
    base_dir: str,
    settings: Settings,
) -> StreamingJob:
    """Rerank unseen catalog articles with a saved ranker and upsert one list per response."""
    spark = responses.sparkSession
    retrieval_features = ("score_main", "rank_main", "score_extra", "rank_extra")
    scalar_features = (*retrieval_features, *statistic_names(USER_PREFIX), "source_id")
    layout = FeatureLayout(scalar_features, "embeddings", "e", settings.embedding_width)

    def build_user_lookup(df: DataFrame, keys: list[str]) -> KeyedTable:
        table = KeyedTable(spark, new_scratch_dir(spark, "by-user"), df.schema, keys)
        table.load("log", df)
        return table

    ranker, user_stats, seen_pairs = run_concurrently(
        spark,
        lambda: Ranker.from_table(trees, layout.names, settings.ranker),
        lambda: build_user_lookup(user_statistics(impressions), ["user_id"]),
        lambda: build_user_lookup(impressions.select(*PAIR_KEY).distinct(), PAIR_KEY),
    )
    response_key = ["response_id", "user_id"]
    lists = KeyedTable(spark, f"{base_dir}/lists", _LIST_SCHEMA, response_key)

    def process_batch(batch_id: str, entries: DataFrame) -> None:
        pairs = entries.groupBy(*response_key, "item_id").agg(
            F.max("score").alias("score_extra")
        )
        batch_users = distinct_users(entries)
        batch_seen = seen_pairs.read(matching=batch_users)
        candidates = join_lookup(
            filter_by_items(pairs, items), batch_seen, PAIR_KEY, "left_anti"
        ).withColumns(
            {
                "rank_extra": row_number_within(
                    response_key, score_desc_order("score_extra")
                ),
                "score_main": lit(None),
                "rank_main": lit(None),
            }
        )
        features = join_features(
            candidates, user_stats.read(matching=batch_users), items
        )
        scored = features.withColumn("score", ranker.prediction(layout.values()))
        lists.upsert(
            batch_id, build_top_lists(scored, settings.list_length, keys=response_key)
        )

    parsed = parse_replies(responses, settings.retrieved)
    return StreamingJob(
        for_each_batch(entry_rows(parsed, *response_key), base_dir, process_batch),
        lists.read,
    )


def build_served_hits_stream(
    responses: DataFrame, feed: DataFrame, base_dir: str, max_items: int
) -> StreamingJob:
    """Join served articles with the reads and likes that follow within ``HIT_WINDOW``."""
    served = (
        parse_replies(responses, max_items)
        .selectExpr("response_id", "user_id", "served_at", "entries.item_id AS items")
        .select("*", posexplode("items").alias("position", "item_id"))
        .filter(array_position("items", col("item_id")) == col("position") + 1)
        .drop("items")
    )
    events = (
        get_valid_events(feed).filter(col("event").isin(*HIT_EVENTS)).select(*EVENT_KEY)
    )
    store = HitStore(feed.sparkSession, base_dir, HIT_WINDOW)

    def process_batch(batch_id: str, batch_df: DataFrame) -> None:
        batch_served = batch_df.filter("event IS NULL")
        batch_events = batch_df.filter("event IS NOT NULL")
        store.add(
            batch_id,
            batch_served.select(served.columns),
            batch_events.select(events.columns),
        )

    return StreamingJob(
        for_each_batch(union_all([served, events]), base_dir, process_batch), store.hits
    )


def stream_served_lists(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = FULL_SETTINGS,
) -> DataFrame:
    """Update the serving table with new responses."""
    base_dir = f"{resolve_output_dir(spark, output_dir)}/served_lists"
    responses = read_table_stream(Inputs(spark, input_dir), "rec_responses", base_dir)
    return build_served_lists_stream(responses, base_dir, settings.retrieved).catch_up()


def stream_rerank_responses(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = FULL_SETTINGS,
) -> DataFrame:
    """Rerank new responses with the saved ranker."""
    inputs = Inputs(spark, input_dir)
    base_dir = f"{resolve_output_dir(spark, output_dir)}/reranked"
    responses = read_table_stream(inputs, "rec_responses", base_dir)
    trees = inputs.table("ranker_trees")
    return build_reranking_stream(
        responses, inputs.log, inputs.items, trees, base_dir, settings
    ).catch_up()


def stream_served_hits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = FULL_SETTINGS,
) -> DataFrame:
    """Update hit counts by joining new responses and feed rows with each other and earlier data."""
    inputs = Inputs(spark, input_dir)
    base_dir = f"{resolve_output_dir(spark, output_dir)}/served_hits"
    responses, feed = run_concurrently(
        spark,
        lambda: read_table_stream(inputs, "rec_responses", base_dir),
        lambda: read_table_stream(inputs, "feed_events", base_dir),
    )
    return build_served_hits_stream(
        responses, feed, base_dir, settings.retrieved
    ).catch_up()
