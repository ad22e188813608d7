"""Batch equivalent of a recommendation server: ingest events and write a JSON response per user."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros

from nextread.functions.clock import LOG_END, epoch_micros
from nextread.models.cooccurrence import answer, catalogue_of, queries_of
from nextread.operators.events import stored_to_indicator_events
from nextread.operators.replies import entry_rows, format_replies, parse_replies
from nextread.operators.trending import posted_trends
from nextread.plans.cooccurrence import load_cco_model, store_cco_model
from nextread.session import run_concurrently
from nextread.settings import FULL_SETTINGS, Settings
from nextread.sources.engine_config import read_engine_config
from nextread.sources.inputs import Inputs
from nextread.sources.scratch import materialize, resolve_output_dir, scratch_scope
from nextread.sources.sinks import write_table
from nextread.stores.events import EventStore


@scratch_scope()
def recommend_from_event_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = FULL_SETTINGS,
    events_dir: str | None = None,
    engine_config: str | None = None,
    present: datetime = LOG_END,
) -> DataFrame:
    """Ingest events, train cross-occurrence on all stored events, and write a response per user.

    Events are read from the JSON Lines files under ``events_dir``, in either the posted format or
    the ``export_events`` format, or otherwise from the ``feed_events`` table. ``engine_config`` is
    the path to a server configuration file. Trending items are computed as of ``present``.

    The ``event_store`` and its quarantine persist in the output directory, so later runs ingest
    only new files. Each run overwrites ``cco_model`` and the ``rec_responses`` table, which the
    remote-response jobs can read. Returns one row per recommended item in those responses.
    """
    inputs, base_dir, cco_settings = (
        Inputs(spark, input_dir),
        resolve_output_dir(spark, output_dir),
        settings.cco,
    )
    cco_settings = (
        read_engine_config(spark, engine_config, cco_settings)
        if engine_config
        else cco_settings
    )
    inputs.check("item_meta", "target_users")
    store = EventStore(spark, f"{base_dir}/event_store")
    if events_dir:
        store.import_delivery(str(events_dir))
    else:
        store.add(inputs.version("feed_events"), inputs.table("feed_events"))
    events = materialize(
        stored_to_indicator_events(store.events.read(), inputs.items), "events"
    )
    trends = posted_trends(events, present, cco_settings)
    _, queries = run_concurrently(
        spark,
        lambda: store_cco_model(events, trends, f"{base_dir}/cco_model", cco_settings),
        lambda: queries_of(events, inputs.targets, settings.retrieved, cco_settings),
    )
    correlators, trends, cco_settings = load_cco_model(spark, f"{base_dir}/cco_model")
    recommendations = answer(
        correlators, catalogue_of(correlators, trends), queries, cco_settings
    )
    served_at = timestamp_micros(lit(epoch_micros(present))).alias("served_at")
    responses = format_replies(recommendations, inputs.targets)
    responses = responses.select(
        col("user_id").alias("response_id"), "user_id", served_at, "body"
    )
    stored_responses = write_table(responses, f"{base_dir}/rec_responses.parquet")
    entries = entry_rows(parse_replies(stored_responses, settings.retrieved), "user_id")
    return entries.selectExpr("user_id", "item_id", "score", "position + 1 AS rank")
