"""Jobs that write recommendation lists directly from the main retriever's scores, without reranking."""

from pyspark.sql import DataFrame, SparkSession

from nextread.operators.candidates import filter_servable_candidates
from nextread.operators.events import to_indicator_events
from nextread.operators.joins import filter_by_items
from nextread.operators.lists import build_backfilled_lists, build_top_lists
from nextread.operators.trending import log_trends, rank_trends
from nextread.session import run_concurrently
from nextread.settings import FULL_SETTINGS, Settings
from nextread.sources.inputs import Inputs
from nextread.sources.scratch import materialize, resolve_output_dir
from nextread.sources.sinks import write_lists


def get_servable_main_candidates(inputs: Inputs) -> DataFrame:
    """Return the main retriever's fresh, unseen candidates for target users."""
    raw_candidates = inputs.table("main_candidates")
    return filter_servable_candidates(
        raw_candidates, inputs.log, inputs.targets, inputs.fresh
    )


def retriever_top_lists(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = FULL_SETTINGS,
) -> DataFrame:
    """Write each target user's top fresh, unseen articles, ranked by retriever score."""
    lists = build_top_lists(
        get_servable_main_candidates(Inputs(spark, input_dir)), settings.list_length
    )
    return write_lists(lists, resolve_output_dir(spark, output_dir))


def hot_backfilled_lists(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = FULL_SETTINGS,
) -> DataFrame:
    """Write a list for every target user, backfilling short lists with trending fresh articles."""
    inputs = Inputs(spark, input_dir)
    events = to_indicator_events(inputs.log, inputs.items)
    trends = log_trends(events, inputs.last_seq, settings.cco)
    ranked_trends, candidates = run_concurrently(
        spark,
        lambda: rank_trends(filter_by_items(trends, inputs.fresh)),
        lambda: materialize(get_servable_main_candidates(inputs), "candidates"),
    )
    lists = build_backfilled_lists(
        inputs.targets, candidates, ranked_trends, inputs.log, settings.list_length
    )
    return write_lists(lists, resolve_output_dir(spark, output_dir))
