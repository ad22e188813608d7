"""Jobs that upsert impressions into a store.

If a ``batch`` name is given, the input log is treated as a single new batch. Otherwise the job
bootstraps its store from the full log, which it splits into batches by ``seq``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from nextread.operators.statistics import USER_PREFIX
from nextread.plans.lists import get_servable_main_candidates
from nextread.settings import FULL_SETTINGS, Settings
from nextread.sources.inputs import Inputs
from nextread.sources.scratch import resolve_output_dir
from nextread.stores.confidence import ConfidenceStore
from nextread.stores.lists import ListStore
from nextread.stores.pair_counts import PairCountStore
from nextread.stores.statistics import StatisticsStore

Batches = dict[str, DataFrame]


def upsert_user_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Merge new impressions into the user statistics and report the merge action for each user."""
    store_dir = f"{resolve_output_dir(spark, output_dir)}/user_statistics"
    store = StatisticsStore(spark, store_dir, "user_id", USER_PREFIX)
    batches = _get_batches(
        Inputs(spark, input_dir), store_dir, batch, _split_older_and_newest
    )
    for name, batch_df in batches.items():
        store.add(name, batch_df)
    return store.statistics.audit(list(batches)[-1])


def upsert_confidence_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Merge new impressions into the confidence table without rereading earlier batches."""
    store_dir = f"{resolve_output_dir(spark, output_dir)}/confidence"
    store = ConfidenceStore(spark, store_dir)
    for name, batch_df in _get_batches(
        Inputs(spark, input_dir), store_dir, batch, _split_into_quarters
    ).items():
        store.add(name, batch_df)
    return store.read()


def upsert_cooccurrence_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = FULL_SETTINGS,
    batch: str | None = None,
) -> DataFrame:
    """Merge new impressions into the item co-occurrence counts for long reads."""
    store_dir = f"{resolve_output_dir(spark, output_dir)}/cooccurrence"
    store = PairCountStore(spark, store_dir, settings.cco.training_targets)
    for name, batch_df in _get_batches(
        Inputs(spark, input_dir), store_dir, batch, _split_older_and_newest
    ).items():
        store.add(name, batch_df)
    return store.counts.read()


def upsert_top_lists(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = FULL_SETTINGS,
    batch: str | None = None,
) -> DataFrame:
    """Remove newly seen items from the published lists and report which lists changed."""
    inputs = Inputs(spark, input_dir)
    store_dir = f"{resolve_output_dir(spark, output_dir)}/published"
    store = ListStore(spark, store_dir, settings.list_length, delete_empty=True)
    if batch:
        new_impressions = inputs.log
    else:
        inputs.claim(
            store_dir, "impressions", "main_candidates", "target_users", "fresh_items"
        )
        batch, (older_inputs, new_impressions) = "newest", inputs.before_newest_tenth()
        store.publish(get_servable_main_candidates(older_inputs))
    store.retire(batch, new_impressions)
    previous_lists = store.lists.read_before(batch).select(
        "user_id", col("item_id").alias("before")
    )
    action = (
        when(col("item_id").isNull(), "deleted")
        .when(col("item_id") != col("before"), "updated")
        .otherwise("kept")
    )
    joined = previous_lists.join(store.lists.read(), "user_id", "left")
    return joined.select("user_id", "item_id", action.alias("action"))


def _get_batches(
    inputs: Inputs,
    store_dir: str,
    batch: str | None,
    split_fn: Callable[[Inputs], Batches],
) -> Batches:
    if batch:
        return {batch: inputs.log}
    inputs.claim(store_dir, "impressions")
    return split_fn(inputs)


def _split_older_and_newest(inputs: Inputs) -> Batches:
    older_inputs, new_impressions = inputs.before_newest_tenth()
    return {"older": older_inputs.log, "newest": new_impressions}


def _split_into_quarters(inputs: Inputs) -> Batches:
    """Split the log into four equal ``seq`` ranges, using literal bounds for predicate pushdown."""
    batches, remaining = {}, inputs.log
    for quarter in range(4):
        upper_bound = ((quarter + 1) * (inputs.last_seq + 1) - 1) // 4
        batches[f"quarter-{quarter}"] = remaining.filter(col("seq") <= upper_bound)
        remaining = inputs.log.filter(col("seq") > upper_bound)
    return batches
