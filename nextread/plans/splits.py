"""Jobs that sample validation users and hold out their last engaged item."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from nextread.operators.joins import join_lookup, union_with_label
from nextread.operators.reporting import explode_literals, fill_missing_counts
from nextread.operators.splits import (
    SPLITS,
    assign_splits,
    sample_users,
    engaged_rows,
    get_last_engaged,
    remove_holdout,
    sample_holdout,
    split_name,
    get_users_without_history,
    with_split_roles,
)
from nextread.settings import FULL_SETTINGS, Settings
from nextread.sources.inputs import Inputs
from nextread.sources.scratch import resolve_output_dir
from nextread.sources.sinks import write_partitioned, write_report, write_table
from nextread.sources.stages import StageStore


def build_holdout_and_history(
    inputs: Inputs, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return the sampled validation users' holdout and the log without those user-item pairs."""
    holdout = sample_holdout(inputs.log, inputs.targets, settings.split)
    return holdout, remove_holdout(inputs.log, holdout)


def write_splits(splits: DataFrame, path: str) -> DataFrame:
    """Write one partition per split and report the number of validation users with no history."""
    stored_splits = write_partitioned(splits, path, "split", SPLITS)
    no_history_count = get_users_without_history(stored_splits).count()
    write_report(
        splits.sparkSession, path, validation_users_without_history=no_history_count
    )
    return stored_splits


def prepare_splits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = FULL_SETTINGS,
) -> DataFrame:
    """Split engaged impressions into training, test (target user), validation and holdout sets."""
    inputs = Inputs(spark, input_dir)
    holdout = sample_holdout(inputs.log, inputs.targets, settings.split)
    splits = assign_splits(inputs.log, inputs.targets, holdout)
    return write_splits(splits, f"{resolve_output_dir(spark, output_dir)}/splits")


def sample_validation_users(
    spark: SparkSession, input_dir: str, settings: Settings = FULL_SETTINGS
) -> DataFrame:
    """Return the validation users and the number of times each was sampled."""
    inputs = Inputs(spark, input_dir)
    eligible_users = get_last_engaged(inputs.log, inputs.targets).select("user_id")
    return sample_users(eligible_users, settings.split).select("user_id", "draws")


def leave_last_out(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hold out each non-target user's last engaged impression and count their remaining history."""
    inputs = Inputs(spark, input_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    holdout = write_table(
        get_last_engaged(inputs.log, inputs.targets), f"{base_dir}/holdout"
    )
    holdout_items = holdout.select("user_id", col("item_id").alias("held_item"))
    user_impressions = join_lookup(engaged_rows(inputs.log), holdout_items, "user_id")
    is_held_out = col("item_id") == col("held_item")
    write_table(
        user_impressions.filter(~is_held_out).select(*inputs.log.columns),
        f"{base_dir}/history",
    )
    counts = user_impressions.groupBy("user_id").agg(
        count_if(is_held_out).alias("removed_rows"),
        count_if(~is_held_out).alias("history_rows"),
    )
    return holdout.join(counts, "user_id")


def validation_size_report(
    spark: SparkSession, input_dir: str, settings: Settings = FULL_SETTINGS
) -> DataFrame:
    """Compare split sizes at 0.1%, 1%, 10% and 100% of the validation sample size."""
    inputs = Inputs(spark, input_dir)
    sample_sizes = sorted({settings.split.draws // 10**power for power in range(4)})
    holdout = sample_holdout(inputs.log, inputs.targets, settings.split)
    holdout = holdout.select("user_id", "item_id", "seq", "first_draw")
    is_sampled = (col("held.first_draw") < col("draws")).eqNullSafe(True)
    counts = (
        with_split_roles(engaged_rows(inputs.log), inputs.targets, holdout)
        .withColumn("draws", explode_literals(sample_sizes))
        .withColumn("split", split_name(is_sampled))
        .filter(col("split").isNotNull())
        .groupBy("draws", "split")
        .agg(*_table_size_aggs())
    )
    return fill_missing_counts(counts, draws=sample_sizes, split=SPLITS)


def run_holdout_stages(inputs: Inputs, stages: StageStore) -> None:
    """Build the ``engaged``, ``holdout`` and ``history`` stages, reusing any that are up to date."""
    log_version, targets_version = inputs.versions("impressions", "target_users")
    engaged = stages.table("engaged", [log_version], lambda: engaged_rows(inputs.log))
    holdout = stages.table(
        "holdout",
        [engaged, targets_version],
        lambda: get_last_engaged(engaged.rows, inputs.targets),
    )
    stages.table(
        "history",
        [engaged, holdout],
        lambda: remove_holdout(engaged.rows, holdout.rows),
    )


def stage_holdout(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the engaged, holdout and history tables as resumable stages and return a summary."""
    stages = StageStore(spark, f"{resolve_output_dir(spark, output_dir)}/stages")
    run_holdout_stages(Inputs(spark, input_dir), stages)
    stage_rows = union_with_label(
        "stage", **{name: stage.rows for name, stage in stages.finished.items()}
    )
    sizes = fill_missing_counts(
        stage_rows.groupBy("stage").agg(*_table_size_aggs()),
        stage=list(stages.finished),
    )
    reused_stages = [name for name, stage in stages.finished.items() if stage.reused]
    return sizes.withColumn("reused", col("stage").isin(reused_stages))


def _table_size_aggs() -> list[Column]:
    return [
        count("*").alias("row_count"),
        count_distinct("user_id").alias("users"),
        count_distinct("item_id").alias("items"),
    ]
