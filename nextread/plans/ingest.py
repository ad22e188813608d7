"""Jobs that ingest and validate the raw inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from nextread.functions.arrays import expand_vector, assemble_vector
from nextread.operators.joins import union_with_label
from nextread.operators.ordering import add_global_row_number
from nextread.operators.reporting import count_problems
from nextread.operators.validation import (
    validate_impressions,
    validate_items,
    flag_late_rows,
    require_unique,
    with_stored_position,
)
from nextread.settings import FULL_SETTINGS, Settings
from nextread.sources.inputs import Inputs, read_validated
from nextread.sources.scratch import resolve_output_dir
from nextread.sources.sinks import write_partitioned, write_table
from nextread.stores.events import EventStore

_UNNUMBERED_LOG_SCHEMA = (
    "user_id bigint, item_id bigint, timespent bigint, reaction bigint"
)


def ingest_impressions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the impression log and write it partitioned into accepted and quarantined rows."""
    inputs = Inputs(spark, input_dir)
    status = when(col("problem").isNull(), "accepted").otherwise("quarantined")
    validated = validate_impressions(inputs.log, inputs.items).withColumn(
        "status", status
    )
    path = f"{resolve_output_dir(spark, output_dir)}/checked_impressions"
    return write_partitioned(
        validated, path, "status", ["accepted", "quarantined"]
    ).drop("status")


def number_log_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign row numbers in storage order and in event-time order, and flag late-arriving rows."""
    indexed_log = with_stored_position(Inputs(spark, input_dir).log)
    numbered = add_global_row_number(indexed_log, ["seq"], "time_position").rows
    written = write_table(
        flag_late_rows(numbered),
        f"{resolve_output_dir(spark, output_dir)}/numbered_log",
    )
    return written.select("seq", "stored_position", "time_position", "late")


def ingest_unnumbered_log(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the ``seq`` column that all jobs require from row order, for a log with no time column."""
    raw_log = read_validated(
        spark, Inputs(spark, input_dir).path("impressions"), _UNNUMBERED_LOG_SCHEMA
    )
    log = with_stored_position(raw_log, "seq").select(
        "seq",
        "user_id",
        "item_id",
        col("timespent").cast("int"),
        col("reaction").cast("int"),
    )
    return write_table(
        log, f"{resolve_output_dir(spark, output_dir)}/sequenced/impressions.parquet"
    )


def ingest_item_meta(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = FULL_SETTINGS,
) -> DataFrame:
    """Write article metadata with cleaned, fixed-length embeddings and report data quality issues."""
    items = Inputs(spark, input_dir).items
    dim = settings.embedding_width
    require_unique(items, "item_id")
    wide_items = validate_items(items, dim).select(
        "item_id", "source_id", "problem", *expand_vector("vector", dim, "e")
    )
    written = write_table(
        wide_items, f"{resolve_output_dir(spark, output_dir)}/checked_items"
    )
    count_problems(written, "articles")
    vector = assemble_vector(dim, "e").alias("vector")
    return written.select("item_id", "source_id", vector, "problem")


def ingest_id_lists(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and write the target user and fresh article IDs, flagging those present in the log."""
    inputs = Inputs(spark, input_dir)

    def summarize_ids(table: str, key: str) -> DataFrame:
        id_counts = inputs.table(table).groupBy(key).agg(count("*").alias("copies"))
        log_ids = inputs.log.select(key).distinct().withColumn("in_log", lit(True))
        return id_counts.join(log_ids, key, "left").select(
            col(key).alias("id"), "copies", col("in_log").isNotNull().alias("in_log")
        )

    id_lists = {
        "user": summarize_ids("target_users", "user_id"),
        "item": summarize_ids("fresh_items", "item_id"),
    }
    path = f"{resolve_output_dir(spark, output_dir)}/id_lists"
    return write_partitioned(
        union_with_label("kind", **id_lists), path, "kind", id_lists
    )


def import_event_deliveries(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently merge a directory of JSON Lines deliveries into the event store."""
    store = EventStore(spark, f"{resolve_output_dir(spark, output_dir)}/event_store")
    store.import_deliveries(str(input_dir))
    return store.events.read()
