"""Utilities for streaming input tables and running jobs that maintain an output table."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from nextread.sources import files
from nextread.sources.inputs import SCHEMAS, Inputs, list_files
from nextread.sources.scratch import ScratchTable, scratch_scope
from nextread.sources.stages import StageStore

# Target number of micro-batches when a job catches up on a stored table.
CATCH_UP_BATCHES = 3
_MAX_FILES_PER_BATCH = 1_000


class StreamingJob(NamedTuple):
    """A configured stream writer and a function that reads its output table."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all data available since the last run, stop, and return the output table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()


def read_table_stream(
    inputs: Inputs,
    table_name: str,
    job_dir: str,
    batches: int = CATCH_UP_BATCHES,
    order_by: str | None = None,
) -> DataFrame:
    """Read an input table as a stream of several micro-batches.

    A directory is read in place, and later runs pick up newly added files. Spark can't split a
    single file across micro-batches, so a single-file table is first staged as smaller files
    under ``job_dir``. Tables are also staged when ``order_by`` is set.
    """
    spark = inputs.spark
    df = inputs.table(table_name)
    path = inputs.path(table_name)
    if files.is_folder(spark, path) and not order_by:
        num_files = list_files(spark, path).count()
    else:

        def write_split_files(output_path: str) -> int:
            rows_per_file = max(math.ceil(df.count() / batches), 1)
            writer = (df.orderBy(order_by) if order_by else df).write
            writer.option("maxRecordsPerFile", rows_per_file).parquet(
                output_path, mode="overwrite"
            )
            return files.set_mtimes_in_name_order(spark, output_path)

        inputs.claim(f"{job_dir}/arrivals/{table_name}", table_name)
        staged = StageStore(spark, f"{job_dir}/arrivals").run(
            table_name, [], write_split_files
        )
        path, num_files = staged.path, staged.report
    files_per_batch = min(max(math.ceil(num_files / batches), 1), _MAX_FILES_PER_BATCH)
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default Spark skips files over a week older than the newest; late files must be processed.
    return reader.option("maxFileAge", "36500d").parquet(path)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key over the lifetime of the stream.

    Spark shuffles every duplicate to the task that holds the state for its key. Deduplicating
    each Arrow batch before the shuffle keeps a hot key from overloading that task.
    """

    def deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        indexed_keys = pa.table(batch.select(keys)).append_column(
            "place", [np.arange(batch.num_rows)]
        )
        first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("place", "min")]
        )
        return batch.take(first_indices["place_min"].to_numpy())

    locally_deduplicated_df = stream.mapInArrow(
        lambda batches: map(deduplicate_batch, batches), stream.schema
    )
    return locally_deduplicated_df.dropDuplicates(list(keys))


def for_each_batch(
    stream: DataFrame,
    job_dir: str,
    process_batch: Callable[[str, DataFrame], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch(batch_name, batch_df)`` for each micro-batch.

    After a restart, Spark replays the unfinished batch under the same name, which lets batch
    tables detect the replay. Each batch is materialized first, so the stream and its state
    advance exactly once however often ``process_batch`` reads it. The batch is read back outside
    the streaming query's session, because that session disables adaptive query execution and
    therefore skew handling.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        scratch_table = ScratchTable(
            batch_df, "micro-batch", reader=stream.sparkSession
        )
        try:
            with scratch_scope():
                process_batch(f"micro-batch-{batch_id}", scratch_table.rows)
        finally:
            scratch_table.drop()

    writer = stream.writeStream.outputMode(mode).foreachBatch(handle_batch)
    return writer.option("checkpointLocation", f"{job_dir}/checkpoint")
