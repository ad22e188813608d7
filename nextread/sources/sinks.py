"""Writers for result tables. Each overwrites its previous output and returns the written data."""

import logging
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nextread.sources import files

logger = logging.getLogger(__name__)

EVENT_SCHEMA = (
    "eventTime timestamp, entityId string, targetEntityId string, event string,"
    " entityType string, targetEntityType string"
)
# ISO 8601 with milliseconds, in UTC.
EVENT_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "timeZone": "UTC"}


def create_small_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame for small data, such as model parameters or metrics."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)


def write_table(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write rows as Parquet."""
    rows.write.parquet(path, mode="overwrite", compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_partitioned(
    rows: DataFrame,
    path: str,
    column: str,
    values: Iterable[str],
    compression: str | None = None,
) -> DataFrame:
    """Write Parquet partitions at ``<path>/<column>=<value>`` in a single pass.

    Each of ``values`` gets a readable partition even if it has no rows.
    """
    spark = rows.sparkSession
    writer = rows.write.option("partitionOverwriteMode", "static").partitionBy(column)
    writer.parquet(path, mode="overwrite", compression=compression)
    written_df = spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
    for partition in {f"{column}={value}" for value in values} - set(
        files.list_names(spark, path)
    ):
        written_df.drop(column).limit(0).write.parquet(
            f"{path}/{partition}", compression=compression
        )
    return written_df


def write_lists(lists_df: DataFrame, folder: str) -> DataFrame:
    """Write recommendation lists as gzip-compressed Parquet to ``<folder>/lists``."""
    return write_table(lists_df, f"{folder}/lists", "gzip")


def write_report(spark: SparkSession, folder: str, **metrics: object) -> None:
    """Log a job's figures and keep them beside its tables, as ``<folder>/_report.json``."""
    logger.info("%s: %s", folder, metrics)
    files.write_json(spark, f"{folder}/_report.json", metrics)


def read_report(spark: SparkSession, folder: str) -> dict:
    """Read the metrics written by ``write_report``."""
    return files.read_json(spark, f"{folder}/_report.json")


def write_events(events_df: DataFrame, path: str) -> DataFrame:
    """Write event envelopes as JSON Lines."""
    events_df.write.options(**EVENT_OPTIONS).json(path, mode="overwrite")
    return read_events(events_df.sparkSession, path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read event envelopes from JSON Lines, failing on any malformed record."""
    return spark.read.options(**EVENT_OPTIONS).json(
        path, schema=EVENT_SCHEMA, mode="FAILFAST"
    )
