"""Append-only Parquet storage for immutable rows, partitioned by day."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nextread.sources import files


class DayPartitionedTable:
    """A table partitioned by ``day`` number. Writes only append, and reads prune partitions.

    A batch retried after a failure is written twice, so readers must deduplicate identical rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._path = path
        self._schema = schema

    def add(self, df: DataFrame) -> None:
        """Append rows to the table."""
        rebalanced_df = df.select(*self._schema.names).hint("rebalance", "day")
        rebalanced_df.write.partitionBy("day").parquet(self._path, mode="append")

    def read(self, days: Iterable[int]) -> DataFrame:
        """Read the partitions for the given days."""
        partition_paths = (f"{self._path}/day={day}" for day in sorted(set(days)))
        if existing_paths := [
            path for path in partition_paths if files.exists(self._spark, path)
        ]:
            reader = self._spark.read.schema(self._schema).option(
                "basePath", self._path
            )
            return reader.parquet(*existing_paths)
        return self._spark.createDataFrame([], self._schema).limit(0)
