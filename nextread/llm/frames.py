"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nextread.llm.words import chunk_texts
from nextread.operators.ordering import top_k
from nextread.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 32


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def temp_column_name() -> str:
    """Generate a unique temporary column name that won't collide with existing columns."""
    return f"_{uuid.uuid4().hex}"


def add_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once per row and add each of its fields as a column."""
    temp_col = temp_column_name()
    df = rows.withColumn(temp_col, struct)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def batched_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to small batches of whole texts.

    ``func`` receives the texts first, followed by any other columns. Only the UDF's arguments
    leave the JVM. It is marked nondeterministic solely to stop Spark from evaluating it a second
    time when its result is used in a filter.
    """

    def apply_in_chunks(texts: pa.Array, *other_columns: pa.Array) -> pa.Array:
        chunks = [
            [column[rows] for column in (texts, *other_columns)]
            for rows in chunk_texts(texts)
        ]
        return pa.concat_arrays([func(*columns) for columns in chunks])

    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def arrow_schema(columns: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(columns))


def list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(sizes)].astype(np.int32), pa.array(values)
    )


def broadcast_if_small(df: DataFrame, variable_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its estimated size is small enough.

    Larger DataFrames are left to a shuffle join. ``variable_bytes`` is the size of a row's strings
    and arrays. No hint is added if the session has broadcast joins disabled.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1":
        return df
    row_bytes = (
        zeroifnull(lit(variable_bytes)) + _ROW_OVERHEAD_BYTES + 8 * len(df.columns)
    )
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if total_bytes <= MAX_BROADCAST_BYTES else df


def release_shuffles(spark: SparkSession) -> None:
    """Trigger JVM garbage collection so Spark frees the shuffle files of finished jobs now."""
    spark._jvm.System.gc()


def left_join_as_struct(
    rows: DataFrame, lookup_df: DataFrame, name: str, **keys: Column
) -> DataFrame:
    """Left join ``lookup_df`` on ``keys``, adding the matching row as the struct column ``name``.

    The join is null-safe, and the struct is null for unmatched rows. ``lookup_df`` must be
    materialized and have one row per key, so that adaptive query execution can split a skewed key
    in ``rows``.
    """
    struct_df = lookup_df.select(F.struct("*").alias(name))
    join_conditions = [key.eqNullSafe(col(name)[field]) for field, key in keys.items()]
    return rows.join(struct_df, join_conditions, "left")


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    max_rows: int,
    max_bytes: int,
) -> DataFrame:
    """Return a deterministic sample of whole documents with ``draw``, ``text`` and ``label_cols``.

    Labelled documents are selected in order of ``draw``, a hash of the id, until ``max_rows`` or
    ``max_bytes`` is reached. Documents with a null id or label, or larger than ``max_bytes`` on
    their own, are excluded. Duplicate ids get the maximum of each label and the minimum text.
    """
    labelled = labels.groupBy("doc_id").agg(
        *(F.max(name).cast("int").alias(name) for name in label_cols)
    )
    labelled = labelled.dropna().join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    candidates = (
        labelled.withColumn("draw", xxhash64("doc_id")).orderBy("draw").limit(max_rows)
    )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    texts = texts.where(octet_length("text") <= max_bytes)
    texts = top_k(texts.join(broadcast(candidates), "doc_id"), ["draw"], ["text"], 1)
    texts = materialize(texts.withColumn("bytes", octet_length("text")), "sample")
    sizes = texts.select("draw", "bytes").toArrow().sort_by("draw")
    over_budget = sizes["draw"].filter(
        np.cumsum(sizes["bytes"], dtype=np.int64) > max_bytes
    )
    sample_df = (
        texts.where(col("draw") < over_budget[0].as_py()) if len(over_budget) else texts
    )
    return sample_df.select("draw", "text", *label_cols)
