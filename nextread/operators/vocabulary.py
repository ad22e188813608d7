"""Encode sparse 64-bit ids as dense integer codes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    format_string,
    lit,
    raise_error,
)

from nextread.operators.joins import join_lookup, union_all
from nextread.operators.ordering import add_global_row_number


def build_vocabulary(
    id_col: str, *dfs: DataFrame, size: int | None = None
) -> DataFrame:
    """Return each ``id`` with its ``freq`` and a zero-based ``code``.

    Codes are assigned by descending frequency, with ties broken by lower id. With ``size``, only
    that many of the most frequent ids are kept.
    """
    ids = union_all(df.select(col(id_col).alias("id")) for df in dfs)
    counts = ids.groupBy("id").agg(count("*").alias("freq"))
    vocabulary = add_global_row_number(counts, [desc("freq"), "id"], "code").rows
    return vocabulary if size is None else vocabulary.filter(col("code") < size)


def encode_ids(
    df: DataFrame,
    vocabulary: DataFrame,
    id_col: str,
    code_col: str = "code",
    unknown_code: int = 0,
) -> DataFrame:
    """Add each id's code and a ``known`` flag. Out-of-vocabulary ids get ``unknown_code``."""
    codes = vocabulary.select(col("id").alias(id_col), col("code").alias(code_col))
    return join_lookup(df, codes, id_col, "left").withColumns(
        {
            "known": col(code_col).isNotNull(),
            code_col: coalesce(code_col, lit(unknown_code)),
        }
    )


def decode_ids(
    df: DataFrame, vocabulary: DataFrame, id_col: str, code_col: str = "code"
) -> DataFrame:
    """Add the id for each code as ``id_col``. An out-of-vocabulary code fails the job."""
    ids = vocabulary.select(col("code").alias(code_col), col("id").alias(id_col))
    unknown_code_error = raise_error(
        format_string("code %d is not in the vocabulary", code_col)
    )
    joined = join_lookup(
        df.withColumn(code_col, col(code_col).cast("bigint")), ids, code_col, "left"
    )
    return joined.withColumn(id_col, coalesce(id_col, unknown_code_error))
