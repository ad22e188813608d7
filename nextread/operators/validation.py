"""Validation of raw inputs before they are stored, and row numbering for the raw log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    forall,
    greatest,
    lit,
    replace,
    url_decode,
    when,
    zeroifnull,
)

from nextread.functions.arrays import to_fixed_width
from nextread.functions.engagement import reaction
from nextread.functions.numbers import is_finite, integer_divide
from nextread.operators.joins import flag_matches, select_id_columns, join_lookup
from nextread.operators.ordering import add_running_aggregates, max_before, sum_before
from nextread.sources.inputs import InvalidInputError

# Maximum number of rows sorted per window partition when detecting late arrivals.
CHUNK_ROWS = 1 << 17


def validate_impressions(impressions: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``known_item`` and ``problem``, the reason a row is excluded from the clean table."""
    problem = when(col("timespent") < 0, "negative_time").when(
        ~col("reaction").isin(-1, 0, 1), "bad_reaction"
    )
    df = impressions.withColumn("reaction", reaction())
    df = flag_matches(df, select_id_columns(items, "item_id"), "known_item")
    return df.select(*impressions.columns, "known_item", problem.alias("problem"))


def validate_items(items: DataFrame, dim: int) -> DataFrame:
    """Return each article with a sanitized ``vector`` and its first failed check as ``problem``."""
    length = array_size("embeddings")
    problem = (
        when(zeroifnull(length) == 0, "no_vector")
        .when(length != dim, "wrong_length")
        .when(~forall("embeddings", is_finite), "bad_entry")
        .when(col("source_id").isNull(), "no_author")
    )
    vector = to_fixed_width("embeddings", dim)
    return items.select(
        "item_id", "source_id", vector.alias("vector"), problem.alias("problem")
    )


def require_unique(df: DataFrame, key: str) -> None:
    """Raise ``InvalidInputError`` if ``key`` has duplicate values."""
    duplicate = df.groupBy(key).count().filter(col("count") > 1).first()
    if duplicate:
        raise InvalidInputError(
            f"{key} {duplicate[key]} comes {duplicate['count']} times"
        )


def with_stored_position(
    parquet_df: DataFrame, output_col: str = "stored_position"
) -> DataFrame:
    """Add a 0-based row number to a Parquet scan, ordered by file path and then by row index."""
    # Spark reports paths as URIs; sort by the decoded path so escaping doesn't affect the order.
    path = url_decode(replace(col("_file"), lit("+"), lit("%2B")))
    df = parquet_df.select(
        "*",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.row_index").alias("_row"),
    )
    row_counts = df.groupBy("_file").count().withColumn("_path", path)
    offsets = add_running_aggregates(
        row_counts, ["_path"], _start=sum_before("count")
    ).select("_file", "_start")
    position = col("_start") + col("_row")
    return join_lookup(df, offsets, "_file").select(
        *parquet_df.columns, position.alias(output_col)
    )


def flag_late_rows(impressions: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``late``, which is true if any row at a lower ``stored_position`` has a higher ``seq``."""
    df = impressions.withColumn(
        "_chunk", integer_divide(col("stored_position"), chunk_rows)
    )
    chunk_max = df.groupBy("_chunk").agg(F.max("seq").alias("_highest"))
    preceding_max = add_running_aggregates(
        chunk_max, ["_chunk"], _carried=max_before("_highest")
    )
    window = Window.partitionBy("_chunk").orderBy("stored_position")
    local_max = F.max("seq").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_late = greatest("_carried", local_max) > col("seq")
    return df.join(preceding_max, "_chunk").select(
        *impressions.columns, is_late.alias("late")
    )
