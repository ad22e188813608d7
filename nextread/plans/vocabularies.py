"""Jobs that map IDs to dense indices, ordered by frequency of positive interactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nextread.functions.engagement import is_positive
from nextread.operators.joins import union_with_label
from nextread.operators.sketches import estimate_frequent_ids
from nextread.operators.vocabulary import build_vocabulary, decode_ids, encode_ids
from nextread.session import run_concurrently
from nextread.sources.inputs import Inputs
from nextread.sources.scratch import resolve_output_dir
from nextread.sources.sinks import write_partitioned

VOCABULARY_SIZE = 500


def id_vocabularies(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the user and item vocabularies, indexed by descending frequency."""
    positives = Inputs(spark, input_dir).log.filter(is_positive())
    user_vocab, item_vocab = run_concurrently(
        spark,
        lambda: build_vocabulary("user_id", positives),
        lambda: build_vocabulary("item_id", positives),
    )
    path = f"{resolve_output_dir(spark, output_dir)}/vocabularies"
    return write_partitioned(
        union_with_label("kind", user=user_vocab, item=item_vocab),
        path,
        "kind",
        ["user", "item"],
    )


def encode_decode_items(
    spark: SparkSession, input_dir: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Encode the log's item IDs with a truncated vocabulary, then decode them."""
    log = Inputs(spark, input_dir).log
    vocabulary = build_vocabulary("item_id", log.filter(is_positive()), size=size)
    # Out-of-vocabulary items map to code 0, which doesn't exist in an empty vocabulary.
    impressions = log.select("seq", "item_id").filter(lit(not vocabulary.isEmpty()))
    decoded = decode_ids(
        encode_ids(impressions, vocabulary, "item_id"), vocabulary, "decoded_id"
    )
    return decoded.select("seq", "item_id", "known", "code", "decoded_id")


def approx_item_vocabulary(
    spark: SparkSession, input_dir: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Estimate the most frequent items with a sketch, avoiding an exact count of every item."""
    return estimate_frequent_ids(
        Inputs(spark, input_dir).log.filter(is_positive()), "item_id", size
    )
