"""Co-occurrence counts: the number of users with both articles in their capped long-read history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    posexplode,
    size,
    struct,
)

from nextread.functions.engagement import LONG_READ, event_name
from nextread.operators.events import get_latest_targets
from nextread.operators.joins import union_all
from nextread.operators.tasks import choose_block_count
from nextread.sources.batch_tables import KeyedTable
from nextread.sources.scratch import ScratchTable

_HISTORY_SCHEMA = "user_id bigint, reads array<struct<item_id: bigint, seq: bigint>>"
_COUNT_SCHEMA = "item_a bigint, item_b bigint, users bigint"
_MAX_PAIRS_PER_TASK = 4_000_000


class PairCountStore:
    """Incrementally updates only the pairs with an article added to or evicted from a history.

    A history holds at most ``history_length`` articles, which bounds the number of pairs per user.
    """

    def __init__(self, spark: SparkSession, base_dir: str, history_length: int):
        self._length = history_length
        self._histories = KeyedTable(
            spark, f"{base_dir}/histories", _HISTORY_SCHEMA, ["user_id"]
        )
        self.counts = KeyedTable(
            spark, f"{base_dir}/pair_counts", _COUNT_SCHEMA, ["item_a", "item_b"]
        )

    def add(self, batch_id: str, impressions: DataFrame) -> None:
        """Merge a batch of impressions. An interrupted batch must be retried before any other."""
        if self._histories.has(batch_id):
            return
        last_batch_id = self.counts.last_batch
        if last_batch_id not in (None, batch_id) and not self._histories.has(
            last_batch_id
        ):
            raise RuntimeError(f"finish batch {last_batch_id} before adding another")
        updated_histories = ScratchTable(
            self._histories_after(impressions), "histories"
        )
        self.counts.merge(
            batch_id,
            _compute_count_deltas(updated_histories.rows),
            F.sum("users").alias("users"),
            delete_where=col("users") == 0,
        )
        self._histories.upsert(batch_id, updated_histories.rows)
        updated_histories.drop()

    def _histories_after(self, impressions: DataFrame) -> DataFrame:
        """Return updated ``reads`` and previous item IDs (``before``) for users with a long read."""
        new_reads = impressions.filter(event_name() == LONG_READ).select(
            "user_id", "item_id", "seq"
        )
        stored = self._histories.read(matching=new_reads.select("user_id"))
        all_reads = new_reads.unionByName(stored.select("user_id", inline("reads")))
        read_struct = struct("item_id", col("last_seq").alias("seq"))
        return (
            get_latest_targets(all_reads, self._length, ["user_id"], "item_id")
            .groupBy("user_id")
            .agg(collect_list(read_struct).alias("reads"))
            .join(
                stored.selectExpr("user_id", "reads.item_id AS before"),
                "user_id",
                "left",
            )
            .withColumn("before", coalesce("before", array()))
        )


def _compute_count_deltas(histories: DataFrame) -> DataFrame:
    """Return the net change in ``users`` for each pair whose count changes."""

    def diff_histories(history: Column, other: Column, delta: int) -> DataFrame:
        return histories.select(
            array_except(history, other).alias("moved"),
            array_intersect(history, other).alias("stayed"),
            lit(delta).alias("change"),
        )

    after = col("reads.item_id")
    before = col("before")
    diffs = union_all(
        [diff_histories(after, before, 1), diff_histories(before, after, -1)]
    )
    estimated_pairs = diffs.agg(
        F.sum(size("moved") * (size("moved") + size("stayed")))
    ).first()[0]
    num_partitions = choose_block_count(
        histories.sparkSession,
        estimated_pairs or 0,
        _MAX_PAIRS_PER_TASK,
        min_block=50_000,
    )
    paired_items = concat("stayed", F.slice("moved", 1, col("place")))
    return (
        diffs.repartition(num_partitions)
        .select("*", posexplode("moved").alias("place", "item"))
        .select("item", "change", explode(paired_items).alias("partner"))
        .selectExpr(
            "least(item, partner) AS item_a",
            "greatest(item, partner) AS item_b",
            "change",
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("change").alias("users"))
        .filter(col("users") != 0)
    )
