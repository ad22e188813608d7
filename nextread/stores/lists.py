"""Published recommendation lists, updated to exclude articles as users see them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, lit

from nextread.operators.joins import PAIR_KEY
from nextread.operators.lists import build_top_lists
from nextread.sources.batch_tables import KeyedTable

_INITIAL_BATCH_ID = "first-lists"
_PAIR_SCHEMA = "user_id bigint, item_id bigint"
_LIST_SCHEMA = "user_id bigint, item_id array<bigint>, retired bigint"


class ListStore:
    """Maintains each user's top ``length`` candidates, excluding those removed by ``retire``.

    A list with no candidates left is kept as an empty list, or deleted if ``delete_empty`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        length: int,
        delete_empty: bool = False,
    ):
        self._length = length
        self._delete_empty = delete_empty
        self._scored = KeyedTable(
            spark, f"{base_dir}/scored", f"{_PAIR_SCHEMA}, score double", PAIR_KEY
        )
        self._retired = KeyedTable(spark, f"{base_dir}/retired", _PAIR_SCHEMA, PAIR_KEY)
        self.lists = KeyedTable(spark, f"{base_dir}/lists", _LIST_SCHEMA, ["user_id"])

    def publish(self, candidates: DataFrame) -> None:
        """Store distinct scored pairs and build the initial lists; a no-op if already published."""
        self._scored.load(_INITIAL_BATCH_ID, candidates)
        lists = build_top_lists(self._scored.read(), self._length)
        self.lists.upsert(_INITIAL_BATCH_ID, lists.withColumn("retired", lit(0)))

    def retire(self, batch_id: str, pairs: DataFrame) -> None:
        """Remove these user-item pairs and refill the affected lists from remaining candidates."""
        if not self.lists.has(_INITIAL_BATCH_ID):
            raise RuntimeError(f"no lists have been published at {self.lists.path}")
        self._retired.upsert(
            batch_id, self._scored.read(matching=pairs.select(*PAIR_KEY))
        )
        affected_users = self._retired.changed_keys(batch_id).select("user_id")
        retired = self._retired.read(matching=affected_users)
        retired_counts = retired.groupBy("user_id").agg(count("*").alias("retired"))
        remaining = self._scored.read(matching=affected_users).join(
            retired, PAIR_KEY, "left_anti"
        )
        lists = retired_counts.join(
            build_top_lists(remaining, self._length), "user_id", "left"
        )
        if self._delete_empty:
            self.lists.upsert(batch_id, lists, delete_where=col("item_id").isNull())
        else:
            self.lists.upsert(
                batch_id, lists.withColumn("item_id", coalesce("item_id", array()))
            )
