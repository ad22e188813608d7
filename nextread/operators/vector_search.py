"""Exact and approximate top-k maximum inner product search.

Items are grouped into cells, and each query probes only the cells relevant to it. Items are
hash-partitioned into shards, each holding a slice of every cell, and queries into blocks; see
``shards``. A task runs all of a block's probes against a shard in memory, so vectors aren't
replicated per probed cell, scored pairs are never shuffled and no vectors are broadcast.

Queries have ``query_id`` and ``vector``, items have ``item_id`` and ``vector``, and the distinct
``excluded`` pairs have ``query_id`` and ``item_id``. Results have ``query_id``, ``item_id``,
``score`` and a one-based ``position``, with ties broken by lower id.
"""

import logging
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from nextread.functions.numbers import hash_bucket
from nextread.operators.joins import (
    select_id_columns,
    join_lookup,
    broadcast_if_small,
    union_all,
)
from nextread.operators.ordering import top_k
from nextread.operators.shards import Packed, RankingSpec, ShardSearch, pack
from nextread.operators.tasks import choose_block_count
from nextread.operators.vector_cells import (
    top_cells,
    cluster_items,
    count_per_cell,
    build_cone_index,
)
from nextread.operators.vector_tiles import (
    CellRouter,
    TileSearch,
    arrange_block,
    arrange_shard,
)
from nextread.session import file_per_task_session, run_concurrently
from nextread.settings import IndexSettings
from nextread.sources.scratch import materialize

logger = logging.getLogger(__name__)

_RESULT_SCHEMA = (
    StructType().add("query_id", "long").add("item_id", "long").add("score", "double")
)
_FLAGGED_RESULT_SCHEMA = StructType(list(_RESULT_SCHEMA)).add("flagged", "boolean")
# Maximum number of excluded and flagged pairs for the queries held by one task.
_EXCLUDED_PER_TILE = 2_000_000
# Pruning is evaluated on a sample of one in this many queries, capped at this many in total.
_TRIAL_QUERIES = 64
# Small cells multiply more slowly than full tiles, so pruning doesn't pay off above this fraction.
_MAX_UNPRUNED_FRACTION = 0.75


@dataclass(frozen=True)
class VectorSearch:
    """Finds the top ``k`` items per query; with ``decimals``, scores are rounded before ranking.

    A shard holds up to about ``shard_entries`` vector elements. A task loads one shard part of up
    to about ``part_entries`` elements, and as many again for a block of up to about
    ``tile_queries`` queries. Items are scored ``tile_items`` at a time.
    """

    k: int
    decimals: int | None = None
    index: IndexSettings = IndexSettings()
    tile_items: int = 16_384
    tile_queries: int = 16_384
    shard_entries: int = 1 << 28
    part_entries: int = 1 << 23

    def exact(
        self,
        queries: DataFrame,
        items: DataFrame,
        excluded: DataFrame,
        flagged: DataFrame | None = None,
    ) -> DataFrame:
        """Return the exact top-k items, marking which are ``flagged`` pairs if those are given.

        Cells are cones of items with similar norm and direction. Scores in a cell are bounded by
        ``|query| * max norm * cos(angle from the query to the cone)``. Each query probes its most
        promising cells first and prunes those whose bound is below its current k-th score.

        In very high dimensions the bounds prune little. If a brute-force search on a small query
        sample shows this, pruning is skipped and all items are scored in full-sized tiles.
        """
        queries, items, size = self._store(queries, items, excluded)
        search = partial(self._search, queries, excluded=excluded, flagged=flagged)
        if size <= self.tile_items:
            return search(self._shards(items, size))
        sample = queries.filter(hash_bucket("query_id", _TRIAL_QUERIES) == 0)
        sample = materialize(sample.orderBy("query_id").limit(_TRIAL_QUERIES), "sample")
        cones, cells = build_cone_index(queries, items, size, self.index)
        shards = self._shards(cells.items, size)
        sample_results = self._search(
            sample, shards, _get_sample_exclusions(sample, excluded)
        )
        unpruned_fraction = cones.open_share(
            self._with_floors(sample, sample_results), cells.sizes
        )
        logger.info("bounds leave %.3f of the trial queries' pairs", unpruned_fraction)
        if unpruned_fraction > _MAX_UNPRUNED_FRACTION:
            return search(shards)
        return search(shards, route=cones.promising, cells=len(cells.sizes))

    def approximate(
        self,
        queries: DataFrame,
        items: DataFrame,
        excluded: DataFrame,
        cosine: bool = False,
    ) -> DataFrame:
        """Return approximate top-k items at about the index's ``recall``, with exact scores.

        Each query probes the cells with the highest-scoring centroids. The probe count is
        calibrated against exact results for a query sample, and logged with the sample's recall.

        With ``cosine``, scores are cosine similarities, or 0 for a zero vector. Vectors are
        normalized only in memory, since storing them would require doubles that compress poorly.
        """
        queries, items, size = self._store(queries, items, excluded)
        search = partial(self._search, cosine=cosine)
        if not size:
            return search(queries, self._shards(items, size), excluded)
        sample = queries.orderBy(F.hash("query_id"), "query_id")
        sample = materialize(sample.limit(self.index.calibration_queries), "sample")
        centroids, cell = cluster_items(items, size, self.index, cosine)
        shards = self._shards(items.withColumn("cell", cell), size)
        ground_truth = search(sample, shards, _get_sample_exclusions(sample, excluded))
        ground_truth = items.join(
            select_id_columns(ground_truth, "query_id", "item_id"), "item_id"
        )
        ground_truth = ground_truth.select("query_id", cell.alias("cell"))
        route = top_cells(centroids, len(centroids), cosine=cosine)
        routes = sample.select("query_id", route.alias("route"))
        num_probes, recall = _calibrate_probe_count(
            routes, ground_truth, len(centroids), self.index.recall
        )
        logger.info(
            "visiting %d of %d cells, for recall %.3f",
            num_probes,
            len(centroids),
            recall,
        )

        def select_probe_cells(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            order = np.argsort(-(vectors @ centroids.T), axis=1)[:, :num_probes]
            return order, np.full(order.shape, np.inf)

        return search(queries, shards, excluded, select_probe_cells, len(centroids))

    def _store(
        self, queries: DataFrame, items: DataFrame, excluded: DataFrame
    ) -> tuple[DataFrame, DataFrame, int]:
        """Materialize the inputs; return the queries, the items in cell 0 and the item count.

        Duplicate vectors tie, and ties go to the lowest ids. Only the first ``k`` duplicates, plus
        as many as any single query excludes, can appear in a result, so the rest may be dropped.
        """
        digest = struct(xxhash64("vector"), F.hash("vector")).alias("digest")
        queries, items, (size, max_duplicates) = run_concurrently(
            items.sparkSession,
            lambda: materialize(queries.select("query_id", "vector"), "queries"),
            lambda: materialize(items.select("item_id", "vector"), "items"),
            items.groupBy(digest).count().agg(F.sum("count"), F.max("count")).first,
        )
        if size and max_duplicates > 4 * self.k:
            excluded_digests = join_lookup(
                excluded, items.select("item_id", digest), "item_id"
            )
            max_excluded = (
                excluded_digests.groupBy("query_id", "digest")
                .count()
                .agg(F.max("count"))
                .first()[0]
            )
            items = materialize(
                _limit_duplicates(items, digest, self.k + (max_excluded or 0)), "items"
            )
            size = items.count()
        return queries, items.withColumn("cell", lit(0)), size or 0

    def _shards(self, items: DataFrame, size: int) -> Packed:
        items = items.selectExpr("cell", "bigint(item_id) AS item_id", "vector")
        dim_row = items.select(array_size("vector")).first()
        num_entries = max(size * dim_row[0], 1) if dim_row else 1
        num_shards = math.ceil(num_entries / self.shard_entries)
        parts_per_shard = math.ceil(num_entries / num_shards / self.part_entries)
        return Packed(
            pack([items], "item_id", num_shards * parts_per_shard, arrange_shard).rows,
            num_shards,
            parts_per_shard,
        )

    def _search(
        self,
        queries: DataFrame,
        shards: Packed,
        excluded: DataFrame,
        route: CellRouter | None = None,
        cells: int = 1,
        flagged: DataFrame | None = None,
        cosine: bool = False,
    ) -> DataFrame:
        """Return each query's top-k items from the cells ``route`` selects, or from all items."""
        spark = queries.sparkSession
        query_id = "bigint(query_id) AS query_id"
        pair_dfs = [excluded] if flagged is None else [excluded, flagged]
        pair_dfs = [
            df.selectExpr(query_id, "bigint(item_id) AS item_id") for df in pair_dfs
        ]
        query_stats = queries.agg(count("*"), zeroifnull(F.sum(array_size("vector"))))
        (num_queries, num_entries), num_pairs = run_concurrently(
            spark, query_stats.first, union_all(pair_dfs).count
        )
        num_blocks = choose_block_count(
            spark, num_queries, self.tile_queries, min_block=256
        )
        max_block_entries = min(self.part_entries, self.shard_entries)
        num_blocks = math.ceil(
            max(
                num_blocks,
                num_entries / max_block_entries,
                num_pairs / _EXCLUDED_PER_TILE,
            )
        )
        scored_count = spark.sparkContext.accumulator(0)
        tile_search = TileSearch(
            route, cells, self.decimals, self.tile_items, scored_count, cosine
        )
        # A task buffers results for all its blocks while scanning the parts, so give it only one.
        reader = file_per_task_session(spark) if shards.parts > 1 else None
        search = ShardSearch(
            shards,
            lambda df: pack(
                [df, *pair_dfs], "query_id", num_blocks, arrange_block, reader
            ),
            tile_search,
            RankingSpec(
                _RESULT_SCHEMA if flagged is None else _FLAGGED_RESULT_SCHEMA,
                ["query_id"],
                "score",
                "item_id",
            ),
            tile_search.start,
        )
        results = search.best(queries.selectExpr(query_id, "vector"), self.k)
        logger.info("scoring took %d pairs", scored_count.value)
        return results

    def _with_floors(self, queries: DataFrame, results: DataFrame) -> DataFrame:
        kth_scores = results.filter(col("position") == self.k).select(
            "query_id", "score"
        )
        threshold = coalesce("score", lit(-math.inf))
        return (
            queries.join(kth_scores, "query_id", "left")
            .withColumn("floor", threshold)
            .drop("score")
        )


def _limit_duplicates(items: DataFrame, digest: Column, limit: int) -> DataFrame:
    """Keep the ``limit`` lowest-id items per ``digest``, ranking them without their vectors."""
    ranked = top_k(items.select("item_id", digest), ["digest"], ["item_id"], limit)
    cutoffs = ranked.filter(col("position") == limit).selectExpr(
        "digest.*", "item_id AS last_id"
    )
    cutoffs = broadcast_if_small(materialize(cutoffs, "last-copies"))
    hashed_items = items.select("*", digest).select("item_id", "vector", "digest.*")
    hashed_items = join_lookup(
        hashed_items, cutoffs, cutoffs.drop("last_id").columns, "left"
    )
    return hashed_items.filter("last_id IS NULL OR item_id <= last_id").select(
        "item_id", "vector"
    )


def _get_sample_exclusions(sample: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the excluded pairs for a query sample that is small enough to broadcast."""
    return excluded.join(broadcast(sample.select("query_id")), "query_id", "left_semi")


def _calibrate_probe_count(
    routes: DataFrame, ground_truth: DataFrame, num_cells: int, target_recall: float
) -> tuple[int, float]:
    """Return the fewest probes that reach ``target_recall`` on a sample, and the recall achieved."""
    joined = ground_truth.join(routes, "query_id")
    probe_ranks = joined.select(
        (array_position("route", col("cell")) - 1).alias("cell")
    )
    cumulative_hits = np.cumsum(count_per_cell(probe_ranks, num_cells))
    if not cumulative_hits[-1]:
        return num_cells, 1.0
    last_probe = int(
        np.searchsorted(cumulative_hits, target_recall * cumulative_hits[-1])
    )
    return last_probe + 1, cumulative_hits[last_probe] / cumulative_hits[-1]
