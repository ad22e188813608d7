"""Distributed top-k search over materialized query blocks and item shards.

Both sides are serialized once into rows of bounded size. Each task reads one block and one shard
directly from those tables, so neither side is replicated through a shuffle, regardless of the
number of block-shard pairs. A shard may be split into parts, which the task streams while keeping
a running top-k.

Candidates are pruned within each task. Shards are random subsets of the items, so a sample of
them gives a good estimate of a lower bound on each query's top-k scores, its ``floor``. Queries
with fewer than ``k`` results at or above the floor are retried without one, so a bad estimate
affects only run time, not correctness.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nextread.functions.matrices import positions_in_runs, run_lengths
from nextread.functions.numbers import hash_bucket
from nextread.operators.joins import select_id_columns, union_all
from nextread.operators.tasks import group_by_tile, get_task_limit
from nextread.sources.scratch import materialize, materialize_result

Tables = Sequence[pa.Table]

_SERIALIZED_TILE_SCHEMA = "tile int, piece binary"
_TARGET_BATCH_BYTES = 16 << 20
_RESULTS_PER_MERGE = 250_000
# With this many shards or fewer, estimating score floors costs more than it saves.
_FEW_SHARDS = 3
# One in this many shards is sampled to estimate the floor, targeting ``2 * k`` plus a margin.
_SHARDS_PER_TRIAL = 8
_EXTRA_RESULT_SLOTS = 4


class Packed(NamedTuple):
    """Materialized rows, each holding the serialized ``tables`` of one ``tile``.

    The tiles form ``count`` groups (blocks or shards) of ``parts`` consecutive tiles each.
    """

    rows: DataFrame
    count: int
    parts: int = 1

    def between(self, start: int, end: int) -> "Packed":
        """Select the tile groups from ``start`` (inclusive) to ``end`` (exclusive)."""
        df = self.rows.where(
            col("tile").between(start * self.parts, end * self.parts - 1)
        )
        return Packed(df, end - start, self.parts)

    def scans(self) -> list[DataFrame]:
        """Return DataFrames covering all rows, such that no tile group is split across tasks."""
        if self.parts == 1:
            return [self.rows]
        return [
            self.between(group, group + 1).rows.coalesce(1)
            for group in range(self.count)
        ]


class ShardScan(Protocol):
    """An incremental search of a shard's parts for one query ``block``."""

    block: Tables

    def visit(self, part: Tables) -> None:
        """Search the next part of the shard."""

    def results(self) -> Iterator[pa.Table]:
        """Yield the same results as a single search over all visited parts."""


def pack(
    dfs: Sequence[DataFrame],
    key: str,
    num_tiles: int,
    transform: Callable[..., Tables],
    read_session: SparkSession | None = None,
) -> Packed:
    """Hash-partition ``dfs`` by ``key`` into tiles, apply ``transform`` to each and materialize."""
    schemas = [to_arrow_schema(df.schema) for df in dfs]

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_tables(map(pa.table, batches)):
            yield _serialize_tiles(table.drop("tile"), table["tile"].to_numpy())

    def assemble_tile(chunks: pa.Table) -> pa.Table:
        parts = [[] for _ in schemas]
        for table_index, chunk in zip(
            chunks["table"].to_pylist(), chunks["piece"], strict=True
        ):
            parts[table_index].append(_from_bytes(chunk))
        tables = [
            pa.concat_tables(p or [s.empty_table()]) for p, s in zip(parts, schemas)
        ]
        payloads = [_to_bytes(table) for table in transform(*tables)]
        return pa.table({"tile": chunks["tile"][:1], "tables": [payloads]})

    serialized = union_all(
        df.withColumn("tile", hash_bucket(F.hash(key), num_tiles))
        .mapInArrow(serialize_batches, _SERIALIZED_TILE_SCHEMA)
        .withColumn("table", lit(table_index))
        for table_index, df in enumerate(dfs)
    )
    tiles = serialized.repartitionById(num_tiles, "tile").groupBy("tile")
    packed = tiles.applyInArrow(assemble_tile, "tile int, tables array<binary>")
    return Packed(materialize(packed, "packed", read_session), num_tiles)


class RankingSpec(NamedTuple):
    """The result ``schema`` and order per ``query``: ``score`` descending, ``tie`` ascending."""

    schema: StructType
    query: Sequence[str]
    score: str
    tie: str

    def first(self, table: pa.Table, k: int) -> pa.Table:
        """Return the top ``k`` rows per query, with their 1-based ``position``."""
        order = [(name, "ascending") for name in self.query]
        table = table.combine_chunks()
        table = table.sort_by(
            [*order, (self.score, "descending"), (self.tie, "ascending")]
        )
        ranks = positions_in_runs(run_lengths(table.select(self.query)))
        return table.append_column("position", pa.array(ranks + 1, pa.int32())).filter(
            ranks < k
        )


@dataclass(frozen=True)
class ShardSearch:
    """A top-k search over packed item shards.

    ``pack_queries`` builds blocks whose first table has one row per query. ``search_tile`` takes a
    depth, a block and a shard, and yields tables with each query's top items up to that depth,
    never splitting a query across tables. It drops items scoring below the query's ``floor``,
    unless that is null. Multi-part shards require ``start_scan``, which takes the depth and block.
    """

    shards: Packed
    pack_queries: Callable[[DataFrame], Packed]
    search_tile: Callable[[int, Tables, Tables], Iterator[pa.Table]]
    ranking: RankingSpec
    start_scan: Callable[[int, Tables], ShardScan] | None = None

    def best(self, queries: DataFrame, k: int) -> DataFrame:
        """Materialize each query's top ``k`` items and ``position``. Queries must be distinct."""
        keys = list(self.ranking.query)
        score_col = self.ranking.score
        null_floor = lit(None).cast(self.ranking.schema[score_col].dataType)
        queries = queries.withColumn("floor", null_floor)
        if self.shards.count <= _FEW_SHARDS:
            return self._search(queries, self.shards, k, k)
        floors = self._guess_floors(queries, k)
        results = self._search(
            queries.drop("floor").join(floors, keys, "left"), self.shards, k, k
        )
        incomplete = floors.join(results.where(col("position") == k), keys, "left_anti")
        incomplete = materialize(incomplete, "short")
        if incomplete.isEmpty():
            return results
        incomplete = select_id_columns(incomplete, *keys)
        retried = self._search(
            queries.join(incomplete, keys, "left_semi"), self.shards, k, k
        )
        return union_all([retried, results.join(incomplete, keys, "left_anti")])

    def _guess_floors(self, queries: DataFrame, k: int) -> DataFrame:
        num_sampled = math.ceil(self.shards.count / _SHARDS_PER_TRIAL)
        rank = min(
            math.ceil(2 * k * num_sampled / self.shards.count) + _EXTRA_RESULT_SLOTS, k
        )
        sample = self.shards.between(0, num_sampled)
        results = self._search(
            queries, sample, min(math.ceil(2 * rank / num_sampled), rank), rank
        )
        floor = col(self.ranking.score).alias("floor")
        return results.where(col("position") == rank).select(*self.ranking.query, floor)

    def _search(
        self, queries: DataFrame, shards: Packed, depth: int, k: int
    ) -> DataFrame:
        """Materialize each query's top ``k`` from its top ``depth`` per shard.

        The intermediate query blocks are discarded afterwards.
        """
        return materialize_result(
            lambda: self._found(queries, shards, depth, k), "found"
        )

    def _found(
        self, queries: DataFrame, shards: Packed, depth: int, k: int
    ) -> DataFrame:
        blocks = self.pack_queries(queries)
        search_tile = self.search_tile
        ranking = self.ranking
        num_blocks = blocks.count
        is_single_shard = shards.count == 1
        start_scan = self.start_scan if shards.parts > 1 else None

        def iter_block_results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            scans: dict[int, ShardScan] = {}
            for shard, tile, block in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                block_id, shard = tile.as_py(), _tables(shard)
                if start_scan:
                    scans[block_id] = scans.get(block_id) or start_scan(
                        depth, _tables(block)
                    )
                    scans[block_id].visit(shard)
                else:
                    block = _tables(block)
                    yield block_id, block, search_tile(depth, block, shard)
            yield from (
                (block_id, scan.block, scan.results())
                for block_id, scan in scans.items()
            )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, block, results in iter_block_results(batches):
                num_buckets = max(math.ceil(len(block[0]) * k / _RESULTS_PER_MERGE), 1)
                query_ids = np.sort(block[0][ranking.query[0]].to_numpy())
                for table in _coalesce_tables(results):
                    if is_single_shard:
                        yield from ranking.first(table, k).to_batches()
                    else:
                        buckets = (
                            np.searchsorted(query_ids, table[ranking.query[0]])
                            % num_buckets
                        )
                        yield _serialize_tiles(table, block_id + num_blocks * buckets)

        def merge_top_k(chunks: pa.Table) -> pa.Table:
            top_results = []
            for candidates in _coalesce_tables(map(_from_bytes, chunks["piece"])):
                previous = [table.drop("position") for table in top_results]
                top_results = [
                    ranking.first(pa.concat_tables([*previous, candidates]), k)
                ]
            return top_results[0]

        block_df = blocks.rows.selectExpr("tile", "tables AS block").hint(
            "shuffle_replicate_nl"
        )
        pairs = union_all(
            s.selectExpr("tables AS shard").crossJoin(block_df) for s in shards.scans()
        )
        schema = (
            StructType(list(ranking.schema)).add("position", "integer").simpleString()
        )
        if is_single_shard:
            return pairs.mapInArrow(search_partition, schema)
        grouped = group_by_tile(
            pairs.mapInArrow(search_partition, _SERIALIZED_TILE_SCHEMA),
            get_task_limit(queries.sparkSession, 1),
        )
        return grouped.applyInArrow(merge_top_k, schema)


def _coalesce_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Concatenate tables to reach the target batch size. Never splits one or yields an empty one."""
    pending, pending_bytes = [], 0
    for table in filter(len, tables):
        pending.append(table)
        pending_bytes += table.nbytes
        if pending_bytes >= _TARGET_BATCH_BYTES:
            yield pa.concat_tables(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_tables(pending)


def _serialize_tiles(table: pa.Table, tile_ids: np.ndarray) -> pa.RecordBatch:
    """Serialize the rows of each ``tile`` into one compressed ``piece``."""
    table, sizes = table.take(np.argsort(tile_ids, kind="stable")), np.bincount(
        tile_ids
    )
    non_empty_tiles = np.flatnonzero(sizes)
    offsets = np.cumsum(sizes) - sizes
    chunks = [
        _to_bytes(table.slice(offsets[tile], sizes[tile])) for tile in non_empty_tiles
    ]
    return pa.record_batch({"tile": non_empty_tiles.astype(np.int32), "piece": chunks})


def _to_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
        stream.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _tables(serialized: pa.ListScalar) -> Tables:
    return [_from_bytes(payload) for payload in serialized.values]


def _from_bytes(value: pa.BinaryScalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(value.as_buffer(), options=options).read_all()
