"""Shuffle small per-word records without the overhead of one Spark row per word.

Records are NumPy structured arrays. Each task fills a bounded buffer and sends every tile (logical
partition) its records as a single binary block. Blocks are byte-transposed: all first bytes, then
all second bytes, and so on. This lets shuffle compression remove the high bytes that ids and
positions have in common.

With very many tiles the blocks would be tiny, so a buffer is split into at most ``FAN_OUT`` blocks.
Records are first routed to an intermediate tile in the target range, then forwarded in further
shuffle stages.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession

from nextread.llm.words import chunk_texts
from nextread.operators.tasks import choose_block_count, get_task_limit

BLOCKS = "tile int, records binary"
FAN_OUT = 512
# Approximate number of records a task holds in memory when sending and receiving, respectively.
BUFFER_RECORDS = 1 << 18
TILE_RECORDS = 1 << 19

_LEAST_TILE_RECORDS = 100_000
# Maximum tasks per core. Beyond this, each task processes several tiles sequentially.
_MAX_WAVES = 16


class Exchange:
    """Shuffles about ``total`` records with the given NumPy ``fields`` to their target ``tile``."""

    def __init__(self, spark: SparkSession, total: int, **fields: str):
        self.tiles = choose_block_count(spark, total, TILE_RECORDS, _LEAST_TILE_RECORDS)
        self.layout = np.dtype(
            [("tile", np.min_scalar_type(self.tiles)), *fields.items()]
        )
        self._tasks = min(self.tiles, get_task_limit(spark, _MAX_WAVES))
        self._strides = [1]
        while self._strides[0] * FAN_OUT < self.tiles:
            self._strides.insert(0, self._strides[0] * FAN_OUT)

    def tile_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map each 64-bit hash to a tile.

        Only the high 32 bits are used, so the low 32 bits can be sent as a key in the record.
        """
        return (hashes >> 32) * np.uint64(self.tiles) >> 32

    def pack(self, tile_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Serialize records to the ``BLOCKS`` schema, truncating each column to its field width."""
        records = to_structured_array(self.layout, tile_ids, *columns)
        return self._pack(records, self._strides[0], TaskContext.get().partitionId())

    def unpack(self, blocks: pa.Table) -> np.ndarray:
        """Deserialize the records from a table with the ``BLOCKS`` schema."""
        payloads = [b"", *blocks["records"].to_pylist()]
        record_size = self.layout.itemsize
        chunks = [
            np.frombuffer(block, np.uint8).reshape(record_size, -1).T
            for block in payloads
        ]
        return np.ascontiguousarray(np.concatenate(chunks)).view(self.layout).ravel()

    def deliver(self, blocks: DataFrame) -> GroupedData:
        """Shuffle packed records to their target tiles and group them by tile."""

        def make_router(stride: int) -> Callable[[pa.Table], pa.Table]:
            return lambda group: pa.table(
                self._pack(self.unpack(group), stride, group["tile"][0].as_py())
            )

        for stride in self._strides[1:]:
            blocks = self.at_tiles(blocks).applyInArrow(make_router(stride), BLOCKS)
        return self.at_tiles(blocks)

    def at_tiles(self, rows: DataFrame) -> GroupedData:
        """Group rows by ``tile``, distributing the tiles evenly across tasks."""
        return rows.repartitionById(self._tasks, "tile").groupBy("tile")

    def _pack(self, records: np.ndarray, stride: int, source_id: int) -> pa.RecordBatch:
        """Build one block per range of ``stride`` tiles; ``source_id`` selects the target tile."""
        buckets = records["tile"] // stride
        sorted_records = records.take(np.argsort(buckets, kind="stable"))
        record_bytes = sorted_records.view(np.uint8).reshape(-1, records.itemsize)
        sizes = np.bincount(buckets)
        nonempty = np.flatnonzero(sizes)
        ends = np.cumsum(sizes)
        blocks = [
            record_bytes[ends[i] - sizes[i] : ends[i]].T.tobytes() for i in nonempty
        ]
        targets = nonempty * stride + source_id % np.minimum(
            stride, self.tiles - nonempty * stride
        )
        columns = {
            "tile": targets.astype(np.int32),
            "records": pa.array(blocks, pa.binary()),
        }
        return pa.record_batch(columns)


def to_structured_array(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """Combine columns into a structured array, truncating each to its field width in ``dtype``."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of bounded total ``text`` size, keeping each text intact."""
    return (batch[rows] for batch in batches for rows in chunk_texts(batch["text"]))


def buffers(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate record arrays into non-empty buffers, without splitting any array."""
    pending, num_records = [], 0
    for chunk in chunks:
        pending.append(chunk)
        num_records += len(chunk)
        if num_records >= BUFFER_RECORDS:
            yield np.concatenate(pending)
            pending, num_records = [], 0
    if num_records:
        yield np.concatenate(pending)
