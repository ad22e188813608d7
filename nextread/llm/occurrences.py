"""Match every occurrence of a hashed key to the key's first occurrence in the corpus.

Occurrences are shuffled as packed records to their key's partition (tile). Those with duplicate
keys are then shuffled back to be regrouped by their originating buffer (``home``). Each buffer
looks up a key only once. Its other occurrences of that key go to the buffer's own partition and
copy the lookup result, so even a key found in a third of all texts does not cause skew.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nextread.llm.exchange import BLOCKS, Exchange
from nextread.llm.words import splitmix64_mix

# A key identifies the seed at ``place`` together with the seed ``width`` words later.
OCCURRENCE_DTYPE = np.dtype(
    [("key", "u8"), ("doc_id", "i8"), ("place", "i4"), ("width", "i2")]
)

_OCCURRENCE_FIELDS = {"doc_id": "i8", "place": "i4", "width": "i2"}
_SOURCE_FIELDS = {"source_id": "i8", "source_place": "i4", "source_width": "i2"}


def match_first_occurrences(
    df: DataFrame,
    emit_occurrences: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    estimated_count: int,
    process_matches: Callable[[np.ndarray], pa.Table],
    output_schema: str,
) -> DataFrame:
    """Match occurrences to their key's first occurrence and apply ``process_matches`` per buffer.

    ``emit_occurrences`` yields buffers of ``OCCURRENCE_DTYPE`` records, about ``estimated_count``
    records in total. ``process_matches`` receives those whose key occurs at least twice, each with
    the ``source_id``, ``source_place`` and ``source_width`` of the first occurrence. Keys are
    compared by partition plus 32 more bits, so about one match in 10,000 is a false positive.
    """
    requests = Exchange(
        df.sparkSession,
        estimated_count,
        key="u4",
        **_OCCURRENCE_FIELDS,
        home="u4",
        is_shared="?"
    )
    responses = Exchange(
        df.sparkSession,
        estimated_count,
        key="u4",
        **_OCCURRENCE_FIELDS,
        home="u4",
        **_SOURCE_FIELDS
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffer in emit_occurrences(batches):
            buffer_id = (
                splitmix64_mix(
                    buffer["key"][:1] ^ buffer["doc_id"][:1].astype(np.uint64)
                )
                >> 32
            )
            dup_idx, first_idx = find_first_occurrences(
                buffer["key"], buffer["doc_id"], buffer["place"]
            )
            partitions = requests.tile_of(buffer["key"])
            is_shared = np.zeros(len(buffer), bool)
            partitions[dup_idx[dup_idx != first_idx]], is_shared[dup_idx] = (
                buffer_id % requests.tiles,
                True,
            )
            columns = (buffer[name] for name in OCCURRENCE_DTYPE.names)
            yield requests.pack(partitions, *columns, buffer_id, is_shared)

    def resolve_requests(blocks: pa.Table) -> pa.Table:
        records = requests.unpack(blocks)
        dup_idx, first_idx = find_first_occurrences(
            records["key"], records["doc_id"], records["place"]
        )
        source_idx = np.arange(len(records))
        source_idx[dup_idx], records["is_shared"][dup_idx] = first_idx, True
        matched_idx = np.flatnonzero(records["is_shared"])
        matches = records.take(matched_idx)
        sources = records.take(source_idx[matched_idx])
        columns = [matches[name] for name in ("key", *_OCCURRENCE_FIELDS, "home")] + [
            sources[name] for name in _OCCURRENCE_FIELDS
        ]
        return pa.table(responses.pack(matches["home"] % responses.tiles, *columns))

    def process_responses(blocks: pa.Table) -> pa.Table:
        records, results = responses.unpack(blocks), []
        for buffer_id in np.unique(records["home"]):
            matches = records.take(np.flatnonzero(records["home"] == buffer_id))
            dup_idx, first_idx = find_first_occurrences(
                matches["key"], matches["source_id"], matches["source_place"]
            )
            for name in _SOURCE_FIELDS:
                matches[name][dup_idx] = matches[name][first_idx]
            results.append(process_matches(matches))
        return pa.concat_tables(results)

    resolved = requests.deliver(df.mapInArrow(build_requests, BLOCKS)).applyInArrow(
        resolve_requests, BLOCKS
    )
    return responses.deliver(resolved).applyInArrow(process_responses, output_schema)


def find_first_occurrences(
    keys: np.ndarray, ids: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of entries with duplicate keys and of each one's first occurrence.

    The first occurrence of a key is the entry with the lowest id, then the lowest position.
    """
    index_bits = len(keys).bit_length()
    # Sorting keys with the entry index packed into the low bits is much faster than an argsort.
    packed = np.sort(
        keys.astype(np.uint64) << index_bits | np.arange(len(keys), dtype=np.uint64)
    )
    is_repeat = np.r_[False, (packed[1:] ^ packed[:-1]) >> index_bits == 0]
    sorted_dup_idx = np.flatnonzero(is_repeat | np.roll(is_repeat, -1))
    dup_idx = (packed[sorted_dup_idx] % (1 << index_bits)).astype(np.int64)
    is_group_start = ~is_repeat[sorted_dup_idx]
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    ids = ids[dup_idx]
    is_min_id = ids == np.minimum.reduceat(ids, group_starts)[group_ids]
    rank_keys = np.where(
        is_min_id, positions[dup_idx].astype(np.int64) << 32 | dup_idx, 2**63 - 1
    )
    return (
        dup_idx,
        (np.minimum.reduceat(rank_keys, group_starts) & 0xFFFFFFFF)[group_ids],
    )
