"""Seed-pair keys (brackets) for matching duplicate passages.

A bracket is a pair of seeds that lie within one passage length of each other in a document, but
whose first occurrences are far apart. Documents containing only fragments of a passage share its
seeds, but not the brackets that span those fragments. Unlike a hash of the whole passage, a
bracket is robust to edits between its two seeds.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from nextread.functions.matrices import positions_in_runs
from nextread.llm.exchange import to_structured_array
from nextread.llm.occurrences import OCCURRENCE_DTYPE
from nextread.llm.words import (
    splitmix64_mix,
    chunk_by_size,
    concat_text_bytes,
    window_hashes,
)

# A run of ``size`` consecutive seeds whose first occurrences are also consecutive.
_RUN_DTYPE = np.dtype(
    [
        ("place", "i4"),
        ("source_id", "i8"),
        ("source_place", "i4"),
        ("size", "i4"),
        ("chained", "?"),
    ]
)
_CHUNK_ENTRIES = 1 << 17


def is_passage_candidate(
    packed_positions: np.ndarray, window: int, edits: int, size: int
) -> np.ndarray:
    """Return a mask of the sorted shared-seed positions that fall in a possible duplicate window.

    A window of ``window`` consecutive seeds qualifies if ``edits`` edits can account for all of its
    unshared seeds, where each edit invalidates ``size`` adjacent seeds. The minimum number of edits
    is found greedily from left to right.
    """
    positions = np.cumsum(
        np.minimum(np.diff(packed_positions, prepend=-window), window)
    )
    end = positions[-1] + window
    unshared = np.minimum(np.arange(end + size + 1, dtype=np.int32), end)
    unshared[positions] = end
    next_unshared = np.minimum.accumulate(unshared[::-1])[::-1].copy()
    first_uncovered = next_unshared[: positions[-1] + 1]
    for _ in range(edits):
        first_uncovered = next_unshared[size:].take(first_uncovered)
    window_counts = np.cumsum(
        first_uncovered - np.arange(len(first_uncovered)) >= window
    )
    return window_counts[positions] > window_counts[positions - window]


def pack_runs(matches: np.ndarray, is_chained: np.ndarray) -> dict[str, pa.Array]:
    """Run-length encode seed matches into a ``seeds`` count and packed ``runs`` per ``doc_id``.

    ``matches`` must be sorted by document and position.
    """
    continues_run = (np.diff(matches["place"]) == 1) & (
        np.diff(matches["source_place"]) == 1
    )
    for name in "doc_id", "source_id":
        continues_run &= matches[name][1:] == matches[name][:-1]
    run_starts = np.flatnonzero(np.r_[len(matches) > 0, ~continues_run])
    heads = matches.take(run_starts)
    sizes = np.diff(run_starts, append=len(matches))
    runs = to_structured_array(
        _RUN_DTYPE,
        *(heads[name] for name in _RUN_DTYPE.names[:3]),
        sizes,
        is_chained[run_starts]
    )
    doc_ids, offsets = np.unique(heads["doc_id"], return_index=True)
    return {
        "doc_id": pa.array(doc_ids),
        "seeds": pa.array(np.add.reduceat(sizes, offsets)),
        "runs": pa.array(
            [doc_runs.tobytes() for doc_runs in np.split(runs, offsets)[1:]],
            pa.binary(),
        ),
    }


class SharedSeeds:
    """Flattened seeds from ``pack_runs`` rows that also include the ``cuts`` found so far.

    A seed is ``size`` words long and is identified by its first occurrence. Packed positions
    (``_spots``) store the row index in the upper 32 bits and the word position in the lower 32.
    Seeds of the same passage start at most ``span`` words apart.
    """

    def __init__(self, rows: pa.RecordBatch, size: int, span: int):
        packed, offsets = concat_text_bytes(rows["runs"])
        runs = np.frombuffer(packed, _RUN_DTYPE)
        self._ids = rows["doc_id"].to_numpy()
        self._span = span
        row_ids = np.repeat(
            np.arange(len(rows)), np.diff(offsets) // _RUN_DTYPE.itemsize
        )
        row_ids = np.repeat(row_ids, runs["size"])
        seeds = np.repeat(runs, runs["size"])
        index_in_run = positions_in_runs(runs["size"])
        self._spots = (row_ids << 32 | seeds["place"]) + index_in_run
        self._sources = splitmix64_mix(seeds["source_id"].astype(np.uint64)).view(
            np.int64
        )
        self._sources += seeds["source_place"] + index_in_run
        self._is_own = seeds["source_id"] == self._ids[row_ids]
        self._is_chained = seeds["chained"]
        self._uncut_from = _max_cut_ends(rows["cuts"], self._spots) - size + 1
        chained_positions = self._spots[self._is_chained]
        neighbor_bounds = np.searchsorted(
            chained_positions, [self._spots - span, self._spots + span + 1]
        )
        is_uncut = self._spots >= self._uncut_from
        self._paired = np.flatnonzero(
            is_uncut & (~self._is_own | (neighbor_bounds[0] < neighbor_bounds[1]))
        )
        run_ends = (self._spots - index_in_run + seeds["size"])[self._paired]
        positions = self._spots[self._paired]
        self._partners = np.searchsorted(positions, run_ends)
        self._counts = (
            np.searchsorted(positions, positions + span + 1) - self._partners
        ).clip(0)

    def most_keys(self) -> int:
        """Return an upper bound on the number of records produced by ``keys``."""
        return int(self._counts.sum()) + len(self._solid_windows())

    def keys(self) -> Iterator[np.ndarray]:
        """Yield ``OCCURRENCE_DTYPE`` records for brackets and for windows of only shared seeds.

        Seeds and windows contained in a cut are skipped. So are pairs with a seed that first occurs
        in this document, unless the other seed is chained, meaning that a later document shares
        enough such seeds to form a chain.
        """
        hashes = splitmix64_mix(self._sources.view(np.uint64))
        window_starts = self._solid_windows()
        yield self._records(
            window_hashes(hashes, self._span + 1)[window_starts],
            window_starts,
            window_starts + self._span,
        )
        diagonals = self._sources - self._spots
        for chunk in chunk_by_size(self._counts, _CHUNK_ENTRIES):
            left_idx = np.repeat(
                np.arange(chunk.start, chunk.stop), self._counts[chunk]
            )
            right_idx = self._partners[left_idx] + positions_in_runs(
                self._counts[chunk]
            )
            left_idx = self._paired[left_idx]
            right_idx = self._paired[right_idx]
            is_valid = np.abs(diagonals[left_idx] - diagonals[right_idx]) > self._span
            for seed_idx, partner_idx in (left_idx, right_idx), (right_idx, left_idx):
                is_valid &= ~self._is_own[seed_idx] | self._is_chained[partner_idx]
            left_idx = left_idx[is_valid]
            right_idx = right_idx[is_valid]
            yield self._records(
                splitmix64_mix(hashes[left_idx]) ^ hashes[right_idx],
                left_idx,
                right_idx,
            )

    def _solid_windows(self) -> np.ndarray:
        ends = self._spots + self._span
        is_fully_shared = np.roll(self._spots, -self._span) == ends
        return np.flatnonzero(is_fully_shared & (ends >= self._uncut_from))

    def _records(
        self, keys: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> np.ndarray:
        positions = self._spots[left_idx]
        widths = self._spots[right_idx] - self._spots[left_idx]
        return to_structured_array(
            OCCURRENCE_DTYPE, keys, self._ids[positions >> 32], positions, widths
        )


def shared_seeds(
    batches: Iterator[pa.RecordBatch], size: int, span: int
) -> Iterator[SharedSeeds]:
    """Split each batch into chunks by seed count and yield a ``SharedSeeds`` per chunk."""
    for batch in batches:
        for chunk in chunk_by_size(batch["seeds"].to_numpy(), _CHUNK_ENTRIES):
            yield SharedSeeds(batch[chunk], size, span)


def _max_cut_ends(cuts: pa.ListArray, packed_positions: np.ndarray) -> np.ndarray:
    """For each position, return the maximum end of the sorted cuts that start at or before it."""
    row_prefixes = (
        np.repeat(np.arange(len(cuts)), cuts.value_lengths().fill_null(0)) << 32
    )
    starts, ends = (
        row_prefixes | field.to_numpy() for field in cuts.flatten().flatten()
    )
    return np.r_[0, np.maximum.accumulate(ends)][
        np.searchsorted(starts, packed_positions, "right")
    ]
