"""Longest common extension (LCE) queries using a difference-cover sample of suffixes.

A difference cover is a set of residues whose pairwise differences include every residue. Any two
positions can therefore be shifted by the same small offset so that both are sampled (Burkhardt and
Kärkkäinen 2003), and only the sampled suffixes need sorting. The longest common prefix (LCP) of two
sampled suffixes is a range minimum query on the LCP array, which a sparse table answers in
constant time.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A perfect difference set: each nonzero residue is the difference of exactly one pair of elements.
MODULUS = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)


class LceIndex:
    """Answers longest common extension queries on a sequence of non-negative word ``codes``."""

    def __init__(self, codes: np.ndarray):
        num_periods = len(codes) // MODULUS + 2
        # Pad with distinct negative sentinels so that no comparison runs past the end.
        padding = -1 - np.arange((num_periods + 1) * MODULUS - len(codes))
        self._codes = np.r_[codes, padding].astype(np.int32)
        residues = np.arange(MODULUS)
        in_cover = np.isin((residues[:, None] + residues) % MODULUS, DIFFERENCE_COVER)
        self._shifts = (in_cover[:, None] & in_cover).argmax(axis=2)
        self._slots = np.searchsorted(DIFFERENCE_COVER, residues)
        samples = (MODULUS * np.arange(num_periods)[:, None] + DIFFERENCE_COVER).ravel()
        *prefix_ranks, self._ranks = self._rank_by_doubling(samples)
        self._minima = _build_sparse_table(
            self._shared_by_neighbours(samples, prefix_ranks)
        )

    def lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCE length, in words, for each pair of distinct positions."""
        shifts = self._shifts[left % MODULUS, right % MODULUS]
        match_lengths = self._compare(left, right, shifts)
        aligned = np.flatnonzero(match_lengths == shifts)
        ranks = [
            self._rank_at(positions[aligned] + shifts[aligned])
            for positions in (left, right)
        ]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(high - low)[1] - 1
        range_minima = (
            self._minima[level, low],
            self._minima[level, high - (1 << level)],
        )
        match_lengths[aligned] += np.minimum(*range_minima)
        return match_lengths

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            positions // MODULUS * len(DIFFERENCE_COVER)
            + self._slots[positions % MODULUS]
        ]

    def _compare(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Count matching words from each pair of positions by linear scan, up to its limit."""
        match_lengths = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        for offset in range(MODULUS):
            is_equal = (
                self._codes[left[active] + offset]
                == self._codes[right[active] + offset]
            )
            active = active[is_equal & (limits[active] > offset)]
            if not len(active):
                break
            match_lengths[active] += 1
        return match_lengths

    def _rank_by_doubling(self, samples: np.ndarray) -> list[np.ndarray]:
        """Rank the sampled suffixes by their first 1, 2, 4, ... periods until no ties remain.

        A period is ``MODULUS`` words. Shifting a sample by whole periods gives another sample, so
        prefix doubling never needs the rank of an unsampled suffix.
        """
        prefixes = sliding_window_view(self._codes, MODULUS)[samples]
        keys = prefixes.view(f"S{prefixes.itemsize * MODULUS}").ravel()
        levels = []
        while True:
            unique_keys, ranks = np.unique(keys, return_inverse=True)
            next_ranks = np.roll(ranks, -len(DIFFERENCE_COVER) << len(levels))
            levels.append(ranks.astype(np.int32))
            if len(unique_keys) == len(samples):
                return levels
            keys = ranks * len(unique_keys) + next_ranks

    def _shared_by_neighbours(
        self, samples: np.ndarray, prefix_ranks: list[np.ndarray]
    ) -> np.ndarray:
        """Compute the LCP length of each sampled suffix and its successor in sorted order."""
        order = np.argsort(self._ranks)
        left = order[:-1]
        right = order[1:]
        offsets = np.zeros(len(order) - 1, np.int64)
        for level, ranks in reversed(list(enumerate(prefix_ranks))):
            offsets += (ranks[left + offsets] == ranks[right + offsets]) * (
                len(DIFFERENCE_COVER) << level
            )
        positions = samples[left + offsets], samples[right + offsets]
        return (
            positions[0]
            - samples[left]
            + self._compare(*positions, np.full(len(left), MODULUS))
        )


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a table whose entry (k, i) is ``min(values[i : i + 2**k])`` for in-bounds ranges."""
    table = np.zeros((len(values).bit_length(), len(values)), np.int32)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        table[level, :-half] = np.minimum(
            table[level - 1, :-half], table[level - 1, half:]
        )
    return table
