"""Jaccard distances and Voronoi partitioning for the sets within one task; see ``jaccard``."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from nextread.functions.matrices import flatten_values, list_lengths, positions_in_runs

# A split is accepted if it leaves at most this fraction of a region's pairs to compare.
MAX_SPLIT_COST_RATIO = 0.75

# Widens the windows so that floating-point error cannot exclude a set.
_ROUNDING_TOLERANCE = 1e-9


class JaccardDistances:
    """Exact one-to-all Jaccard distances within a collection of non-empty sets.

    Each set is stored as its symmetric difference from the shingles present in a majority of the
    sets. This preserves pairwise differences and makes near-duplicates very compact.
    """

    def __init__(self, sets: pa.ListArray, threshold: Fraction):
        self._sizes = list_lengths(sets)
        self._similarity = threshold
        _, shingles, counts = np.unique(
            flatten_values(sets), return_inverse=True, return_counts=True
        )
        set_ids = np.repeat(np.arange(len(sets)), self._sizes)
        is_majority = 2 * counts > len(sets)
        is_missing = np.ones((len(sets), is_majority.sum()), bool)
        in_majority = is_majority[shingles]
        is_missing[
            set_ids[in_majority], (np.cumsum(is_majority) - 1)[shingles[in_majority]]
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        set_ids = np.r_[set_ids[~in_majority], missing_rows]
        shingles = np.r_[
            shingles[~in_majority], np.flatnonzero(is_majority)[missing_cols]
        ]
        self._of_set = _InvertedIndex(set_ids, shingles, len(sets))
        self._of_shingle = _InvertedIndex(shingles, set_ids, len(counts))
        self.deviations = self._of_set.sizes

    def measure(self, pivot: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's distance from the pivot and whether it meets the similarity threshold.

        The threshold comparison uses exact integer arithmetic.
        """
        postings = self._of_shingle.gather(self._of_set.gather([pivot]))
        overlap = np.bincount(postings, minlength=len(self._sizes))
        diff_size = self.deviations + self.deviations[pivot] - 2 * overlap
        union_size = (self._sizes + self._sizes[pivot] + diff_size) // 2
        numerator, denominator = self._similarity.as_integer_ratio()
        return (
            diff_size / union_size,
            (union_size - diff_size) * denominator >= union_size * numerator,
        )


def voronoi_windows(distances: np.ndarray, radius: float) -> np.ndarray:
    """Return a region membership mask with one row per pivot and one column per set.

    Each set is assigned to its nearest pivot. If it is within ``radius`` of a set assigned to an
    earlier pivot, then by the triangle inequality that pivot is at most twice the radius farther
    away than its own. Replicating it to all such earlier regions ensures that every pair within
    ``radius`` shares a region.
    """
    in_window = distances <= distances.min(axis=0) + 2 * radius + _ROUNDING_TOLERANCE
    return in_window & (np.arange(len(distances))[:, None] <= distances.argmin(axis=0))


def select_separated_pivots(distances: np.ndarray, radius: float) -> list[int]:
    """Greedily select pivots more than twice ``radius`` apart, given their pairwise distances."""
    selected = []
    for pivot, pivot_distances in enumerate(distances):
        if (pivot_distances[selected] > 2 * radius).all():
            selected.append(pivot)
    return selected


def merge_clusters(cluster_ids: np.ndarray, members: np.ndarray) -> None:
    """Merge all clusters containing any of ``members`` in place, keeping the smallest id."""
    cluster_ids[np.isin(cluster_ids, cluster_ids[members])] = cluster_ids[members].min()


def cluster_region(
    sets: pa.ListArray, cluster_ids: np.ndarray, threshold: Fraction, max_pivots: int
) -> np.ndarray:
    """Return a copy of ``cluster_ids`` with the clusters of all similar pairs of sets merged.

    Pivots are chosen by farthest-first traversal. Computing a pivot's distances finds all of its
    matches, so only the remaining sets are passed to the subregions. A region that is already a
    single cluster is skipped. If the pivots cannot split a region, every set outside its largest
    cluster is compared with the whole region.
    """
    radius, cluster_ids, pending = (
        float(1 - threshold),
        cluster_ids.copy(),
        [np.arange(len(sets))],
    )

    def measure_and_merge(
        metric: JaccardDistances, members: np.ndarray, pivot: int
    ) -> np.ndarray:
        distances, is_similar = metric.measure(pivot)
        if np.ptp(cluster_ids[members[is_similar]]):
            merge_clusters(cluster_ids, members[is_similar])
        return distances

    while pending:
        members = pending.pop()
        if len(members) < 2 or not np.ptp(cluster_ids[members]):
            continue
        metric = JaccardDistances(sets.take(members), threshold)
        distances = [
            min_distances := measure_and_merge(
                metric, members, metric.deviations.argmin()
            )
        ]
        while len(distances) < max_pivots and min_distances.max() > 2 * radius:
            distances.append(measure_and_merge(metric, members, min_distances.argmax()))
            min_distances = np.minimum(min_distances, distances[-1])
        regions = voronoi_windows(np.array(distances), radius) & (min_distances > 0)
        if (regions.sum(axis=1) ** 2).sum() <= MAX_SPLIT_COST_RATIO * len(members) ** 2:
            pending += [members[region] for region in regions]
            continue
        unique_ids, sizes = np.unique_counts(cluster_ids[members])
        for pivot in np.flatnonzero(
            (cluster_ids[members] != unique_ids[sizes.argmax()]) & (min_distances > 0)
        ):
            measure_and_merge(metric, members, pivot)
    return cluster_ids


class _InvertedIndex:
    """Maps each of ``num_keys`` integer keys to its ``values``."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, num_keys: int):
        self.sizes = np.bincount(keys, minlength=num_keys)
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._values = values[np.argsort(keys)]

    def gather(self, keys: np.ndarray) -> np.ndarray:
        sizes = self.sizes[keys]
        return self._values[
            np.repeat(self._starts[keys], sizes) + positions_in_runs(sizes)
        ]
