"""Arrow/NumPy conversions and vectorized array helpers that run on executors."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def flatten_values(lists: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a 1-D array. Null elements become NaN."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_lengths(lists: ArrowColumn) -> np.ndarray:
    """Return the length of each list in a column."""
    return pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a float64 matrix, one row per vector."""
    return (
        flatten_values(vectors).astype(np.float64, copy=False).reshape(len(vectors), -1)
    )


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list column."""
    num_rows, width = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize the rows of a matrix as float64, leaving zero rows unchanged."""
    rows = matrix.astype(np.float64)
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows))
    rows /= np.where(norms > 0, norms, 1)[:, None]
    return rows


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def run_lengths(table: pa.Table) -> np.ndarray:
    """Return the length of each run of consecutive equal rows in a numeric table."""
    is_run_start = np.arange(len(table)) == 0
    for values in (column.to_numpy() for column in table.columns):
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.diff(np.flatnonzero(is_run_start), append=len(table))


def slice_by_cost(costs: np.ndarray, limit: int) -> list[slice]:
    """Return contiguous slices that each cost less than ``limit``, excluding their last element."""
    starts = np.flatnonzero(np.diff((np.cumsum(costs) - costs) // limit, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(costs)])]


def kth_largest_per_run(
    values: np.ndarray, lengths: np.ndarray, k: int, default: float
) -> np.ndarray:
    """Return the k-th largest value in each run, or ``default`` for runs shorter than ``k``."""
    kth = np.full(len(lengths), default, values.dtype)
    ends = np.cumsum(lengths)
    for run in np.flatnonzero(lengths >= k).tolist():
        kth[run] = np.partition(values[ends[run] - lengths[run] : ends[run]], -k)[-k]
    return kth


def top_k_per_run(
    values: np.ndarray,
    tiebreakers: np.ndarray,
    lengths: np.ndarray,
    k: int,
    default: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the top ``k`` values in each run, and the ``kth_largest_per_run`` result.

    Ties are broken by ascending ``tiebreakers``. All values must be at least ``default``.
    """
    kth = kth_largest_per_run(values, lengths, k, default)
    run_ids = np.arange(len(lengths)).repeat(lengths)
    is_top_k = values > kth[run_ids]
    tied = np.flatnonzero(values == kth[run_ids])
    remaining_slots = k - np.bincount(run_ids[is_top_k], minlength=len(lengths))
    tied = tied[np.lexsort((tiebreakers[tied], run_ids[tied]))]
    is_top_k[tied] = (
        positions_in_runs(np.bincount(run_ids[tied])) < remaining_slots[run_ids[tied]]
    )
    return is_top_k, kth
