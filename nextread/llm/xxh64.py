"""Vectorized XXH64 hashing of byte ranges, following the published specification."""

import numpy as np
import xxhash

# The five prime constants from the XXH64 specification.
_P1 = np.uint64(0x9E3779B185EBCA87)
_P2 = np.uint64(0xC2B2AE3D27D4EB4F)
_P3 = np.uint64(0x165667B19E3779F9)
_P4 = np.uint64(0x85EBCA77C2B2AE63)
_P5 = np.uint64(0x27D4EB2F165667C5)
_STRIPE_BYTES = 32


def xxh64_ranges(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Compute the XXH64 hash of each byte range.

    For ranges shorter than a stripe, library call overhead far exceeds the cost of hashing. Short
    ranges of equal length follow the same steps, so they are hashed in one vectorized batch.
    """
    sizes = np.minimum(ends - starts, _STRIPE_BYTES).astype(np.uint8)
    boundaries = np.cumsum(np.bincount(sizes, minlength=_STRIPE_BYTES))[:_STRIPE_BYTES]
    *indices_by_size, long_indices = np.split(
        np.argsort(sizes, kind="stable"), boundaries
    )
    hashes = np.empty(len(sizes), np.uint64)
    for size, indices in enumerate(indices_by_size):
        if len(indices):
            hashes[indices] = _hash_short(data, starts[indices], size, seed)
    ranges = zip(
        starts[long_indices].tolist(), ends[long_indices].tolist(), strict=True
    )
    digests = (xxhash.xxh64_intdigest(data[start:end], seed) for start, end in ranges)
    hashes[long_indices] = np.fromiter(digests, np.uint64)
    return hashes


def _hash_short(data: bytes, starts: np.ndarray, size: int, seed: int) -> np.ndarray:
    def read(offset: int, width: int) -> np.ndarray:
        strided_view = np.ndarray(
            len(data) - width + 1, f"<u{width}", data, strides=(1,)
        )
        return strided_view[offset:][starts].astype(np.uint64, copy=False)

    state = np.full(len(starts), (seed + int(_P5) + size) % 2**64, np.uint64)
    for offset in range(0, size - 7, 8):
        state = (
            _rotate_left(state ^ _rotate_left(read(offset, 8) * _P2, 31) * _P1, 27)
            * _P1
            + _P4
        )
    if size & 4:
        state = _rotate_left(state ^ read(size & ~7, 4) * _P1, 23) * _P2 + _P3
    for offset in range(size & ~3, size):
        state = _rotate_left(state ^ read(offset, 1) * _P5, 11) * _P1
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
