"""Test vectorized XXH64 hashing of byte ranges against the xxhash library."""

import numpy as np
import pytest
import xxhash

from nextread.llm.xxh64 import xxh64_ranges


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
@pytest.mark.parametrize("size", [0, 3, 80])
def test_range_hashes_match_xxhash_library(size, seed):
    data = np.random.default_rng(0).bytes(size)
    starts, ends = np.triu_indices(size + 1)
    expected = [
        xxhash.xxh64_intdigest(data[a:b], seed)
        for a, b in zip(starts, ends, strict=True)
    ]
    assert xxh64_ranges(data, starts, ends, seed).tolist() == expected
    assert xxh64_ranges(data, starts[:0], ends[:0], seed).tolist() == []
