"""Tests for routing packed records to their tiles through one or more shuffles."""

import numpy as np
import pyarrow as pa
import pytest

from nextread.llm import exchange
from nextread.llm.words import splitmix64_mix
from tests.support import get_physical_plan


@pytest.mark.parametrize(("fan_out", "hops"), [(512, 1), (8, 2), (4, 3)])
def test_routes_each_record_to_its_tile_exactly_once(spark, monkeypatch, fan_out, hops):
    def pack_batches(batches):
        for ids in (batch["id"].to_numpy() for batch in batches):
            yield router.pack(
                router.tile_of(splitmix64_mix(ids.view(np.uint64))), ids, ids
            )

    def unpack_blocks(blocks):
        records = router.unpack(blocks)
        in_correct_tile = records["tile"] == blocks["tile"][0].as_py()
        return pa.table(
            {
                "number": records["number"],
                "low": records["low"],
                "at_home": in_correct_tile,
            }
        )

    monkeypatch.setattr(exchange, "FAN_OUT", fan_out)
    monkeypatch.setattr(exchange, "TILE_RECORDS", 100)
    router = exchange.Exchange(spark, 5000, number="i8", low="i1")
    blocks_df = spark.range(-2500, 2500, numPartitions=7).mapInArrow(
        pack_batches, exchange.BLOCKS
    )
    result_df = router.deliver(blocks_df).applyInArrow(
        unpack_blocks, "number long, low byte, at_home boolean"
    )
    expected = [
        (number, (number + 128) % 256 - 128, True) for number in range(-2500, 2500)
    ]
    assert get_physical_plan(result_df).count("Exchange") == hops
    assert sorted(map(tuple, result_df.collect())) == expected
