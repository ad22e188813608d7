"""Tests for the disk usage and compression of scratch tables and retrieved candidates."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from nextread.plans import trials
from nextread.sources.scratch import materialize


def get_stored_bytes(df):
    return sum(Path(urlparse(uri).path).stat().st_size for uri in df.inputFiles())


def get_compression_codecs(df):
    footers = [pq.read_metadata(urlparse(uri).path) for uri in df.inputFiles()]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def measure_default_parquet_bytes(df, folder):
    df.write.parquet(str(folder))
    return get_stored_bytes(df.sparkSession.read.parquet(str(folder)))


def test_scratch_table_of_ids_is_smaller_than_default_parquet(spark, tmp_path):
    ids_df = spark.range(0, 200_000, 1, 1).selectExpr(
        "pmod(xxhash64(id), 1000000) AS item_id"
    )
    assert get_stored_bytes(
        materialize(ids_df, "ids")
    ) < 0.8 * measure_default_parquet_bytes(ids_df, tmp_path / "plain")


def test_retrieved_candidates_use_zstd_compression(spark, odd):
    assert get_compression_codecs(trials.als_candidates(spark, odd)) == {"ZSTD"}
