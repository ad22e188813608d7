"""Tests that scratch tables are cleaned up once the result that depends on them is written."""

from pathlib import Path

import pytest

from nextread.plans import trials
from nextread.session import run_concurrently
from nextread.sources.scratch import (
    materialize,
    materialize_result,
    new_scratch_dir,
    scratch_scope,
)
from tests.support import Stopped


@pytest.fixture
def new_tables(spark):
    root = Path(new_scratch_dir(spark, "probe")).parent
    existing_paths = set(root.iterdir())
    return lambda: sorted(
        path.name.rpartition("-")[0] for path in set(root.iterdir()) - existing_paths
    )


def test_scratch_scope_cleans_up_tables_from_all_threads_on_failure(spark, new_tables):
    outer_df = materialize(spark.range(3), "kept")
    with pytest.raises(Stopped), scratch_scope():
        run_concurrently(spark, lambda: materialize(outer_df, "threaded"))
        result_df = materialize_result(lambda: materialize(outer_df, "inner"), "result")
        assert new_tables() == ["kept", "result", "threaded"] and result_df.count() == 3
        raise Stopped
    assert new_tables() == ["kept"] and outer_df.count() == 3


def test_end_to_end_pipeline_leaves_no_scratch_tables(spark, odd, tmp_path, new_tables):
    assert trials.recommend_next_items_blended(spark, odd, tmp_path).count() == 2
    assert new_tables() == []
