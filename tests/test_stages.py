"""Tests for resuming a pipeline from persisted stages."""

import pytest

from nextread.plans.splits import run_holdout_stages
from nextread.sources.inputs import Inputs
from nextread.sources.sinks import write_table
from nextread.sources.stages import StageStore
from tests.made_up import SMALL_LOG
from tests.support import Stopped, write_inputs


def test_readable_but_incomplete_stage_is_recomputed(spark, tmp_path):
    def write_partial_and_fail(df, path):
        write_table(df.limit(1), path)
        raise Stopped

    with pytest.raises(Stopped):
        StageStore(spark, tmp_path).table(
            "numbers", [], lambda: spark.range(5), write_partial_and_fail
        )
    stage = StageStore(spark, tmp_path).table("numbers", [], lambda: spark.range(5))
    assert (stage.reused, stage.rows.count()) == (False, 5)


def test_stage_is_reused_only_when_settings_match(spark, tmp_path):
    def run_stage(size):
        stage = StageStore(spark, tmp_path).table(
            "numbers", [size], lambda: spark.range(size)
        )
        return stage.reused, stage.rows.count()

    assert [run_stage(2), run_stage(2), run_stage(3)] == [
        (False, 2),
        (True, 2),
        (False, 3),
    ]


def test_changed_input_recomputes_only_downstream_stages(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in", impressions=SMALL_LOG, target_users=[(1,), (4,)]
    )
    run_holdout_stages(Inputs(spark, input_dir), StageStore(spark, tmp_path))
    write_inputs(tmp_path / "in", target_users=[(2,)])
    stages = StageStore(spark, tmp_path)
    run_holdout_stages(Inputs(spark, input_dir), stages)
    reused = {name: stage.reused for name, stage in stages.finished.items()}
    assert reused == {"engaged": True, "holdout": False, "history": False}
    assert {row.user_id for row in stages.finished["holdout"].rows.collect()} == {
        1,
        3,
        5,
    }
